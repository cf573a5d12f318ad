"""The derived tables of one upload store, built lazily from its raw tables.

Each property is a DataFrame defined once from the raw tables; jobs that
need several of them share the definitions, and Spark reuses identical
exchanges within a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattlake.config import RIDE_KEYS
from wattlake.operators import activities, effort, features, fitness, ingest, reports, samples
from wattlake.session import materialize, spread
from wattlake.sources.tables import RawTables, read_raw


class Lineage:
    """Derived tables of one store.

    With ``reuse=True`` the tables that several later steps read (enriched
    samples, scored activities, intervals) are written once below the shared folder and read
    back, instead of being recomputed from the raw records by each step.
    """

    def __init__(self, raw: RawTables, reuse: bool = False):
        self.raw = raw
        self.reuse = reuse

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, reuse: bool = False) -> "Lineage":
        return cls(read_raw(spark, data_dir), reuse)

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.reuse else df

    @cached_property
    def status(self) -> DataFrame:
        return ingest.decode_status(self.raw.files, self.raw.messages)

    @cached_property
    def ranked(self) -> DataFrame:
        return ingest.rank_copies(self.status)

    @cached_property
    def kept(self) -> DataFrame:
        return self.ranked.filter("kept").select("athlete_id", "activity_id", "file_path", "source_file")

    @cached_property
    def summaries(self) -> DataFrame:
        return ingest.activity_summaries(self.raw.messages, self.kept)

    @cached_property
    def clean(self) -> DataFrame:
        return activities.clean_activities(self.summaries)

    @cached_property
    def thresholds(self) -> DataFrame:
        return activities.effective_thresholds(self.clean)

    @cached_property
    def ride_records(self) -> DataFrame:
        return ingest.ride_records(self.raw.records, self.kept)

    @cached_property
    def samples(self) -> DataFrame:
        return ingest.build_samples(self.ride_records)

    @cached_property
    def enriched(self) -> DataFrame:
        return self._shared(samples.enrich(self.samples, self.thresholds), "enriched-samples")

    @cached_property
    def scored(self) -> DataFrame:
        return self._shared(samples.score_activities(self.clean, self.enriched), "scored")

    @cached_property
    def intervals(self) -> DataFrame:
        enriched = spread(self.enriched, RIDE_KEYS) if self.reuse else self.enriched
        return self._shared(effort.build_intervals(enriched), "intervals")

    @cached_property
    def calendar(self) -> DataFrame:
        return fitness.build_calendar(self.scored)

    @cached_property
    def rejects(self) -> DataFrame:
        return reports.rejected_files(self.status, self.ranked, self.kept, self.samples, self.thresholds)

    def features(self, labels: list[str] | None = None) -> DataFrame:
        return features.build_features(self.calendar, self.intervals, labels)
