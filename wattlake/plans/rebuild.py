"""Rebuild every stored table of an upload store, in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import activities, reports
from wattlake.plans import upkeep
from wattlake.sources.tables import read_raw


def rebuild_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all stored tables below the shared folder's ``tables`` folder; return the run summary.

    Every run starts from the raw tables, so running it twice leaves every table unchanged.
    """
    store = upkeep.stored_tables(spark)
    upkeep.rebuild(store, read_raw(spark, data_dir))
    thresholds = activities.effective_thresholds(store.read("clean_activities"))
    return reports.run_summary(thresholds, store.read("enriched_samples"), store.read("rejects"))
