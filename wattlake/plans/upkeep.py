"""Building the stored tables of an upload store, and keeping them current.

New files change the activities they belong to, and, through threshold fills, other rides of the
same athletes. A refresh follows these changes from table to table by key: it recomputes
summaries and samples of the uploaded activities only, enriches and cuts again only rides whose samples or thresholds
differ, and rewrites the days and feature rows of the athletes concerned. Rows that come out
as they were are not written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import ACTIVITY, ATHLETE, RIDE_KEYS
from wattlake.functions.columns import file_stem
from wattlake.operators import activities, effort, features, fitness, reports, samples
from wattlake.plans.lineage import Lineage
from wattlake.session import materialize, shared_dir, spread
from wattlake.sources.store import Layout, TableStore
from wattlake.sources.tables import RawTables

_RIDE = Layout(RIDE_KEYS, RIDE_KEYS, (ATHLETE,))
_SAMPLE = Layout((*RIDE_KEYS, "seq"), RIDE_KEYS, RIDE_KEYS)
_DAY = Layout((ATHLETE, "day"), (ATHLETE, "day"), (ATHLETE,))

LAYOUTS = {
    "raw_activities": _RIDE,
    "clean_activities": _RIDE,
    "samples": _SAMPLE,
    "enriched_samples": _SAMPLE,
    "intervals": Layout((*RIDE_KEYS, "block_id"), RIDE_KEYS, (ATHLETE,)),
    "calendar": _DAY,
    "features": _DAY,
    "rejects": Layout(("file_path", "reason"), RIDE_KEYS, (ATHLETE,)),
    "file_rejects": Layout(("file_path", "reason"), RIDE_KEYS, (ATHLETE,)),
}
TABLES = tuple(LAYOUTS)[:8]  # those of a rebuild; the rejects of ingest alone are kept for streams of files

# The tables that each table is derived from.
SOURCES = {
    "raw_activities": (),
    "clean_activities": ("raw_activities",),
    "samples": (),
    "enriched_samples": ("samples", "clean_activities"),
    "intervals": ("enriched_samples",),
    "calendar": ("enriched_samples",),
    "features": ("calendar", "intervals"),
    "rejects": ("samples", "clean_activities"),
    "file_rejects": (),
}


def stored_tables(spark: SparkSession, root: str | None = None) -> TableStore:
    """The tables below ``root``, or below the shared folder's ``tables`` folder."""
    return TableStore(spark, root or f"{shared_dir(spark)}/tables", LAYOUTS)


def rides_of(files: DataFrame) -> DataFrame:
    """The activities that some files belong to."""
    return files.select(ATHLETE, file_stem(F.col("file_path")).alias(ACTIVITY)).distinct()


def of_rides(raw: RawTables, rides: DataFrame) -> RawTables:
    """The upload store limited to all files of some activities."""
    stem = raw.files.withColumn(ACTIVITY, file_stem(F.col("file_path")))
    return files_only(raw, stem.join(rides, list(RIDE_KEYS), "left_semi").drop(ACTIVITY))


def files_only(raw: RawTables, files: DataFrame) -> RawTables:
    """The upload store as it is with only ``files`` uploaded."""
    paths = files.select("file_path")
    return RawTables(files=files, messages=raw.messages.join(paths, "file_path", "left_semi"),
                     records=raw.records.join(paths, "file_path", "left_semi"))


def unscored(clean: DataFrame) -> DataFrame:
    """Clean activities as stored before their load is known."""
    return clean.withColumn("etrimp", F.lit(None).cast("double"))


def rebuild(store: TableStore, raw: RawTables) -> None:
    """Replace all tables by what the whole upload store gives, in dependency order.

    Each table is read back from storage by the steps after it, which bounds recomputation after
    a lost executor to one step. The feature table has columns for every label of the rules, so
    that its columns do not depend on the rides there are.
    """
    lin = Lineage(raw)
    steps = lin.__dict__  # a stored table takes the place of its definition
    steps["summaries"] = store.replace("raw_activities", lin.summaries)
    steps["samples"] = store.replace("samples", lin.samples)
    steps["enriched"] = store.replace("enriched_samples", samples.enrich(spread(lin.samples, RIDE_KEYS), lin.thresholds))
    steps["scored"] = store.replace("clean_activities", lin.scored)
    steps["intervals"] = store.replace("intervals", effort.build_intervals(spread(lin.enriched, RIDE_KEYS)))
    steps["calendar"] = store.replace("calendar", lin.calendar)
    store.replace("features", lin.features(list(cfg.all_labels())))
    store.replace("rejects", lin.rejects)
    store.commit()


def _needed(names: tuple[str, ...]) -> set[str]:
    found = set(names)
    while more := {s for n in found for s in SOURCES[n]} - found:
        found |= more
    return found


def refresh(store: TableStore, raw: RawTables, new_files: DataFrame, names: tuple[str, ...] = TABLES) -> None:
    """Bring tables up to date after ``new_files`` (or records or messages of them) arrived.

    ``raw`` is the upload store with the new files included. Afterwards the tables ``names``, and those
    they derive from, equal a rebuild. All changes are committed together, so a refresh that
    was cut short can be repeated, and a repeated one changes nothing.
    """
    wanted = _needed(names)
    rides = materialize(rides_of(new_files), "uploaded-rides")
    athletes = materialize(rides.select(ATHLETE).distinct(), "uploading-athletes")
    lin = Lineage(of_rides(raw, rides))
    if "samples" in wanted:
        store.merge("samples", lin.samples, rides)
    if "raw_activities" in wanted:
        store.merge("raw_activities", lin.summaries, rides)
    if "file_rejects" in wanted:
        store.merge("file_rejects", reports.file_rejects(lin.status, lin.ranked), rides)
    if "clean_activities" in wanted:
        _refresh_rides(store, raw, rides, athletes, wanted)
    if "calendar" in wanted:
        store.merge("calendar", fitness.build_calendar(store.read("clean_activities", athletes)), athletes)
    if "features" in wanted:
        fresh = features.build_features(store.read("calendar", athletes), store.read("intervals", athletes), list(cfg.all_labels()))
        store.merge("features", fresh, athletes)
    store.commit()


def _refresh_rides(store: TableStore, raw: RawTables, rides: DataFrame, athletes: DataFrame, wanted: set[str]) -> None:
    """Clean and score the athletes' activities; enrich, cut and check those that changed."""
    keys = list(RIDE_KEYS)
    clean = materialize(activities.clean_activities(store.read("raw_activities", athletes)), "clean-activities")
    stored = store.read("clean_activities", athletes) if store.has("clean_activities") else unscored(clean).limit(0)
    thresholds = activities.effective_thresholds(clean)
    used = F.struct("route", "ftp", "thhr_used")
    before = activities.effective_thresholds(stored).select(*keys, used.alias("before"))
    moved = thresholds.select(*keys, used.alias("now")).join(before, keys, "left").where(~F.col("now").eqNullSafe(F.col("before")))
    redo = materialize(rides.select(*keys).union(moved.select(*keys)).distinct(), "changed-rides")

    scored = unscored(clean)
    if "enriched_samples" in wanted:
        store.merge("enriched_samples", samples.enrich(spread(store.read("samples", redo), RIDE_KEYS), thresholds), redo)
        enriched = store.read("enriched_samples", redo)
        again = samples.score_activities(clean.join(redo, keys, "left_semi"), enriched)
        same = clean.join(redo, keys, "left_anti").join(stored.select(*keys, "etrimp"), keys)
        scored = again.unionByName(same)
        if "intervals" in wanted:
            store.merge("intervals", effort.build_intervals(spread(enriched, RIDE_KEYS)), redo)
    store.merge("clean_activities", scored.select(*activities.CLEAN_COLUMNS, "etrimp"), athletes)
    if "rejects" in wanted:
        lin = Lineage(of_rides(raw, redo))
        store.merge("rejects", reports.rejected_files(lin.status, lin.ranked, lin.kept, store.read("samples", redo), thresholds), redo)


def changes(store: TableStore, since: int) -> DataFrame:
    """Per table its rows before and after a version, and how many keys came and went."""
    return reduce(DataFrame.unionByName, (store.difference(name, since) for name in TABLES))
