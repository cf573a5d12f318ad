"""Ingest: uploaded files and decoded messages to activity summaries and samples.

A file is *usable* when it is listed in ``fit_files``, decoded to at least one
message and produced no decode error. Of usable files with the same athlete
and file stem (``activity_id``) only the smallest path is *kept*; re-uploads
under ``backup/`` or with another extension case are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.config import ACTIVITY, ATHLETE, RIDE_KEYS, SUMMARY_MESSAGES
from wattlake.functions.columns import (
    file_extension, file_name, file_stem, parse_double, parse_int, parse_local_time,
    parse_utc_time, prefer_nonzero, slash_count,
)
from wattlake.session import spread

# Raw summary columns: name, message field, parser.
SUMMARY_FIELDS = (
    ("start_time", "start_time", parse_local_time),
    ("avg_temperature", "avg_temperature", parse_int),
    ("unknown_110", "unknown_110", None),
    ("total_distance", "total_distance", parse_double),
    ("avg_power", "avg_power", parse_int),
    ("normalized_power", "normalized_power", parse_int),
    ("max_power", "max_power", parse_int),
    ("threshold_power", "threshold_power", parse_int),
    ("avg_cadence", "avg_cadence", parse_int),
    ("avg_heart_rate", "avg_heart_rate", parse_int),
    ("max_heart_rate", "max_heart_rate", parse_int),
    ("manufacturer", "manufacturer", None),
    ("unknown_0", "unknown_0", parse_double),
    ("unknown_1", "unknown_1", parse_int),
    ("unknown_11", "unknown_11", parse_int),
)

SUMMARY_COLUMNS = (
    "athlete_id", "activity_id", "source_file", "start_time", "avg_temperature", "unknown_110",
    "total_distance", "total_ascent", "avg_speed", "avg_power", "normalized_power", "max_power",
    "threshold_power", "avg_cadence", "avg_heart_rate", "max_heart_rate", "manufacturer",
    "unknown_0", "unknown_1", "unknown_11",
)

SAMPLE_COLUMNS = (
    "athlete_id", "activity_id", "seq", "ts", "power", "heart_rate", "cadence", "source_file",
    "has_power", "has_hr", "extras",
)

# Record keys typed into their own sample columns; the rest go to ``extras``.
SAMPLE_CHANNELS = ("timestamp", "power", "heart_rate", "cadence")


def list_files(files: DataFrame) -> DataFrame:
    """Every uploaded file with its name, stem, extension and whether it is a top-level FIT file."""
    path = F.col("file_path")
    return files.select(
        "file_path", ATHLETE,
        file_name(path).alias("file_name"),
        file_stem(path).alias(ACTIVITY),
        file_extension(path).alias("extension"),
        (slash_count(path) == 2).alias("top_level"),
        (file_extension(path) == ".fit").alias("fit_ext"),
    )


def decode_status(files: DataFrame, messages: DataFrame) -> DataFrame:
    """Per listed file: message count, error count and smallest error text; ``usable`` flag.

    Messages are pre-aggregated per file before they meet the file list, so
    only one small row per file crosses the join.
    """
    stats = messages.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("error").alias("n_errors"),
        F.min("error").alias("error"),
    )
    return (
        files.select("file_path", ATHLETE, "modification_time")
        .join(stats, "file_path", "left")
        .select(
            "file_path", ATHLETE, "modification_time",
            file_name(F.col("file_path")).alias("source_file"),
            file_stem(F.col("file_path")).alias(ACTIVITY),
            ((F.coalesce(F.col("n_messages"), F.lit(0)) > 0)
             & (F.coalesce(F.col("n_errors"), F.lit(0)) == 0)).alias("usable"),
            "error",
        )
    )


def rank_copies(status: DataFrame) -> DataFrame:
    """Usable files with ``copies`` (usable files of the same athlete and stem) and ``kept``.

    The smallest path in byte order is kept. The window is keyed by athlete
    and stem, so a prolific athlete's files still spread over many tasks.
    """
    w = Window.partitionBy(*RIDE_KEYS)
    return (
        status.filter("usable")
        .withColumn("copies", F.count(F.lit(1)).over(w))
        .withColumn("kept", F.col("file_path") == F.min("file_path").over(w))
    )


def duplicate_uploads(status: DataFrame) -> DataFrame:
    """Usable files that share athlete and stem with another usable file, and which is kept."""
    return (
        rank_copies(status).filter(F.col("copies") > 1)
        .select("file_path", ATHLETE, ACTIVITY, "modification_time", "copies", "kept")
    )


def _field_pick(kind_rank: Column, key: str) -> Column:
    """The value of ``key`` from the last message that carries it (merge order, then seq)."""
    order = F.when(F.map_contains_key("fields", key), F.struct(kind_rank, F.col("seq")))
    return F.max_by(F.element_at("fields", F.lit(key)), order)


def activity_summaries(messages: DataFrame, kept: DataFrame) -> DataFrame:
    """One raw summary row per kept file, merging session, file_id and unknown_79 fields.

    A later message overwrites an earlier key, even with NULL. Speed and
    ascent come from the last session message, each preferring one field and
    falling back to the other when it is NULL or 0. All picks are aggregates
    of one ``groupBy`` over the kept files' summary messages.
    """
    kinds = F.create_map(*[x for i, k in enumerate(SUMMARY_MESSAGES) for x in (F.lit(k), F.lit(i))])
    msgs = (
        messages.filter(F.col("message").isin(*SUMMARY_MESSAGES) & F.col("error").isNull())
        .select("file_path", "seq", "message", "fields")
        .withColumn("kind_rank", F.element_at(kinds, F.col("message")))
    )
    last_session = F.max_by(
        F.struct(
            F.col("fields")["avg_speed"].alias("avg_speed"),
            F.col("fields")["enhanced_avg_speed"].alias("enhanced_avg_speed"),
            F.col("fields")["total_ascent"].alias("total_ascent"),
            F.col("fields")["enhanced_total_ascent"].alias("enhanced_total_ascent"),
        ),
        F.when(F.col("message") == "session", F.col("seq")),
    ).alias("last_session")
    picks = [_field_pick(F.col("kind_rank"), field).alias(name) for name, field, _ in SUMMARY_FIELDS]
    merged = msgs.groupBy("file_path").agg(*picks, last_session)
    typed = [
        (parser(F.col(name)) if parser else F.col(name)).alias(name) for name, _, parser in SUMMARY_FIELDS
    ]
    ls = F.col("last_session")
    speed = prefer_nonzero(parse_double(ls["avg_speed"]), parse_double(ls["enhanced_avg_speed"]))
    ascent = prefer_nonzero(parse_int(ls["enhanced_total_ascent"]), parse_int(ls["total_ascent"]))
    rows = kept.join(merged, "file_path", "left").select(
        ATHLETE, ACTIVITY, "source_file", *typed,
        speed.alias("avg_speed"), ascent.alias("total_ascent"),
    )
    return rows.select(*SUMMARY_COLUMNS)


def ride_records(records: DataFrame, kept: DataFrame) -> DataFrame:
    """Record rows of kept files, one per position, typed, with ``copies`` (raw rows it stood for).

    Fields are parsed on the scan side, so the exchange carries typed columns.
    Records are dealt out by ride to as many tasks as their number asks for, joined
    to the kept files on (athlete, stem) and then matched on the path; Spark broadcasts
    the kept-file list when it is small and otherwise shuffles it likewise. Repeated rows are dropped
    inside the ride window (a copy follows its original in ``seq`` order), so
    the big table crosses a single exchange, keyed by the ride, and every
    later window and aggregate over samples reuses that partitioning.
    """
    fields = F.col("fields")
    recs = records.select(
        ATHLETE, file_stem(F.col("file_path")).alias(ACTIVITY),
        F.col("file_path").alias("record_path"), "seq",
        parse_utc_time(fields["timestamp"]).alias("ts"),
        parse_double(fields["power"]).alias("power"),
        parse_double(fields["heart_rate"]).alias("heart_rate"),
        parse_double(fields["cadence"]).alias("cadence"),
        F.map_contains_key(fields, "power").alias("key_power"),
        F.map_contains_key(fields, "heart_rate").alias("key_hr"),
        F.map_contains_key(fields, "cadence").alias("key_cadence"),
        F.map_filter(fields, lambda k, v: ~k.isin(*SAMPLE_CHANNELS)).alias("extras"),
    )
    joined = spread(recs, RIDE_KEYS).join(kept, list(RIDE_KEYS), "inner").filter(F.col("record_path") == F.col("file_path"))
    ordered = Window.partitionBy(*RIDE_KEYS).orderBy("seq")
    prev = F.lag("seq").over(ordered)
    return (
        joined.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*RIDE_KEYS, "seq")))
        .withColumn("_first", prev.isNull() | (prev != F.col("seq")))
        .filter("_first")
        .drop("_first", "record_path", "file_path")
    )


def build_samples(rides: DataFrame) -> DataFrame:
    """Typed per-second samples with channel flags from distinct record rows.

    ``seq`` is renumbered from 0 in record order; ``has_power``/``has_hr`` are
    true on every row of a file in which some record carries the key.
    """
    ride = Window.partitionBy(*RIDE_KEYS)
    ordered = ride.orderBy("seq")
    return rides.select(
        ATHLETE, ACTIVITY,
        (F.row_number().over(ordered) - 1).cast("int").alias("seq"),
        "ts", "power", "heart_rate", "cadence", "source_file",
        F.max("key_power").over(ride).alias("has_power"),
        F.max("key_hr").over(ride).alias("has_hr"),
        "extras",
    )
