"""Incremental loads: new months, resuming an interrupted load, merging into the clean table.

The raw table is partitioned by ``cab_type, source_year, source_month``, so a
month is a partition.  New months are written with dynamic partition
overwrite: a retried job rewrites only the months it owns and never touches
months loaded before.  Which months or files are pending is decided with
joins on Spark; only the pending file names (at most one per fleet and
month of the year range) reach the driver, to build the scan.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcarbon.fleets import (
    CLEAN_SCHEMA,
    DEFAULT_FIRST_YEAR,
    DEFAULT_LAST_YEAR,
    MONTH_KEYS,
    RAW_SCHEMA,
    TRIP_KEY,
    fleets as resolve_fleets,
)
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules, is_valid
from cabcarbon.operators.audit import LOADED_ACTIONS
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.plans.tables import (
    CLEAN_PARTITIONS,
    CLEAN_TABLE_SCHEMA,
    append_partitions,
    append_rows,
    read_table,
    table_exists,
    with_pickup_month,
)
from cabcarbon.sources.store_listing import expected_trip_files, file_name_of_key
from cabcarbon.sources.trips import union_fleets

log = logging.getLogger("cabcarbon")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def read_files_of_fleets(source, pending: list[tuple[str, str]], fleets, allow_gaps: bool = False) -> DataFrame | None:
    """Read the named files per fleet from a source with ``read_files(fleet, names, allow_gaps)``."""
    frames = []
    for f in resolve_fleets(fleets):
        names = [name for cab, name in pending if cab == f.cab_type]
        if names:
            frames.append(source.read_files(f, names, allow_gaps=allow_gaps))
    return union_fleets(frames) if frames else None


def month_counts(raw: DataFrame) -> DataFrame:
    """Rows per fleet-month of the files just read, at most one row each, kept so that later writes do not change them."""
    counts = raw.groupBy(*MONTH_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    return raw.sparkSession.createDataFrame(counts.collect(), counts.schema)


def in_months(rows: list, keys: tuple[str, ...] = MONTH_KEYS) -> Column:
    """Literal filter on the partition keys of ``rows``, the month last, which prunes the other partitions."""
    months: dict[tuple, list[int]] = {}
    for r in rows:
        months.setdefault(tuple(r[k] for k in keys[:-1]), []).append(r[keys[-1]])
    chosen = F.lit(False)
    for values, found in months.items():
        same = [F.col(k) == v for k, v in zip(keys, values)]
        chosen |= reduce(Column.__and__, same, F.col(keys[-1]).isin(found))
    return chosen


def new_fleet_months(listing: DataFrame, raw: DataFrame | None, fleets=None,
                     first_year: int = DEFAULT_FIRST_YEAR, last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Listed trip files whose fleet-month has no row in the raw table yet."""
    available = expected_trip_files(listing, fleets, first_year, last_year).select(
        *MONTH_KEYS, "object_key", file_name_of_key(F.col("object_key")).alias("file_name")
    )
    if raw is None:
        return available
    present = raw.select(*MONTH_KEYS).distinct()
    return available.join(present, list(MONTH_KEYS), "left_anti")


def ingest_new_months(spark: SparkSession, source, listing: DataFrame, raw_table_path: str, fleets=None,
                      first_year: int = DEFAULT_FIRST_YEAR, last_year: int = DEFAULT_LAST_YEAR) -> dict:
    """Append the raw trips of listed fleet-months not yet in the raw table.

    Only new months are read and written; a rerun finds nothing new and
    writes nothing.  Returns the months added and the rows written.
    """
    raw = read_table(spark, raw_table_path, RAW_SCHEMA) if table_exists(spark, raw_table_path) else None
    pending = [(r.cab_type, r.file_name) for r in
               new_fleet_months(listing, raw, fleets, first_year, last_year).select("cab_type", "file_name").collect()]
    if not pending:
        log.info("no new fleet-months to ingest")
        return {"months": [], "rows": 0}
    rows = read_files_of_fleets(source, pending, fleets)
    written = append_partitions(rows.select(*RAW_SCHEMA.fieldNames()), raw_table_path, list(MONTH_KEYS), name="raw_trips")
    log.info("ingested %d new fleet-months, %s rows", len(pending), written["rows"])
    return {"months": sorted(pending), "rows": written["rows"]}


def pending_files(listing: DataFrame, load_log: DataFrame, fleets=None,
                  first_year: int = DEFAULT_FIRST_YEAR, last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Listed trip files that no run of the load log created or inserted (keys compare exactly)."""
    loaded = load_log.where(F.col("action").isin(*LOADED_ACTIONS)).select("object_key").distinct()
    return expected_trip_files(listing, fleets, first_year, last_year).join(loaded, "object_key", "left_anti")


def resume_interrupted_load(spark: SparkSession, source, listing: DataFrame, log_path: str, raw_table_path: str,
                            fleets=None, first_year: int = DEFAULT_FIRST_YEAR,
                            last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Load the trip files that no earlier run loaded, append them to the raw table and log each file.

    Files that failed in one run but loaded in another count as loaded.  The
    rows of the pending months are appended with dynamic partition
    overwrite, so loaded months are never touched.  One log entry per file
    attempted is appended to the load log: ``inserted`` when the file had
    rows, ``failed`` otherwise.  A second resume after success loads nothing.
    Returns the rows this run added.
    """
    load_log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    # The pending files are bounded by fleets x months of the range; they are
    # fixed here so that later appends to the log do not change them.
    todo_rows = (
        pending_files(listing, load_log, fleets, first_year, last_year)
        .select("object_key", *MONTH_KEYS, file_name_of_key(F.col("object_key")).alias("file_name"))
        .collect()
    )
    if not todo_rows:
        log.info("nothing left to load")
        return spark.createDataFrame([], RAW_SCHEMA)
    todo = spark.createDataFrame(
        [tuple(r) for r in todo_rows],
        "object_key string, cab_type string, source_year int, source_month int, file_name string",
    )
    pending = [(r.cab_type, r.file_name) for r in todo_rows]
    # A listed file that is gone is logged as failed; it does not stop the others.
    rows = read_files_of_fleets(source, pending, fleets, allow_gaps=True).select(*RAW_SCHEMA.fieldNames())
    append_partitions(rows, raw_table_path, list(MONTH_KEYS), name="raw_trips")

    per_month = month_counts(rows)
    log_loaded_files(spark, log_path, todo.join(per_month, list(MONTH_KEYS), "left"))
    loaded_months = per_month.collect()
    return read_table(spark, raw_table_path, RAW_SCHEMA).where(in_months(loaded_months))


def log_loaded_files(spark: SparkSession, log_path: str, attempted: DataFrame) -> None:
    """Append one entry per attempted file (``object_key``, ``rows``) to the load log, as a new run.

    A file without rows failed.  There is at most one file per fleet and month, so a single
    ordered partition is small.
    """
    last = spark.read.schema(LOG_SCHEMA).parquet(log_path).agg(F.max("entry_id").alias("entry"), F.max("run_id").alias("run")).first()
    loaded = F.coalesce(F.col("rows"), F.lit(0)) > 0
    entries = attempted.select(
        (F.lit(last["entry"] or 0) + F.row_number().over(Window.orderBy("object_key"))).cast("bigint").alias("entry_id"),
        F.lit((last["run"] or 0) + 1).cast("bigint").alias("run_id"),
        F.localtimestamp().alias("logged_at"),
        "object_key",
        F.when(loaded, F.lit("inserted")).otherwise(F.lit("failed")).alias("action"),
        F.when(loaded, F.lit(None).cast("string")).otherwise(F.lit("no records for this file")).alias("message"),
    )
    append_rows(entries, log_path, name="load_runs")


def null_safe_match(left: DataFrame, right: DataFrame, columns) -> "F.Column":
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def new_clean_trips(spark: SparkSession, clean_table_path: str, candidates: DataFrame, batch: DataFrame) -> DataFrame:
    """The distinct candidates that the stored clean table lacks; ``batch`` holds the trips whose months are looked at.

    Both are grouped by trip, NULL equal to NULL, which needs neither the sorting nor the wide keys of a NULL-safe join.
    """
    months = with_pickup_month(batch).select(*CLEAN_PARTITIONS).distinct().collect()
    stored = read_table(spark, clean_table_path, CLEAN_TABLE_SCHEMA).where(in_months(months, CLEAN_PARTITIONS))
    known = stored.select(*TRIP_KEY, F.lit(True).alias("_stored"))
    either = known.union(candidates.select(*TRIP_KEY, F.lit(False).alias("_stored")))
    return either.groupBy(*TRIP_KEY).agg(F.max("_stored").alias("_stored")).where("NOT _stored").drop("_stored")


def merge_clean_trips(spark: SparkSession, clean_table_path: str, batch_raw: DataFrame,
                      rules: CleaningRules = DEFAULT_RULES) -> dict:
    """Insert the batch's valid trips that the stored clean table lacks; existing rows never change.

    The batch is cleaned (rules and deduplication), then compared with the
    table on all nine trip columns with NULL equal to NULL.  Merging the same
    batch again inserts nothing.  Only the table's months that the batch has
    trips in are read; a table that does not exist yet is created.
    """
    new = clean_trips(batch_raw, rules)
    if table_exists(spark, clean_table_path):
        new = new_clean_trips(spark, clean_table_path, new, batch_raw.where(is_valid(rules)))
    by_month = with_pickup_month(new.select(*CLEAN_SCHEMA.fieldNames())).hint("rebalance", *CLEAN_PARTITIONS)
    written = append_rows(by_month, clean_table_path, partition_by=list(CLEAN_PARTITIONS), name="clean_trips")
    log.info("merged %s new clean trips", written["rows"])
    return written
