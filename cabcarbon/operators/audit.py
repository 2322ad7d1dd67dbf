"""Audits of the raw layer, the source store and the load log.

* :func:`duplicate_trip_summary`: repeats within a file and trips already
  seen in an earlier file of the same fleet.
* :func:`out_of_period_trips`: late and stray pickups per file month.
* :func:`month_coverage`: raw rows per expected fleet-month, with listing gaps.
* :func:`unexpected_source_objects`: store objects the load would not read.
* :func:`load_run_summary` and :func:`failed_files_report`: what earlier load
  runs did, where they stopped and which files never loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.fleets import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, MONTH_KEYS, TRIP_KEY
from cabcarbon.operators.cleaning import fleet_frame
from cabcarbon.sources.store_listing import expected_trip_files, parse_trip_keys

LOADED_ACTIONS = ("created", "inserted")


def _month_index(year, month):
    return year * F.lit(12) + month - F.lit(1)


def duplicate_trip_summary(raw: DataFrame) -> DataFrame:
    """Per fleet and file month: raw rows, distinct trips, repeats in the file and trips seen earlier.

    Rows are first counted per trip and file with map-side combining, so a
    trip repeated many times in one file is one count row.  The earliest file
    of each trip is then found over that trip's few count rows (one per file
    holding it), and every later file's copy is a trip seen earlier.
    """
    per_file = raw.groupBy(*TRIP_KEY, "source_year", "source_month").agg(F.count(F.lit(1)).alias("_rows"))
    idx = _month_index(F.col("source_year"), F.col("source_month"))
    first_file = F.min(idx).over(Window.partitionBy(*TRIP_KEY))
    marked = per_file.select("cab_type", "source_year", "source_month", "_rows", (idx > first_file).alias("_later"))
    return (
        marked.groupBy(*MONTH_KEYS)
        .agg(
            F.sum("_rows").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_trips"),
            F.count_if(F.col("_later")).alias("seen_earlier"),
        )
        .select(
            *MONTH_KEYS,
            "raw_rows",
            "distinct_trips",
            (F.col("raw_rows") - F.col("distinct_trips")).alias("repeated_in_file"),
            "seen_earlier",
        )
    )


def out_of_period_trips(raw: DataFrame) -> DataFrame:
    """Per fleet and file month: rows picked up before or after the file's month, and in far-off years.

    Comparing ``(year, month)`` of the pickup with the file's month is the
    same as comparing with the month's first instant, and needs no time zone.
    """
    file_idx = _month_index(F.col("source_year"), F.col("source_month"))
    pick_idx = _month_index(F.year("pickup_ts"), F.month("pickup_ts"))
    return raw.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(pick_idx < file_idx).alias("earlier_rows"),
        F.count_if(pick_idx > file_idx).alias("later_rows"),
        F.count_if(F.abs(F.year("pickup_ts") - F.col("source_year")) > 1).alias("far_rows"),
    )


def expected_fleet_months(spark, fleets=None, first_year: int = DEFAULT_FIRST_YEAR,
                          last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Every fleet and calendar month of the year range, generated by Spark."""
    return (
        fleet_frame(spark, fleets)
        .select("cab_type", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("source_year"))
        .select("cab_type", "source_year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("source_month"))
    )


def month_coverage(raw: DataFrame, listing: DataFrame, fleets=None, first_year: int = DEFAULT_FIRST_YEAR,
                   last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Raw rows per expected fleet-month, whether the store lists its file, and a flag for empty months."""
    spark = raw.sparkSession
    counts = raw.groupBy(*MONTH_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    listed = (
        expected_trip_files(listing, fleets, first_year, last_year)
        .select(*MONTH_KEYS)
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    expected = expected_fleet_months(spark, fleets, first_year, last_year)
    out = expected.join(counts, list(MONTH_KEYS), "left").join(listed, list(MONTH_KEYS), "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return out.select(
        *MONTH_KEYS,
        rows.alias("row_count"),
        (rows == 0).alias("is_missing"),
        F.coalesce(F.col("_listed"), F.lit(False)).alias("file_listed"),
    )


def unexpected_source_objects(listing: DataFrame, first_year: int = DEFAULT_FIRST_YEAR,
                              last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Store objects that are not trip files the load would read; keys compare with case."""
    parsed = parse_trip_keys(listing, None, first_year, last_year)
    return parsed.where(F.col("cab_type").isNull()).select("object_key", "fleet", "size_bytes", "last_modified")


def load_run_summary(log: DataFrame) -> DataFrame:
    """One row per load run: when it ran, files loaded, skipped and failed, and its last entry.

    Entries repeated under new ids do not change distinct file counts or the
    last entry, so no separate deduplication pass is needed.
    """
    action = F.col("action")
    key = F.col("object_key")
    last = F.max(F.struct("logged_at", "entry_id", "object_key", "action")).alias("_last")
    return (
        log.groupBy("run_id")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            F.count_distinct(F.when(action.isin(*LOADED_ACTIONS), key)).alias("loaded_files"),
            F.count_distinct(F.when(action == "skipped", key)).alias("skipped_files"),
            F.count_distinct(F.when(action == "failed", key)).alias("failed_files"),
            last,
        )
        .select(
            "run_id",
            "started_at",
            "ended_at",
            "loaded_files",
            "skipped_files",
            "failed_files",
            F.col("_last.object_key").alias("last_key"),
            F.col("_last.action").alias("last_action"),
        )
    )


def first_line(message) -> F.Column:
    """Text up to the first line break, without it, trimmed of surrounding white space."""
    line = F.regexp_extract(message, r"^([^\n]*)", 1)
    return F.when(message.isNotNull(), F.regexp_replace(line, r"^\s+|\s+$", ""))


def failed_files_report(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Files that failed to load and never loaded in any run, with the first line of the latest error."""
    action = F.col("action")
    per_key = log.groupBy("object_key").agg(
        F.count_if(action.isin(*LOADED_ACTIONS)).alias("_loaded"),
        F.count_distinct(F.when(action == "failed", F.struct("run_id", "logged_at"))).alias("failures"),
        F.max(F.when(action == "failed", F.col("logged_at"))).alias("last_failed_at"),
        F.max(F.when(action == "failed", F.struct("logged_at", "entry_id", "message"))).alias("_latest"),
    )
    never_loaded = per_key.where((F.col("failures") > 0) & (F.col("_loaded") == 0))
    keys = listing.select("object_key").distinct().withColumn("listed", F.lit(True))
    return never_loaded.join(keys, "object_key", "left").select(
        "object_key",
        "failures",
        "last_failed_at",
        first_line(F.col("_latest.message")).alias("first_line"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


# --- check SQL (DuckDB) -------------------------------------------------------------------

DUPLICATE_TRIP_SUMMARY_SQL = """
WITH per_file AS (
  SELECT cab_type, pickup_ts, dropoff_ts, passenger_count, trip_distance, fare_amount, total_amount,
         pu_location_id, do_location_id, source_year, source_month, count(*) AS n
  FROM raw_trips GROUP BY ALL),
marked AS (
  SELECT *, source_year * 12 + source_month > min(source_year * 12 + source_month) OVER (
           PARTITION BY cab_type, pickup_ts, dropoff_ts, passenger_count, trip_distance, fare_amount,
                        total_amount, pu_location_id, do_location_id) AS later
  FROM per_file)
SELECT cab_type, source_year, source_month, CAST(sum(n) AS BIGINT) AS raw_rows,
       CAST(count(*) AS BIGINT) AS distinct_trips, CAST(sum(n) - count(*) AS BIGINT) AS repeated_in_file,
       CAST(count(*) FILTER (WHERE later) AS BIGINT) AS seen_earlier
FROM marked GROUP BY ALL
"""

OUT_OF_PERIOD_TRIPS_SQL = """
SELECT cab_type, source_year, source_month, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE pickup_ts < make_timestamp(source_year, source_month, 1, 0, 0, 0)) AS BIGINT)
         AS earlier_rows,
       CAST(count(*) FILTER (WHERE pickup_ts >= make_timestamp(source_year, source_month, 1, 0, 0, 0)
                                             + INTERVAL 1 MONTH) AS BIGINT) AS later_rows,
       CAST(count(*) FILTER (WHERE abs(year(pickup_ts) - source_year) > 1) AS BIGINT) AS far_rows
FROM raw_trips GROUP BY ALL
"""

MONTH_COVERAGE_SQL = r"""
WITH months AS (
  SELECT f.cab_type, CAST(y.y AS INTEGER) AS source_year, CAST(m.m AS INTEGER) AS source_month
  FROM (VALUES ('YELLOW'), ('GREEN')) f(cab_type), range(2015, 2025) y(y), range(1, 13) m(m)),
counts AS (SELECT cab_type, source_year, source_month, count(*) AS n FROM raw_trips GROUP BY ALL),
listed AS (
  SELECT DISTINCT upper(regexp_extract(object_key, '^raw/(yellow|green)_tripdata_', 1)) AS cab_type,
         CAST(regexp_extract(object_key, '_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS source_year,
         CAST(regexp_extract(object_key, '_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) AS source_month
  FROM trip_files WHERE regexp_matches(object_key, '^raw/(yellow|green)_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet$'))
SELECT m.cab_type, m.source_year, m.source_month, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count,
       coalesce(c.n, 0) = 0 AS is_missing, l.cab_type IS NOT NULL AS file_listed
FROM months m
LEFT JOIN counts c USING (cab_type, source_year, source_month)
LEFT JOIN listed l USING (cab_type, source_year, source_month)
"""

UNEXPECTED_SOURCE_OBJECTS_SQL = r"""
SELECT object_key, fleet, size_bytes, last_modified FROM trip_files
WHERE NOT regexp_matches(object_key, '^raw/(yellow|green)_tripdata_(201[5-9]|202[0-4])-(0[1-9]|1[0-2])\.parquet$')
"""

LOAD_RUN_SUMMARY_SQL = """
SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       CAST(count(DISTINCT object_key) FILTER (WHERE action IN ('created', 'inserted')) AS BIGINT) AS loaded_files,
       CAST(count(DISTINCT object_key) FILTER (WHERE action = 'skipped') AS BIGINT) AS skipped_files,
       CAST(count(DISTINCT object_key) FILTER (WHERE action = 'failed') AS BIGINT) AS failed_files,
       arg_max(object_key, (logged_at, entry_id)) AS last_key,
       arg_max(action, (logged_at, entry_id)) AS last_action
FROM load_runs GROUP BY run_id
"""

FAILED_FILES_REPORT_SQL = r"""
WITH k AS (
  SELECT object_key,
         count(*) FILTER (WHERE action IN ('created', 'inserted')) AS loaded,
         CAST(count(DISTINCT (run_id, logged_at)) FILTER (WHERE action = 'failed') AS BIGINT) AS failures,
         max(logged_at) FILTER (WHERE action = 'failed') AS last_failed_at,
         arg_max(message, (logged_at, entry_id)) FILTER (WHERE action = 'failed') AS msg
  FROM load_runs GROUP BY object_key)
SELECT object_key, failures, last_failed_at,
       CASE WHEN msg IS NOT NULL THEN regexp_replace(regexp_extract(msg, '^([^\n]*)', 1), '^\s+|\s+$', '', 'g') END
         AS first_line,
       object_key IN (SELECT object_key FROM trip_files) AS listed
FROM k WHERE failures > 0 AND loaded = 0
"""
