"""Cleaning: from raw trips to distinct plausible trips, and the checks around it.

* :func:`clean_trips` keeps rows that pass every rule, then one row per
  distinct trip.  Distinctness is an aggregation on all nine trip columns,
  which Spark runs with map-side partial aggregation: repeated rows collapse
  before the shuffle, so even one trip copied millions of times never lands
  whole on a single task.
* :func:`quality_violations` counts the four checks per fleet in one pass.
* :func:`quarantine_rejected_trips` keeps every dropped raw row with the
  first rule it fails, or ``duplicate``.
* :func:`rejected_rows_by_rule` and :func:`retention_by_month` summarise the
  rules per fleet and file month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cabcarbon.fleets import MONTH_KEYS, TRIP_KEY, Fleet, fleets as resolve_fleets
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules, first_failed_rule, is_valid, violation_checks


def fleet_frame(spark: SparkSession, fleets=None) -> DataFrame:
    """A tiny frame with one ``cab_type`` row per fleet, used to report fleets with no rows."""
    return spark.createDataFrame([(f.cab_type,) for f in resolve_fleets(fleets)], "cab_type string")


def valid_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows that pass the passenger, distance and duration rules; repeats stay."""
    return raw.where(is_valid(rules))


def clean_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Distinct valid trips: one row per combination of the nine trip columns.

    ``source_year`` and ``source_month`` are dropped before deduplication, so a
    trip repeated in two files is one row; NULL equals NULL.  ``cab_type`` is
    part of the key, so equal trips of two fleets stay two rows.
    """
    return valid_trips(raw, rules).select(*TRIP_KEY).distinct()


def violation_counts(df: DataFrame, fleets=None, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row per fleet with a count per check, zero for fleets without rows."""
    checks = violation_checks(rules)
    spark = df.sparkSession
    counts = df.groupBy("cab_type").agg(*[F.count_if(pred).alias(name) for name, pred in checks.items()])
    return fleet_frame(spark, fleets).join(counts, "cab_type", "left").select(
        "cab_type", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in checks]
    )


def quality_violations(
    raw: DataFrame,
    clean: DataFrame,
    fleets=None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Violations of the four checks per fleet on the raw and the clean trips.

    Returns ``(stage, cab_type, check_name, violations)``; the clean counts
    are zero when cleaning is correct.  The job reports and never fails.
    """
    names = list(violation_checks(rules))

    def long_form(df: DataFrame, stage: str) -> DataFrame:
        wide = violation_counts(df, fleets, rules)
        return wide.unpivot("cab_type", names, "check_name", "violations").select(
            F.lit(stage).alias("stage"), "cab_type", "check_name", F.col("violations").cast("bigint")
        )

    return long_form(raw, "raw").unionByName(long_form(clean, "clean"))


def with_reject_reason(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return raw.withColumn("reason", first_failed_rule(rules))


def rejected_rows_by_rule(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows removed by each of the three row rules, per fleet and file month."""
    return (
        with_reject_reason(raw, rules)
        .where(F.col("reason").isNotNull())
        .groupBy(*MONTH_KEYS, "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def retention_by_month(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows and rows passing the row rules (before deduplication) per fleet and file month."""
    return (
        raw.groupBy(*MONTH_KEYS)
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(is_valid(rules)).alias("valid_rows"))
        .withColumn("valid_share", F.col("valid_rows") / F.col("raw_rows"))
    )


def quarantine_rejected_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw row that cleaning drops, with the first reason it is dropped.

    Rows failing a rule carry ``passengers``, ``distance`` or ``duration``.
    Among valid rows equal in the nine trip columns, all but one are
    ``duplicate``; the copy kept is the one of the earliest file.

    Duplicates are counted, not windowed: valid rows are aggregated per trip
    and file (map-side combined), so a trip repeated millions of times becomes
    one count row per file.  Only those are ranked to pick the kept copy.  The
    count of duplicates is then split into parts of ``COPIES_AT_ONCE``, which are
    spread over tasks before they are expanded to rows.
    """
    tagged = with_reject_reason(raw, rules)
    failed = tagged.where(F.col("reason").isNotNull())

    counted = (
        tagged.where(F.col("reason").isNull())
        .groupBy(*TRIP_KEY, "source_year", "source_month")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    first_copy = Window.partitionBy(*TRIP_KEY).orderBy("source_year", "source_month")
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number is not coalesced
    duplicates = (
        counted.withColumn(
            "_extra",
            F.col("_copies") - F.when(F.row_number().over(first_copy) == 1, F.lit(1)).otherwise(F.lit(0)),
        )
        .where(F.col("_extra") > 0)
        .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_extra") - 1, F.lit(COPIES_AT_ONCE))))
        .repartition(tasks, *TRIP_KEY, "source_year", "source_month", "_from")
        .withColumn("_n", F.explode(F.sequence("_from", F.least(F.col("_from") + COPIES_AT_ONCE, "_extra") - 1)))
        .select(*TRIP_KEY, "source_year", "source_month", F.lit("duplicate").alias("reason"))
    )
    return failed.select(*TRIP_KEY, "source_year", "source_month", "reason").unionByName(duplicates)


def layer_row_counts(raw: DataFrame, lookup: DataFrame, rules: CleaningRules = DEFAULT_RULES, fleets=None) -> DataFrame:
    """Rows of the raw and clean layers per fleet and of the lookup, from one scan of the raw rows.

    Raw rows are first counted per distinct (trip, validity) with map-side
    combining; the raw count sums those counts and the clean count is the
    number of valid distinct trips.  Returns ``(table_name, cab_type, row_count)``.
    """
    spark = raw.sparkSession
    valid = F.coalesce(is_valid(rules), F.lit(False))
    per_trip = raw.groupBy(*TRIP_KEY, valid.alias("_valid")).agg(F.count(F.lit(1)).alias("_n"))
    per_fleet = per_trip.groupBy("cab_type").agg(
        F.sum("_n").alias("raw"), F.count_if(F.col("_valid")).alias("clean")
    )
    wide = fleet_frame(spark, fleets).join(per_fleet, "cab_type", "left")
    trips = wide.unpivot("cab_type", ["raw", "clean"], "table_name", "row_count").select(
        "table_name", "cab_type", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
    factors = lookup.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit("vehicle_emissions").alias("table_name"), F.lit(None).cast("string").alias("cab_type"), "row_count"
    )
    return trips.unionByName(factors)


# --- check SQL (DuckDB) -------------------------------------------------------------------

# Clean trips from a `raw_trips` relation.
COPIES_AT_ONCE = 10_000

CLEAN_TRIPS_SQL = """
SELECT DISTINCT cab_type, pickup_ts, dropoff_ts, passenger_count, trip_distance,
       fare_amount, total_amount, pu_location_id, do_location_id
FROM raw_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND trip_distance <= 100
  AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
  AND date_diff('hour', pickup_ts, dropoff_ts) <= 24
"""

CLEAN_TRIPS_SECONDS_RULE_SQL = """
SELECT DISTINCT cab_type, pickup_ts, dropoff_ts, passenger_count, trip_distance,
       fare_amount, total_amount, pu_location_id, do_location_id
FROM raw_trips
WHERE passenger_count > 0 AND trip_distance > 0 AND trip_distance <= 100
  AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
  AND (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) <= CAST(86400000000 AS BIGINT)
"""

# The first failing rule of a raw row; NULL when valid.
REJECT_REASON_SQL = """
CASE WHEN passenger_count IS NULL OR NOT passenger_count > 0 THEN 'passengers'
     WHEN trip_distance IS NULL OR NOT (trip_distance > 0 AND trip_distance <= 100) THEN 'distance'
     WHEN pickup_ts IS NULL OR dropoff_ts IS NULL OR date_diff('hour', pickup_ts, dropoff_ts) > 24 THEN 'duration'
END
"""

QUALITY_VIOLATIONS_SQL = """
SELECT s.stage, f.cab_type, c.check_name,
       CAST(coalesce(sum(CASE c.check_name
            WHEN 'zero_passengers' THEN (t.passenger_count = 0)::INT
            WHEN 'zero_distance' THEN (t.trip_distance = 0)::INT
            WHEN 'long_distance' THEN (t.trip_distance > 100)::INT
            WHEN 'long_duration' THEN (date_diff('hour', t.pickup_ts, t.dropoff_ts) > 24)::INT END), 0) AS BIGINT)
         AS violations
FROM (VALUES ('raw'), ('clean')) s(stage)
CROSS JOIN (VALUES ('YELLOW'), ('GREEN')) f(cab_type)
CROSS JOIN (VALUES ('zero_passengers'), ('zero_distance'), ('long_distance'), ('long_duration')) c(check_name)
LEFT JOIN (SELECT 'raw' AS stage, cab_type, passenger_count, trip_distance, pickup_ts, dropoff_ts FROM raw_trips
           UNION ALL
           SELECT 'clean', cab_type, passenger_count, trip_distance, pickup_ts, dropoff_ts FROM clean_trips) t
  ON t.stage = s.stage AND t.cab_type = f.cab_type
GROUP BY s.stage, f.cab_type, c.check_name
"""

REJECTED_ROWS_BY_RULE_SQL = f"""
SELECT cab_type, source_year, source_month, reason, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT *, {REJECT_REASON_SQL} AS reason FROM raw_trips)
WHERE reason IS NOT NULL
GROUP BY ALL
"""

RETENTION_BY_MONTH_SQL = f"""
SELECT cab_type, source_year, source_month,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE ({REJECT_REASON_SQL}) IS NULL) AS BIGINT) AS valid_rows,
       count(*) FILTER (WHERE ({REJECT_REASON_SQL}) IS NULL) / count(*) AS valid_share
FROM raw_trips
GROUP BY ALL
"""

# Quarantine without the open choice of which duplicate's file is kept.
QUARANTINE_REASON_COUNTS_SQL = f"""
WITH tagged AS (SELECT *, {REJECT_REASON_SQL} AS reason FROM raw_trips)
SELECT cab_type, reason, CAST(count(*) AS BIGINT) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT cab_type, 'duplicate', CAST(sum(n - 1) AS BIGINT)
FROM (SELECT cab_type, count(*) AS n FROM tagged WHERE reason IS NULL
      GROUP BY cab_type, pickup_ts, dropoff_ts, passenger_count, trip_distance, fare_amount,
               total_amount, pu_location_id, do_location_id)
GROUP BY cab_type
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'raw' AS table_name, f.cab_type, CAST(count(r.cab_type) AS BIGINT) AS row_count
FROM (VALUES ('YELLOW'), ('GREEN')) f(cab_type) LEFT JOIN raw_trips r USING (cab_type) GROUP BY f.cab_type
UNION ALL
SELECT 'clean', f.cab_type, CAST(count(c.cab_type) AS BIGINT)
FROM (VALUES ('YELLOW'), ('GREEN')) f(cab_type) LEFT JOIN clean_trips c USING (cab_type) GROUP BY f.cab_type
UNION ALL
SELECT 'vehicle_emissions', CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT) FROM vehicle_emissions
"""

# Rejected rows with the duplicate copy kept in each trip's earliest file,
# the choice quarantine_rejected_trips makes.
_KEY = "cab_type, pickup_ts, dropoff_ts, passenger_count, trip_distance, fare_amount, total_amount, " \
       "pu_location_id, do_location_id"
QUARANTINE_REJECTED_TRIPS_SQL = f"""
WITH tagged AS (SELECT *, {REJECT_REASON_SQL} AS reason FROM raw_trips),
per_file AS (SELECT {_KEY}, source_year, source_month, count(*) AS n FROM tagged WHERE reason IS NULL
             GROUP BY {_KEY}, source_year, source_month),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY source_year, source_month) AS rn FROM per_file),
expanded AS (SELECT *, unnest(range(CAST(n - CASE WHEN rn = 1 THEN 1 ELSE 0 END AS BIGINT))) AS i FROM ranked)
SELECT {_KEY}, source_year, source_month, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT {_KEY}, source_year, source_month, 'duplicate' FROM expanded
"""
