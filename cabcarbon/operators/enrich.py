"""Enrichment: CO2, speed and calendar fields for each clean trip.

The factor comes from the lookup at run time.  Each fleet matches lookup rows
whose ``vehicle_type`` equals its label exactly (``yellow_taxi``,
``green_taxi``); with no match a trip keeps a NULL factor, with n matches it
appears n times.

The join is on ``cab_type`` after mapping labels to fleets, so it plans as a
hash join rather than a nested loop.  The matching lookup rows are counted
first: when they are few (the normal case, a handful of rows) they are
broadcast and the trips are never shuffled.  A lookup too large to broadcast
is joined with the trip side salted, so the few fleet keys are spread over
many tasks instead of one task per fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.fleets import TRIP_KEY, fleets as resolve_fleets
from cabcarbon.functions import trip_columns as tc

MAX_BROADCAST_FACTOR_ROWS = 10_000
SALT_BUCKETS = 64


def fleet_of_label(fleets=None) -> Column:
    """``cab_type`` of a lookup row whose label matches a fleet exactly, else NULL."""
    out = F.lit(None).cast("string")
    for f in reversed(resolve_fleets(fleets)):
        out = F.when(F.col("vehicle_type") == F.lit(f.vehicle_type), F.lit(f.cab_type)).otherwise(out)
    return out


def fleet_factors(lookup: DataFrame, fleets=None) -> DataFrame:
    """Lookup rows that match a fleet, as ``(cab_type, co2_grams_per_mile)``."""
    return lookup.select(fleet_of_label(fleets).alias("cab_type"), "co2_grams_per_mile").where(
        F.col("cab_type").isNotNull()
    )


def fleet_grams_per_mile(lookup: DataFrame, fleets=None) -> DataFrame:
    """One row per matched fleet with ``grams_per_mile``: what a mile adds to the CO2 of its enriched trips.

    The factors of repeated labels are summed, since each gives an enriched row of its own.  Totals
    of miles times this value equal the sum over enriched trips, so trips need no join.
    """
    return fleet_factors(lookup, fleets).groupBy("cab_type").agg(F.sum("co2_grams_per_mile").alias("grams_per_mile"))


def join_factors(
    trips: DataFrame,
    lookup: DataFrame,
    fleets=None,
    max_broadcast_rows: int = MAX_BROADCAST_FACTOR_ROWS,
) -> DataFrame:
    """Left-join each trip to its fleet's factor rows, adding ``co2_grams_per_mile``."""
    factors = fleet_factors(lookup, fleets)
    n = factors.count()
    if n <= max_broadcast_rows:
        return trips.join(F.broadcast(factors), "cab_type", "left")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    salted_factors = factors.select("*", salts.alias("_salt"))
    salted_trips = trips.withColumn("_salt", (F.abs(F.xxhash64(*trips.columns)) % SALT_BUCKETS).cast("int"))
    return salted_trips.join(salted_factors, ["cab_type", "_salt"], "left").drop("_salt")


def enrichment_columns() -> list[Column]:
    return [
        tc.trip_co2_kgs().alias("trip_co2_kgs"),
        tc.avg_mph().alias("avg_mph"),
        tc.hour_of_day().alias("hour_of_day"),
        tc.day_of_week().alias("day_of_week"),
        tc.week_of_year().alias("week_of_year"),
        tc.month_of_year().alias("month_of_year"),
    ]


def enrich_trips(
    clean: DataFrame,
    lookup: DataFrame,
    fleets=None,
    max_broadcast_rows: int = MAX_BROADCAST_FACTOR_ROWS,
) -> DataFrame:
    """Enriched trips: the nine clean columns plus CO2, speed and calendar fields."""
    joined = join_factors(clean, lookup, fleets, max_broadcast_rows)
    return joined.select(*TRIP_KEY, *enrichment_columns())


def check_emission_factors(lookup: DataFrame, fleets=None) -> DataFrame:
    """Validate the lookup for each fleet before enrichment.

    ``exact_rows`` counts rows whose label equals the fleet's exactly and
    ``near_rows`` rows that match only after trimming white space and
    lower-casing.  ``status`` is ``missing``, ``repeated``, ``invalid`` (NULL
    or negative factor) or ``ok``.
    """
    fs = resolve_fleets(fleets)
    spark = lookup.sparkSession
    labels = spark.createDataFrame([(f.cab_type, f.vehicle_type) for f in fs], "cab_type string, label string")
    normalized = F.lower(F.regexp_replace(F.col("vehicle_type"), r"^\s+|\s+$", ""))
    candidates = lookup.select("vehicle_type", "co2_grams_per_mile", normalized.alias("label"))
    matched = (
        candidates.join(F.broadcast(labels), "label")
        .groupBy("cab_type", "label")
        .agg(
            F.count_if(F.col("vehicle_type") == F.col("label")).alias("exact_rows"),
            F.count_if(F.col("vehicle_type") != F.col("label")).alias("near_rows"),
            F.max(F.when(F.col("vehicle_type") == F.col("label"), F.col("co2_grams_per_mile"))).alias("_factor"),
        )
    )
    out = labels.join(matched.drop("label"), "cab_type", "left").select(
        "cab_type",
        F.coalesce("exact_rows", F.lit(0)).cast("bigint").alias("exact_rows"),
        F.coalesce("near_rows", F.lit(0)).cast("bigint").alias("near_rows"),
        F.col("_factor"),
    )
    factor = F.when(F.col("exact_rows") == 1, F.col("_factor")).cast("bigint")
    status = (
        F.when(F.col("exact_rows") == 0, F.lit("missing"))
        .when(F.col("exact_rows") > 1, F.lit("repeated"))
        .when(factor.isNull() | (factor < 0), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    return out.select("cab_type", "exact_rows", "near_rows", factor.alias("co2_grams_per_mile"), status.alias("status"))


# --- check SQL (DuckDB) -------------------------------------------------------------------

# Enriched trips from `clean_trips` and `vehicle_emissions`.
ENRICHED_TRIPS_SQL = """
SELECT c.cab_type, c.pickup_ts, c.dropoff_ts, c.passenger_count, c.trip_distance, c.fare_amount,
       c.total_amount, c.pu_location_id, c.do_location_id,
       c.trip_distance * CAST(e.co2_grams_per_mile AS DOUBLE) / 1000.0 AS trip_co2_kgs,
       CASE WHEN epoch_us(c.dropoff_ts) - epoch_us(c.pickup_ts) > 0
            THEN c.trip_distance / (((epoch_us(c.dropoff_ts) - epoch_us(c.pickup_ts)) / 1e6) / 3600.0) END AS avg_mph,
       CAST(hour(c.pickup_ts) AS BIGINT) AS hour_of_day,
       CAST(dayofweek(c.pickup_ts) AS BIGINT) AS day_of_week,
       CAST(week(c.pickup_ts) AS BIGINT) AS week_of_year,
       CAST(month(c.pickup_ts) AS BIGINT) AS month_of_year
FROM clean_trips c
LEFT JOIN vehicle_emissions e
  ON e.vehicle_type = CASE c.cab_type WHEN 'YELLOW' THEN 'yellow_taxi' WHEN 'GREEN' THEN 'green_taxi' END
"""

CHECK_EMISSION_FACTORS_SQL = """
SELECT f.cab_type,
       CAST(count(*) FILTER (WHERE e.vehicle_type = f.label) AS BIGINT) AS exact_rows,
       CAST(count(*) FILTER (WHERE e.vehicle_type <> f.label) AS BIGINT) AS near_rows,
       CAST(CASE WHEN count(*) FILTER (WHERE e.vehicle_type = f.label) = 1
                 THEN max(e.co2_grams_per_mile) FILTER (WHERE e.vehicle_type = f.label) END AS BIGINT)
         AS co2_grams_per_mile,
       CASE WHEN count(*) FILTER (WHERE e.vehicle_type = f.label) = 0 THEN 'missing'
            WHEN count(*) FILTER (WHERE e.vehicle_type = f.label) > 1 THEN 'repeated'
            WHEN max(e.co2_grams_per_mile) FILTER (WHERE e.vehicle_type = f.label) IS NULL
              OR max(e.co2_grams_per_mile) FILTER (WHERE e.vehicle_type = f.label) < 0 THEN 'invalid'
            ELSE 'ok' END AS status
FROM (VALUES ('YELLOW', 'yellow_taxi'), ('GREEN', 'green_taxi')) f(cab_type, label)
LEFT JOIN vehicle_emissions e
  ON lower(regexp_replace(e.vehicle_type, '^\\s+|\\s+$', '', 'g')) = f.label
GROUP BY f.cab_type
"""
