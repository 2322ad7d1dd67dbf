"""A small summary of the enriched trips per fleet, date and hour, from which every report can be made.

It is partitioned like the clean table.  New trips are merged into the clean table first; then only the
months they fall in are summed up again, from the clean trips.  So nothing is counted twice, an interrupted run
can simply be repeated, and raw files of earlier months are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcarbon.fleets import CLEAN_SCHEMA
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules, is_valid
from cabcarbon.functions.trip_columns import hour_of_day
from cabcarbon.operators.enrich import enrich_trips
from cabcarbon.plans.incremental import in_months, merge_clean_trips
from cabcarbon.plans.tables import CLEAN_PARTITIONS, CLEAN_TABLE_SCHEMA, append_partitions, read_table, with_pickup_month

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("cab_type", T.StringType()),
        T.StructField("pickup_date", T.DateType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("trips", T.LongType()),
        T.StructField("co2_trips", T.LongType()),
        T.StructField("total_co2", T.DoubleType()),
        T.StructField("max_co2", T.DoubleType()),
    ]
)


def hourly_summary(enriched: DataFrame) -> DataFrame:
    """Trips, trips with a CO2 value, and the sum and largest of these values per fleet, pickup date and hour."""
    return enriched.groupBy("cab_type", F.to_date("pickup_ts").alias("pickup_date"), hour_of_day().alias("hour_of_day")).agg(
        F.count("*").alias("trips"),
        F.count("trip_co2_kgs").alias("co2_trips"),
        F.sum("trip_co2_kgs").alias("total_co2"),
        F.max("trip_co2_kgs").alias("max_co2"),
    )


def store_hourly_summary(enriched: DataFrame, path: str) -> None:
    """Write the summary, or replace the months that the trips fall in."""
    summary = hourly_summary(enriched).withColumn("pickup_ts", F.col("pickup_date").cast("timestamp_ntz"))
    by_month = with_pickup_month(summary).select(*SUMMARY_SCHEMA.fieldNames(), "pickup_month")
    append_partitions(by_month, path, list(CLEAN_PARTITIONS), name="hourly_summary")


def update_hourly_summary(
    spark: SparkSession, clean_path: str, summary_path: str, batch: DataFrame, lookup: DataFrame, fleets=None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge a batch of raw trips into the clean table and the summary, and return the summary."""
    months = with_pickup_month(batch.where(is_valid(rules))).select(*CLEAN_PARTITIONS).distinct().collect()
    if months:
        merge_clean_trips(spark, clean_path, batch, rules)
        stored = read_table(spark, clean_path, CLEAN_TABLE_SCHEMA).where(in_months(months, CLEAN_PARTITIONS))
        store_hourly_summary(enrich_trips(stored.select(*CLEAN_SCHEMA.fieldNames()), lookup, fleets), summary_path)
    return read_table(spark, summary_path, SUMMARY_SCHEMA)


# Check SQL (DuckDB) over the layer `enriched_trips`.
HOURLY_SUMMARY_SQL = """
SELECT cab_type, CAST(pickup_ts AS DATE) AS pickup_date, hour_of_day, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(trip_co2_kgs) AS BIGINT) AS co2_trips, sum(trip_co2_kgs) AS total_co2, max(trip_co2_kgs) AS max_co2
FROM enriched_trips GROUP BY ALL
"""
