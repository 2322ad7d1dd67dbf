"""Distinct routes per year from small stored sketches, which new months update without reading old trips.

The table keeps one sketch per fleet and pickup month.  Sketches of several months can be merged, and a
trip that comes again changes nothing, so late and repeated records do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules, is_valid
from cabcarbon.plans.incremental import in_months
from cabcarbon.plans.tables import CLEAN_PARTITIONS, append_partitions, table_exists, with_pickup_month
from cabcarbon.session import new_work_dir

SKETCH_TABLE = "cab_type string, pickup_month int, routes binary"
#: The sketch keeps 2 ** PRECISION registers; the standard error is about 1.04 / sqrt of that.
PRECISION = 14


def add_to_route_sketches(
    spark: SparkSession, path: str, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, precision: int = PRECISION
) -> None:
    """Merge the routes of a batch of raw trips into the stored sketches of their months."""
    trips = with_pickup_month(raw.where(is_valid(rules)))
    # A NULL zone is a value of its own.
    route = F.concat_ws(">", F.coalesce(F.col("pu_location_id").cast("string"), F.lit("-")), F.coalesce(F.col("do_location_id").cast("string"), F.lit("-")))
    new = trips.groupBy(*CLEAN_PARTITIONS).agg(F.hll_sketch_agg(route, F.lit(precision)).alias("routes"))
    # One small row per fleet and month, kept so that the table is not read while it is written.
    work = new_work_dir(spark, "route_sketches")
    new.write.parquet(f"{work}/new")
    new = spark.read.schema(SKETCH_TABLE).parquet(f"{work}/new")
    if table_exists(spark, path):
        months = new.select(*CLEAN_PARTITIONS).collect()
        stored = spark.read.schema(SKETCH_TABLE).parquet(path).where(in_months(months, CLEAN_PARTITIONS))
        merged = new.unionByName(stored).groupBy(*CLEAN_PARTITIONS).agg(F.hll_union_agg("routes").alias("routes"))
        merged.write.parquet(f"{work}/merged")
        new = spark.read.schema(SKETCH_TABLE).parquet(f"{work}/merged")
    append_partitions(new, path, list(CLEAN_PARTITIONS), name="route_sketches")


def yearly_distinct_routes(spark: SparkSession, path: str) -> DataFrame:
    """Approximate number of distinct zone pairs per fleet and pickup year, from the stored sketches alone."""
    sketches = spark.read.schema(SKETCH_TABLE).parquet(path)
    year = F.floor(F.col("pickup_month") / 100).cast("int").alias("pickup_year")
    return sketches.groupBy("cab_type", year).agg(F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"))
