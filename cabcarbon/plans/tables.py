"""Storing and reading table layers as Parquet folders.

* ``replace_table``: write a layer, replacing any earlier version, so reruns
  are idempotent.
* ``append_partitions``: add month partitions to a partitioned table with
  dynamic partition overwrite, so a retried append rewrites only the
  partitions it owns and never touches the others.
* ``read_table``: read a stored layer with its explicit schema; this also
  works for an empty partitioned table.

Counts for reports are taken with ``DataFrame.observe`` while the write runs,
so no second pass over the data is needed.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcarbon.fleets import CLEAN_SCHEMA
from cabcarbon.functions.trip_columns import calendar_month, calendar_year

log = logging.getLogger("cabcarbon")


#: Partitions of the stored clean table, so that a merge reads only the months of its batch.
CLEAN_PARTITIONS = ("cab_type", "pickup_month")
CLEAN_TABLE_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("pickup_month", T.IntegerType())])


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Add ``pickup_month``, the calendar month of the pickup as a number such as 202407."""
    month = calendar_year("pickup_ts") * 100 + calendar_month("pickup_ts")
    return trips.withColumn("pickup_month", month.cast("int"))


def fleet_count_metrics(df: DataFrame, cab_types: list[str]) -> list[Column]:
    """Row counts per fleet, as observable aggregate expressions."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    for c in cab_types:
        metrics.append(F.count_if(F.col("cab_type") == F.lit(c)).alias(f"rows_{c}"))
    return metrics


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    metrics: list[Column] | None = None,
    name: str = "table",
) -> dict:
    """Write ``df`` to ``path``, replacing any earlier table; return observed metrics."""
    obs = Observation(f"{name}_write")
    out = df.observe(obs, *(metrics or [F.count(F.lit(1)).alias("rows")]))
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    result = dict(obs.get)
    log.info("stored %s at %s: %s", name, path, result)
    return result


def append_partitions(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    metrics: list[Column] | None = None,
    name: str = "table",
    clustered: bool = False,
) -> dict:
    """Write the partitions present in ``df`` into the table at ``path``.

    Uses dynamic partition overwrite: partitions present in ``df`` are
    (re)written and every other partition is left untouched.  Rows are
    clustered by partition first, so that each gets few files.  Rows that are ``clustered``
    already, such as those read from one file per partition, are written without a shuffle.
    """
    obs = Observation(f"{name}_append")
    rows = df if clustered else df.hint("rebalance", *partition_by)
    out = rows.observe(obs, *(metrics or [F.count(F.lit(1)).alias("rows")]))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    result = dict(obs.get)
    log.info("added partitions to %s at %s: %s", name, path, result)
    return result


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None, name: str = "table") -> dict:
    """Append rows to a stored table, keeping what is there."""
    obs = Observation(f"{name}_append_rows")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return dict(obs.get)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been stored at ``path``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored layer with its schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
