"""The listing of the source object store and the log of earlier load runs.

A trip file the loader would read has a key of exactly
``raw/{yellow|green}_tripdata_YYYY-MM.parquet``: lower case, a four-digit
year and a two-digit month 01-12.  Everything else in the store (other
fleets, temporary uploads, manifests, keys that differ in case) is not a
trip file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.fleets import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, Fleet, fleets as resolve_fleets

TRIP_KEY_PATTERN = r"^raw/([a-z]+)_tripdata_(\d{4})-(0[1-9]|1[0-2])\.parquet\z"
KEY_PREFIX = "raw/"


def read_store_listing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def object_key(f: Fleet, year: int | Column, month: int | Column) -> Column:
    """The store key of a fleet's monthly file."""
    return F.format_string(f"{KEY_PREFIX}{f.file_prefix}%04d-%02d.parquet", F.lit(year) if isinstance(year, int) else year,
                           F.lit(month) if isinstance(month, int) else month)


def parse_trip_keys(keys: DataFrame, fleets=None, first_year: int = DEFAULT_FIRST_YEAR,
                    last_year: int = DEFAULT_LAST_YEAR, key_column: str = "object_key") -> DataFrame:
    """Add ``cab_type``, ``source_year`` and ``source_month`` to the rows whose key is an expected trip file.

    Keys compare exactly, case included.  Rows that are not expected trip
    files get NULL in the three columns.
    """
    fs = resolve_fleets(fleets)
    key = F.col(key_column)
    prefix = F.regexp_extract(key, TRIP_KEY_PATTERN, 1)
    year = F.regexp_extract(key, TRIP_KEY_PATTERN, 2)
    month = F.regexp_extract(key, TRIP_KEY_PATTERN, 3)
    cab = F.lit(None).cast("string")
    for f in reversed(fs):
        cab = F.when(prefix == f.name, F.lit(f.cab_type)).otherwise(cab)
    year_int = F.when(year != "", year.cast("int"))
    in_range = year_int.between(first_year, last_year)
    ok = key.rlike(TRIP_KEY_PATTERN) & cab.isNotNull() & in_range
    return keys.select(
        "*",
        F.when(ok, cab).alias("cab_type"),
        F.when(ok, year_int).alias("source_year"),
        F.when(ok, month.cast("int")).alias("source_month"),
    )


def expected_trip_files(listing: DataFrame, fleets=None, first_year: int = DEFAULT_FIRST_YEAR,
                        last_year: int = DEFAULT_LAST_YEAR) -> DataFrame:
    """Listed objects that are trip files the load would read, with their fleet-month."""
    return parse_trip_keys(listing, fleets, first_year, last_year).where(F.col("cab_type").isNotNull())


def file_name_of_key(key: Column) -> Column:
    """The file name part of a store key (``raw/x.parquet`` -> ``x.parquet``)."""
    return F.regexp_extract(key, r"([^/]+)$", 1)
