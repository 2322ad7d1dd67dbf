"""The hand-kept emission-factor list.

It is read as it is: nothing is trimmed, re-cased or deduplicated, because
later jobs decide what repeated or near-copy labels mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcarbon.fleets import LOOKUP_SCHEMA


def _fitting(value: Column, column: str, dtype: T.DataType) -> Column:
    """The value as ``dtype``; one that does not fit stops the query with an error that names it."""
    if isinstance(dtype, T.StringType):
        return value.cast(dtype)
    text = F.trim(value.cast("string"))
    number = text.try_cast("decimal(38,10)")
    fits = number.try_cast(dtype)
    message = F.concat(F.lit(f"The factor list has a value that is no whole number in {column}: "), text)
    return F.when(value.isNull() | (text == ""), F.lit(None)).when(fits == number, fits).otherwise(F.raise_error(message))


def read_emission_factors(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the factor list from Parquet or CSV (with a header) into the lookup schema.

    Columns are matched by name in both, whatever their order.  Numbers may be written with decimals, such
    as ``380.0``.  Empty values are NULL.  A value that is no whole number raises an error when it is read.
    """
    kind = (fmt or ("csv" if path.lower().endswith(".csv") else "parquet")).lower()
    raw = spark.read.csv(path, header=True) if kind == "csv" else spark.read.parquet(path)
    present = {c.lower(): c for c in raw.columns}
    return raw.select(
        *[
            (
                _fitting(F.col(present[field.name.lower()]), field.name, field.dataType)
                if field.name.lower() in present
                else F.lit(None).cast(field.dataType)
            ).alias(field.name)
            for field in LOOKUP_SCHEMA.fields
        ]
    )
