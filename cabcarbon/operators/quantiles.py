"""Exact quantiles by narrowing value ranges, without sorting all trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1000


def exact_quantiles(values: DataFrame, group: str, value: str, shares: tuple[float, ...]) -> DataFrame:
    """Per group and share ``q``, the smallest value that at least a share ``q`` of the values do not exceed.

    Each pass cuts the range that holds the wanted value into :data:`PARTS` parts, counts the values in each and goes on
    with the part that holds it, until all values in the range are equal.  That takes a handful of
    passes for any number of values, and only the counts are shuffled.  ``values`` is read in each pass, so it should be
    a stored table.  Groups must be few; NULL and NaN values are left out.
    """
    known = values.select(group, F.col(value).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    rank = F.greatest(F.ceil(F.col("n") * F.col("q")), F.lit(1))
    ends = known.groupBy(group).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    every_share = F.explode(F.array(*[F.lit(float(q)) for q in shares])).alias("q")
    # One row per group and share; ``rank`` counts from the start of the range.
    ranges = ends.select("*", every_share).select(group, "q", "low", "high", rank.cast("long").alias("rank"))
    schema, rows = ranges.schema, ranges.collect()
    while any(r.low < r.high for r in rows):
        open_ranges = F.broadcast(values.sparkSession.createDataFrame([r for r in rows if r.low < r.high], schema))
        within = known.join(open_ranges, group).where(F.col("v").between(F.col("low"), F.col("high")))
        # Halves keep the width of the widest ranges finite; the narrowest have none that can be divided.
        place = F.coalesce(F.try_divide(F.col("v") / 2 - F.col("low") / 2, F.col("high") / 2 - F.col("low") / 2), F.lit(1.0))
        part = F.when(F.col("v") == F.col("low"), 0).otherwise(F.least(F.floor(place * PARTS), F.lit(PARTS - 1))).alias("part")
        counts = within.groupBy(group, "q", "rank", part).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        so_far = F.sum("n").over(Window.partitionBy(group, "q").orderBy("part"))
        holding = counts.withColumn("reached", so_far).where("reached >= rank AND reached - n < rank")
        found = holding.select(group, "q", "low", "high", (F.col("rank") - F.col("reached") + F.col("n")).alias("rank"))
        rows = [r for r in rows if r.low == r.high] + found.collect()
    return values.sparkSession.createDataFrame(rows, schema).select(group, "q", F.col("low").alias(value))


# Check SQL (DuckDB) over the layer `enriched_trips`.
EXACT_CO2_QUANTILES_SQL = """
WITH r AS (SELECT cab_type, trip_co2_kgs, row_number() OVER (PARTITION BY cab_type ORDER BY trip_co2_kgs) AS place,
                  count(*) OVER (PARTITION BY cab_type) AS n
           FROM enriched_trips WHERE trip_co2_kgs IS NOT NULL)
SELECT cab_type, CAST(q AS DOUBLE) AS q, trip_co2_kgs
FROM r, (VALUES (0.5), (0.9), (0.99), (0.999)) s(q) WHERE place = greatest(ceil(CAST(q AS DOUBLE) * n), 1)
"""
