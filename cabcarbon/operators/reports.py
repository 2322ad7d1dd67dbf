"""Per-fleet CO2 reports over enriched trips.

All reports are small aggregates over a large table.  Spark computes them
with partial aggregation, so only a few rows per task cross the shuffle;
nothing is partitioned by ``cab_type`` alone (one fleet holds most trips).

* :func:`largest_trip`: the largest trip CO2 per fleet, a row for every fleet.
* :func:`heavy_light`: mean trip CO2 per fleet and calendar bucket, lightest first.
* :func:`monthly_totals`: total CO2 per fleet and month number.
* :func:`monthly_series_pivot`: the monthly totals with one column per fleet.
* :func:`emissions_report`: all six reports from one scan (grouping sets).
* :func:`heaviest_lightest_periods`: the extreme buckets of each period, labelled.
* :func:`largest_trip_detail`: the whole trip behind each fleet's largest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.fleets import ENRICHED_SCHEMA, TRIP_COLUMNS, fleets as resolve_fleets
from cabcarbon.functions.trip_columns import period_label
from cabcarbon.operators.cleaning import fleet_frame

# Report period -> calendar bucket column of the enriched trips.
PERIODS: dict[str, str] = {
    "hour": "hour_of_day",
    "day": "day_of_week",
    "week": "week_of_year",
    "month": "month_of_year",
}

# What the value column holds for each report of emissions_report.
REPORT_MEASURES: dict[str, str] = {
    "largest_trip": "max_co2: largest trip CO2 in kg",
    "hour": "avg_co2: mean trip CO2 in kg per pickup hour",
    "day": "avg_co2: mean trip CO2 in kg per pickup weekday (Sunday 0)",
    "week": "avg_co2: mean trip CO2 in kg per ISO pickup week",
    "month": "avg_co2: mean trip CO2 in kg per pickup month",
    "monthly_totals": "total_co2: total trip CO2 in kg per pickup month",
}


def largest_trip(enriched: DataFrame, fleets=None) -> DataFrame:
    """``(cab_type, max_co2)`` with one row per fleet, NULL for a fleet without values."""
    top = enriched.groupBy("cab_type").agg(F.max("trip_co2_kgs").alias("max_co2"))
    return fleet_frame(enriched.sparkSession, fleets).join(top, "cab_type", "left").select("cab_type", "max_co2")


def heavy_light(enriched: DataFrame, period: str) -> DataFrame:
    """Mean trip CO2 per fleet and bucket, GREEN before YELLOW, lightest first, NULL means last."""
    bucket = PERIODS[period]
    return (
        enriched.groupBy("cab_type", bucket)
        .agg(F.avg("trip_co2_kgs").alias("avg_co2"))
        .orderBy("cab_type", F.asc_nulls_last("avg_co2"), bucket)
    )


def monthly_totals(enriched: DataFrame) -> DataFrame:
    """Total trip CO2 per fleet and month number, all years pooled, in fleet and month order."""
    return (
        enriched.groupBy("cab_type", "month_of_year")
        .agg(F.sum("trip_co2_kgs").alias("total_co2"))
        .orderBy("cab_type", "month_of_year")
    )


def monthly_series_pivot(enriched: DataFrame, fleets=None) -> DataFrame:
    """One row per month number with a total CO2 column per fleet (``yellow_co2``, ``green_co2``)."""
    fs = resolve_fleets(fleets)
    wide = (
        enriched.groupBy("month_of_year")
        .pivot("cab_type", [f.cab_type for f in fs])
        .agg(F.sum("trip_co2_kgs"))
    )
    return wide.select(
        "month_of_year", *[F.col(f.cab_type).alias(f"{f.name}_co2") for f in fs]
    ).orderBy("month_of_year")


def _bucket_means(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Mean CO2 per ``keys`` and bucket of every period, from one scan.

    Returns ``(*keys, period, bucket, avg_co2)``.
    """
    buckets = list(PERIODS.values())
    sets = [keys + [b] for b in buckets]
    agg = enriched.groupingSets(sets, *keys, *buckets).agg(
        F.grouping_id().alias("_gid"), F.avg("trip_co2_kgs").alias("avg_co2")
    )
    n = len(buckets)
    period = F.lit(None).cast("string")
    bucket = F.lit(None).cast("bigint")
    for i, (name, col) in enumerate(PERIODS.items()):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        period = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(period)
        bucket = F.when(F.col("_gid") == gid, F.col(col)).otherwise(bucket)
    return agg.select(*keys, period.alias("period"), bucket.cast("bigint").alias("bucket"), "avg_co2")


def _extremes(means: DataFrame, keys: list[str]) -> DataFrame:
    """Heaviest and lightest bucket per ``keys`` and period; NULL means skipped, ties to the lowest bucket."""
    usable = means.where(F.col("avg_co2").isNotNull())
    part = Window.partitionBy(*keys, "period")
    heavy = F.row_number().over(part.orderBy(F.desc("avg_co2"), F.asc("bucket")))
    light = F.row_number().over(part.orderBy(F.asc("avg_co2"), F.asc("bucket")))
    ranked = usable.select("*", heavy.alias("_heavy"), light.alias("_light"))
    picked = ranked.where((F.col("_heavy") == 1) | (F.col("_light") == 1))
    extreme = F.explode(
        F.filter(
            F.array(
                F.when(F.col("_heavy") == 1, F.lit("heaviest")),
                F.when(F.col("_light") == 1, F.lit("lightest")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return picked.select(*keys, "period", extreme.alias("extreme"), "bucket", "avg_co2")


def heaviest_lightest_periods(enriched: DataFrame) -> DataFrame:
    """Most and least carbon-heavy hour, weekday, week and month per fleet, with labels."""
    ext = _extremes(_bucket_means(enriched, ["cab_type"]), ["cab_type"])
    return ext.select(
        "cab_type", "period", "extreme", "bucket", period_label("period", "bucket").alias("label"), "avg_co2"
    )


def yearly_period_extremes(enriched: DataFrame) -> DataFrame:
    """Heaviest and lightest bucket of each period per fleet and pickup year."""
    with_year = enriched.withColumn("pickup_year", F.year("pickup_ts").cast("int"))
    ext = _extremes(_bucket_means(with_year, ["cab_type", "pickup_year"]), ["cab_type", "pickup_year"])
    return ext.select("cab_type", "pickup_year", "period", "extreme", "bucket", "avg_co2")


def largest_trip_detail(enriched: DataFrame) -> DataFrame:
    """The enriched trip with each fleet's largest CO2.

    Ties go to the earliest pickup, then ascending trip columns with NULLs
    last.  The plain maximum per fleet comes first, by hash aggregation; only the
    trips that equal it are put in order.
    """
    highest = enriched.groupBy("cab_type").agg(F.max("trip_co2_kgs").alias("_highest"))  # a row per fleet
    enriched = enriched.join(F.broadcast(highest), "cab_type").where("trip_co2_kgs = _highest")
    order: list[Column] = [(-F.col("trip_co2_kgs")).alias("_k")]
    for i, c in enumerate(TRIP_COLUMNS):
        order += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    rest = [c for c in ENRICHED_SCHEMA.fieldNames() if c not in ("cab_type",)]
    best = (
        enriched.where(F.col("trip_co2_kgs").isNotNull())
        .groupBy("cab_type")
        .agg(F.min(F.struct(*order, F.struct(*rest).alias("_row"))).alias("_best"))
    )
    return best.select("cab_type", *[F.col(f"_best._row.{c}").alias(c) for c in rest])


def emissions_report(enriched: DataFrame, fleets=None) -> DataFrame:
    """All six reports as ``(report, cab_type, bucket, value)`` from one scan.

    One grouping-sets aggregation computes the per-fleet maximum and the
    per-bucket means and sums together.  ``largest_trip`` has a row for every
    fleet, NULL when the fleet has no value.
    """
    buckets = list(PERIODS.values())
    sets = [["cab_type"]] + [["cab_type", b] for b in buckets]
    agg = enriched.groupingSets(sets, "cab_type", *buckets).agg(
        F.grouping_id().alias("_gid"),
        F.max("trip_co2_kgs").alias("max_co2"),
        F.avg("trip_co2_kgs").alias("avg_co2"),
        F.sum("trip_co2_kgs").alias("total_co2"),
    )
    n = len(buckets)

    def entry(report: str, bucket: Column, value: str) -> Column:
        return F.struct(F.lit(report).alias("report"), bucket.cast("bigint").alias("bucket"), F.col(value).alias("value"))

    entries = F.when(
        F.col("_gid") == (1 << n) - 1, F.array(entry("largest_trip", F.lit(None), "max_co2"))
    )
    for i, (name, col) in enumerate(PERIODS.items()):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        items = [entry(name, F.col(col), "avg_co2")]
        if name == "month":
            items.append(entry("monthly_totals", F.col(col), "total_co2"))
        entries = entries.when(F.col("_gid") == gid, F.array(*items))
    long = agg.select("cab_type", F.explode(entries).alias("_e")).select(
        F.col("_e.report").alias("report"), "cab_type", F.col("_e.bucket").alias("bucket"), F.col("_e.value").alias("value")
    )
    every_fleet = fleet_frame(enriched.sparkSession, fleets).select(F.lit("largest_trip").alias("report"), "cab_type")
    return long.join(every_fleet, ["report", "cab_type"], "full_outer").select("report", "cab_type", "bucket", "value")


def chart_from_report(report: DataFrame, fleets=None) -> DataFrame:
    """The monthly chart table (month, one total column per fleet) from a long report's totals."""
    fs = resolve_fleets(fleets)
    totals = report.where(F.col("report") == "monthly_totals")
    wide = totals.groupBy(F.col("bucket").alias("month_of_year")).pivot("cab_type", [f.cab_type for f in fs]).agg(
        F.first("value")
    )
    return wide.select("month_of_year", *[F.col(f.cab_type).alias(f"{f.name}_co2") for f in fs]).orderBy(
        "month_of_year"
    )


def pickup_year_filter(year: int, column: str = "pickup_ts") -> Column:
    """Trips picked up in calendar ``year``, as a range that reaches the Parquet scan."""
    return (F.col(column) >= F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")) & (
        F.col(column) < F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    )


def single_year_report(enriched: DataFrame, year: int = 2024, fleets=None) -> DataFrame:
    """The six reports for trips picked up in one calendar year."""
    return emissions_report(enriched.where(pickup_year_filter(year)), fleets)


# --- check SQL (DuckDB) over `enriched_trips` ---------------------------------------------

LARGEST_TRIP_SQL = """
SELECT f.cab_type, max(e.trip_co2_kgs) AS max_co2
FROM (VALUES ('YELLOW'), ('GREEN')) f(cab_type) LEFT JOIN enriched_trips e USING (cab_type)
GROUP BY f.cab_type
"""

HEAVY_LIGHT_SQL = {
    period: f"""
SELECT cab_type, {col}, avg(trip_co2_kgs) AS avg_co2
FROM enriched_trips GROUP BY cab_type, {col}
ORDER BY cab_type, avg_co2 NULLS LAST, {col}
"""
    for period, col in PERIODS.items()
}

MONTHLY_TOTALS_SQL = """
SELECT cab_type, month_of_year, sum(trip_co2_kgs) AS total_co2
FROM enriched_trips GROUP BY cab_type, month_of_year ORDER BY cab_type, month_of_year
"""

MONTHLY_SERIES_PIVOT_SQL = """
SELECT month_of_year,
       sum(trip_co2_kgs) FILTER (WHERE cab_type = 'YELLOW') AS yellow_co2,
       sum(trip_co2_kgs) FILTER (WHERE cab_type = 'GREEN') AS green_co2
FROM enriched_trips GROUP BY month_of_year ORDER BY month_of_year
"""

EMISSIONS_REPORT_SQL = """
SELECT 'largest_trip' AS report, f.cab_type, CAST(NULL AS BIGINT) AS bucket, max(e.trip_co2_kgs) AS value
FROM (VALUES ('YELLOW'), ('GREEN')) f(cab_type) LEFT JOIN enriched_trips e USING (cab_type) GROUP BY f.cab_type
UNION ALL SELECT 'hour', cab_type, hour_of_day, avg(trip_co2_kgs) FROM enriched_trips GROUP BY ALL
UNION ALL SELECT 'day', cab_type, day_of_week, avg(trip_co2_kgs) FROM enriched_trips GROUP BY ALL
UNION ALL SELECT 'week', cab_type, week_of_year, avg(trip_co2_kgs) FROM enriched_trips GROUP BY ALL
UNION ALL SELECT 'month', cab_type, month_of_year, avg(trip_co2_kgs) FROM enriched_trips GROUP BY ALL
UNION ALL SELECT 'monthly_totals', cab_type, month_of_year, sum(trip_co2_kgs) FROM enriched_trips GROUP BY ALL
"""

SINGLE_YEAR_REPORT_SQL = EMISSIONS_REPORT_SQL.replace(
    "enriched_trips", "(SELECT * FROM enriched_trips WHERE year(pickup_ts) = 2024)"
)

_MEANS_SQL = """
SELECT cab_type{k}, 'hour' AS period, hour_of_day AS bucket, avg(trip_co2_kgs) AS avg_co2 FROM t GROUP BY ALL
UNION ALL SELECT cab_type{k}, 'day', day_of_week, avg(trip_co2_kgs) FROM t GROUP BY ALL
UNION ALL SELECT cab_type{k}, 'week', week_of_year, avg(trip_co2_kgs) FROM t GROUP BY ALL
UNION ALL SELECT cab_type{k}, 'month', month_of_year, avg(trip_co2_kgs) FROM t GROUP BY ALL
"""

HEAVIEST_LIGHTEST_PERIODS_SQL = f"""
WITH t AS (SELECT * FROM enriched_trips),
means AS ({_MEANS_SQL.format(k='')}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cab_type, period ORDER BY avg_co2 DESC, bucket) AS h,
            row_number() OVER (PARTITION BY cab_type, period ORDER BY avg_co2 ASC, bucket) AS l
  FROM means WHERE avg_co2 IS NOT NULL)
SELECT cab_type, period, x.extreme, bucket,
       CASE period WHEN 'hour' THEN CAST(bucket + 1 AS VARCHAR)
                   WHEN 'day' THEN ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][bucket + 1]
                   WHEN 'week' THEN CAST(bucket AS VARCHAR)
                   WHEN 'month' THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][bucket]
       END AS label,
       avg_co2
FROM ranked, (VALUES ('heaviest'), ('lightest')) x(extreme)
WHERE (x.extreme = 'heaviest' AND h = 1) OR (x.extreme = 'lightest' AND l = 1)
"""

YEARLY_PERIOD_EXTREMES_SQL = f"""
WITH t AS (SELECT *, CAST(year(pickup_ts) AS INTEGER) AS pickup_year FROM enriched_trips),
means AS ({_MEANS_SQL.format(k=', pickup_year')}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cab_type, pickup_year, period ORDER BY avg_co2 DESC, bucket) AS h,
            row_number() OVER (PARTITION BY cab_type, pickup_year, period ORDER BY avg_co2 ASC, bucket) AS l
  FROM means WHERE avg_co2 IS NOT NULL)
SELECT cab_type, pickup_year, period, x.extreme, bucket, avg_co2
FROM ranked, (VALUES ('heaviest'), ('lightest')) x(extreme)
WHERE (x.extreme = 'heaviest' AND h = 1) OR (x.extreme = 'lightest' AND l = 1)
"""

LARGEST_TRIP_DETAIL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cab_type ORDER BY trip_co2_kgs DESC, pickup_ts NULLS LAST,
         dropoff_ts NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST, fare_amount NULLS LAST,
         total_amount NULLS LAST, pu_location_id NULLS LAST, do_location_id NULLS LAST) AS rn
  FROM enriched_trips WHERE trip_co2_kgs IS NOT NULL)
WHERE rn = 1
"""
