"""Further analyses of enriched and clean trips.

All of them aggregate first (partial aggregation on every task) and apply
windows only to the small aggregated results, whose size is bounded by
fleets x calendar buckets or fleets x zone pairs, never by the trip count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.fleets import YELLOW, GREEN
from cabcarbon.functions.rules import duration_ok
from cabcarbon.functions.trip_columns import avg_mph, calendar_month, calendar_year, duration_seconds

# Rank error of approximate quantiles, as a fraction of the group's trips.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-route sketch.
DISTINCT_RSD = 0.01


def approx_co2_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of trip CO2 per fleet and pickup hour.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial-aggregated on every task; its rank error is ``1 / accuracy``.
    """
    q = F.percentile_approx("trip_co2_kgs", [0.5, 0.9, 0.99], accuracy)
    return (
        enriched.where(F.col("trip_co2_kgs").isNotNull())
        .groupBy("cab_type", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "cab_type",
            "hour_of_day",
            "trips",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_routes(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct pickup-dropoff zone pairs per fleet and pickup year.

    A HyperLogLog++ sketch per group; a NULL zone is a value of its own
    because the pair is sketched as a struct.  The estimate is capped at the
    exact trip count, which it can never truly exceed.
    """
    route = F.struct(
        F.col("pu_location_id").isNull(), F.col("pu_location_id"), F.col("do_location_id").isNull(), F.col("do_location_id")
    )
    return (
        clean.groupBy("cab_type", calendar_year("pickup_ts").alias("pickup_year"))
        .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(route, rsd).alias("_routes"))
        .select("cab_type", "pickup_year", "trips", F.least(F.col("_routes"), F.col("trips")).alias("routes"))
    )


def monthly_co2_series(enriched: DataFrame) -> DataFrame:
    """Trips, total and mean CO2 and miles per fleet and calendar pickup month, years kept apart."""
    return enriched.groupBy(
        "cab_type", calendar_year("pickup_ts").alias("pickup_year"), calendar_month("pickup_ts").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_co2_kgs").alias("total_co2"),
        F.avg("trip_co2_kgs").alias("avg_co2"),
        F.sum("trip_distance").alias("total_miles"),
    )


def yearly_emissions_summary(enriched: DataFrame) -> DataFrame:
    """Trips, total, mean and largest CO2, miles and trips without CO2 per fleet and pickup year."""
    return enriched.groupBy("cab_type", calendar_year("pickup_ts").alias("pickup_year")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_co2_kgs").alias("total_co2"),
        F.avg("trip_co2_kgs").alias("avg_co2"),
        F.max("trip_co2_kgs").alias("max_co2"),
        F.sum("trip_distance").alias("total_miles"),
        F.count_if(F.col("trip_co2_kgs").isNull()).alias("null_co2_trips"),
    )


def hour_weekday_matrix(enriched: DataFrame) -> DataFrame:
    """Trips and mean CO2 per fleet, weekday and pickup hour."""
    return enriched.groupBy("cab_type", "day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_co2_kgs").alias("avg_co2")
    )


def co2_by_pickup_zone(enriched: DataFrame) -> DataFrame:
    """Trips, total and mean CO2 per fleet and pickup zone (NULL zone is a group).

    One zone may hold a large share of a fleet's trips; partial aggregation
    collapses it on every task before the shuffle.
    """
    return enriched.groupBy("cab_type", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_co2_kgs").alias("total_co2"),
        F.avg("trip_co2_kgs").alias("avg_co2"),
    )


def top_routes_by_co2(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zone pairs with the most total CO2 per fleet, ranked 1..k.

    Ties go to the smaller pickup zone, then the smaller dropoff zone (NULL
    zones after all others).  Routes are aggregated first; the rank filter
    lets Spark keep only the top ``k`` per task before ranking (a group limit).
    """
    routes = (
        enriched.groupBy("cab_type", "pu_location_id", "do_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_co2_kgs").alias("total_co2"))
        .where(F.col("total_co2").isNotNull())
    )
    order = Window.partitionBy("cab_type").orderBy(
        F.desc("total_co2"), F.asc_nulls_last("pu_location_id"), F.asc_nulls_last("do_location_id")
    )
    return (
        routes.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("cab_type", F.col("rank").cast("int"), "pu_location_id", "do_location_id", "trips", "total_co2")
    )


def fleet_share_by_month(enriched: DataFrame) -> DataFrame:
    """Per calendar pickup month, each fleet's trips and CO2 and the green fleet's share of CO2."""
    is_y = F.col("cab_type") == F.lit(YELLOW.cab_type)
    is_g = F.col("cab_type") == F.lit(GREEN.cab_type)
    co2 = F.col("trip_co2_kgs")
    monthly = enriched.groupBy(
        calendar_year("pickup_ts").alias("pickup_year"), calendar_month("pickup_ts").alias("pickup_month")
    ).agg(
        F.count_if(is_y).alias("yellow_trips"),
        F.count_if(is_g).alias("green_trips"),
        F.coalesce(F.sum(F.when(is_y, co2)), F.lit(0.0)).alias("yellow_co2"),
        F.coalesce(F.sum(F.when(is_g, co2)), F.lit(0.0)).alias("green_co2"),
    )
    total = F.col("yellow_co2") + F.col("green_co2")
    return monthly.withColumn("green_share", F.when(total != 0, F.col("green_co2") / total))


def speed_profile_by_hour(enriched: DataFrame) -> DataFrame:
    """Mean speed per fleet and pickup hour and how many trips have a speed."""
    return enriched.groupBy("cab_type", "hour_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("avg_mph").alias("timed_trips"),
        F.avg("avg_mph").alias("mean_mph"),
    )


def daily_co2(enriched: DataFrame) -> DataFrame:
    """Trips and CO2 (0 when none) per fleet and pickup date."""
    return enriched.groupBy("cab_type", F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("trip_co2_kgs"), F.lit(0.0)).alias("day_co2"),
    )


def daily_co2_with_rolling_week(enriched: DataFrame) -> DataFrame:
    """Daily CO2 per fleet with the total of the seven calendar days ending that day.

    The window runs over one row per fleet and day, ordered by day number,
    with a range frame, so days without trips simply add nothing.
    """
    days = daily_co2(enriched).withColumn("_day", F.unix_date("pickup_date"))
    week = Window.partitionBy("cab_type").orderBy("_day").rangeBetween(-6, 0)
    return days.select("cab_type", "pickup_date", "trips", "day_co2", F.sum("day_co2").over(week).alias("week_co2"))


def month_over_month_change(enriched: DataFrame) -> DataFrame:
    """Monthly CO2 per fleet beside the previous calendar month and the same month a year earlier.

    Months are numbered ``year * 12 + month``; a range frame of exactly one
    (or twelve) months back finds the earlier month only when it has trips.
    """
    monthly = enriched.groupBy(
        "cab_type", calendar_year("pickup_ts").alias("pickup_year"), calendar_month("pickup_ts").alias("pickup_month")
    ).agg(F.coalesce(F.sum("trip_co2_kgs"), F.lit(0.0)).alias("total_co2"))
    idx = (F.col("pickup_year") * 12 + F.col("pickup_month") - 1).cast("bigint")
    by_month = Window.partitionBy("cab_type").orderBy("_idx")
    return monthly.withColumn("_idx", idx).select(
        "cab_type",
        "pickup_year",
        "pickup_month",
        "total_co2",
        F.sum("total_co2").over(by_month.rangeBetween(-1, -1)).alias("prev_month_co2"),
        F.sum("total_co2").over(by_month.rangeBetween(-12, -12)).alias("prev_year_co2"),
    )


def trip_co2_histogram(enriched: DataFrame, bin_kg: float = 0.5) -> DataFrame:
    """Trips per fleet and half-open CO2 bin ``[k * bin_kg, (k + 1) * bin_kg)``."""
    b = F.floor(F.col("trip_co2_kgs") / F.lit(bin_kg))
    return (
        enriched.where(F.col("trip_co2_kgs").isNotNull())
        .groupBy("cab_type", (b * F.lit(bin_kg)).alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def duration_profile(raw: DataFrame, bin_minutes: int = 5) -> DataFrame:
    """Raw trips per fleet by elapsed duration, to see what the duration rule removes.

    Durations fall in ``bin_minutes`` bins from zero up to one day;
    ``missing`` (a NULL timestamp), ``negative`` and ``zero`` are bins of their
    own.  Trips of over one day are split by the duration rule, which counts
    hour boundaries: ``over_one_day_kept`` and ``over_one_day_removed``.  ``share`` is the bin's fraction
    of the fleet's raw rows.
    """
    s = duration_seconds()
    width = F.lit(bin_minutes * 60)
    start = (F.floor((s - F.lit(1e-9)) / width) * F.lit(bin_minutes)).cast("bigint")
    label = (
        F.when(s.isNull(), F.lit("missing"))
        .when(s < 0, F.lit("negative"))
        .when(s == 0, F.lit("zero"))
        .when((s > 86400) & duration_ok(), F.lit("over_one_day_kept"))
        .when(s > 86400, F.lit("over_one_day_removed"))
        .otherwise(F.format_string("%d-%d min", start, start + F.lit(bin_minutes)))
    )
    first = F.when(s.isNotNull() & (s > 0) & (s <= 86400), start)
    counts = raw.groupBy("cab_type", label.alias("duration_bin"), first.alias("bin_start_min")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    fleet_total = F.sum("trips").over(Window.partitionBy("cab_type"))
    return counts.withColumn("share", F.col("trips") / fleet_total)


def zone_pair_speed_outliers(clean: DataFrame, slowest: float = 1.0, fastest: float = 65.0) -> DataFrame:
    """Zone pairs whose mean speed is below ``slowest`` or above ``fastest`` mph, which points at faulty meters or zones.

    Each trip's speed counts equally; trips without a positive duration have none.  Both limits
    are plausible themselves, one trip is enough, and NULL zones form pairs of their own.
    """
    pairs = clean.groupBy("cab_type", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count(avg_mph()).alias("timed_trips"), F.avg(avg_mph()).alias("mean_mph")
    )
    return pairs.where((F.col("mean_mph") < slowest) | (F.col("mean_mph") > fastest))


def co2_per_passenger_mile(enriched: DataFrame) -> DataFrame:
    """CO2 per passenger-mile per fleet and pickup year, over trips with a CO2 value.

    ``passenger_miles`` sums riders x miles; ``co2_per_passenger_mile`` is
    the year's total CO2 over it.
    """
    with_co2 = enriched.where(F.col("trip_co2_kgs").isNotNull())
    return (
        with_co2.groupBy("cab_type", calendar_year("pickup_ts").alias("pickup_year"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_co2_kgs").alias("total_co2"),
            F.sum(F.col("passenger_count") * F.col("trip_distance")).alias("passenger_miles"),
        )
        .withColumn("co2_per_passenger_mile", F.col("total_co2") / F.col("passenger_miles"))
    )


# --- check SQL (DuckDB) over `enriched_trips` / `clean_trips` -----------------------------

MONTHLY_CO2_SERIES_SQL = """
SELECT cab_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips, sum(trip_co2_kgs) AS total_co2, avg(trip_co2_kgs) AS avg_co2,
       sum(trip_distance) AS total_miles
FROM enriched_trips GROUP BY ALL
"""

YEARLY_EMISSIONS_SUMMARY_SQL = """
SELECT cab_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(count(*) AS BIGINT) AS trips,
       sum(trip_co2_kgs) AS total_co2, avg(trip_co2_kgs) AS avg_co2, max(trip_co2_kgs) AS max_co2,
       sum(trip_distance) AS total_miles,
       CAST(count(*) FILTER (WHERE trip_co2_kgs IS NULL) AS BIGINT) AS null_co2_trips
FROM enriched_trips GROUP BY ALL
"""

HOUR_WEEKDAY_MATRIX_SQL = """
SELECT cab_type, day_of_week, hour_of_day, CAST(count(*) AS BIGINT) AS trips, avg(trip_co2_kgs) AS avg_co2
FROM enriched_trips GROUP BY ALL
"""

CO2_BY_PICKUP_ZONE_SQL = """
SELECT cab_type, pu_location_id, CAST(count(*) AS BIGINT) AS trips, sum(trip_co2_kgs) AS total_co2,
       avg(trip_co2_kgs) AS avg_co2
FROM enriched_trips GROUP BY ALL
"""

TOP_ROUTES_BY_CO2_SQL = """
SELECT cab_type, CAST(rank AS INTEGER) AS rank, pu_location_id, do_location_id, trips, total_co2 FROM (
  SELECT *, row_number() OVER (PARTITION BY cab_type ORDER BY total_co2 DESC, pu_location_id NULLS LAST,
                                do_location_id NULLS LAST) AS rank
  FROM (SELECT cab_type, pu_location_id, do_location_id, CAST(count(*) AS BIGINT) AS trips,
               sum(trip_co2_kgs) AS total_co2
        FROM enriched_trips GROUP BY ALL) WHERE total_co2 IS NOT NULL)
WHERE rank <= 10
"""

FLEET_SHARE_BY_MONTH_SQL = """
SELECT pickup_year, pickup_month, yellow_trips, green_trips, yellow_co2, green_co2,
       CASE WHEN yellow_co2 + green_co2 <> 0 THEN green_co2 / (yellow_co2 + green_co2) END AS green_share
FROM (
  SELECT CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
         CAST(count(*) FILTER (WHERE cab_type = 'YELLOW') AS BIGINT) AS yellow_trips,
         CAST(count(*) FILTER (WHERE cab_type = 'GREEN') AS BIGINT) AS green_trips,
         coalesce(sum(trip_co2_kgs) FILTER (WHERE cab_type = 'YELLOW'), 0.0)::DOUBLE AS yellow_co2,
         coalesce(sum(trip_co2_kgs) FILTER (WHERE cab_type = 'GREEN'), 0.0)::DOUBLE AS green_co2
  FROM enriched_trips GROUP BY ALL)
"""

SPEED_PROFILE_BY_HOUR_SQL = """
SELECT cab_type, hour_of_day, CAST(count(*) AS BIGINT) AS trips, CAST(count(avg_mph) AS BIGINT) AS timed_trips,
       avg(avg_mph) AS mean_mph
FROM enriched_trips GROUP BY ALL
"""

DAILY_CO2_WITH_ROLLING_WEEK_SQL = """
SELECT cab_type, pickup_date, trips, day_co2,
       sum(day_co2) OVER (PARTITION BY cab_type ORDER BY pickup_date
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS week_co2
FROM (SELECT cab_type, CAST(pickup_ts AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
             coalesce(sum(trip_co2_kgs), 0.0)::DOUBLE AS day_co2
      FROM enriched_trips GROUP BY ALL)
"""

MONTH_OVER_MONTH_CHANGE_SQL = """
WITH m AS (
  SELECT cab_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
         coalesce(sum(trip_co2_kgs), 0.0)::DOUBLE AS total_co2
  FROM enriched_trips GROUP BY ALL)
SELECT a.cab_type, a.pickup_year, a.pickup_month, a.total_co2, p.total_co2 AS prev_month_co2,
       y.total_co2 AS prev_year_co2
FROM m a
LEFT JOIN m p ON p.cab_type = a.cab_type AND p.pickup_year * 12 + p.pickup_month = a.pickup_year * 12 + a.pickup_month - 1
LEFT JOIN m y ON y.cab_type = a.cab_type AND y.pickup_year = a.pickup_year - 1 AND y.pickup_month = a.pickup_month
"""

TRIP_CO2_HISTOGRAM_SQL = """
SELECT cab_type, floor(trip_co2_kgs / 0.5) * 0.5 AS bin_start, CAST(count(*) AS BIGINT) AS trips
FROM enriched_trips WHERE trip_co2_kgs IS NOT NULL GROUP BY ALL
"""

# Over `raw_trips`; bins of 5 minutes.
DURATION_PROFILE_SQL = """
WITH d AS (SELECT cab_type, (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 AS s,
                  date_diff('hour', pickup_ts, dropoff_ts) AS hours FROM raw_trips),
b AS (
  SELECT cab_type,
         CASE WHEN s IS NULL THEN 'missing' WHEN s < 0 THEN 'negative' WHEN s = 0 THEN 'zero'
              WHEN s > 86400 AND hours <= 24 THEN 'over_one_day_kept'
              WHEN s > 86400 THEN 'over_one_day_removed'
              ELSE printf('%d-%d min', CAST(floor((s - 1e-9) / 300) * 5 AS BIGINT),
                                       CAST(floor((s - 1e-9) / 300) * 5 AS BIGINT) + 5) END AS duration_bin,
         CASE WHEN s > 0 AND s <= 86400 THEN CAST(floor((s - 1e-9) / 300) * 5 AS BIGINT) END AS bin_start_min
  FROM d)
SELECT cab_type, duration_bin, bin_start_min, CAST(count(*) AS BIGINT) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY cab_type) AS share
FROM b GROUP BY cab_type, duration_bin, bin_start_min
"""

ZONE_PAIR_SPEED_OUTLIERS_SQL = """
SELECT cab_type, pu_location_id, do_location_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(avg_mph) AS BIGINT) AS timed_trips, avg(avg_mph) AS mean_mph
FROM (SELECT *, CASE WHEN dropoff_ts > pickup_ts
                THEN trip_distance / ((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 3.6e9) END AS avg_mph FROM clean_trips)
GROUP BY ALL HAVING avg(avg_mph) < 1 OR avg(avg_mph) > 65
"""

CO2_PER_PASSENGER_MILE_SQL = """
SELECT cab_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(count(*) AS BIGINT) AS trips,
       sum(trip_co2_kgs) AS total_co2, sum(passenger_count * trip_distance) AS passenger_miles,
       sum(trip_co2_kgs) / sum(passenger_count * trip_distance) AS co2_per_passenger_mile
FROM enriched_trips WHERE trip_co2_kgs IS NOT NULL GROUP BY ALL
"""
