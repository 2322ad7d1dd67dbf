"""What the CO2 reports leave out, count twice or hide, and what other cars would have emitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.fleets import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, TRIP_KEY, fleets as resolve_fleets
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules, distance_ok, duration_ok, passengers_ok
from cabcarbon.functions.trip_columns import calendar_month, calendar_year
from cabcarbon.operators.enrich import fleet_grams_per_mile

YEAR = ("cab_type", "pickup_year")


def _with_co2(years: DataFrame, lookup: DataFrame, fleets, **miles: str) -> DataFrame:
    """Replace columns of summed miles by the CO2 of as many miles driven by the fleet."""
    joined = years.join(fleet_grams_per_mile(lookup, fleets), "cab_type", "left")
    co2 = {name: F.col(column) * F.col("grams_per_mile") / 1000 for name, column in miles.items()}
    return joined.withColumns(co2).drop("grams_per_mile", *miles.values())


def rides_counted_twice(clean: DataFrame, lookup: DataFrame, fleets=None) -> DataFrame:
    """Records, rides and repeated rides per fleet and year, and the CO2 counted more than once.

    Clean trips with the same times, distance and zones are records of one ride, such as a charge and its refund.
    """
    ride = ["cab_type", "pickup_ts", "dropoff_ts", "trip_distance", "pu_location_id", "do_location_id"]
    rides = clean.groupBy(*ride).agg(F.count("*").alias("n"))
    years = rides.groupBy("cab_type", calendar_year().alias("pickup_year")).agg(
        F.sum("n").alias("records"),
        F.count("*").alias("rides"),
        F.count_if(F.col("n") > 1).alias("repeated_rides"),
        F.sum(F.when(F.col("n") > 1, F.col("trip_distance") * (F.col("n") - 1))).alias("miles"),
    )
    return _with_co2(years, lookup, fleets, excess_co2="miles")


def co2_left_out_by_cleaning(raw: DataFrame, lookup: DataFrame, fleets=None, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips and CO2 per fleet and year that count, beside those dropped only for a passenger count that nobody recorded."""
    unknown = F.col("passenger_count").isNull()
    trips = raw.where(distance_ok(rules) & duration_ok(rules) & (unknown | passengers_ok(rules))).select(*TRIP_KEY).distinct()
    years = trips.groupBy("cab_type", calendar_year().alias("pickup_year")).agg(
        F.count_if(~unknown).alias("counted_trips"),
        F.sum(F.when(~unknown, F.col("trip_distance"))).alias("counted_miles"),
        F.count_if(unknown).alias("left_out_trips"),
        F.sum(F.when(unknown, F.col("trip_distance"))).alias("left_out_miles"),
    )
    with_co2 = _with_co2(years, lookup, fleets, counted_co2="counted_miles", left_out_co2="left_out_miles")
    return with_co2.select(*YEAR, "counted_trips", "counted_co2", "left_out_trips", "left_out_co2")


def fleet_replacement_scenarios(clean: DataFrame, lookup: DataFrame, fleets=None) -> DataFrame:
    """Each fleet's yearly CO2 beside that of the same miles in every vehicle type of the factor list.

    A label with two factors gives two scenarios, and one without a factor a scenario without CO2.
    """
    miles = clean.groupBy("cab_type", calendar_year().alias("pickup_year")).agg(F.sum("trip_distance").alias("miles"))
    years = _with_co2(miles.withColumn("own_miles", F.col("miles")), lookup, fleets, actual_co2="own_miles")
    every_fleet = F.explode(F.array(*[F.lit(f.cab_type) for f in resolve_fleets(fleets)])).alias("cab_type")
    scenarios = lookup.select("vehicle_type", "co2_grams_per_mile").distinct().select(every_fleet, "*")
    scenario_co2 = F.col("miles") * F.col("co2_grams_per_mile") / 1000
    return years.join(scenarios, "cab_type").select(
        *YEAR, "vehicle_type", "co2_grams_per_mile", scenario_co2.alias("scenario_co2"), "actual_co2"
    )


def co2_change_drivers(enriched: DataFrame) -> DataFrame:
    """The yearly change of a fleet's CO2 in steps: by the number of trips, then the routes, then the length of trips.

    ``co2_at_prev_mean`` is what this year's trips would emit at last year's mean, ``co2_at_prev_routes`` at last
    year's mean of each trip's route.  A route that is new takes the fleet's mean.
    """
    trips = enriched.where("trip_co2_kgs IS NOT NULL")
    route = ["cab_type", "pu_location_id", "do_location_id"]
    routes = trips.groupBy(*route, calendar_year().alias("pickup_year")).agg(
        F.count("*").alias("trips"), F.sum("trip_co2_kgs").alias("co2")
    )

    def year_before(column: str, *group: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*group).orderBy("pickup_year").rangeBetween(-1, -1))

    mean_before = year_before("co2", *route) / year_before("trips", *route)
    years = routes.withColumn("mean_before", mean_before).groupBy(*YEAR).agg(
        F.sum("trips").alias("trips"),
        F.sum("co2").alias("total_co2"),
        F.coalesce(F.sum(F.col("trips") * F.col("mean_before")), F.lit(0.0)).alias("on_known_routes"),
        F.coalesce(F.sum(F.when(F.col("mean_before").isNull(), F.col("trips"))), F.lit(0)).alias("on_new_routes"),
    )
    years = years.withColumns({"prev_co2": year_before("total_co2", "cab_type"), "prev_trips": year_before("trips", "cab_type")})
    mean = F.col("prev_co2") / F.col("prev_trips")
    return years.select(
        *YEAR, "trips", "prev_co2", (F.col("trips") * mean).alias("co2_at_prev_mean"),
        (F.col("on_known_routes") + F.col("on_new_routes") * mean).alias("co2_at_prev_routes"), "total_co2",
    )


def unusual_zone_months(
    clean: DataFrame, first_year: int = DEFAULT_FIRST_YEAR, last_year: int = DEFAULT_LAST_YEAR, limit: float = 5.0
) -> DataFrame:
    """Trips of each pickup zone and month beside what its season suggests, and whether they break the pattern.

    Expected is the zone's share of the fleet in the same month of all other years, applied to the fleet's trips of this
    month.  Differences of square roots are compared, since those vary alike for small and large zones.  A month
    is unusual if its difference is over ``limit`` times the median one of its zone.
    """
    month = ["pickup_year", "pickup_month"]
    dated = clean.select("cab_type", "pu_location_id", calendar_year().alias("pickup_year"), calendar_month().alias("pickup_month"))
    counts = dated.where(F.col("pickup_year").between(first_year, last_year)).groupBy("cab_type", "pu_location_id", *month).agg(
        F.count("*").alias("trips")
    )
    fleet = counts.groupBy("cab_type", *month).agg(F.sum("trips").alias("fleet_trips"))
    same_season = Window.partitionBy("cab_type", "pickup_month")
    fleet = fleet.withColumn("fleet_others", F.sum("fleet_trips").over(same_season) - F.col("fleet_trips"))
    known = counts.where("pu_location_id IS NOT NULL")
    zones = known.select("cab_type", "pu_location_id").distinct()
    grid = zones.join(fleet, "cab_type").join(known, ["cab_type", "pu_location_id", *month], "left").fillna(0, ["trips"])
    others = F.sum("trips").over(Window.partitionBy("cab_type", "pu_location_id", "pickup_month")) - F.col("trips")
    share = F.when(F.col("fleet_others") > 0, others / F.col("fleet_others"))
    grid = grid.withColumn("expected_trips", F.col("fleet_trips") * share)
    grid = grid.withColumn("score", F.abs(2 * (F.sqrt("trips") - F.sqrt("expected_trips"))))
    spreads = grid.groupBy("cab_type", "pu_location_id").agg(F.greatest(F.median("score"), F.lit(1.0)).alias("spread"))
    unusual = F.coalesce(F.col("score") > limit * F.col("spread"), F.lit(False))
    return grid.join(spreads, ["cab_type", "pu_location_id"]).select(
        "cab_type", "pu_location_id", *month, "trips", "expected_trips", unusual.alias("is_unusual")
    )


def all_rides(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every ride once, with its distance: the largest plausible one of its records, or else a typical one.

    A record counts if its distance or its duration is plausible.  Records with the same times and zones are one
    ride.  A ride without a distance gets the median of its fleet's rides between the same zones, or of all
    its fleet's rides, and is marked as ``estimated``.
    """
    lasted = (F.col("dropoff_ts") > F.col("pickup_ts")) & duration_ok(rules)
    route = ["cab_type", "pu_location_id", "do_location_id"]
    measured = F.coalesce(distance_ok(rules), F.lit(False))
    rides = raw.where(measured | lasted).groupBy(*route, "pickup_ts", "dropoff_ts").agg(
        F.max(F.when(measured, F.col("trip_distance"))).alias("miles")
    )
    lengths = rides.where("miles IS NOT NULL").groupBy(*route, "miles").agg(F.count("*").alias("n"))
    by_route = lengths.groupBy(*route).agg(F.percentile("miles", 0.5, F.col("n")).alias("typical"))
    by_fleet = lengths.groupBy("cab_type", "miles").agg(F.sum("n").alias("n"))
    by_fleet = by_fleet.groupBy("cab_type").agg(F.percentile("miles", 0.5, F.col("n")).alias("fleet_typical"))

    # Only rides without a distance are joined, so busy routes are not shuffled for it.
    missing, typical = rides.where("miles IS NULL").alias("m"), by_route.alias("t")
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"t.{c}")) for c in route]
    found = missing.join(typical, same, "left").select("m.*", "typical").join(by_fleet, "cab_type", "left")
    estimated = found.withColumn("miles", F.coalesce("typical", "fleet_typical")).select(*rides.columns, F.lit(True).alias("estimated"))
    return rides.where("miles IS NOT NULL").withColumn("estimated", F.lit(False)).union(estimated)


def full_co2_inventory(rides: DataFrame, clean: DataFrame, lookup: DataFrame, fleets=None) -> DataFrame:
    """CO2 per fleet and year of all rides (see :func:`all_rides`), beside what the reports count."""
    year = calendar_year().alias("pickup_year")
    years = rides.groupBy("cab_type", year).agg(
        F.count("*").alias("rides"), F.count_if("estimated").alias("estimated_rides"), F.sum("miles").alias("miles")
    )
    reported = clean.groupBy("cab_type", year).agg(F.sum("trip_distance").alias("reported_miles"))
    joined = years.join(reported, list(YEAR), "left")
    return _with_co2(joined, lookup, fleets, ride_co2="miles", reported_co2="reported_miles")


# --- check SQL (DuckDB) over the layers `raw_trips`, `clean_trips` and `enriched_trips` ---------

RIDES_COUNTED_TWICE_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY cab_type, pickup_ts, dropoff_ts, trip_distance, pu_location_id,
                                                     do_location_id) AS copy FROM clean_trips),
f AS (SELECT CASE vehicle_type WHEN 'yellow_taxi' THEN 'YELLOW' WHEN 'green_taxi' THEN 'GREEN' END AS cab_type,
             sum(co2_grams_per_mile) AS grams FROM vehicle_emissions GROUP BY ALL)
SELECT n.cab_type, CAST(year(pickup_ts) AS INTEGER) AS pickup_year, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE copy = 1) AS BIGINT) AS rides,
       CAST(count(*) FILTER (WHERE copy = 2) AS BIGINT) AS repeated_rides,
       sum(trip_distance * grams / 1000.0) FILTER (WHERE copy > 1) AS excess_co2
FROM n LEFT JOIN f ON f.cab_type = n.cab_type GROUP BY ALL
"""

CO2_LEFT_OUT_BY_CLEANING_SQL = """
WITH l AS (
  SELECT DISTINCT cab_type, pickup_ts, dropoff_ts, passenger_count, trip_distance, fare_amount, total_amount,
                  pu_location_id, do_location_id
  FROM raw_trips
  WHERE passenger_count IS NULL AND trip_distance > 0 AND trip_distance <= 100 AND date_diff('hour', pickup_ts, dropoff_ts) <= 24),
f AS (SELECT CASE vehicle_type WHEN 'yellow_taxi' THEN 'YELLOW' WHEN 'green_taxi' THEN 'GREEN' END AS cab_type,
             sum(co2_grams_per_mile) AS grams FROM vehicle_emissions GROUP BY ALL),
a AS (SELECT l.cab_type, year(pickup_ts) AS y, count(*) AS n, sum(trip_distance * grams / 1000.0) AS co2
      FROM l LEFT JOIN f ON f.cab_type = l.cab_type GROUP BY ALL),
c AS (SELECT cab_type, year(pickup_ts) AS y, count(*) AS n FROM clean_trips GROUP BY ALL),
e AS (SELECT cab_type, year(pickup_ts) AS y, sum(trip_co2_kgs) AS co2 FROM enriched_trips GROUP BY ALL)
SELECT cab_type, CAST(y AS INTEGER) AS pickup_year, CAST(coalesce(c.n, 0) AS BIGINT) AS counted_trips, e.co2 AS counted_co2,
       CAST(coalesce(a.n, 0) AS BIGINT) AS left_out_trips, a.co2 AS left_out_co2
FROM c FULL JOIN a USING (cab_type, y) LEFT JOIN e USING (cab_type, y)
"""

FLEET_REPLACEMENT_SCENARIOS_SQL = """
WITH c AS (SELECT cab_type, year(pickup_ts) AS y, trip_distance FROM clean_trips),
e AS (SELECT cab_type, year(pickup_ts) AS y, sum(trip_co2_kgs) AS co2 FROM enriched_trips GROUP BY ALL),
s AS (SELECT DISTINCT vehicle_type, co2_grams_per_mile FROM vehicle_emissions)
SELECT c.cab_type, CAST(c.y AS INTEGER) AS pickup_year, vehicle_type, co2_grams_per_mile,
       sum(trip_distance * co2_grams_per_mile / 1000.0) AS scenario_co2, any_value(e.co2) AS actual_co2
FROM c CROSS JOIN s LEFT JOIN e ON e.cab_type = c.cab_type AND e.y = c.y
GROUP BY c.cab_type, c.y, vehicle_type, co2_grams_per_mile
"""

CO2_CHANGE_DRIVERS_SQL = """
WITH t AS (SELECT cab_type, year(pickup_ts) AS y, pu_location_id AS p, do_location_id AS d, trip_co2_kgs AS co2
           FROM enriched_trips WHERE trip_co2_kgs IS NOT NULL),
r AS (SELECT cab_type, y, p, d, avg(co2) AS mean FROM t GROUP BY ALL),
f AS (SELECT cab_type, y, sum(co2) AS co2, avg(co2) AS mean FROM t GROUP BY ALL)
SELECT t.cab_type, CAST(t.y AS INTEGER) AS pickup_year, CAST(count(*) AS BIGINT) AS trips, any_value(f.co2) AS prev_co2,
       count(*) * any_value(f.mean) AS co2_at_prev_mean, sum(coalesce(r.mean, f.mean)) AS co2_at_prev_routes, sum(t.co2) AS total_co2
FROM t LEFT JOIN f ON f.cab_type = t.cab_type AND f.y = t.y - 1
LEFT JOIN r ON r.cab_type = t.cab_type AND r.y = t.y - 1 AND r.p IS NOT DISTINCT FROM t.p AND r.d IS NOT DISTINCT FROM t.d
GROUP BY t.cab_type, t.y
"""

UNUSUAL_ZONE_MONTHS_SQL = """
WITH t AS (SELECT cab_type, pu_location_id AS z, year(pickup_ts) AS y, month(pickup_ts) AS m FROM clean_trips
           WHERE year(pickup_ts) BETWEEN 2015 AND 2024),
g AS (SELECT f.cab_type, z, y, m,
             (SELECT count(*) FROM t WHERE t.cab_type = f.cab_type AND t.z = q.z AND t.y = f.y AND t.m = f.m) AS trips,
             f.n * (SELECT count(*) FROM t WHERE t.cab_type = f.cab_type AND t.z = q.z AND t.y <> f.y AND t.m = f.m)
             / nullif((SELECT count(*) FROM t WHERE t.cab_type = f.cab_type AND t.y <> f.y AND t.m = f.m), 0) AS expected
      FROM (SELECT cab_type, y, m, count(*) AS n FROM t GROUP BY ALL) f
      JOIN (SELECT DISTINCT cab_type, z FROM t WHERE z IS NOT NULL) q ON q.cab_type = f.cab_type),
s AS (SELECT *, abs(2 * (sqrt(trips) - sqrt(expected))) AS score FROM g)
SELECT cab_type, z AS pu_location_id, CAST(y AS INTEGER) AS pickup_year, CAST(m AS INTEGER) AS pickup_month,
       CAST(trips AS BIGINT) AS trips, CAST(expected AS DOUBLE) AS expected_trips,
       coalesce(score > 5 * greatest(median(score) OVER (PARTITION BY cab_type, z), 1), false) AS is_unusual
FROM s
"""

FULL_CO2_INVENTORY_SQL = """
WITH r AS (
  SELECT cab_type, pickup_ts, dropoff_ts, pu_location_id AS p, do_location_id AS d,
         max(trip_distance) FILTER (WHERE trip_distance > 0 AND trip_distance <= 100) AS miles
  FROM raw_trips
  WHERE (trip_distance > 0 AND trip_distance <= 100)
     OR (dropoff_ts > pickup_ts AND date_diff('hour', pickup_ts, dropoff_ts) <= 24) GROUP BY ALL),
m AS (SELECT cab_type, p, d, median(miles) AS typical FROM r WHERE miles IS NOT NULL GROUP BY ALL),
a AS (SELECT cab_type, median(miles) AS typical FROM r WHERE miles IS NOT NULL GROUP BY ALL),
f AS (SELECT CASE vehicle_type WHEN 'yellow_taxi' THEN 'YELLOW' WHEN 'green_taxi' THEN 'GREEN' END AS cab_type,
             sum(co2_grams_per_mile) AS grams FROM vehicle_emissions GROUP BY ALL),
e AS (SELECT cab_type, year(pickup_ts) AS y, sum(trip_co2_kgs) AS co2 FROM enriched_trips GROUP BY ALL)
SELECT r.cab_type, CAST(year(r.pickup_ts) AS INTEGER) AS pickup_year, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(*) FILTER (WHERE miles IS NULL) AS BIGINT) AS estimated_rides,
       sum(coalesce(miles, m.typical, a.typical) * grams / 1000.0) AS ride_co2, any_value(e.co2) AS reported_co2
FROM r LEFT JOIN m ON m.cab_type = r.cab_type AND m.p IS NOT DISTINCT FROM r.p AND m.d IS NOT DISTINCT FROM r.d
LEFT JOIN a ON a.cab_type = r.cab_type LEFT JOIN f ON f.cab_type = r.cab_type
LEFT JOIN e ON e.cab_type = r.cab_type AND e.y = year(r.pickup_ts)
GROUP BY r.cab_type, year(r.pickup_ts)
"""
