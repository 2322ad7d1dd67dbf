"""How trips meet in time and place: shared rides, trips under way at once, cabs that wait for a rider.

Each analysis compares a trip with others near it in time.  None pairs trips up.  Work is split by
time as well as by fleet and zone, so that a busy zone spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.fleets import TRIP_KEY
from cabcarbon.functions.trip_columns import hour_of_day, wall_micros
from cabcarbon.operators.enrich import fleet_grams_per_mile

ROUTE = ("cab_type", "pu_location_id", "do_location_id")
MINUTE = 60_000_000


def shared_ride_potential(clean: DataFrame, lookup: DataFrame, wait_minutes: int = 5, seats: int = 4, fleets=None) -> DataFrame:
    """Trips, and their CO2, that could have shared the cab of another trip, per fleet and pickup hour.

    The other trip has the same route, starts at most ``wait_minutes`` earlier or later, and
    both together fill at most ``seats``.  Records that agree in times and distance are one ride and do
    not count for each other.  NULL zones match nothing.

    It is enough to know the fewest passengers on any other ride nearby.  Time is cut into blocks as
    long as the wait.  Within its own block a trip meets all others; a marker in the block before and one in
    the block after mark how far the wait reaches.  Running minima over each block then answer all of them.
    """
    wait = wait_minutes * MINUTE
    known = F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()
    at = wall_micros("pickup_ts")
    sides = [F.struct(F.lit(side).alias("side"), (at + side * wait).alias("at")) for side in (0, -1, 1)]
    points = clean.select(*TRIP_KEY, F.inline(F.when(known, F.array(*sides)).otherwise(F.array(sides[0]))))
    points = points.withColumn("block", F.floor(F.col("at") / wait)).repartition(*ROUTE, "block")

    riders, ride = F.col("passenger_count"), F.struct("dropoff_ts", "trip_distance")
    is_trip = (F.col("side") == 0) & known
    block = Window.partitionBy(*ROUTE, "block")
    instant = Window.partitionBy(*ROUTE, "block", "at")
    points = points.withColumn("fewest", F.min(F.when(is_trip, F.struct(riders.alias("riders"), ride.alias("ride")))).over(instant))
    of_other_ride = F.min(F.when(is_trip & (ride != F.col("fewest.ride")), riders)).over(instant)
    points = points.withColumn("same_time", F.when(ride == F.col("fewest.ride"), of_other_ride).otherwise(F.col("fewest.riders")))

    def fewest(order: Column, last: int) -> Column:
        return F.min(F.when(is_trip, riders)).over(block.orderBy(order).rangeBetween(Window.unboundedPreceding, last))

    before, after = F.col("at").asc(), F.col("at").desc()
    nearby = (
        F.when(F.col("side") == 0, F.least(fewest(before, -1), fewest(after, -1), "same_time"))
        .when(F.col("side") == -1, fewest(after, 0))
        .otherwise(fewest(before, 0))
    )
    found = points.withColumn("shareable", F.coalesce(known & (riders + nearby <= seats), F.lit(False)))
    trips = found.where("side = 0 OR shareable").groupBy(*TRIP_KEY).agg(F.bool_or("shareable").alias("shareable"))
    hours = trips.groupBy("cab_type", hour_of_day().alias("hour_of_day")).agg(
        F.count("*").alias("trips"),
        F.count_if("shareable").alias("shareable_trips"),
        F.sum(F.when(F.col("shareable"), F.col("trip_distance"))).alias("miles"),
    )
    grams = fleet_grams_per_mile(lookup, fleets)
    return hours.join(grams, "cab_type", "left").select(
        "cab_type", "hour_of_day", "trips", "shareable_trips", (F.col("miles") * F.col("grams_per_mile") / 1000).alias("shareable_co2")
    )


def peak_trips_under_way(clean: DataFrame) -> DataFrame:
    """The most trips of a fleet under way at one instant of each date, and the first such instant.

    A trip is under way from its pickup until just before its dropoff; trips without a positive duration do not count.
    A trip that runs past midnight starts anew on the next date.

    Starts and ends at the same instant are summed first.  A running total per hour and one over the
    hours of the date give the trips under way, so that no task sorts more than an hour of a fleet.
    """
    last = F.to_date(F.col("dropoff_ts") - F.expr("INTERVAL '0.000001' SECOND"))
    dates = clean.where("dropoff_ts > pickup_ts").select(
        "cab_type", "pickup_ts", "dropoff_ts", F.explode(F.sequence(F.to_date("pickup_ts"), last)).alias("trip_date")
    )
    start = F.greatest("pickup_ts", F.col("trip_date").cast("timestamp_ntz"))
    ends_today = F.to_date("dropoff_ts") == F.col("trip_date")
    changes = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(F.col("dropoff_ts").alias("at"), F.lit(-1).alias("change")))
    events = dates.select("cab_type", "trip_date", ends_today.alias("ends"), F.inline(changes)).where("change = 1 OR ends")
    hour = ["cab_type", "trip_date", F.hour("at").alias("hour")]
    instants = events.groupBy(*hour, "at").agg(F.sum("change").alias("change"))

    within = Window.partitionBy("cab_type", "trip_date", "hour").orderBy("at")
    running = instants.withColumn("trips", F.sum("change").over(within))
    hours = instants.groupBy("cab_type", "trip_date", "hour").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("cab_type", "trip_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("cab_type", "trip_date", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    # The smallest of the negated counts is the highest count, and the earliest of equal ones.
    peaks = running.groupBy("cab_type", "trip_date", "hour").agg(F.min(F.struct((-F.col("trips")).alias("n"), "at")).alias("peak"))
    best = F.min(F.struct((F.col("peak.n") - F.col("carried")).alias("n"), F.col("peak.at").alias("at")))
    days = peaks.join(carried, ["cab_type", "trip_date", "hour"]).groupBy("cab_type", "trip_date").agg(best.alias("peak"))
    return days.select("cab_type", "trip_date", (-F.col("peak.n")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))


def empty_cab_arrivals(clean: DataFrame, wait_minutes: int = 15) -> DataFrame:
    """Pickups per fleet and zone, and how many of them no cab that had just ended a trip there could serve.

    A cab that ends a trip can serve one trip that starts in the same zone at that time or up to
    ``wait_minutes`` later.  ``served_by_waiting`` is the most pickups that can be served together.
    NULL zones match nothing, and trips without a positive duration do not count.

    The most are served when each pickup takes the cab that has waited longest.  Then only the number of waiting
    cabs matters, and a whole day changes it in a simple way: it adds a fixed number and keeps the result
    between two limits.  So each zone's days are worked out apart from each other and then chained.
    """
    wait = wait_minutes * MINUTE
    timed = clean.where("dropoff_ts > pickup_ts")
    day = 24 * 60 * MINUTE

    def event(at: Column, pickups: int = 0, cabs: int = 0, fresh: int = 0) -> Column:
        """``cabs`` begin to wait; ``fresh`` counts the cabs whose wait is not over, served or not."""
        values = {"at": at, "pickups": F.lit(pickups), "cabs": F.lit(cabs), "fresh": F.lit(fresh)}
        return F.struct(*[value.cast("long").alias(name) for name, value in values.items()])

    start, stop = wall_micros("pickup_ts"), wall_micros("dropoff_ts")
    over = stop + wait + 1
    midnight = F.floor(over / day) * day
    ended = F.array(event(stop, cabs=1, fresh=1), event(over, fresh=-1))
    overnight = F.array(event(stop, cabs=1, fresh=1), event(midnight, fresh=1), event(over, fresh=-1))
    pickups = timed.select("cab_type", F.col("pu_location_id").alias("zone"), F.inline(F.array(event(start, pickups=1))))
    dropoffs = timed.select("cab_type", F.col("do_location_id").alias("zone"), F.inline(F.when(midnight > stop, overnight).otherwise(ended)))
    events = pickups.union(dropoffs).where("zone IS NOT NULL")
    instants = events.groupBy("cab_type", "zone", F.floor(F.col("at") / day).alias("day"), "at").agg(
        *[F.sum(name).alias(name) for name in ("pickups", "cabs", "fresh")]
    )
    days = instants.groupBy("cab_type", "zone", "day").agg(
        F.array_sort(F.collect_list(F.struct("at", "pickups", "cabs", "fresh"))).alias("instants")
    )

    def longs(**values) -> Column:
        return F.struct(*[(F.lit(v) if isinstance(v, int) else v).cast("long").alias(name) for name, v in values.items()])

    def next_instant(state: Column, now: Column) -> Column:
        """Follow the day from no waiting cab (``low``) and from as many as can be (``high``)."""
        fresh = state["fresh"] + now["fresh"]
        at_midnight = (now["at"] % day == 0) & (now["fresh"] > now["cabs"])
        carried = F.when(at_midnight, now["fresh"] - now["cabs"]).otherwise(0)
        low, high = F.least(state["low"] + now["cabs"], fresh), F.least(state["high"] + carried + now["cabs"], fresh)
        return longs(
            fresh=fresh,
            low=F.greatest(low - now["pickups"], F.lit(0)),
            high=F.greatest(high - now["pickups"], F.lit(0)),
            added=state["added"] + now["cabs"] - now["pickups"],
            served_low=state["served_low"] + F.least(low, now["pickups"]),
            served_high=state["served_high"] + F.least(high, now["pickups"]),
        )

    nothing = longs(fresh=0, low=0, high=0, added=0, served_low=0, served_high=0)
    summaries = days.select("cab_type", "zone", "day", F.aggregate("instants", nothing, next_instant).alias("change"))

    def next_day(state: Column, today: Column) -> Column:
        change, waiting = today["change"], state["waiting"]
        return longs(
            waiting=F.least(F.greatest(waiting + change["added"], change["low"]), change["high"]),
            served=state["served"] + F.least(change["served_low"] + waiting, change["served_high"]),
        )

    chained = summaries.groupBy("cab_type", "zone").agg(F.array_sort(F.collect_list(F.struct("day", "change"))).alias("days"))
    served = chained.select("cab_type", "zone", F.aggregate("days", longs(waiting=0, served=0), next_day)["served"].alias("served"))
    zones = timed.groupBy("cab_type", "pu_location_id").agg(F.count("*").alias("pickups"))
    served = served.withColumnRenamed("zone", "pu_location_id")
    by_waiting = F.coalesce("served", F.lit(0))
    return zones.join(served, ["cab_type", "pu_location_id"], "left").select(
        "cab_type", "pu_location_id", "pickups", by_waiting.alias("served_by_waiting"), (F.col("pickups") - by_waiting).alias("empty_arrivals")
    )


# --- check SQL (DuckDB) over `clean_trips` and `vehicle_emissions` --------------------------

# Looks for another trip by comparing all pairs on a route.
SHARED_RIDE_POTENTIAL_SQL = """
WITH t AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM clean_trips o
    WHERE o.cab_type = c.cab_type AND o.pu_location_id = c.pu_location_id AND o.do_location_id = c.do_location_id
      AND o.pickup_ts BETWEEN c.pickup_ts - INTERVAL 5 MINUTE AND c.pickup_ts + INTERVAL 5 MINUTE
      AND o.passenger_count + c.passenger_count <= 4
      AND NOT (o.pickup_ts = c.pickup_ts AND o.dropoff_ts = c.dropoff_ts AND o.trip_distance = c.trip_distance)) AS shareable
  FROM clean_trips c),
f AS (SELECT CASE vehicle_type WHEN 'yellow_taxi' THEN 'YELLOW' WHEN 'green_taxi' THEN 'GREEN' END AS cab_type,
             sum(co2_grams_per_mile) AS grams FROM vehicle_emissions GROUP BY ALL)
SELECT t.cab_type, CAST(hour(pickup_ts) AS BIGINT) AS hour_of_day, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE shareable) AS BIGINT) AS shareable_trips,
       sum(trip_distance * grams / 1000.0) FILTER (WHERE shareable) AS shareable_co2
FROM t LEFT JOIN f ON f.cab_type = t.cab_type GROUP BY ALL
"""

# Counts the trips under way at every start of a trip or date.
PEAK_TRIPS_UNDER_WAY_SQL = """
WITH d AS (
  SELECT cab_type, CAST(day AS DATE) AS trip_date, greatest(pickup_ts, day) AS since, dropoff_ts AS until
  FROM (SELECT *, unnest(generate_series(date_trunc('day', pickup_ts),
                                         date_trunc('day', dropoff_ts - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS day
        FROM clean_trips WHERE dropoff_ts > pickup_ts)),
n AS (
  SELECT i.cab_type, i.trip_date, i.since AS moment, count(*) AS trips
  FROM (SELECT DISTINCT cab_type, trip_date, since FROM d) i
  JOIN d ON d.cab_type = i.cab_type AND d.trip_date = i.trip_date AND d.since <= i.since AND d.until > i.since
  GROUP BY ALL)
SELECT cab_type, trip_date, CAST(max(trips) AS BIGINT) AS peak_trips, arg_min(moment, row(-trips, moment)) AS peak_at
FROM n GROUP BY ALL
"""
