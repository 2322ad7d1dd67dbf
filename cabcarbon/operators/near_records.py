"""Rides that the trip table holds several times with slightly different values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.trip_columns import wall_micros
from cabcarbon.operators.enrich import fleet_grams_per_mile
from cabcarbon.operators.linking import connected_components

ROUTE = ("cab_type", "pu_location_id", "do_location_id")
VALUES = ("pickup_ts", "dropoff_ts", "trip_distance")


def near_identical_rides(clean: DataFrame, lookup: DataFrame, seconds: int = 60, miles: float = 0.1, fleets=None) -> DataFrame:
    """One row per ride whose records differ slightly: its records, their range, and the CO2 counted too often.

    Two records of a route are of one ride if they agree in two of pickup, dropoff and distance and differ in
    the third by at most ``seconds`` or ``miles``; so are records joined by a chain of such pairs.  Records that agree
    in all three are one ``version``; rides of a single version are left out.  NULL zones match nothing.  Only the ride's
    longest record should count, so ``excess_co2`` is that of all others.

    Records that agree in two values are sorted by the third.  Linking each to the one before it, if near enough, joins
    the same records as comparing all pairs would.
    """
    known = clean.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL").select(*ROUTE, *VALUES)
    # Grouped by route and pickup, the records serve the count and two of the three orders without another shuffle.
    versions = known.repartition(*ROUTE, "pickup_ts").groupBy(*ROUTE, *VALUES).agg(F.count("*").alias("records"))
    others = []
    for value in ("dropoff_ts", "trip_distance", "pickup_ts"):
        agreeing = Window.partitionBy(*ROUTE, *[v for v in VALUES if v != value]).orderBy(value)
        at, most = (F.col(value), miles) if value == "trip_distance" else (wall_micros(value), seconds * 1_000_000)
        near = at - F.lag(at).over(agreeing) <= most
        before = F.struct(F.lag(value).over(agreeing).alias("value"), F.lag("records").over(agreeing).alias("records"))
        versions = versions.withColumn(f"before_{value}", F.when(near, before))
        # The record before agrees in all else, so only what differs is carried along.
        node = F.struct(*ROUTE, *[F.col(f"before_{v}.value").alias(v) if v == value else F.col(v) for v in VALUES])
        other = F.struct(node.alias("node"), F.col(f"before_{value}.records").alias("records"))
        others.append(F.when(F.col(f"before_{value}").isNotNull(), other))
    version = F.struct(F.struct(*ROUTE, *VALUES).alias("node"), "records").alias("version")
    links = versions.select(version, F.explode(F.array_compact(F.array(*others))).alias("other"))
    links = links.select(F.col("version.node").alias("a"), F.col("other.node").alias("b"), "version", "other")

    rides = connected_components(links, "a", "b")
    linked = links.select(F.inline(F.array("version", "other"))).distinct()
    values = linked.join(rides, "node").select("component", "node.*", "records")
    summed = values.groupBy("component", *ROUTE).agg(
        F.count("*").alias("versions"),
        F.sum("records").alias("records"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("dropoff_ts").alias("last_dropoff"),
        F.min("trip_distance").alias("least_miles"),
        F.max("trip_distance").alias("most_miles"),
        F.sum(F.col("trip_distance") * F.col("records")).alias("miles"),
    )
    excess = (F.col("miles") - F.col("most_miles")) * F.col("grams_per_mile") / 1000
    return summed.join(fleet_grams_per_mile(lookup, fleets), "cab_type", "left").select(
        *ROUTE, "versions", "records", "first_pickup", "last_dropoff", "least_miles", "most_miles", excess.alias("excess_co2")
    )
