"""Which zones matter most in the flow of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.session import checkpoint_root

#: Rounds planned together between two checks for the fixed point.
ROUNDS = 5


def zone_importance(clean: DataFrame, damping: float = 0.85, tolerance: float = 1e-8, most_rounds: int = 200) -> DataFrame:
    """Per fleet and zone, the share of time an endless passenger would spend there, and the zone's rank.

    The passenger leaves a zone along its trips, in proportion to their number, and now and then, with
    probability 1 - ``damping`` or where no trip leaves, starts anew in any zone.  A zone is therefore important if many trips
    arrive from important zones.  NULL zones take no part.

    Trips are summed per pair of zones once; the rounds work on these sums alone and stop when no share
    changes by more than ``tolerance``.
    """
    checkpoint_root(clean.sparkSession)
    pairs = clean.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
    pairs = pairs.groupBy("cab_type", F.col("pu_location_id").alias("zone"), F.col("do_location_id").alias("to_zone")).count()
    leaving = F.sum("count").over(Window.partitionBy("cab_type", "zone"))
    flows = pairs.select("cab_type", "zone", "to_zone", (F.col("count") / leaving).alias("share")).checkpoint()
    zones = flows.select("cab_type", "zone").union(flows.select("cab_type", "to_zone")).distinct()
    fleet = Window.partitionBy("cab_type")
    shares = zones.select("*", (1 / F.count("*").over(fleet)).alias("importance")).checkpoint()
    for _ in range(0, most_rounds, ROUNDS):
        for _ in range(ROUNDS):
            before = shares
            arriving = flows.join(before, ["cab_type", "zone"]).groupBy("cab_type", F.col("to_zone").alias("zone")).agg(
                F.sum(F.col("importance") * F.col("share")).alias("arriving")
            )
            moved = before.withColumnRenamed("importance", "before").join(arriving, ["cab_type", "zone"], "left")
            kept = damping * F.coalesce("arriving", F.lit(0.0))
            # What no trip carried on is spread over all zones of the fleet.
            anew = (1 - F.sum(kept).over(fleet)) / F.count("*").over(fleet)
            shares = moved.select("cab_type", "zone", "before", (kept + anew).alias("importance"))
            last, shares = shares, shares.drop("before")
        last = last.checkpoint()
        shares = last.drop("before")
        change = last.agg(F.max(F.abs(F.col("importance") - F.col("before")))).first()[0]
        if change is None or change <= tolerance:
            break
    order = fleet.orderBy(F.desc("importance"), "zone")
    return shares.select("cab_type", F.col("zone").alias("location_id"), "importance", F.row_number().over(order).alias("rank"))
