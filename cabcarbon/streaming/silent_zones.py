"""An alarm for pickup zones that stop producing trips while others go on."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cabcarbon.fleets import RAW_SCHEMA
from cabcarbon.streaming.streams import triggered, use_rocksdb_state

ZONE = ("cab_type", "pu_location_id")
_DAY_MS = 86_400_000


def _silences(quiet_days: int):
    """State function over the days with trips of one zone; its state is the last of them."""

    def run(zone: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        silent = []
        if state.hasTimedOut:
            silent.append(last)
            state.remove()
        else:
            for day in sorted({int(day) for batch in batches for day in batch["day"]}):
                if last is not None and day - last > quiet_days:
                    silent.append(last)
                last = day if last is None else max(last, day)
            state.update((last,))
            state.setTimeoutTimestamp(max((last + quiet_days + 1) * _DAY_MS, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"cab_type": zone[0], "pu_location_id": zone[1], "last_day": silent})

    return run


def silent_zones(raw: DataFrame, quiet_days: int = 30, late_days: int = 7) -> DataFrame:
    """``(cab_type, pu_location_id, last_trip_date)`` of a stream of raw trips, once for each time a zone falls silent.

    A zone is silent if more than ``quiet_days`` days follow its last trip before its next one, or before the
    latest trip of any zone less ``late_days``, the time by which trips may arrive late.  A zone that comes back can fall
    silent again.  NULL zones are not watched.  Trips picked up outside the month of their file do not
    count, since a single clock set to a future year would silence every zone.

    Only one row per zone and day reaches the zone's state, so a busy zone costs no more than others.
    """
    pickup = F.col("pickup_ts")
    in_month = (F.year(pickup) == F.col("source_year")) & (F.month(pickup) == F.col("source_month"))
    day = F.unix_date(F.to_date(pickup))
    days = (
        raw.where(in_month & F.col("pu_location_id").isNotNull())
        .select(*ZONE, day.alias("day"), F.timestamp_seconds(day * F.lit(86_400).cast("long")).alias("at"))
        .withWatermark("at", f"{late_days} days")
        .dropDuplicates([*ZONE, "day", "at"])
    )
    found = days.groupBy(*ZONE).applyInPandasWithState(
        _silences(quiet_days), "cab_type string, pu_location_id long, last_day int", "last_day int", "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return found.select(*ZONE, F.date_from_unix_date("last_day").alias("last_trip_date"))


def start_silent_zones_stream(
    spark: SparkSession,
    raw_table_path: str,
    alarms_path: str,
    checkpoint_path: str,
    quiet_days: int = 30,
    late_days: int = 7,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append an alarm to the table at ``alarms_path`` whenever a zone of the raw table falls silent."""
    use_rocksdb_state(spark)
    raw = spark.readStream.schema(RAW_SCHEMA).option("ignoreMissingFiles", "true").parquet(raw_table_path)
    writer = silent_zones(raw, quiet_days, late_days).writeStream.format("parquet").outputMode("append")
    return triggered(writer.option("checkpointLocation", checkpoint_path), available_now, interval).start(alarms_path)
