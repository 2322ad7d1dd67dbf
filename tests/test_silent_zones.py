"""Alarms for zones without trips, on small made-up trips that arrive in two waves."""

import datetime as dt

from cabcarbon.fleets import RAW_SCHEMA
from cabcarbon.session import new_work_dir
from cabcarbon.streaming import streams
from cabcarbon.streaming.silent_zones import start_silent_zones_stream

START = dt.datetime(2024, 1, 1, 23, 30)


def _trips(zone, days, year=None):
    """A trip on each of the days since the start; ``year`` moves the pickup but not the file's month."""
    rows = []
    for day in days:
        at = START + dt.timedelta(days=day)
        pickup = at.replace(year=year) if year else at
        rows.append(("GREEN", pickup, pickup, 1.0, 1.0, 1.0, 1.0, zone, 1, at.year, at.month))
    return rows


def test_zones_are_reported_once_each_time_they_fall_silent(spark, any_zone):
    work = new_work_dir(spark, "test_silent_zones")
    waves = [
        # Zone 1 never rests; zone 2 pauses for 11 days, then for 10; zone 3 stops early; a clock runs ahead in zone 4.
        _trips(1, range(0, 60)) + _trips(2, [0, 11, 21, 55]) + _trips(3, [5, 5, 4]) + _trips(None, [1]) + _trips(4, [58]) + _trips(4, [58], 2090),
        # Zone 3 comes back and stops again; zone 2 goes on in time; zone 5 ends too near the end to tell.
        _trips(1, range(60, 100)) + _trips(2, range(60, 100, 10)) + _trips(3, [70]) + _trips(5, [88]),
    ]
    for wave in waves:
        spark.createDataFrame(wave, RAW_SCHEMA).write.mode("append").parquet(f"{work}/raw")
        streams.run_to_end(start_silent_zones_stream(spark, f"{work}/raw", f"{work}/alarms", f"{work}/ck", quiet_days=10, late_days=3))
    found = sorted((r.pu_location_id, (r.last_trip_date - START.date()).days) for r in spark.read.parquet(f"{work}/alarms").collect())
    assert found == [(2, 0), (2, 21), (3, 5), (3, 70), (4, 58)]
