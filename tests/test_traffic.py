"""Trips that meet in time and place, on small made-up trips against plain versions that compare all pairs."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cabcarbon.fleets import CLEAN_SCHEMA, LOOKUP_SCHEMA
from cabcarbon.operators import traffic
from tests.conftest import LOOKUP_ROWS

MIDNIGHT = dt.datetime(2024, 3, 10)


def trips(seed, n, zones, spread_minutes, step_seconds=60):
    """Distinct trips around midnight, many of them at the same instants."""
    rng, rows = random.Random(seed), set()
    for _ in range(n):
        start = MIDNIGHT + dt.timedelta(seconds=step_seconds * rng.randint(-spread_minutes, spread_minutes))
        stop = start + dt.timedelta(minutes=rng.choice([-3, 0, 1, 5, 14, 15, 16, 200, 1470]))
        riders, miles = rng.choice([1.0, 1.0, 2.0, 2.5, 3.0, 6.0, float("nan")]), rng.choice([1.0, 2.0])
        rows.add((rng.choice(["YELLOW", "GREEN"]), start, stop, riders, miles, 1.0, rng.choice([1.0, 2.0]),
                  rng.choice(zones), rng.choice(zones)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("seed, n, spread", [(1, 300, 40), (2, 300, 6), (3, 60, 300)])
def test_shared_rides_equal_comparing_all_pairs(spark, any_zone, seed, n, spread):
    rows = trips(seed, n, [1, 2, None], spread)
    expected = defaultdict(Counter)
    for i, t in enumerate(rows):
        near = [
            o for j, o in enumerate(rows)
            if i != j and o[0] == t[0] and o[7:] == t[7:] and None not in t[7:] and abs(o[1] - t[1]) <= dt.timedelta(minutes=5)
            and o[3] + t[3] <= 4 and (o[1], o[2], o[4]) != (t[1], t[2], t[4])
        ]
        expected[t[0], t[1].hour].update(trips=1, shareable=bool(near), miles=t[4] if near else 0)
    found = traffic.shared_ride_potential(
        spark.createDataFrame(rows, CLEAN_SCHEMA), spark.createDataFrame(LOOKUP_ROWS, LOOKUP_SCHEMA)
    )
    grams = {"YELLOW": 380, "GREEN": 350}
    got = {(r.cab_type, r.hour_of_day): (r.trips, r.shareable_trips, r.shareable_co2) for r in found.collect()}
    assert got == {
        key: (c["trips"], c["shareable"], pytest.approx(c["miles"] * grams[key[0]] / 1000) if c["shareable"] else None)
        for key, c in expected.items()
    }


def most_served(cabs, pickups, wait):
    """Largest number of pickups that get a cab each, by augmenting paths."""
    taken = {}

    def place(pickup, seen):
        for cab, end in enumerate(cabs):
            if cab not in seen and dt.timedelta(0) <= pickups[pickup] - end <= wait:
                seen.add(cab)
                if cab not in taken or place(taken[cab], seen):
                    taken[cab] = pickup
                    return True
        return False

    return sum(place(i, set()) for i in range(len(pickups)))


@pytest.mark.parametrize("seed, n, spread", [(4, 250, 60), (5, 250, 15), (6, 200, 2000), (7, 40, 4)])
def test_waiting_cabs_serve_as_many_pickups_as_can_be(spark, any_zone, seed, n, spread):
    rows = [r for r in trips(seed, n, [1, 2, None], spread)]
    timed = [r for r in rows if r[2] > r[1]]
    expected = {}
    for key in {(r[0], r[7]) for r in timed}:
        starts = [r[1] for r in timed if (r[0], r[7]) == key]
        ends = [r[2] for r in timed if (r[0], r[8]) == key and key[1] is not None]
        served = most_served(ends, starts, dt.timedelta(minutes=15))
        expected[key] = (len(starts), served, len(starts) - served)
    found = traffic.empty_cab_arrivals(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected


def test_trips_under_way_over_midnight(spark):
    def trip(start, stop):
        times = [MIDNIGHT + dt.timedelta(minutes=m) for m in (start, stop)]
        return ("GREEN", *times, 1.0, float(stop + 100), 1.0, 1.0, 1, 1)

    # Two trips are carried over midnight, one ends there; later one ends just when another starts.
    rows = [trip(-60, 30), trip(-30, 20), trip(-10, 0), trip(20, 25), trip(40, 40), trip(50, 45)]
    found = traffic.peak_trips_under_way(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    assert {tuple(r[1:]) for r in found} == {
        (dt.date(2024, 3, 9), 3, MIDNIGHT - dt.timedelta(minutes=10)), (dt.date(2024, 3, 10), 2, MIDNIGHT),
    }


def test_no_trips(spark):
    empty, lookup = spark.createDataFrame([], CLEAN_SCHEMA), spark.createDataFrame(LOOKUP_ROWS, LOOKUP_SCHEMA)
    assert traffic.shared_ride_potential(empty, lookup).count() == 0
    assert traffic.peak_trips_under_way(empty).count() == 0
    assert traffic.empty_cab_arrivals(empty).count() == 0
