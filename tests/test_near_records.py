"""Linking records of one ride, on small made-up trips and links against plain versions."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from cabcarbon.fleets import CLEAN_SCHEMA, LOOKUP_SCHEMA
from cabcarbon.operators import near_records
from cabcarbon.operators.linking import BUSY_ROWS, connected_components
from cabcarbon.operators.near_records import near_identical_rides
from tests.conftest import LOOKUP_ROWS

NOON = dt.datetime(2024, 3, 10, 12)


def plain_components(pairs):
    """Every node's smallest reachable node, by spreading it until nothing changes."""
    least = {n: n for pair in pairs for n in pair}
    while True:
        before = dict(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


@pytest.mark.parametrize("busy_rows", [1, 50, BUSY_ROWS])
def test_components_with_busy_nodes(spark, busy_rows):
    rng = random.Random(busy_rows)
    pairs = [(700, n) for n in range(600, 800) if n != 700]  # one node holds most of the links
    pairs += [(rng.randrange(300), rng.randrange(300)) for _ in range(130)]
    pairs += [(n, n + 1) for n in range(400, 440)]
    found = connected_components(spark.createDataFrame(pairs + pairs[:9], "a long, b long"), "a", "b", busy_rows).collect()
    linked = [p for p in pairs if p[0] != p[1]]
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == plain_components(linked)


@pytest.mark.parametrize("seed, zones", [(1, [1]), (2, [1, 2, None])])
def test_near_identical_rides_equal_comparing_all_pairs(spark, any_zone, seed, zones):
    rng, rows = random.Random(seed), set()
    for _ in range(500):
        start = NOON + dt.timedelta(seconds=rng.choice([0, 30, 60, 61, 150, 400]))
        stop = start + dt.timedelta(seconds=rng.choice([600, 630, 690, 900]))
        rows.add((rng.choice(["YELLOW", "GREEN"]), start, stop, 1.0, rng.choice([1.0, 1.0625, 1.25, 3.0, 3.5]), 1.0,
                  rng.choice([1.0, 2.0]), rng.choice(zones), rng.choice(zones)))
    rows = sorted(rows, key=str)
    rows = rng.sample(rows, len(rows) // 2)

    copies = defaultdict(int)
    for r in rows:
        if None not in r[7:]:
            copies[r[0], r[7], r[8], r[1], r[2], r[4]] += 1

    def near(a, b):
        differing = [i for i in (3, 4, 5) if a[i] != b[i]]
        if a[:3] != b[:3] or len(differing) != 1:
            return False
        gap = abs(a[differing[0]] - b[differing[0]])
        return gap <= (0.1 if differing == [5] else dt.timedelta(seconds=60))

    rides = defaultdict(list)
    for node, first in plain_components([(a, b) for a in copies for b in copies if near(a, b)]).items():
        rides[first].append(node)
    grams = {"YELLOW": 380, "GREEN": 350}
    expected = set()
    for group in rides.values():
        miles = [n[5] for n in group for _ in range(copies[n])]
        excess = (sum(miles) - max(miles)) * grams[group[0][0]] / 1000
        expected.add((*group[0][:3], len(group), len(miles), min(n[3] for n in group), max(n[4] for n in group),
                      min(miles), max(miles), round(excess, 6)))
    found = near_identical_rides(spark.createDataFrame(rows, CLEAN_SCHEMA), spark.createDataFrame(LOOKUP_ROWS, LOOKUP_SCHEMA))
    got = [(*r[:-1], round(r.excess_co2, 6)) for r in found.collect()]
    assert len(got) == len(rides) > 3 and set(got) == expected


def test_no_records(spark):
    empty, lookup = spark.createDataFrame([], CLEAN_SCHEMA), spark.createDataFrame(LOOKUP_ROWS, LOOKUP_SCHEMA)
    assert near_identical_rides(empty, lookup).count() == 0


def test_near_records_are_found_with_two_shuffles(spark, monkeypatch):
    plans = []

    def linked(links, a, b):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links, a, b)

    monkeypatch.setattr(near_records, "connected_components", linked)
    trips = [("YELLOW", NOON, NOON + dt.timedelta(minutes=30), 1.0, 2 + i / 20, 10.0, 12.0, 1, 2) for i in range(3)]
    clean, lookup = spark.createDataFrame(trips, CLEAN_SCHEMA), spark.createDataFrame(LOOKUP_ROWS, LOOKUP_SCHEMA)
    found = near_identical_rides(clean, lookup).first()
    assert (found.versions, found.records) == (3, 3)
    assert plans[0].count("Exchange hashpartitioning") == 2
