"""Zone importance, exact quantiles and stored route sketches, on small made-up trips against plain versions."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from cabcarbon.fleets import CLEAN_SCHEMA, RAW_SCHEMA
from cabcarbon.operators.quantiles import exact_quantiles
from cabcarbon.operators.zone_flows import zone_importance
from cabcarbon.plans.route_sketches import add_to_route_sketches, yearly_distinct_routes

NOON = dt.datetime(2024, 2, 1, 12)


def test_quantiles_equal_sorting(spark):
    rng = random.Random(1)
    groups = {
        "a": [rng.gauss(0, 1e-9) for _ in range(2000)] + [7.5] * 3000,
        "b": [rng.choice([-1.7e308, 1.7e308, 0.0, 5e-324]) for _ in range(99)],
        "c": [3.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("a", None), ("a", float("nan")), ("d", None)]
    shares = (0.0, 0.1, 0.5, 0.999, 1.0)
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", shares)
    expected = {(g, q): sorted(v)[max(1, math.ceil(len(v) * q)) - 1] for g, v in groups.items() for q in shares}
    assert {(r.g, r.q): r.v for r in found.collect()} == expected


def test_importance_equals_the_eigenvector(spark):
    rng = random.Random(2)
    pairs = [(rng.choice([1, 1, 1, 2, 3, 4]), rng.choice([1, 2, 3, 4, 5, None])) for _ in range(400)]  # no trip leaves zone 5
    rows = [("GREEN", NOON, NOON, 1.0, 1.0, 1.0, float(i), a, b) for i, (a, b) in enumerate(pairs)]
    flow = np.zeros((5, 5))
    for a, b in pairs:
        if b:
            flow[b - 1, a - 1] += 1
    flow = np.where(flow.sum(0) > 0, flow / np.maximum(flow.sum(0), 1), 0.2)
    values, vectors = np.linalg.eig(0.85 * flow + 0.15 / 5)
    best = np.abs(vectors[:, np.argmax(values.real)].real)
    found = zone_importance(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    assert {r.location_id: r.importance for r in found} == pytest.approx(dict(enumerate(best / best.sum(), 1)), abs=1e-7)
    assert [r.location_id for r in sorted(found, key=lambda r: r["rank"])] == [int(i) + 1 for i in np.argsort(-best)]
    assert zone_importance(spark.createDataFrame([], CLEAN_SCHEMA)).count() == 0


def test_sketches_take_in_new_months(spark, tmp_path):
    def trips(month, zones, year=2024):
        start = dt.datetime(year, month, 3, 8)
        return [("GREEN", start, start, 1.0, 1.0, 1.0, 1.0, a, b, year, month) for a in zones for b in [*zones, None]]

    path = str(tmp_path / "sketches")
    batches = [trips(1, range(20)) + trips(2, range(10)), trips(2, range(30)) + trips(1, range(3), 2023), trips(2, range(30))]
    for batch in batches:
        add_to_route_sketches(spark, path, spark.createDataFrame(batch, RAW_SCHEMA))
        found = {r.pickup_year: r.distinct_routes for r in yearly_distinct_routes(spark, path).collect()}
    assert found == {2023: 12, 2024: pytest.approx(30 * 31, rel=0.03)}
