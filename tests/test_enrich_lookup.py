"""Factor lookup cases: missing, repeated, changed and near-copy labels; the salted fallback."""

import pytest
from pyspark.sql import functions as F

from cabcarbon.fleets import LOOKUP_SCHEMA
from cabcarbon.operators import cleaning, enrich

YELLOW = ("yellow_taxi", "gasoline", 24, 31, 380, 2017)
GREEN = ("green_taxi", "gasoline", 27, 35, 350, 2018)


def _enriched(spark, edge_raw, rows, **kw):
    lookup = spark.createDataFrame(rows, LOOKUP_SCHEMA)
    return enrich.enrich_trips(cleaning.clean_trips(edge_raw), lookup, **kw)


def test_missing_factor_keeps_trips_with_null(spark, edge_raw):
    out = _enriched(spark, edge_raw, [YELLOW]).where("cab_type = 'GREEN'").collect()
    assert len(out) == 4 and all(r.trip_co2_kgs is None for r in out)


def test_repeated_factor_doubles_rows(spark, edge_raw):
    out = _enriched(spark, edge_raw, [YELLOW, YELLOW, GREEN])
    assert out.where("cab_type = 'YELLOW'").count() == 10
    assert out.where("cab_type = 'GREEN'").count() == 4


def test_changed_factor_scales_co2(spark, edge_raw):
    base = _enriched(spark, edge_raw, [YELLOW, GREEN]).where("cab_type = 'YELLOW'").agg(F.sum("trip_co2_kgs")).first()[0]
    double = (_enriched(spark, edge_raw, [YELLOW[:4] + (760, 2017), GREEN])
              .where("cab_type = 'YELLOW'").agg(F.sum("trip_co2_kgs")).first()[0])
    assert double == pytest.approx(2 * base)


def test_salted_join_gives_the_same_rows(spark, edge_raw):
    rows = [YELLOW, YELLOW, GREEN]
    a = sorted(tuple(r) for r in _enriched(spark, edge_raw, rows).collect())
    b = sorted(tuple(r) for r in _enriched(spark, edge_raw, rows, max_broadcast_rows=0).collect())
    assert a == b


def test_broadcast_join_on_fleet_key(spark, edge_raw):
    plan = _enriched(spark, edge_raw, [YELLOW, GREEN])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastHashJoin" in plan.replace("AdaptiveSparkPlan", "")
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_check_emission_factors_statuses(spark):
    # Lookup rows made up for the test: a repeated yellow label, its near
    # copy, and a green row with a NULL factor.
    rows = [YELLOW, YELLOW, (" YELLOW_TAXI", None, None, None, 1, None),
            ("green_taxi", "gasoline", None, None, None, None)]
    out = {r.cab_type: r for r in enrich.check_emission_factors(spark.createDataFrame(rows, LOOKUP_SCHEMA)).collect()}
    assert (out["YELLOW"].exact_rows, out["YELLOW"].near_rows, out["YELLOW"].status) == (2, 1, "repeated")
    assert out["YELLOW"].co2_grams_per_mile is None
    assert (out["GREEN"].exact_rows, out["GREEN"].status) == (1, "invalid")
    only_green = {r.cab_type: r.status for r in
                  enrich.check_emission_factors(spark.createDataFrame([GREEN[:4] + (0, 2018)], LOOKUP_SCHEMA)).collect()}
    assert only_green == {"YELLOW": "missing", "GREEN": "ok"}
