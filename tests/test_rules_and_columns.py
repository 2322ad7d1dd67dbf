"""Cleaning rules and trip columns on hand-worked edge rows, in two session time zones."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cabcarbon.fleets import CLEAN_SCHEMA, LOOKUP_SCHEMA, RAW_SCHEMA
from cabcarbon.functions.rules import SECONDS_RULES
from cabcarbon.operators import cleaning, enrich, reports
from cabcarbon.plans.tables import read_table, replace_table
from tests.conftest import EDGE_ROWS, LOOKUP_ROWS, raw_rows, ts

# id -> (co2 kg, mph, hour, weekday, ISO week, month) worked out by hand.
EXPECTED = {
    1: (3.8, 20.0, 0, 0, 1, 1),
    3: (3.5, 20.0, 0, 0, 1, 1),
    8: (38.0, 50.0, 5, 4, 9, 2),
    11: (18.62, 2.0, 10, 1, 1, 1),
    13: (9.12, 1.0, 10, 1, 1, 1),
    14: (0.7, None, 12, 5, 53, 1),
    15: (1.4, None, 8, 1, 1, 12),
    17: (2.1, 6.0, 1, 0, 10, 3),
    18: (1.9, 10.0, 23, 2, 1, 12),
}


def _by_pickup_and_miles(rows):
    return {(r.cab_type, r.pickup_ts, r.trip_distance): r for r in rows}


def test_clean_keeps_the_expected_rows(spark, edge_raw, any_zone):
    clean = cleaning.clean_trips(edge_raw).collect()
    assert len(clean) == 9
    assert sum(r.cab_type == "YELLOW" for r in clean) == 5
    assert sum(r.cab_type == "GREEN" for r in clean) == 4


def test_seconds_rule_drops_the_long_trip_only(spark, edge_raw, any_zone):
    hours = {tuple(r) for r in cleaning.clean_trips(edge_raw).collect()}
    seconds = {tuple(r) for r in cleaning.clean_trips(edge_raw, SECONDS_RULES).collect()}
    assert len(seconds) == 8
    assert seconds <= hours
    (dropped,) = hours - seconds
    assert dropped[1] == ts("2024-01-01 10:00:00") and dropped[4] == 49.0


def test_enriched_values(spark, edge_raw, any_zone):
    lookup = spark.createDataFrame(LOOKUP_ROWS, LOOKUP_SCHEMA)
    rows = enrich.enrich_trips(cleaning.clean_trips(edge_raw), lookup).collect()
    got = _by_pickup_and_miles(rows)
    from tests.conftest import EDGE_ROWS

    for _id, cab, pu, _do, _pax, miles in EDGE_ROWS:
        if _id not in EXPECTED:
            continue
        r = got[(cab, ts(pu), miles)]
        co2, mph, hour, dow, week, month = EXPECTED[_id]
        assert math.isclose(r.trip_co2_kgs, co2, rel_tol=1e-12)
        assert (r.avg_mph is None) if mph is None else math.isclose(r.avg_mph, mph, rel_tol=1e-12)
        assert (r.hour_of_day, r.day_of_week, r.week_of_year, r.month_of_year) == (hour, dow, week, month)


def test_violation_counts_raw_and_clean(spark, edge_raw, any_zone):
    raw = edge_raw
    out = {
        (r.stage, r.cab_type, r.check_name): r.violations
        for r in cleaning.quality_violations(raw, cleaning.clean_trips(raw)).collect()
    }
    assert len(out) == 16
    assert out[("raw", "YELLOW", "zero_passengers")] == 1
    assert out[("raw", "YELLOW", "zero_distance")] == 1
    assert out[("raw", "YELLOW", "long_distance")] == 2
    assert out[("raw", "YELLOW", "long_duration")] == 1
    assert all(v == 0 for (stage, cab, _), v in out.items() if stage == "clean" or cab == "GREEN")


def test_largest_trip_and_monthly_totals(spark, edge_raw, any_zone):
    lookup = spark.createDataFrame(LOOKUP_ROWS, LOOKUP_SCHEMA)
    enriched = enrich.enrich_trips(cleaning.clean_trips(edge_raw), lookup)
    largest = {r.cab_type: r.max_co2 for r in reports.largest_trip(enriched).collect()}
    assert largest == pytest.approx({"YELLOW": 38.0, "GREEN": 3.5})
    totals = [(r.cab_type, r.month_of_year, r.total_co2) for r in reports.monthly_totals(enriched).collect()]
    expected = [("GREEN", 1, 4.2), ("GREEN", 3, 2.1), ("GREEN", 12, 1.4),
                ("YELLOW", 1, 31.54), ("YELLOW", 2, 38.0), ("YELLOW", 12, 1.9)]
    assert [t[:2] for t in totals] == [e[:2] for e in expected]
    for t, e in zip(totals, expected):
        assert math.isclose(t[2], e[2], rel_tol=1e-12)


def test_reject_reasons_follow_rule_order(spark, edge_raw):
    reasons = {r.reason: r.rows for r in
               cleaning.rejected_rows_by_rule(edge_raw).groupBy("reason").agg(F.sum("rows").alias("rows")).collect()}
    # passengers: ids 4, 5; distance: 6, 7, 9, 10; duration: 12, 16.
    assert reasons == {"passengers": 2, "distance": 4, "duration": 2}


def test_quarantine_adds_up(spark, edge_raw):
    rejected = cleaning.quarantine_rejected_trips(edge_raw)
    counts = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert counts == {"passengers": 2, "distance": 4, "duration": 2, "duplicate": 1}
    assert edge_raw.count() == cleaning.clean_trips(edge_raw).count() + rejected.count()


def test_quarantine_spreads_a_hot_duplicate(spark):
    from cabcarbon.fleets import RAW_SCHEMA

    # One trip repeated many times across two files, made up for the test.
    row = ("YELLOW", ts("2024-01-07 00:00:00"), ts("2024-01-07 00:30:00"), 1.0, 3.0, 10.0, 12.0, 1, 2)
    rows = [row + (2024, 1)] * 500 + [row + (2024, 2)] * 300
    raw = spark.createDataFrame(rows, RAW_SCHEMA).repartition(7)
    rejected = cleaning.quarantine_rejected_trips(raw)
    got = {(r.source_month, r.reason): r["count"] for r in rejected.groupBy("source_month", "reason").count().collect()}
    assert sum(got.values()) == 799
    assert got[(2, "duplicate")] == 300


def test_unknown_fleet_is_rejected():
    from cabcarbon.fleets import fleet

    with pytest.raises(ValueError):
        fleet("blue")


def test_period_labels(spark):
    from cabcarbon.functions.trip_columns import period_label

    df = spark.createDataFrame(
        [("hour", 0), ("hour", 23), ("day", 0), ("day", 6), ("week", 53), ("month", 1), ("month", 12)],
        "period string, bucket bigint",
    )
    got = [r.label for r in df.select(period_label("period", "bucket").alias("label")).collect()]
    assert got == ["1", "24", "Sun", "Sat", "53", "Jan", "Dec"]


def test_one_trip_copied_often_is_spread_over_tasks(spark):
    copies = spark.createDataFrame(raw_rows(EDGE_ROWS[:1]), RAW_SCHEMA).crossJoin(spark.range(60_000)).drop("id")
    rejected = cleaning.quarantine_rejected_trips(copies)
    per_task = rejected.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == 59_999
    assert len(per_task) > 1


def test_quarantine_without_rejected_rows_is_empty(spark, tmp_path):
    clean = spark.createDataFrame(raw_rows(EDGE_ROWS[:1]), RAW_SCHEMA)
    rejected = cleaning.quarantine_rejected_trips(clean)
    replace_table(rejected, str(tmp_path / "q"), partition_by=["cab_type", "reason"], name="q")
    assert read_table(spark, str(tmp_path / "q"), rejected.schema).collect() == []


def test_zone_pairs_with_implausible_speed(spark):
    from cabcarbon.operators.analytics import zone_pair_speed_outliers

    # Made-up trips: (zones, minutes, miles).  Pair (1, 2) is too fast by the mean of its speeds, though not by miles per
    # hour driven; (2, 1) is another pair; speeds of exactly 1 and 65 are plausible; (9, 9) has no speed at all.
    trips = [(1, 2, 1, 2.0), (1, 2, 60, 12.0), (1, 2, 0, 5.0), (2, 1, 60, 12.0), (3, 3, 60, 1.0), (4, 5, 60, 65.0),
             (6, 7, 60, 0.5), (None, 7, 1, 50.0), (9, 9, 0, 9.0)]
    start = dt.datetime(2024, 5, 1, 9)
    rows = [("GREEN", start, start + dt.timedelta(minutes=m), 1.0, d, 1.0, 1.0, a, b) for a, b, m, d in trips]
    got = zone_pair_speed_outliers(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    assert {(r.pu_location_id, r.do_location_id, r.trips, r.timed_trips, round(r.mean_mph, 6)) for r in got} == {
        (1, 2, 3, 2, 66.0), (6, 7, 1, 1, 0.5), (None, 7, 1, 1, 3000.0),
    }
