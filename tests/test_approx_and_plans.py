"""Approximate aggregates against exact brute force, and the shape of the physical plans."""

import pandas as pd
import pytest

from cabcarbon.operators import analytics, reports
from cabcarbon.plans.landing import Landing
from tests.conftest import data_root


@pytest.fixture(scope="module")
def land(spark):
    return Landing(spark, f"{data_root()}/sf0.01")


def test_quantiles_within_rank_error(spark, land):
    enriched = land.enriched().cache()
    got = analytics.approx_co2_quantiles(enriched).toPandas()
    values = enriched.where("trip_co2_kgs IS NOT NULL").select("cab_type", "hour_of_day", "trip_co2_kgs").toPandas()
    for _, row in got.iterrows():
        xs = values[(values.cab_type == row.cab_type) & (values.hour_of_day == row.hour_of_day)].trip_co2_kgs
        n = len(xs)
        assert row.trips == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (xs < v).sum() <= (q + 0.01) * n
            assert (xs <= v).sum() >= (q - 0.01) * n
    enriched.unpersist()


def test_distinct_routes_within_five_percent(spark, land):
    clean = land.clean()
    got = analytics.approx_distinct_routes(clean).toPandas()
    pdf = clean.select("cab_type", "pickup_ts", "pu_location_id", "do_location_id").toPandas()
    pdf["pickup_year"] = pd.to_datetime(pdf.pickup_ts).dt.year
    pdf["route"] = pdf.pu_location_id.astype(str) + "-" + pdf.do_location_id.astype(str)
    exact = pdf.groupby(["cab_type", "pickup_year"]).agg(trips=("route", "size"), routes=("route", "nunique"))
    assert len(got) == len(exact)
    for _, row in got.iterrows():
        e = exact.loc[(row.cab_type, row.pickup_year)]
        assert row.trips == e.trips
        assert row.routes <= row.trips
        assert abs(row.routes - e.routes) <= 0.05 * e.routes


def _plan(df):
    """The executed (final adaptive) physical plan, in the formatted explain text."""
    import contextlib
    import io

    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _final_tree(plan: str) -> str:
    """The operator tree of the final adaptive plan, without the initial plan."""
    return plan.split("== Initial Plan ==")[0]


def test_clean_is_one_shuffle_with_pushed_filters(spark, land):
    plan = _plan(land.clean())
    assert _final_tree(plan).count("Exchange (") == 1
    assert "PushedFilters" in plan and "GreaterThan(trip_distance,0.0)" in plan


def test_reports_have_no_cartesian_product_and_broadcast_factors(spark, land):
    enriched = land.enriched()
    for df in (reports.emissions_report(enriched), reports.largest_trip_detail(enriched),
               analytics.top_routes_by_co2(enriched)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, land):
    plan = _plan(land.raw().select("cab_type", "trip_distance"))
    assert "fare_amount" not in plan and "tip_amount" not in plan


def test_emissions_report_equals_separate_reports(spark, land):
    enriched = land.enriched().cache()
    long = {(r.report, r.cab_type, r.bucket): r.value for r in reports.emissions_report(enriched).collect()}
    for r in reports.largest_trip(enriched).collect():
        assert long[("largest_trip", r.cab_type, None)] == pytest.approx(r.max_co2)
    for period, col in reports.PERIODS.items():
        for r in reports.heavy_light(enriched, period).collect():
            assert long[(period, r.cab_type, r[col])] == pytest.approx(r.avg_co2)
    totals = reports.monthly_totals(enriched).collect()
    for r in totals:
        assert long[("monthly_totals", r.cab_type, r.month_of_year)] == pytest.approx(r.total_co2)
    assert len(long) == 2 + sum(reports.heavy_light(enriched, p).count() for p in reports.PERIODS) + len(totals)
    enriched.unpersist()


def test_empty_fleet_still_has_largest_trip_row(spark, land):
    yellow_only = land.enriched().where("cab_type = 'YELLOW'")
    got = {r.cab_type: r.max_co2 for r in reports.largest_trip(yellow_only).collect()}
    assert got["GREEN"] is None and got["YELLOW"] is not None
    report = reports.emissions_report(yellow_only).collect()
    green = [r for r in report if r.cab_type == "GREEN"]
    assert [(r.report, r.bucket, r.value) for r in green] == [("largest_trip", None, None)]


def test_monthly_totals_add_up(spark, land):
    enriched = land.enriched()
    per_fleet = {r.cab_type: r.total for r in enriched.groupBy("cab_type").agg({"trip_co2_kgs": "sum"})
                 .withColumnRenamed("sum(trip_co2_kgs)", "total").collect()}
    for cab in per_fleet:
        s = sum(r.total_co2 for r in reports.monthly_totals(enriched).collect() if r.cab_type == cab)
        assert s == pytest.approx(per_fleet[cab])


def test_cleaning_is_idempotent(spark, land):
    from cabcarbon.operators.cleaning import clean_trips

    once = land.clean()
    again = clean_trips(once.withColumn("source_year", once.pickup_ts.cast("date")).withColumn("source_month", once.pickup_ts.cast("date")))
    assert once.count() == again.count()


def test_configure_for_scale_sizes_shuffles(spark):
    from cabcarbon.session import MAX_SHUFFLE_PARTITIONS, configure_for_scale

    keep = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        applied = configure_for_scale(spark, 100 * 1024**4)
        # about 50,000 partitions of pruned columns, held at the workable maximum
        assert int(applied["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
        assert int(configure_for_scale(spark, 10 * 1024**4)["spark.sql.shuffle.partitions"]) == 5120
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)


def test_reports_share_stored_clean_trips(spark, tmp_path):
    """Reports do not remove repeated trips again, and a replaced trip file is noticed."""
    from cabcarbon.plans import jobs

    for name in ("yellow_trips", "green_trips", "vehicle_emissions"):
        spark.read.parquet(f"{data_root()}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    series = jobs.monthly_co2_series(spark, str(tmp_path))
    plan = _plan(series)
    tree = _final_tree(plan)
    assert tree.count("Exchange (") - tree.count("BroadcastExchange (") == 1 and "shared_clean_trips" in plan
    first = jobs.co2_by_pickup_zone(spark, str(tmp_path))
    assert first.inputFiles() and set(first.inputFiles()) == set(series.inputFiles())
    lazy = analytics.monthly_co2_series(Landing(spark, str(tmp_path)).enriched())
    assert {tuple(r)[:4] for r in series.collect()} == {tuple(r)[:4] for r in lazy.collect()}

    trips = series.agg({"trips": "sum"}).first()[0]
    yellow = spark.read.parquet(f"{data_root()}/sf0.001/yellow_trips.parquet")
    yellow.where("VendorID = 1").write.mode("overwrite").parquet(f"{tmp_path}/yellow_trips.parquet")
    assert 0 < jobs.monthly_co2_series(spark, str(tmp_path)).agg({"trips": "sum"}).first()[0] < trips
