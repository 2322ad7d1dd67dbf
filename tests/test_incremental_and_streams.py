"""Incremental loads, the clean-table merge, the whole run and the streams on small made-up inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cabcarbon.fleets import CLEAN_SCHEMA, ENRICHED_SCHEMA, RAW_SCHEMA
from cabcarbon.operators import cleaning
from cabcarbon.plans import incremental, jobs
from cabcarbon.plans.tables import append_partitions, read_table
from cabcarbon.session import new_work_dir
from cabcarbon.sources.trips import RecordTableSource
from cabcarbon.streaming import streams
from tests.conftest import data_root

LISTING_SCHEMA = "object_key string, fleet string, size_bytes bigint, last_modified timestamp_ntz, etag string"
T0 = dt.datetime(2025, 1, 1)


def _records(spark, folder, fleet, months):
    """A tiny record table for one fleet, made up for the test: two rows per month, one repeated."""
    rows = []
    for y, m in months:
        pu = dt.datetime(y, m, 3, 8, 0)
        for k in range(2):
            rows.append((pu, pu + dt.timedelta(minutes=15), 1.0, 2.0 + k, 9.0, 11.0, 5, 6,
                         f"{fleet}_tripdata_{y:04d}-{m:02d}.parquet"))
        rows.append(rows[-1])
    cols = ("tpep" if fleet == "yellow" else "lpep")
    schema = (f"{cols}_pickup_datetime timestamp_ntz, {cols}_dropoff_datetime timestamp_ntz, passenger_count double, "
              "trip_distance double, fare_amount double, total_amount double, PULocationID bigint, "
              "DOLocationID bigint, source_file string")
    path = f"{folder}/{fleet}_trips.parquet"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
    return path


def _listing(spark, keys):
    return spark.createDataFrame([(k, None, 1, T0, "x") for k in keys], LISTING_SCHEMA)


def test_ingest_new_months_only_once(spark):
    work = new_work_dir(spark, "test_ingest")
    months = [(2024, 1), (2024, 2), (2024, 3)]
    src = RecordTableSource(spark, {"yellow": _records(spark, work, "yellow", months)})
    raw_path = f"{work}/raw"
    jobs.store_raw_trips(src.read_files("yellow", ["yellow_tripdata_2024-01.parquet"]), raw_path)
    keys = [f"raw/yellow_tripdata_2024-{m:02d}.parquet" for m in (1, 2, 3)] + ["raw/Yellow_tripdata_2024-04.parquet"]
    listing = _listing(spark, keys)
    before = {tuple(r) for r in read_table(spark, raw_path, RAW_SCHEMA).where("source_month = 1").collect()}
    first = incremental.ingest_new_months(spark, src, listing, raw_path, fleets=["yellow"], first_year=2024, last_year=2024)
    assert first["rows"] == 6 and len(first["months"]) == 2
    second = incremental.ingest_new_months(spark, src, listing, raw_path, fleets=["yellow"], first_year=2024, last_year=2024)
    assert second == {"months": [], "rows": 0}
    table = read_table(spark, raw_path, RAW_SCHEMA)
    assert table.count() == 9
    assert {tuple(r) for r in table.where("source_month = 1").collect()} == before


def test_merge_clean_trips_inserts_only_new_valid_trips(spark, edge_raw):
    work = new_work_dir(spark, "test_merge")
    clean_path = f"{work}/clean"
    old = edge_raw.where("trip_distance < 20")
    jobs.store_clean_trips(cleaning.clean_trips(old), clean_path)
    first = incremental.merge_clean_trips(spark, clean_path, edge_raw)
    again = incremental.merge_clean_trips(spark, clean_path, edge_raw)
    assert again["rows"] == 0
    merged = {tuple(r) for r in read_table(spark, clean_path, CLEAN_SCHEMA).collect()}
    assert merged == {tuple(r) for r in cleaning.clean_trips(edge_raw).collect()}
    assert first["rows"] == len(merged) - cleaning.clean_trips(old).count()


def test_merge_treats_null_as_equal(spark):
    # Two copies of a trip with a NULL zone, made up for the test.
    row = ("GREEN", dt.datetime(2024, 5, 1, 9), dt.datetime(2024, 5, 1, 9, 20), 1.0, 3.0, 10.0, 12.0, None, 4, 2024, 5)
    raw = spark.createDataFrame([row], RAW_SCHEMA)
    work = new_work_dir(spark, "test_merge_null")
    jobs.store_clean_trips(cleaning.clean_trips(raw), f"{work}/clean")
    assert incremental.merge_clean_trips(spark, f"{work}/clean", raw)["rows"] == 0


def test_resume_loads_only_unloaded_files_and_logs_them(spark):
    work = new_work_dir(spark, "test_resume")
    months = [(2024, 1), (2024, 2), (2024, 3)]
    src = RecordTableSource(spark, {"yellow": _records(spark, work, "yellow", months)})
    keys = [f"raw/yellow_tripdata_2024-{m:02d}.parquet" for m in (1, 2, 3, 4)]
    listing = _listing(spark, keys)
    # A load log made up for the test: one file created, one failed then inserted in a later run.
    log_rows = [
        (1, 1, T0, keys[0], "created", None),
        (2, 1, T0 + dt.timedelta(minutes=1), keys[1], "failed", "HTTP 404\nmore"),
        (3, 2, T0 + dt.timedelta(days=1), keys[0], "skipped", None),
        (4, 2, T0 + dt.timedelta(days=1, minutes=1), keys[1], "inserted", None),
    ]
    log_path = f"{work}/load_runs"
    spark.createDataFrame(log_rows, incremental.LOG_SCHEMA).write.parquet(log_path)
    raw_path = f"{work}/raw"
    jobs.store_raw_trips(src.read_files("yellow", [k[4:] for k in keys[:2]]), raw_path)
    added = incremental.resume_interrupted_load(spark, src, listing, log_path, raw_path, fleets=["yellow"],
                                                first_year=2024, last_year=2024)
    assert {r.source_month for r in added.collect()} == {3}
    assert added.count() == 3
    log = spark.read.parquet(log_path)
    new_entries = {r.object_key: r.action for r in log.where("run_id = 3").collect()}
    assert new_entries == {keys[2]: "inserted", keys[3]: "failed"}
    assert log.select(F.max("entry_id")).first()[0] == 6
    again = incremental.resume_interrupted_load(spark, src, listing, log_path, raw_path, fleets=["yellow"],
                                                first_year=2024, last_year=2024)
    assert again.count() == 0
    assert read_table(spark, raw_path, RAW_SCHEMA).count() == 9


def test_run_all_stages_twice_gives_the_same_report(spark):
    folder = f"{data_root()}/sf0.001"
    out = new_work_dir(spark, "test_run")
    from cabcarbon.plans.pipeline import run_all_stages

    first = sorted(tuple(r) for r in run_all_stages(spark, folder, out).collect())
    second = sorted(tuple(r) for r in run_all_stages(spark, folder, out).collect())
    assert first == second and len(first) > 0
    direct = sorted(tuple(r) for r in jobs.emissions_report(spark, folder).collect())
    assert [r[:3] for r in first] == [r[:3] for r in direct]


def test_run_stops_at_first_failing_stage(spark):
    from cabcarbon.plans.pipeline import StageFailed, run_all_stages

    out = new_work_dir(spark, "test_run_fail")
    with pytest.raises(StageFailed) as err:
        run_all_stages(spark, f"{data_root()}/sf0.001", out, allow_gaps=False)
    assert err.value.stage == "load_raw_trips"
    from cabcarbon.plans.tables import table_exists

    assert not table_exists(spark, f"{out}/clean")


def test_clean_stream_survives_restart_and_dedups_late_copies(spark, edge_raw):
    work = new_work_dir(spark, "test_stream")
    raw_path, clean_path, ck = f"{work}/raw", f"{work}/clean", f"{work}/ck"
    early = edge_raw.where("trip_distance < 20")
    jobs.store_raw_trips(early, raw_path)
    streams.run_to_end(streams.start_clean_stream(spark, raw_path, clean_path, ck))
    # Later arrivals: every row again (copies of earlier trips) with a new file month.
    late = edge_raw.withColumn("source_month", F.lit(7))
    late.write.mode("append").partitionBy("cab_type", "source_year", "source_month").parquet(raw_path)
    streams.run_to_end(streams.start_clean_stream(spark, raw_path, clean_path, ck))
    got = sorted(tuple(r) for r in read_table(spark, clean_path, CLEAN_SCHEMA).collect())
    assert got == sorted(tuple(r) for r in cleaning.clean_trips(edge_raw).collect())


def test_running_totals_stream(spark, edge_raw):
    from cabcarbon.fleets import LOOKUP_SCHEMA
    from cabcarbon.operators import enrich, reports
    from tests.conftest import LOOKUP_ROWS

    work = new_work_dir(spark, "test_totals")
    enriched = enrich.enrich_trips(cleaning.clean_trips(edge_raw), spark.createDataFrame(LOOKUP_ROWS, LOOKUP_SCHEMA))
    enriched.where("month_of_year < 3").write.parquet(f"{work}/enriched")
    streams.run_to_end(streams.start_monthly_totals_stream(spark, f"{work}/enriched", f"{work}/totals", f"{work}/ck"))
    enriched.where("month_of_year >= 3").write.mode("append").parquet(f"{work}/enriched")
    streams.run_to_end(streams.start_monthly_totals_stream(spark, f"{work}/enriched", f"{work}/totals", f"{work}/ck"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/totals").collect())
    want = sorted(tuple(r) for r in reports.monthly_totals(enriched).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want))


def test_raw_write_with_month_clustering_keeps_rows(spark, edge_raw):
    work = new_work_dir(spark, "test_cluster")
    jobs.store_raw_trips(edge_raw, f"{work}/raw", files_per_month=2)
    stored = sorted(repr(tuple(r)) for r in read_table(spark, f"{work}/raw", RAW_SCHEMA).collect())
    assert stored == sorted(repr(tuple(r)) for r in edge_raw.collect())


def _monthly_files(spark, folder, drift):
    """The sf0.001 record tables split into monthly files; ``drift`` changes column types in the files of even months."""
    for fleet in ("yellow", "green"):
        records = spark.read.parquet(f"{data_root()}/sf0.001/{fleet}_trips.parquet")
        even = F.substring("source_file", -9, 1).cast("int") % 2 == 0
        for part, types in ((records.where(~even), {}), (records.where(even), drift)):
            changed = part.select(*[F.col(c).cast(types[c]).alias(c) if c in types else c for c in part.columns])
            changed.repartition("source_file").write.mode("append").partitionBy("source_file").parquet(f"{folder}/{fleet}")


DRIFT = {"passenger_count": "bigint", "PULocationID": "int", "fare_amount": "float"}


def test_whole_run_from_monthly_files_and_csv_equals_that_from_tables(spark):
    from cabcarbon.plans.pipeline import StageFailed, run_all_stages

    work, tables = new_work_dir(spark, "test_files"), f"{data_root()}/sf0.001"
    _monthly_files(spark, f"{work}/files", {k: v for k, v in DRIFT.items() if k != "fare_amount"})
    factors = spark.read.parquet(f"{tables}/vehicle_emissions.parquet")
    factors.select(*reversed(factors.columns)).coalesce(1).write.csv(f"{work}/factors.csv", header=True)
    given = {"trip_files": f"{work}/files", "factor_list": f"{work}/factors.csv"}
    got = run_all_stages(spark, tables, f"{work}/a", allow_gaps=True, **given).collect()
    want = run_all_stages(spark, tables, f"{work}/b").collect()
    assert len(got) == len(want) > 0
    for g, w in zip(sorted(map(tuple, got)), sorted(map(tuple, want))):
        assert g[:-1] == w[:-1] and g[-1] == pytest.approx(w[-1])
    with pytest.raises(StageFailed, match="no file"):
        run_all_stages(spark, tables, f"{work}/c", **given)


def test_stream_reads_files_of_differing_types_once(spark):
    work = new_work_dir(spark, "test_drift")
    _monthly_files(spark, f"{work}/files", DRIFT)
    sources = {fleet: f"{work}/files/{fleet}" for fleet in ("yellow", "green")}
    for _ in range(2):
        streams.run_to_end(
            streams.start_trip_file_ingest(spark, sources, f"{work}/raw", f"{work}/ck", max_files_per_trigger=90)
        )
    loaded = read_table(spark, f"{work}/raw", RAW_SCHEMA)
    expected = jobs.load_present_months(spark, f"{data_root()}/sf0.001")
    keys = ["cab_type", "source_year", "source_month", "pickup_ts", "trip_distance", "pu_location_id"]
    assert loaded.count() == expected.count()
    assert loaded.select(keys).exceptAll(expected.select(keys)).isEmpty()


def test_merge_reads_only_the_months_of_its_batch(spark, edge_raw):
    path = new_work_dir(spark, "test_prune") + "/clean"
    jobs.store_clean_trips(cleaning.clean_trips(edge_raw), path)
    batch = edge_raw.where("month(pickup_ts) = 3")
    new = incremental.new_clean_trips(spark, path, cleaning.clean_trips(batch), batch)
    plan = new._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "202403" in filters and "202401" not in filters


def test_merge_finds_new_trips_by_grouping_not_by_a_join(spark, edge_raw):
    path = new_work_dir(spark, "test_grouped_merge") + "/clean"
    clean = cleaning.clean_trips(edge_raw)
    jobs.store_clean_trips(clean.where("trip_distance < 3"), path)
    new = incremental.new_clean_trips(spark, path, clean, edge_raw)
    assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, new.collect())) == sorted(map(str, clean.where("NOT trip_distance < 3").collect()))


def test_months_that_lie_together_are_stored_without_a_shuffle(spark):
    path = new_work_dir(spark, "test_clustered") + "/table"
    rows = spark.range(0, 40, 1, 2).selectExpr("id", "CAST(id DIV 20 AS INT) AS month")
    assert append_partitions(rows, path, ["month"], clustered=True)["rows"] == 40
    stored = spark.read.parquet(path)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in rows.collect())
    assert len(stored.inputFiles()) == 2


def test_arriving_months_are_stored_as_they_lie_in_their_files(spark, monkeypatch):
    work = new_work_dir(spark, "test_arriving")
    records = spark.read.parquet(_records(spark, work, "yellow", [(2024, 1)]))
    records.write.parquet(f"{work}/files/yellow_tripdata_2024-01.parquet")
    stored = []

    def store(df, *args, **options):
        stored.append(options)
        return append_partitions(df, *args, **options)

    monkeypatch.setattr(streams, "append_partitions", store)
    streams.run_to_end(streams.start_trip_file_ingest(spark, {"yellow": f"{work}/files"}, f"{work}/raw", f"{work}/ck"))
    assert [options["clustered"] for options in stored] == [True]
    assert read_table(spark, f"{work}/raw", RAW_SCHEMA).count() == 3


def test_running_totals_keep_their_small_state_in_few_partitions(spark, edge_raw):
    work = new_work_dir(spark, "test_small_state")
    enriched = spark.createDataFrame([], ENRICHED_SCHEMA)
    enriched.write.parquet(f"{work}/enriched")
    edge_raw.selectExpr("cab_type", "pickup_ts", "1.5D AS trip_co2_kgs").write.mode("append").parquet(f"{work}/enriched")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        streams.run_to_end(streams.start_daily_totals_stream(spark, f"{work}/enriched", f"{work}/daily", f"{work}/ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    partitions = [name for name in os.listdir(f"{work}/ck/state/0".removeprefix("file:")) if name.isdigit()]
    assert len(partitions) == streams.TOTALS_STATE_PARTITIONS
    assert spark.read.parquet(f"{work}/daily").agg(F.sum("trips")).first()[0] == edge_raw.count()
