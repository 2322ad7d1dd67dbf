"""Corrected files and the hourly summary on small made-up trips, against tables built anew."""

import datetime as dt

import pytest

from cabcarbon.fleets import CLEAN_SCHEMA, ENRICHED_SCHEMA, LOOKUP_SCHEMA, RAW_SCHEMA
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.enrich import enrich_trips
from cabcarbon.plans import corrections, hourly_summary, jobs
from cabcarbon.plans.incremental import LOG_SCHEMA
from cabcarbon.plans.tables import read_table
from tests.conftest import LOOKUP_ROWS

LISTING = "object_key string, fleet string, size_bytes long, last_modified timestamp_ntz, etag string"


def trip(day, miles, month=1, file_month=1, riders=1.0, cab="YELLOW"):
    start = dt.datetime(2024, month, day, 8)
    return (cab, start, start + dt.timedelta(minutes=20), riders, miles, 9.0, 11.0, 5, None, 2024, file_month)


class Files:
    """Present rows of monthly files; keeps the names of those that were read."""

    def __init__(self, spark, rows):
        self.spark, self.rows, self.read = spark, rows, []

    def read_files(self, fleet, names, allow_gaps=False):
        self.read += names
        months = {int(name[-10:-8]) for name in names}
        return self.spark.createDataFrame([r for r in self.rows if r[0] == fleet.cab_type and r[-1] in months], RAW_SCHEMA)


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(LOOKUP_ROWS, LOOKUP_SCHEMA)


def contents(spark, path, schema):
    return sorted((tuple(r) for r in read_table(spark, path, schema).collect()), key=str)


def test_corrected_files_change_all_layers_like_a_rebuild(spark, lookup, tmp_path):
    shared, late = trip(9, 7.0), trip(30, 3.0, month=1, file_month=1)
    old = [
        trip(1, 1.0), trip(2, 2.0), trip(2, 2.0), shared, late, trip(4, 1.0, month=6, file_month=1),
        trip(3, 5.0, 2, 2), (*shared[:-1], 2), trip(1, 4.0, 3, 3), trip(1, 4.0, 4, 4), trip(1, 1.0, cab="GREEN"),
    ]
    # January loses the trips of day 2, 9 (February holds it too) and of June, and gains two; one of these is in February already.
    january = [trip(1, 1.0), late, trip(12, 6.0), trip(3, 5.0, 2, 1), trip(5, 5.0, riders=0.0)]
    now = january + [r for r in old if r[0] == "GREEN" or r[-1] not in (1, 4)]
    log, raw, clean, enriched = (str(tmp_path / name) for name in ("log", "raw", "clean", "enriched"))
    jobs.store_raw_trips(spark.createDataFrame(old, RAW_SCHEMA), raw)
    jobs.store_clean_trips(clean_trips(read_table(spark, raw, RAW_SCHEMA)), clean)
    jobs.store_enriched_trips(enrich_trips(read_table(spark, clean, CLEAN_SCHEMA), lookup), enriched)
    key, loaded, later = "raw/{}_tripdata_2024-{:02d}.parquet".format, dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 2)
    files = [key("yellow", m) for m in (1, 2, 3, 4)] + [key("green", 1)]
    entries = [(i, 1, loaded, f, "inserted", None) for i, f in enumerate(files)]
    spark.createDataFrame(entries + [(9, 2, later, files[0], "failed", "gone")], LOG_SCHEMA).write.parquet(log)
    # April's file was replaced too, but holds no rows now; May's was never loaded.
    changed = {files[0], files[3]}
    listing = spark.createDataFrame(
        [(f, None, 1, later if f in changed else loaded, "x") for f in files] + [(key("yellow", 5), None, 1, later, "x")], LISTING
    )
    source = Files(spark, now)
    report = corrections.reload_corrected_files(spark, source, listing, log, raw, clean, enriched, lookup).collect()
    assert sorted(source.read) == ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-04.parquet"]

    expected = spark.createDataFrame(now + [trip(1, 4.0, 4, 4)], RAW_SCHEMA)
    assert contents(spark, raw, RAW_SCHEMA) == sorted((tuple(r) for r in expected.collect()), key=str)
    rebuilt = clean_trips(expected)
    assert contents(spark, clean, CLEAN_SCHEMA) == sorted((tuple(r) for r in rebuilt.collect()), key=str)
    assert contents(spark, enriched, ENRICHED_SCHEMA) == sorted((tuple(r) for r in enrich_trips(rebuilt, lookup).collect()), key=str)
    assert sorted(tuple(r) for r in report) == [
        ("YELLOW", 2024, 1, 1, 1, pytest.approx(13 * 0.38), pytest.approx(17 * 0.38)),
        ("YELLOW", 2024, 6, 1, 0, pytest.approx(0.38), None),
    ]
    written = {(r.run_id, r.object_key, r.action) for r in spark.read.parquet(log).where("entry_id > 9").collect()}
    assert written == {(3, files[0], "inserted"), (3, files[3], "failed")}

    source.read.clear()
    again = corrections.reload_corrected_files(spark, source, listing, log, raw, clean, enriched, lookup)
    assert again.count() == 0 and source.read == ["yellow_tripdata_2024-04.parquet"]


def test_months_in_a_row_are_read_as_one_range(spark):
    times = [dt.datetime(2023, 10, 31, 23), dt.datetime(2023, 11, 1), dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1), dt.datetime(2024, 6, 5)]
    months = [{"pickup_month": number} for number in (202406, 202401, 202311, 202312)]
    trips = spark.createDataFrame([(t,) for t in times], "pickup_ts timestamp_ntz").where(corrections._picked_up_in(months))
    assert sorted(r.pickup_ts for r in trips.collect()) == [times[1], times[2], times[4]]
    assert trips._jdf.queryExecution().optimizedPlan().toString().count(">=") == 2


def test_hourly_summary_counts_each_trip_once(spark, lookup, tmp_path):
    clean, summary = str(tmp_path / "clean"), str(tmp_path / "summary")
    old = spark.createDataFrame([trip(1, 1.0), trip(1, 2.0), trip(3, 5.0, 2, 2)], RAW_SCHEMA)
    jobs.store_clean_trips(clean_trips(old), clean)
    hourly_summary.store_hourly_summary(enrich_trips(read_table(spark, clean, CLEAN_SCHEMA), lookup), summary)
    batch = spark.createDataFrame([trip(1, 2.0, file_month=3), trip(1, 4.0, file_month=3), trip(8, 1.0, 3, 3), trip(8, 1.0, 3, 3, 0.0)], RAW_SCHEMA)
    expected = hourly_summary.hourly_summary(enrich_trips(clean_trips(old.union(batch)), lookup)).collect()
    for _ in range(2):
        found = hourly_summary.update_hourly_summary(spark, clean, summary, batch, lookup).collect()
        assert sorted(map(tuple, found)) == sorted(map(tuple, expected))
    assert hourly_summary.update_hourly_summary(spark, clean, summary, batch.limit(0), lookup).count() == len(expected)
