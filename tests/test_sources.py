"""Monthly files with drifting schemas, file-name tags, gaps and record tables."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabcarbon.fleets import RAW_SCHEMA
from cabcarbon.sources.lookup import read_emission_factors
from cabcarbon.sources.trips import MissingMonthError, MonthlyFileSource, read_monthly_files, read_trip_records


def _write(folder, name, table):
    pq.write_table(table, f"{folder}/{name}")


def _yellow(pax_type, zone_type, pickup=dt.datetime(2024, 1, 5, 8, 0), extra=False, order=None, upper=False):
    cols = {
        "tpep_pickup_datetime": pa.array([pickup], pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([pickup + dt.timedelta(minutes=20)], pa.timestamp("us")),
        "passenger_count": pa.array([1], pax_type),
        "trip_distance": pa.array([2.5], pa.float64()),
        "fare_amount": pa.array([10.0], pa.float64()),
        "total_amount": pa.array([12.0], pa.float64()),
        ("pulocationid" if upper else "PULocationID"): pa.array([7], zone_type),
        "DOLocationID": pa.array([8], zone_type),
    }
    if extra:
        cols["airport_fee"] = pa.array([None], pa.float64())
    names = order or list(cols)
    return pa.table({n: cols[n] for n in names})


@pytest.fixture
def drifted_folder():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "yellow_tripdata_2024-01.parquet", _yellow(pa.int64(), pa.int32()))
    _write(folder, "yellow_tripdata_2024-02.parquet", _yellow(pa.float64(), pa.int64(), extra=True))
    reordered = list(reversed(list(_yellow(pa.float64(), pa.int64()).column_names)))
    _write(folder, "yellow_tripdata_2024-03.parquet", _yellow(pa.float64(), pa.int64(), order=reordered))
    # A stray pickup year inside a 2024 file: the file's year is what counts.
    _write(folder, "yellow_tripdata_2024-04.parquet",
           _yellow(pa.int64(), pa.int64(), pickup=dt.datetime(2002, 12, 31, 23, 0), upper=True))
    return folder


def test_type_and_shape_drift_reconciled(spark, drifted_folder):
    months = [(2024, m) for m in range(1, 5)]
    df = read_monthly_files(spark, drifted_folder, "yellow", months=months)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in RAW_SCHEMA]
    rows = sorted(df.collect(), key=lambda r: r.source_month)
    assert [r.source_month for r in rows] == [1, 2, 3, 4]
    assert all(r.passenger_count == 1.0 and r.do_location_id == 8 for r in rows)
    assert rows[3].pu_location_id == 7  # matched by name despite the case change
    assert rows[3].source_year == 2024 and rows[3].pickup_ts.year == 2002


def test_missing_month_fails_before_reading(spark, drifted_folder):
    with pytest.raises(MissingMonthError):
        read_monthly_files(spark, drifted_folder, "yellow", months=[(2024, 1), (2024, 5)])
    got = read_monthly_files(spark, drifted_folder, "yellow", months=[(2024, 1), (2024, 5)], allow_gaps=True)
    assert got.count() == 1


def test_record_table_year_range_reaches_the_scan(spark, tmp_path):
    from tests.conftest import data_root

    path = f"{data_root()}/sf0.001/green_trips.parquet"
    df = read_trip_records(spark, path, "green", 2016, 2017)
    years = {r.source_year for r in df.select("source_year").distinct().collect()}
    assert years == {2016, 2017}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "source_file" in plan
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in RAW_SCHEMA]


def test_record_table_counts_match_the_table(spark):
    from tests.conftest import data_root

    path = f"{data_root()}/sf0.001/yellow_trips.parquet"
    assert read_trip_records(spark, path, "yellow").count() == spark.read.parquet(path).count()


def test_month_written_as_a_folder_is_read(spark, drifted_folder):
    months = f"{drifted_folder}/yellow_tripdata_2024-06.parquet"
    os.makedirs(months)
    _write(months, "part-0.parquet", _yellow(pa.int64(), pa.int64()))
    _write(months, "part-1.parquet", _yellow(pa.float64(), pa.int32()))
    got = read_monthly_files(spark, drifted_folder, "yellow", months=[(2024, 6)])
    assert [(r.source_year, r.source_month) for r in got.collect()] == [(2024, 6)] * 2


def test_trips_get_their_month_without_a_pattern_search_in_each_row(spark, drifted_folder):
    folder = f"{drifted_folder}/yellow_tripdata_2024-08.parquet"
    os.makedirs(folder)
    _write(folder, "part-0.parquet", _yellow(pa.int64(), pa.int32()))
    got = read_monthly_files(spark, drifted_folder, "yellow", months=[(2024, 1), (2024, 8)])
    assert sorted((r.source_year, r.source_month) for r in got.collect()) == [(2024, 1), (2024, 8)]
    assert "regexp" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_a_month_of_many_part_files_needs_few_jobs(spark, drifted_folder):
    months = f"{drifted_folder}/yellow_tripdata_2024-07.parquet"
    os.makedirs(months)
    for part in range(60):
        _write(months, f"part-{part:02d}.parquet", _yellow(pa.float64() if part < 20 else pa.int64(), pa.int64()))
    spark.sparkContext.setJobGroup("parts", "reads many part files")
    got = read_monthly_files(spark, drifted_folder, "yellow", months=[(2024, 7)])
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("parts")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 20
    assert got.groupBy("source_month").count().collect() == [(7, 60)]


def test_file_source_reports_a_missing_month(spark, drifted_folder):
    source = MonthlyFileSource(spark, drifted_folder)
    names = ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-09.parquet"]
    with pytest.raises(MissingMonthError):
        source.read_files("yellow", names)
    assert source.read_files("yellow", names, allow_gaps=True).count() == 1


def test_csv_factors_are_matched_by_header(spark, tmp_path):
    path = tmp_path / "factors.csv"
    path.write_text(
        "vehicle_type,fuel_type,co2_grams_per_mile,mpg_city,mpg_highway,vehicle_year_avg\n"
        "yellow_taxi,gasoline,380.0,24,32,2017\ngreen_taxi,gasoline, 3.5e2,27,,2018\nother,diesel,,,,\n"
    )
    got = {r.vehicle_type: r.co2_grams_per_mile for r in read_emission_factors(spark, str(path)).collect()}
    assert got == {"yellow_taxi": 380, "green_taxi": 350, "other": None}


@pytest.mark.parametrize("value", ["350.5", "unknown", "1e30"])
def test_factors_that_are_no_whole_numbers_are_named(spark, tmp_path, value):
    path = tmp_path / "factors.csv"
    path.write_text(f"vehicle_type,co2_grams_per_mile\nyellow_taxi,380\ngreen_taxi,{value}\n")
    with pytest.raises(Exception, match=f"co2_grams_per_mile: {value}"):
        read_emission_factors(spark, str(path)).collect()
