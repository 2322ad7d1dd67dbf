import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cabcarbon.fleets import RAW_SCHEMA


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cabcarbon-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.local.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(params=["UTC", "America/New_York"])
def any_zone(spark, request):
    """Run a test under two session time zones; results must not depend on it."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


# Hand-worked raw trips, made up for the tests: each row pins one rule or
# calendar edge.  Columns: id, cab_type, pickup, dropoff, passengers, miles.
EDGE_ROWS = [
    (1, "YELLOW", "2024-01-07 00:00:00", "2024-01-07 00:30:00", 1.0, 10.0),
    (2, "YELLOW", "2024-01-07 00:00:00", "2024-01-07 00:30:00", 1.0, 10.0),
    (3, "GREEN", "2024-01-07 00:00:00", "2024-01-07 00:30:00", 1.0, 10.0),
    (4, "YELLOW", "2024-02-29 05:00:00", "2024-02-29 07:00:00", 0.0, 5.0),
    (5, "YELLOW", "2024-02-29 05:00:00", "2024-02-29 07:00:00", None, 5.0),
    (6, "YELLOW", "2024-02-29 05:00:00", "2024-02-29 07:00:00", 1.0, 0.0),
    (7, "YELLOW", "2024-02-29 05:00:00", "2024-02-29 07:00:00", 1.0, -1.0),
    (8, "YELLOW", "2024-02-29 05:00:00", "2024-02-29 07:00:00", 1.0, 100.0),
    (9, "YELLOW", "2024-02-29 05:00:00", "2024-02-29 07:00:00", 1.0, 100.01),
    (10, "YELLOW", "2024-02-29 05:00:00", "2024-02-29 07:00:00", 1.0, float("nan")),
    (11, "YELLOW", "2024-01-01 10:00:00", "2024-01-02 10:30:00", 1.0, 49.0),
    (12, "YELLOW", "2024-01-01 10:59:59", "2024-01-02 11:00:00", 1.0, 5.0),
    (13, "YELLOW", "2024-01-01 10:00:00", "2024-01-02 10:00:00", 1.0, 24.0),
    (14, "GREEN", "2021-01-01 12:00:00", "2021-01-01 12:00:00", 1.0, 2.0),
    (15, "GREEN", "2024-12-30 08:00:00", "2024-12-30 07:00:00", 1.0, 4.0),
    (16, "GREEN", "2024-03-10 01:30:00", None, 1.0, 5.0),
    (17, "GREEN", "2024-03-10 01:30:00", "2024-03-10 02:30:00", 1.0, 6.0),
    (18, "YELLOW", "2002-12-31 23:00:00", "2002-12-31 23:30:00", 1.0, 5.0),
]


def raw_rows(rows=EDGE_ROWS):
    out = []
    for _id, cab, pu, do, pax, miles in rows:
        out.append((cab, ts(pu), ts(do), pax, miles, 10.0, 12.0, 1, 2, 2024, 1))
    return out


@pytest.fixture
def edge_raw(spark):
    return spark.createDataFrame(raw_rows(), RAW_SCHEMA)


# A small factor list, made up for the tests: the two fleet rows plus rows
# that match no fleet exactly.
LOOKUP_ROWS = [
    ("yellow_taxi", "gasoline", 24, 31, 380, 2017),
    ("green_taxi", "gasoline", 27, 35, 350, 2018),
    ("Yellow_Taxi ", "gasoline", 24, 31, 999, 2012),
    ("cab_hybrid", "hybrid", 44, 41, 205, 2020),
]
