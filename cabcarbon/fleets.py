"""Fleet definitions and the canonical schemas of every table layer.

A fleet is a small value: the prefix of its monthly file names, the label
stored in ``cab_type``, the names of its meter timestamp columns and the
``vehicle_type`` label of its row in the emission-factor lookup.  All code
is shared between fleets; only these values differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Fleet:
    """One taxi fleet and how its source files name things."""

    name: str
    cab_type: str
    pickup_column: str
    dropoff_column: str
    vehicle_type: str

    @property
    def file_prefix(self) -> str:
        return f"{self.name}_tripdata_"


YELLOW = Fleet("yellow", "YELLOW", "tpep_pickup_datetime", "tpep_dropoff_datetime", "yellow_taxi")
GREEN = Fleet("green", "GREEN", "lpep_pickup_datetime", "lpep_dropoff_datetime", "green_taxi")

FLEETS: dict[str, Fleet] = {YELLOW.name: YELLOW, GREEN.name: GREEN}
DEFAULT_FLEETS: tuple[Fleet, ...] = (YELLOW, GREEN)

DEFAULT_FIRST_YEAR = 2015
DEFAULT_LAST_YEAR = 2024


def fleet(value: str | Fleet) -> Fleet:
    """Resolve a fleet by name (``yellow``) or label (``YELLOW``).

    Any other fleet is rejected, because its column names are unknown.
    """
    if isinstance(value, Fleet):
        return value
    key = str(value).strip().lower()
    if key not in FLEETS:
        raise ValueError(f"Unknown taxi fleet {value!r}; expected one of {sorted(FLEETS)}")
    return FLEETS[key]


def fleets(values=None) -> tuple[Fleet, ...]:
    """Resolve a list of fleets; ``None`` means both."""
    if values is None:
        return DEFAULT_FLEETS
    if isinstance(values, (str, Fleet)):
        values = [values]
    resolved = tuple(fleet(v) for v in values)
    if not resolved:
        raise ValueError("At least one fleet is needed")
    return resolved


# The eight trip columns kept by cleaning, in output order, with the raw
# file column each one comes from (timestamps depend on the fleet).
TRIP_COLUMNS: tuple[str, ...] = (
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "pu_location_id",
    "do_location_id",
)

# Columns that identify a clean trip: two equal rows here are one trip.
TRIP_KEY: tuple[str, ...] = ("cab_type",) + TRIP_COLUMNS

MONTH_KEYS: tuple[str, ...] = ("cab_type", "source_year", "source_month")

_TRIP_FIELDS = [
    T.StructField("cab_type", T.StringType()),
    T.StructField("pickup_ts", T.TimestampNTZType()),
    T.StructField("dropoff_ts", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("pu_location_id", T.LongType()),
    T.StructField("do_location_id", T.LongType()),
]

RAW_SCHEMA = T.StructType(
    _TRIP_FIELDS
    + [T.StructField("source_year", T.IntegerType()), T.StructField("source_month", T.IntegerType())]
)

CLEAN_SCHEMA = T.StructType(list(_TRIP_FIELDS))

ENRICHED_SCHEMA = T.StructType(
    _TRIP_FIELDS
    + [
        T.StructField("trip_co2_kgs", T.DoubleType()),
        T.StructField("avg_mph", T.DoubleType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("day_of_week", T.LongType()),
        T.StructField("week_of_year", T.LongType()),
        T.StructField("month_of_year", T.LongType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("mpg_city", T.LongType()),
        T.StructField("mpg_highway", T.LongType()),
        T.StructField("co2_grams_per_mile", T.LongType()),
        T.StructField("vehicle_year_avg", T.LongType()),
    ]
)


def source_column_types(f: Fleet) -> dict[str, tuple[str, T.DataType]]:
    """Map each canonical trip column to (source column name, canonical type)."""
    return {
        "pickup_ts": (f.pickup_column, T.TimestampNTZType()),
        "dropoff_ts": (f.dropoff_column, T.TimestampNTZType()),
        "passenger_count": ("passenger_count", T.DoubleType()),
        "trip_distance": ("trip_distance", T.DoubleType()),
        "fare_amount": ("fare_amount", T.DoubleType()),
        "total_amount": ("total_amount", T.DoubleType()),
        "pu_location_id": ("PULocationID", T.LongType()),
        "do_location_id": ("DOLocationID", T.LongType()),
    }
