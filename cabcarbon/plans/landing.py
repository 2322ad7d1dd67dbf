"""The landing tables of a trip-emissions workload and the lazy layers built on them.

A landing folder holds one Parquet table per input:

* ``yellow_trips`` and ``green_trips``: each fleet's raw records, with the
  name of the monthly file each record came from in ``source_file``;
* ``vehicle_emissions``: the hand-kept emission-factor list;
* ``trip_files``: the listing of the source object store;
* ``load_runs``: the log of earlier load runs.

Trips may also be read straight from monthly files (``trip_files``) and the
factor list from a CSV or Parquet file of any name (``factor_list``).

:class:`Landing` reads them and builds the raw, clean and enriched layers as
lazy DataFrames, so a report over enriched trips is a single Spark plan
from the scan to the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.fleets import CLEAN_SCHEMA, DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, fleets as resolve_fleets
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.enrich import enrich_trips
from cabcarbon.plans.tables import read_table
from cabcarbon.sources.lookup import read_emission_factors
from cabcarbon.sources.store_listing import read_load_log, read_store_listing
from cabcarbon.sources.trips import check_no_gaps, read_monthly_files, read_trip_records, union_fleets


@dataclass(frozen=True)
class Landing:
    """A folder of landing tables, named ``<table>.parquet``.

    A fleet-month without a file raises ``MissingMonthError`` unless
    ``allow_gaps``.  By default monthly files may not have gaps, but record tables may, since
    they hold nothing about a file without records.

    With ``clean_table`` the clean layer is read from a stored table of that path instead of being built from raw trips.
    """

    spark: SparkSession
    root: str
    fleets: tuple = None
    first_year: int = DEFAULT_FIRST_YEAR
    last_year: int = DEFAULT_LAST_YEAR
    rules: CleaningRules = DEFAULT_RULES
    trip_files: str | None = None
    factor_list: str | None = None
    allow_gaps: bool | None = None
    clean_table: str | None = None

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def trip_path(self, fleet) -> str:
        return self.path(f"{fleet.name}_trips")

    def raw(self) -> DataFrame:
        fleets, years = resolve_fleets(self.fleets), (self.first_year, self.last_year)
        if self.trip_files:
            gaps = bool(self.allow_gaps)
            return union_fleets([read_monthly_files(self.spark, self.trip_files, f, *years, gaps) for f in fleets])
        raw = union_fleets([read_trip_records(self.spark, self.trip_path(f), f, *years) for f in fleets])
        if self.allow_gaps is False:
            check_no_gaps(raw, fleets, *years)
        return raw

    def lookup(self) -> DataFrame:
        return read_emission_factors(self.spark, self.factor_list or self.path("vehicle_emissions"))

    def listing(self) -> DataFrame:
        return read_store_listing(self.spark, self.path("trip_files"))

    def load_log(self) -> DataFrame:
        return read_load_log(self.spark, self.path("load_runs"))

    def clean(self) -> DataFrame:
        if self.clean_table:
            return read_table(self.spark, self.clean_table, CLEAN_SCHEMA)
        return clean_trips(self.raw(), self.rules)

    def enriched(self) -> DataFrame:
        return enrich_trips(self.clean(), self.lookup(), self.fleets)


def with_trip_layers(sql: str) -> str:
    """Prefix check SQL (DuckDB) with the raw, clean and enriched layers over the landing tables.

    The result runs on DuckDB with the landing tables registered as views
    under their names; tests use it to check the Spark jobs.
    """
    from cabcarbon.operators.cleaning import CLEAN_TRIPS_SQL
    from cabcarbon.operators.enrich import ENRICHED_TRIPS_SQL
    from cabcarbon.sources.trips import RAW_TRIPS_SQL

    return (
        f"WITH raw_trips AS ({RAW_TRIPS_SQL}),\n"
        f"clean_trips AS ({CLEAN_TRIPS_SQL}),\n"
        f"enriched_trips AS ({ENRICHED_TRIPS_SQL})\n"
        f"SELECT * FROM ({sql})"
    )
