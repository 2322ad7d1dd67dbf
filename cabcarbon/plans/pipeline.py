"""The whole run: files and factor list to raw, clean and enriched tables and the six reports.

Each stage reads the table the previous stage stored, so every layer's
lineage starts at files on the shared store: a lost executor only recomputes
its part of the current stage, never earlier stages.  Tables are replaced on
every run, so running twice on the same input leaves the same tables.  A
failing stage stops the run; no later stage starts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.fleets import CLEAN_SCHEMA, DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, ENRICHED_SCHEMA, LOOKUP_SCHEMA
from cabcarbon.fleets import RAW_SCHEMA, fleets as resolve_fleets
from cabcarbon.operators import cleaning, enrich, reports
from cabcarbon.plans import jobs
from cabcarbon.plans.landing import Landing
from cabcarbon.plans.tables import read_table, replace_table

log = logging.getLogger("cabcarbon")


class StageFailed(RuntimeError):
    """A stage of the run failed; the run stopped there."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class LayerPaths:
    """Where each layer is stored below one output root."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("raw", "lookup", "clean", "enriched", "chart"):
            return f"{self.root.rstrip('/')}/{name}"
        raise AttributeError(name)


def run_all_stages(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    fleets=None,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    allow_gaps: bool | None = None,
    trip_files: str | None = None,
    factor_list: str | None = None,
) -> DataFrame:
    """Run load, factor load, clean, enrich and report; return the long report table.

    The landing folder's tables are the input, unless ``trip_files`` names a folder of
    monthly files or ``factor_list`` a CSV or Parquet file to read instead.
    """
    fs = resolve_fleets(fleets)
    paths = LayerPaths(out_root)
    land = Landing(spark, landing_dir, fleets=fs, first_year=first_year, last_year=last_year,
                   trip_files=trip_files, factor_list=factor_list, allow_gaps=allow_gaps)

    def stage(name, fn):
        try:
            return fn()
        except Exception as exc:
            log.error("stage %s failed: %s", name, exc)
            raise StageFailed(name, exc) from exc

    def load_raw():
        jobs.store_raw_trips(land.raw(), paths.raw, fs)

    def load_lookup():
        replace_table(land.lookup(), paths.lookup, name="vehicle_emissions")

    def clean():
        jobs.store_clean_trips(cleaning.clean_trips(read_table(spark, paths.raw, RAW_SCHEMA), land.rules), paths.clean, fs)

    def enrich_stage():
        stored = read_table(spark, paths.clean, CLEAN_SCHEMA)
        enriched = enrich.enrich_trips(stored, read_table(spark, paths.lookup, LOOKUP_SCHEMA), fs)
        jobs.store_enriched_trips(enriched, paths.enriched, fs)

    def report():
        enriched = read_table(spark, paths.enriched, ENRICHED_SCHEMA)
        replace_table(reports.monthly_series_pivot(enriched, fs), paths.chart, name="monthly_co2_chart")
        return reports.emissions_report(enriched, fs)

    stage("load_raw_trips", load_raw)
    stage("load_emission_factors", load_lookup)
    stage("clean_trips", clean)
    stage("enrich_trips", enrich_stage)
    return stage("emissions_report", report)
