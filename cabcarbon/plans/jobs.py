"""Jobs over a folder of landing tables.

Each job takes ``(spark, landing_dir)`` and returns a DataFrame.  Jobs that
store a layer write it below the session's checkpoint folder (a fresh folder
per run) and return the stored table read back, so the result's lineage
starts at the written files.  Reports share one stored table of clean trips, see
:mod:`cabcarbon.plans.shared_clean`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.fleets import CLEAN_SCHEMA, ENRICHED_SCHEMA, LOOKUP_SCHEMA, MONTH_KEYS, RAW_SCHEMA, TRIP_KEY
from cabcarbon.fleets import fleets as resolve_fleets
from cabcarbon.functions.rules import DEFAULT_RULES, SECONDS_RULES, is_valid
from cabcarbon.operators import analytics, audit, cleaning, enrich, inventory, near_records, quantiles, reports, traffic, zone_flows
from cabcarbon.plans.landing import Landing
from cabcarbon.plans.route_sketches import add_to_route_sketches, yearly_distinct_routes
from cabcarbon.plans.shared_clean import with_shared_clean_trips
from cabcarbon.plans.tables import CLEAN_PARTITIONS, fleet_count_metrics, read_table, replace_table, with_pickup_month
from cabcarbon.session import new_work_dir

log = logging.getLogger("cabcarbon")


def _landing(spark: SparkSession, landing_dir: str, **kw) -> Landing:
    return Landing(spark, landing_dir, **kw)


def _reported(spark: SparkSession, landing_dir: str) -> Landing:
    return with_shared_clean_trips(_landing(spark, landing_dir))


# --- loading -------------------------------------------------------------------------------


def store_raw_trips(raw: DataFrame, path: str, fleets=None, files_per_month: int | None = None) -> dict:
    """Write the raw layer partitioned by fleet and file month, replacing any earlier one.

    Input read from record tables mixes months in every split, so each task
    would write a small file per month it holds.  The rows are therefore
    clustered by month first, and adaptive execution sizes the files.
    ``files_per_month`` sets their number instead, by month and a hash of the trip.
    """
    labels = [f.cab_type for f in resolve_fleets(fleets)]
    if files_per_month:
        spread = F.pmod(F.xxhash64(*TRIP_KEY), F.lit(int(files_per_month)))
        raw = raw.repartition(*[F.col(c) for c in MONTH_KEYS], spread)
    else:
        raw = raw.hint("rebalance", *MONTH_KEYS)
    counts = replace_table(
        raw.select(*RAW_SCHEMA.fieldNames()),
        path,
        partition_by=list(MONTH_KEYS),
        metrics=fleet_count_metrics(raw, labels),
        name="raw_trips",
    )
    log.info("raw rows per fleet: %s", counts)
    return counts


def load_raw_trips(
    spark: SparkSession,
    landing_dir: str,
    first_year: int = 2015,
    last_year: int = 2024,
    allow_gaps: bool = False,
    fleets=None,
    out_path: str | None = None,
    trip_files: str | None = None,
) -> DataFrame:
    """Load both fleets' records for a year range into the stored raw table.

    They come from the record tables of the landing folder, or from the monthly
    files below ``trip_files``.  A gap that is not allowed fails the load before
    anything is written; see :class:`~cabcarbon.plans.landing.Landing`.
    """
    land = _landing(spark, landing_dir, fleets=fleets, first_year=first_year, last_year=last_year,
                    trip_files=trip_files, allow_gaps=allow_gaps)
    path = out_path or new_work_dir(spark, "raw_trips")
    store_raw_trips(land.raw(), path, fleets)
    return read_table(spark, path, RAW_SCHEMA)


def load_present_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the months that have files, also if others are missing."""
    return load_raw_trips(spark, landing_dir, allow_gaps=True)


def load_emission_factors(spark: SparkSession, landing_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the factor list unchanged as the lookup table and report its row count."""
    lookup = _landing(spark, landing_dir).lookup()
    path = out_path or new_work_dir(spark, "vehicle_emissions")
    counts = replace_table(lookup, path, name="vehicle_emissions")
    log.info("lookup rows: %s", counts["rows"])
    return read_table(spark, path, LOOKUP_SCHEMA)


def check_emission_factors(spark: SparkSession, landing_dir: str) -> DataFrame:
    return enrich.check_emission_factors(_landing(spark, landing_dir).lookup())


# --- cleaning ------------------------------------------------------------------------------


def store_clean_trips(clean: DataFrame, path: str, fleets=None) -> DataFrame:
    """Write the clean layer by pickup month, report its counts and run the four checks on the written table."""
    labels = [f.cab_type for f in resolve_fleets(fleets)]
    by_month = with_pickup_month(clean).hint("rebalance", *CLEAN_PARTITIONS)
    counts = replace_table(by_month, path, partition_by=list(CLEAN_PARTITIONS), metrics=fleet_count_metrics(clean, labels),
                           name="clean_trips")
    log.info("clean rows per fleet: %s", counts)
    stored = read_table(clean.sparkSession, path, CLEAN_SCHEMA)
    for row in cleaning.violation_counts(stored, fleets).collect():
        log.info("post-clean checks %s", row.asDict())
    return stored


def clean_trips(spark: SparkSession, landing_dir: str, out_path: str | None = None) -> DataFrame:
    land = _landing(spark, landing_dir)
    return store_clean_trips(land.clean(), out_path or new_work_dir(spark, "clean_trips"))


def clean_trips_seconds_rule(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean trips with at most 86,400 elapsed seconds instead of 24 hour boundaries."""
    return cleaning.clean_trips(_landing(spark, landing_dir).raw(), SECONDS_RULES)


def quality_violations(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _landing(spark, landing_dir)
    raw = land.raw()
    return cleaning.quality_violations(raw, cleaning.clean_trips(raw))


def quarantine_rejected_trips(spark: SparkSession, landing_dir: str, out_path: str | None = None) -> DataFrame:
    """Store every dropped raw row with its reason in a quarantine table and return it."""
    rejected = cleaning.quarantine_rejected_trips(_landing(spark, landing_dir).raw())
    path = out_path or new_work_dir(spark, "quarantine_trips")
    replace_table(rejected, path, partition_by=["cab_type", "reason"], name="quarantine_trips")
    return read_table(spark, path, rejected.schema).select(*RAW_SCHEMA.fieldNames(), "reason")


def rejected_rows_by_rule(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cleaning.rejected_rows_by_rule(_landing(spark, landing_dir).raw())


def retention_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cleaning.retention_by_month(_landing(spark, landing_dir).raw())


def table_row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _landing(spark, landing_dir)
    return cleaning.layer_row_counts(land.raw(), land.lookup(), DEFAULT_RULES)


# --- enrichment and reports ----------------------------------------------------------------


def store_enriched_trips(enriched: DataFrame, path: str, fleets=None) -> DataFrame:
    """Write the enriched layer by pickup month, like the clean one, so that single months can be renewed."""
    labels = [f.cab_type for f in resolve_fleets(fleets)]
    by_month = with_pickup_month(enriched).hint("rebalance", *CLEAN_PARTITIONS)
    replace_table(by_month, path, partition_by=list(CLEAN_PARTITIONS), metrics=fleet_count_metrics(enriched, labels),
                  name="enriched_trips")
    return read_table(enriched.sparkSession, path, ENRICHED_SCHEMA)


def enrich_trips(spark: SparkSession, landing_dir: str, out_path: str | None = None) -> DataFrame:
    """Enrich clean trips with the factor looked up at run time and store the enriched table."""
    return store_enriched_trips(_landing(spark, landing_dir).enriched(), out_path or new_work_dir(spark, "enriched_trips"))


def _enriched(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _reported(spark, landing_dir).enriched()


def _enriched_with_copies(land: Landing) -> DataFrame:
    """Enriched valid trips with their repeated rows: a maximum is the same, and nothing is shuffled."""
    return enrich.enrich_trips(land.raw().where(is_valid(land.rules)).select(*TRIP_KEY), land.lookup(), land.fleets)


def largest_trip(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.largest_trip(_enriched_with_copies(_landing(spark, landing_dir)))


def heavy_light_hour(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.heavy_light(_enriched(spark, landing_dir), "hour")


def heavy_light_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.heavy_light(_enriched(spark, landing_dir), "day")


def heavy_light_week(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.heavy_light(_enriched(spark, landing_dir), "week")


def heavy_light_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.heavy_light(_enriched(spark, landing_dir), "month")


def monthly_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.monthly_totals(_enriched(spark, landing_dir))


def monthly_series_pivot(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.monthly_series_pivot(_enriched(spark, landing_dir))


def heaviest_lightest_periods(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.heaviest_lightest_periods(_enriched(spark, landing_dir))


def largest_trip_detail(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.largest_trip_detail(_enriched_with_copies(_landing(spark, landing_dir)))


def emissions_report(spark: SparkSession, landing_dir: str, chart_path: str | None = None) -> DataFrame:
    """All six reports in one long table; also stores the monthly chart data per fleet."""
    enriched = _enriched(spark, landing_dir)
    for name, measure in reports.REPORT_MEASURES.items():
        log.info("report %s holds %s", name, measure)
    work = new_work_dir(spark, "emissions_report")
    replace_table(reports.emissions_report(enriched), f"{work}/report", name="emissions_report")
    stored = spark.read.parquet(f"{work}/report").select("report", "cab_type", "bucket", "value")
    chart = reports.chart_from_report(stored)
    replace_table(chart, chart_path or f"{work}/monthly_co2_chart", name="monthly_co2_chart")
    return stored


def single_year_report(spark: SparkSession, landing_dir: str, year: int = 2024) -> DataFrame:
    return reports.single_year_report(_enriched(spark, landing_dir), year)


def yearly_period_extremes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return reports.yearly_period_extremes(_enriched(spark, landing_dir))


# --- further analyses ----------------------------------------------------------------------


def approx_co2_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.approx_co2_quantiles(_enriched(spark, landing_dir))


def approx_distinct_routes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.approx_distinct_routes(_reported(spark, landing_dir).clean())


def monthly_co2_series(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.monthly_co2_series(_enriched(spark, landing_dir))


def yearly_emissions_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.yearly_emissions_summary(_enriched(spark, landing_dir))


def hour_weekday_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.hour_weekday_matrix(_enriched(spark, landing_dir))


def co2_by_pickup_zone(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.co2_by_pickup_zone(_enriched(spark, landing_dir))


def top_routes_by_co2(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.top_routes_by_co2(_enriched(spark, landing_dir))


def fleet_share_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.fleet_share_by_month(_enriched(spark, landing_dir))


def speed_profile_by_hour(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.speed_profile_by_hour(_enriched(spark, landing_dir))


def daily_co2_with_rolling_week(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.daily_co2_with_rolling_week(_enriched(spark, landing_dir))


def month_over_month_change(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.month_over_month_change(_enriched(spark, landing_dir))


def trip_co2_histogram(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.trip_co2_histogram(_enriched(spark, landing_dir))


def duration_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.duration_profile(_landing(spark, landing_dir).raw())


def zone_pair_speed_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.zone_pair_speed_outliers(_reported(spark, landing_dir).clean())


def co2_per_passenger_mile(spark: SparkSession, landing_dir: str) -> DataFrame:
    return analytics.co2_per_passenger_mile(_enriched(spark, landing_dir))


def shared_ride_potential(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _reported(spark, landing_dir)
    return traffic.shared_ride_potential(land.clean(), land.lookup())


def peak_trips_under_way(spark: SparkSession, landing_dir: str) -> DataFrame:
    return traffic.peak_trips_under_way(_reported(spark, landing_dir).clean())


def empty_cab_arrivals(spark: SparkSession, landing_dir: str) -> DataFrame:
    return traffic.empty_cab_arrivals(_reported(spark, landing_dir).clean())


def rides_counted_twice(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _reported(spark, landing_dir)
    return inventory.rides_counted_twice(land.clean(), land.lookup())


def near_identical_rides(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _reported(spark, landing_dir)
    return near_records.near_identical_rides(land.clean(), land.lookup())


def co2_left_out_by_cleaning(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _landing(spark, landing_dir)
    return inventory.co2_left_out_by_cleaning(land.raw(), land.lookup())


def fleet_replacement_scenarios(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _reported(spark, landing_dir)
    return inventory.fleet_replacement_scenarios(land.clean(), land.lookup())


def co2_change_drivers(spark: SparkSession, landing_dir: str) -> DataFrame:
    return inventory.co2_change_drivers(_enriched(spark, landing_dir))


def unusual_zone_months(spark: SparkSession, landing_dir: str) -> DataFrame:
    return inventory.unusual_zone_months(_reported(spark, landing_dir).clean())


def full_co2_inventory(spark: SparkSession, landing_dir: str, rides_path: str | None = None) -> DataFrame:
    """Store the table of all rides, and report its CO2 per fleet and year."""
    land = _reported(spark, landing_dir)
    path = rides_path or new_work_dir(spark, "rides")
    rides = inventory.all_rides(land.raw())
    replace_table(rides, path, partition_by=["cab_type"], name="rides")
    return inventory.full_co2_inventory(read_table(spark, path, rides.schema), land.clean(), land.lookup())


def exact_co2_quantiles(spark: SparkSession, landing_dir: str, shares: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Exact quantiles of trip CO2 per fleet; the values are stored first, since they are read several times."""
    path = new_work_dir(spark, "trip_co2")
    values = _enriched(spark, landing_dir).select("cab_type", "trip_co2_kgs")
    replace_table(values, path, name="trip_co2")
    return quantiles.exact_quantiles(read_table(spark, path, values.schema), "cab_type", "trip_co2_kgs", shares)


def zone_importance(spark: SparkSession, landing_dir: str) -> DataFrame:
    return zone_flows.zone_importance(_reported(spark, landing_dir).clean())


def routes_from_stored_sketches(spark: SparkSession, landing_dir: str, sketch_path: str | None = None) -> DataFrame:
    """Bring the stored route sketches up to date and return the distinct routes of each year."""
    path = sketch_path or new_work_dir(spark, "route_sketches") + "/table"
    add_to_route_sketches(spark, path, _landing(spark, landing_dir).raw())
    return yearly_distinct_routes(spark, path)


# --- audits --------------------------------------------------------------------------------


def duplicate_trip_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audit.duplicate_trip_summary(_landing(spark, landing_dir).raw())


def out_of_period_trips(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audit.out_of_period_trips(_landing(spark, landing_dir).raw())


def month_coverage(spark: SparkSession, landing_dir: str, first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    land = _landing(spark, landing_dir, first_year=first_year, last_year=last_year)
    return audit.month_coverage(land.raw(), land.listing(), None, first_year, last_year)


def unexpected_source_objects(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audit.unexpected_source_objects(_landing(spark, landing_dir).listing())


def load_run_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    return audit.load_run_summary(_landing(spark, landing_dir).load_log())


def failed_files_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = _landing(spark, landing_dir)
    return audit.failed_files_report(land.load_log(), land.listing())


# --- whole run -----------------------------------------------------------------------------


def run_all_stages(spark: SparkSession, landing_dir: str, out_root: str | None = None) -> DataFrame:
    """Files and factor list through raw, clean and enriched tables to the six reports."""
    from cabcarbon.plans.pipeline import run_all_stages as run

    return run(spark, landing_dir, out_root or new_work_dir(spark, "run_all_stages"))
