"""Each job over the sf0.001 landing tables equals its DuckDB check SQL."""

import pytest

from cabcarbon.operators import analytics, audit, cleaning, enrich, inventory, quantiles, reports, traffic
from cabcarbon.plans import jobs
from cabcarbon.plans.landing import with_trip_layers
from cabcarbon.sources.trips import RAW_TRIPS_SQL
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of

LAYERED = {
    "clean_trips": (jobs.clean_trips, "SELECT * FROM clean_trips"),
    "clean_trips_seconds_rule": (jobs.clean_trips_seconds_rule, cleaning.CLEAN_TRIPS_SECONDS_RULE_SQL),
    "quality_violations": (jobs.quality_violations, cleaning.QUALITY_VIOLATIONS_SQL),
    "rejected_rows_by_rule": (jobs.rejected_rows_by_rule, cleaning.REJECTED_ROWS_BY_RULE_SQL),
    "quarantine_rejected_trips": (jobs.quarantine_rejected_trips, cleaning.QUARANTINE_REJECTED_TRIPS_SQL),
    "retention_by_month": (jobs.retention_by_month, cleaning.RETENTION_BY_MONTH_SQL),
    "table_row_counts": (jobs.table_row_counts, cleaning.TABLE_ROW_COUNTS_SQL),
    "enrich_trips": (jobs.enrich_trips, "SELECT * FROM enriched_trips"),
    "largest_trip": (jobs.largest_trip, reports.LARGEST_TRIP_SQL),
    "heavy_light_hour": (jobs.heavy_light_hour, reports.HEAVY_LIGHT_SQL["hour"]),
    "heavy_light_day": (jobs.heavy_light_day, reports.HEAVY_LIGHT_SQL["day"]),
    "heavy_light_week": (jobs.heavy_light_week, reports.HEAVY_LIGHT_SQL["week"]),
    "heavy_light_month": (jobs.heavy_light_month, reports.HEAVY_LIGHT_SQL["month"]),
    "monthly_totals": (jobs.monthly_totals, reports.MONTHLY_TOTALS_SQL),
    "monthly_series_pivot": (jobs.monthly_series_pivot, reports.MONTHLY_SERIES_PIVOT_SQL),
    "heaviest_lightest_periods": (jobs.heaviest_lightest_periods, reports.HEAVIEST_LIGHTEST_PERIODS_SQL),
    "largest_trip_detail": (jobs.largest_trip_detail, reports.LARGEST_TRIP_DETAIL_SQL),
    "emissions_report": (jobs.emissions_report, reports.EMISSIONS_REPORT_SQL),
    "single_year_report": (jobs.single_year_report, reports.SINGLE_YEAR_REPORT_SQL),
    "yearly_period_extremes": (jobs.yearly_period_extremes, reports.YEARLY_PERIOD_EXTREMES_SQL),
    "monthly_co2_series": (jobs.monthly_co2_series, analytics.MONTHLY_CO2_SERIES_SQL),
    "yearly_emissions_summary": (jobs.yearly_emissions_summary, analytics.YEARLY_EMISSIONS_SUMMARY_SQL),
    "hour_weekday_matrix": (jobs.hour_weekday_matrix, analytics.HOUR_WEEKDAY_MATRIX_SQL),
    "co2_by_pickup_zone": (jobs.co2_by_pickup_zone, analytics.CO2_BY_PICKUP_ZONE_SQL),
    "top_routes_by_co2": (jobs.top_routes_by_co2, analytics.TOP_ROUTES_BY_CO2_SQL),
    "fleet_share_by_month": (jobs.fleet_share_by_month, analytics.FLEET_SHARE_BY_MONTH_SQL),
    "speed_profile_by_hour": (jobs.speed_profile_by_hour, analytics.SPEED_PROFILE_BY_HOUR_SQL),
    "daily_co2_with_rolling_week": (jobs.daily_co2_with_rolling_week, analytics.DAILY_CO2_WITH_ROLLING_WEEK_SQL),
    "month_over_month_change": (jobs.month_over_month_change, analytics.MONTH_OVER_MONTH_CHANGE_SQL),
    "trip_co2_histogram": (jobs.trip_co2_histogram, analytics.TRIP_CO2_HISTOGRAM_SQL),
    "duration_profile": (jobs.duration_profile, analytics.DURATION_PROFILE_SQL),
    "co2_per_passenger_mile": (jobs.co2_per_passenger_mile, analytics.CO2_PER_PASSENGER_MILE_SQL),
    "zone_pair_speed_outliers": (jobs.zone_pair_speed_outliers, analytics.ZONE_PAIR_SPEED_OUTLIERS_SQL),
    "shared_ride_potential": (jobs.shared_ride_potential, traffic.SHARED_RIDE_POTENTIAL_SQL),
    "peak_trips_under_way": (jobs.peak_trips_under_way, traffic.PEAK_TRIPS_UNDER_WAY_SQL),
    "rides_counted_twice": (jobs.rides_counted_twice, inventory.RIDES_COUNTED_TWICE_SQL),
    "co2_left_out_by_cleaning": (jobs.co2_left_out_by_cleaning, inventory.CO2_LEFT_OUT_BY_CLEANING_SQL),
    "fleet_replacement_scenarios": (jobs.fleet_replacement_scenarios, inventory.FLEET_REPLACEMENT_SCENARIOS_SQL),
    "co2_change_drivers": (jobs.co2_change_drivers, inventory.CO2_CHANGE_DRIVERS_SQL),
    "unusual_zone_months": (jobs.unusual_zone_months, inventory.UNUSUAL_ZONE_MONTHS_SQL),
    "full_co2_inventory": (jobs.full_co2_inventory, inventory.FULL_CO2_INVENTORY_SQL),
    "exact_co2_quantiles": (jobs.exact_co2_quantiles, quantiles.EXACT_CO2_QUANTILES_SQL),
    "duplicate_trip_summary": (jobs.duplicate_trip_summary, audit.DUPLICATE_TRIP_SUMMARY_SQL),
    "out_of_period_trips": (jobs.out_of_period_trips, audit.OUT_OF_PERIOD_TRIPS_SQL),
    "month_coverage": (jobs.month_coverage, audit.MONTH_COVERAGE_SQL),
    "run_all_stages": (jobs.run_all_stages, reports.EMISSIONS_REPORT_SQL),
}

PLAIN = {
    "load_raw_trips": (jobs.load_present_months, RAW_TRIPS_SQL),
    "load_emission_factors": (jobs.load_emission_factors, "SELECT * FROM vehicle_emissions"),
    "check_emission_factors": (jobs.check_emission_factors, enrich.CHECK_EMISSION_FACTORS_SQL),
    "unexpected_source_objects": (jobs.unexpected_source_objects, audit.UNEXPECTED_SOURCE_OBJECTS_SQL),
    "load_run_summary": (jobs.load_run_summary, audit.LOAD_RUN_SUMMARY_SQL),
    "failed_files_report": (jobs.failed_files_report, audit.FAILED_FILES_REPORT_SQL),
}

# Reports whose order is part of the result; compared in order on their sort keys.
ORDERED = {"monthly_totals": 2, "monthly_series_pivot": 1}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request):
    folder = f"{data_root()}/{request.param}" if request.param != "odd" else f"{data_root()}/odd"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(LAYERED) + sorted(PLAIN))
def test_job_equals_check_sql(spark, landing, name):
    folder, con = landing
    job, sql = LAYERED.get(name) or PLAIN[name]
    if name in LAYERED:
        sql = with_trip_layers(sql)
    got_df = job(spark, folder)
    got = rows_of(got_df.toPandas())
    want = rows_of(con.execute(sql).df())
    assert [f.name for f in got_df.schema] == list(con.execute(sql).df().columns)
    assert_same_rows(got, want)
    if name in ORDERED:
        k = ORDERED[name]
        assert [r[:k] for r in got] == sorted(r[:k] for r in got)
