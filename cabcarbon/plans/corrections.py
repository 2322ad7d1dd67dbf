"""Reloads monthly files that the source replaced after they were loaded, and carries the change through all layers.

A trip may be held by several files: a late record of one month comes again in the next.  So a trip that
leaves a corrected file is removed only if no other loaded file holds it, and one that arrives is added only if it is new.

Only the corrected files are read again, and only months that gain or lose trips are written, each as a
whole.  The tables are brought up to date before the raw rows are replaced, and the load log is written
last.  A run that is interrupted is therefore repeated from the start, with the same result.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcarbon.fleets import ENRICHED_SCHEMA, MONTH_KEYS, RAW_SCHEMA, TRIP_KEY
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules, is_valid
from cabcarbon.functions.trip_columns import calendar_month, calendar_year
from cabcarbon.operators.audit import LOADED_ACTIONS
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.enrich import enrich_trips
from cabcarbon.plans.incremental import LOG_SCHEMA, in_months, log_loaded_files, month_counts, null_safe_match, read_files_of_fleets
from cabcarbon.plans.tables import CLEAN_PARTITIONS, CLEAN_TABLE_SCHEMA, append_partitions, read_table, replace_table, with_pickup_month
from cabcarbon.session import new_work_dir
from cabcarbon.sources.store_listing import expected_trip_files, file_name_of_key

log = logging.getLogger("cabcarbon")

REPORT = "cab_type string, pickup_year int, pickup_month int, trips_removed long, trips_added long, co2_before double, co2_after double"


def corrected_files(listing: DataFrame, load_log: DataFrame, fleets=None) -> DataFrame:
    """Listed trip files that changed in the store after they were last loaded."""
    loads = load_log.where(F.col("action").isin(*LOADED_ACTIONS)).groupBy("object_key").agg(F.max("logged_at").alias("loaded_at"))
    return expected_trip_files(listing, fleets).join(loads, "object_key").where("last_modified > loaded_at")


def _without(trips: DataFrame, others: DataFrame) -> DataFrame:
    trips, others = trips.alias("n"), others.alias("o")
    return trips.join(others, null_safe_match(trips, others, TRIP_KEY), "left_anti")


def _picked_up_in(months: list) -> Column:
    """A range of pickup times per run of months, which skips most of the raw files and row groups."""
    numbers = {m["pickup_month"] // 100 * 12 + m["pickup_month"] % 100 - 1 for m in months}
    following = {n + 1 for n in numbers}

    def start(number: int) -> Column:
        return F.make_timestamp_ntz(F.lit(number // 12), F.lit(number % 12 + 1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

    ranges = F.lit(False)
    for first, end in zip(sorted(numbers - following), sorted(following - numbers)):
        ranges |= (F.col("pickup_ts") >= start(first)) & (F.col("pickup_ts") < start(end))
    return ranges


def _compared(stored: DataFrame, gone: DataFrame, new: DataFrame) -> DataFrame:
    """The trips of both states, with whether each was ``stored`` before and whether it ``remains`` or arrives."""
    changes = gone.withColumn("remains", F.lit(False)).union(new.withColumn("remains", F.lit(True))).alias("n")
    stored = stored.withColumn("stored", F.lit(True)).alias("o")
    either = [F.coalesce(stored[c], changes[c]).alias(c) for c in TRIP_KEY]
    flags = [F.coalesce("stored", F.lit(False)).alias("stored"), F.coalesce("remains", F.lit(True)).alias("remains")]
    return stored.join(changes, null_safe_match(stored, changes, TRIP_KEY), "full").select(*either, *flags).where("stored OR remains")


def _renew_months(months: list, rows: DataFrame, path: str, name: str) -> None:
    """Replace whole months of a table that is partitioned by fleet and pickup month; some may have no rows left."""
    append_partitions(rows, path, list(CLEAN_PARTITIONS), name=name)
    left = {tuple(r) for r in rows.select(*CLEAN_PARTITIONS).distinct().collect()}
    for cab_type, month in {(m["cab_type"], m["pickup_month"]) for m in months} - left:
        nothing = rows.drop(*CLEAN_PARTITIONS).limit(0)
        nothing.write.mode("overwrite").parquet(f"{path}/cab_type={cab_type}/pickup_month={month}")


def reload_corrected_files(
    spark: SparkSession, source, listing: DataFrame, log_path: str, raw_path: str, clean_path: str, enriched_path: str,
    lookup: DataFrame, fleets=None, rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Bring the raw, clean and enriched tables to the state that a full rebuild would give, and report the change.

    ``source`` has ``read_files(fleet, names, allow_gaps)``.  The clean and enriched tables are partitioned by fleet and
    pickup month.  The report has one row per fleet and pickup month whose set of clean trips changed, with
    the trips removed and added and the month's CO2 before and after.  Each reloaded file gets an entry in the
    load log, so a second run finds nothing to do.  A file that has no rows now keeps its old ones and is logged as failed.
    """
    load_log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    # At most one file per fleet and month.
    file_name = file_name_of_key(F.col("object_key")).alias("file_name")
    todo = corrected_files(listing, load_log, fleets).select("object_key", *MONTH_KEYS, file_name).collect()
    if not todo:
        log.info("no loaded file was corrected")
        return spark.createDataFrame([], REPORT)
    work = new_work_dir(spark, "corrections")

    def kept(df: DataFrame, name: str) -> DataFrame:
        replace_table(df, f"{work}/{name}", name=name)
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    names = [(r.cab_type, r.file_name) for r in todo]
    present = kept(read_files_of_fleets(source, names, fleets, allow_gaps=True).select(*RAW_SCHEMA.fieldNames()), "present")
    counts = month_counts(present)
    attempted = spark.createDataFrame(todo, "object_key string, cab_type string, source_year int, source_month int, file_name string")
    attempted = attempted.join(counts, list(MONTH_KEYS), "left")
    reloaded = counts.collect()

    raw = read_table(spark, raw_path, RAW_SCHEMA)
    before, after = clean_trips(raw.where(in_months(reloaded)), rules), clean_trips(present, rules)
    gone, new = kept(_without(before, after), "gone"), kept(_without(after, before), "new")
    months = with_pickup_month(gone.union(new)).select(*CLEAN_PARTITIONS).distinct().collect()
    elsewhere = raw.where(~in_months(reloaded) & _picked_up_in(months) & is_valid(rules)).select(*TRIP_KEY)
    gone = _without(gone, elsewhere)

    stored = read_table(spark, clean_path, CLEAN_TABLE_SCHEMA).where(in_months(months, CLEAN_PARTITIONS)).select(*TRIP_KEY)
    compared = kept(_compared(stored, gone, new), "compared")
    clean = compared.where("remains").select(*TRIP_KEY)
    enriched = kept(enrich_trips(clean, lookup, fleets), "enriched")
    old = spark.read.schema(T.StructType([*ENRICHED_SCHEMA.fields, *CLEAN_TABLE_SCHEMA.fields[-1:]])).parquet(enriched_path)
    report = kept(_restated(old.where(in_months(months, CLEAN_PARTITIONS)), enriched, compared), "report")

    _renew_months(months, with_pickup_month(clean), clean_path, "clean_trips")
    _renew_months(months, with_pickup_month(enriched), enriched_path, "enriched_trips")
    append_partitions(present, raw_path, list(MONTH_KEYS), name="raw_trips")
    log_loaded_files(spark, log_path, attempted)
    return report


def _restated(old: DataFrame, enriched: DataFrame, compared: DataFrame) -> DataFrame:
    month = ["cab_type", calendar_year().alias("pickup_year"), calendar_month().alias("pickup_month")]
    keys = ["cab_type", "pickup_year", "pickup_month"]
    counts = [F.count_if("stored").alias("trips_removed"), F.count_if("remains").alias("trips_added")]
    changed = compared.where("stored != remains").groupBy(*month).agg(*counts)
    for frame, name in ((old, "co2_before"), (enriched, "co2_after")):
        changed = changed.join(frame.groupBy(*month).agg(F.sum("trip_co2_kgs").alias(name)), keys, "left")
    return changed
