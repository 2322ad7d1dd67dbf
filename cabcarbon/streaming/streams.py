"""Structured Streaming versions of the load, clean, enrich and total stages.

* :func:`start_trip_file_ingest`: monthly trip files arriving in per-fleet
  source folders become rows of the raw table.  The file source remembers
  which files it has seen, and a batch replaces whole months, so a stop and
  restart neither loses nor repeats a file.
* :func:`start_clean_stream`: the raw table as a stream, cleaned and merged
  into the clean table batch by batch: a copy arriving years later is still
  removed, and no state grows with the number of trips.
* :func:`start_enrich_stream`: clean trips joined to the static factor list.
* :func:`start_monthly_totals_stream` and :func:`start_daily_totals_stream`:
  running aggregates whose full, small result replaces the stored table on
  every micro-batch, so a replayed batch writes the same table again.

Every function takes the checkpoint folder of its query; keep it on a shared
store so that a restarted query resumes where it stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcarbon.fleets import CLEAN_SCHEMA, ENRICHED_SCHEMA, MONTH_KEYS, RAW_SCHEMA
from cabcarbon.fleets import fleet as resolve_fleet
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.operators.enrich import MAX_BROADCAST_FACTOR_ROWS, enrich_trips
from cabcarbon.plans.incremental import merge_clean_trips
from cabcarbon.plans.tables import CLEAN_TABLE_SCHEMA, append_partitions
from cabcarbon.sources.trips import MonthlyFileSource, monthly_file_of, union_fleets

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: State partitions of running totals.  They hold a few thousand rows however many trips there are, and
#: each partition is opened and stored again by every micro-batch.
TOTALS_STATE_PARTITIONS = 8


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared store).

    Must be set before a query's first run; the provider is then recorded
    in its checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def triggered(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def trip_file_stream(spark: SparkSession, source_dir: str, fleet, max_files_per_trigger: int | None = None) -> DataFrame:
    """``(cab_type, file_name)`` of a fleet's monthly files as they arrive under ``source_dir``.

    Only the files' paths are streamed, never their contents.
    """
    f = resolve_fleet(fleet)
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    name = monthly_file_of(F.col("path"), f)
    return reader.load(source_dir).select(F.lit(f.cab_type).alias("cab_type"), name.alias("file_name")).where("file_name != ''")


def start_trip_file_ingest(
    spark: SparkSession,
    sources: dict,
    raw_table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream the fleets' arriving files into the raw table, partitioned by fleet and file month.

    ``sources`` maps a fleet to the folder its files arrive in.  Each batch reads
    the months that got files with the batch reader, so files may differ in their column types,
    and rewrites these months' partitions from all their files.  A batch that is
    repeated after a failure therefore writes the same rows again.  The rows are not shuffled, as
    every file holds a single month.
    """
    folders = {resolve_fleet(f): folder for f, folder in sources.items()}
    arriving = reduce(
        DataFrame.union, [trip_file_stream(spark, folder, f, max_files_per_trigger) for f, folder in folders.items()]
    )

    def load_months(batch: DataFrame, batch_id: int) -> None:
        names = batch.distinct().collect()  # at most one per fleet and month
        frames = []
        for f, folder in folders.items():
            of_fleet = [r.file_name for r in names if r.cab_type == f.cab_type]
            if of_fleet:
                frames.append(MonthlyFileSource(batch.sparkSession, folder).read_files(f, of_fleet))
        if frames:
            append_partitions(union_fleets(frames), raw_table_path, list(MONTH_KEYS), name="raw_trips", clustered=True)

    writer = arriving.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(load_months)
    return triggered(writer, available_now, interval).start()


def start_clean_stream(
    spark: SparkSession,
    raw_table_path: str,
    clean_table_path: str,
    checkpoint_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Clean raw rows as they arrive; each distinct valid trip is stored once, ever.

    Every batch is merged into the clean table, so the table itself tells which trips are known and the
    stream keeps no state.  A month of the raw table may be rewritten after its
    files were listed; the missing files are skipped, as the new ones hold the same rows and are read too.
    """
    raw = spark.readStream.schema(RAW_SCHEMA).option("ignoreMissingFiles", "true").parquet(raw_table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_clean_trips(batch.sparkSession, clean_table_path, batch, rules)

    writer = raw.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    return triggered(writer, available_now, interval).start()


def start_enrich_stream(
    spark: SparkSession,
    clean_table_path: str,
    lookup: DataFrame,
    enriched_table_path: str,
    checkpoint_path: str,
    fleets=None,
    available_now: bool = True,
    interval: str = "1 minute",
    max_broadcast_rows: int = MAX_BROADCAST_FACTOR_ROWS,
) -> StreamingQuery:
    """Enrich clean trips as they arrive with the static factor list, appending to the enriched table.

    The join is that of the batch job: few matching factor rows are broadcast to
    every micro-batch, many are joined by salted keys.
    """
    clean = spark.readStream.schema(CLEAN_TABLE_SCHEMA).parquet(clean_table_path).select(*CLEAN_SCHEMA.fieldNames())
    writer = (
        enrich_trips(clean, lookup, fleets, max_broadcast_rows)
        .writeStream.format("parquet")
        .partitionBy("cab_type")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return triggered(writer, available_now, interval).start(enriched_table_path)


def _replace_small_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start_totals(spark: SparkSession, totals: DataFrame, path: str, checkpoint_path: str, available_now: bool, interval: str):
    """Keep the table at ``path`` equal to the running ``totals``.

    A query takes its settings from the session when it starts, and a restarted one keeps the partitions of its checkpoint.
    """
    use_rocksdb_state(spark)
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_replace_small_table(path))
    )
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(usual), TOTALS_STATE_PARTITIONS)))
    try:
        return triggered(writer, available_now, interval).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def start_monthly_totals_stream(
    spark: SparkSession,
    enriched_table_path: str,
    totals_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running CO2 totals per fleet and month number; late rows of any age still count."""
    enriched = spark.readStream.schema(ENRICHED_SCHEMA).parquet(enriched_table_path)
    totals = enriched.groupBy("cab_type", "month_of_year").agg(F.sum("trip_co2_kgs").alias("total_co2"))
    return _start_totals(spark, totals, totals_path, checkpoint_path, available_now, interval)


def start_daily_totals_stream(
    spark: SparkSession,
    enriched_table_path: str,
    daily_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running trips and CO2 per fleet and pickup date, with pickup time as event time.

    No watermark is set, so rows arriving late (even years late) are
    counted; the state holds one row per fleet and day.
    """
    enriched = spark.readStream.schema(ENRICHED_SCHEMA).parquet(enriched_table_path)
    daily = enriched.groupBy("cab_type", F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("trip_co2_kgs"), F.lit(0.0)).alias("day_co2")
    )
    return _start_totals(spark, daily, daily_path, checkpoint_path, available_now, interval)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
