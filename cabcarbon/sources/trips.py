"""Readers that turn a fleet's raw trip records into the canonical raw layer.

Two physical layouts are supported:

* **Record tables**: one table per fleet that holds the records of many
  monthly files, with a ``source_file`` column naming the file each record
  came from (``yellow_tripdata_2019-07.parquet``).  This is the layout of a
  consolidated landing table.
* **Monthly files**: one Parquet file per fleet and month under a root folder
  or object-store prefix, named ``{fleet}_tripdata_YYYY-MM.parquet``.

Both produce the raw schema: ``cab_type``, the eight trip columns with
canonical names and types, and ``source_year`` / ``source_month`` taken from
the file name, never from the pickup time.  Columns are matched by name.
"""

from __future__ import annotations

from collections import defaultdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabcarbon.fleets import (
    DEFAULT_FIRST_YEAR,
    DEFAULT_LAST_YEAR,
    RAW_SCHEMA,
    Fleet,
    fleet as resolve_fleet,
    source_column_types,
)

# Monthly file name at the end of a path; a month that Spark wrote as a
# folder of part files (``yellow_tripdata_2019-07.parquet/part-0.parquet``,
# or a partition ``source_file=yellow_tripdata_2019-07.parquet``) is named by its folder.
FILE_NAME_PATTERN = r"([a-z]+)_tripdata_(\d{4})-(\d{2})\.parquet(?:/[^/]+)?$"


class MissingMonthError(RuntimeError):
    """Raised before anything is written when an expected fleet-month has no file."""


def monthly_file_name(f: Fleet, year: int, month: int) -> str:
    return f"{f.file_prefix}{year:04d}-{month:02d}.parquet"


def file_year(name: Column) -> Column:
    return F.regexp_extract(name, FILE_NAME_PATTERN, 2).cast("int")


def file_month(name: Column) -> Column:
    return F.regexp_extract(name, FILE_NAME_PATTERN, 3).cast("int")


def month_of_name(name: Column) -> list[Column]:
    """``source_year`` and ``source_month`` from the end of a monthly file's name, such as ``2019-07.parquet``.

    Taken from fixed places, because a pattern search in every row costs more than reading the row.
    """
    return [
        F.substring(name, -15, 4).cast("int").alias("source_year"),
        F.substring(name, -10, 2).cast("int").alias("source_month"),
    ]


def _resolve_columns(df_columns: list[str]) -> dict[str, str]:
    """Map lower-cased column names to their actual spelling (files differ in case)."""
    return {c.lower(): c for c in df_columns}


def canonical_projection(df: DataFrame, f: Fleet) -> list[Column]:
    """Canonical trip columns of a fleet's raw records, matched by name.

    A column that a file lacks becomes NULL of the canonical type.  Values are
    only cast, never changed.
    """
    present = _resolve_columns(df.columns)
    out = [F.lit(f.cab_type).alias("cab_type")]
    for name, (source, dtype) in source_column_types(f).items():
        actual = present.get(source.lower())
        out.append((F.col(actual).cast(dtype) if actual else F.lit(None).cast(dtype)).alias(name))
    return out


def year_range_filter(f: Fleet, first_year: int, last_year: int, column: str = "source_file") -> Column:
    """Range predicate on file names that Parquet can push down to row-group statistics.

    File names sort by year, so ``first_year <= year <= last_year`` is a
    string range; the exact pattern is checked after the scan.
    """
    lo = f"{f.file_prefix}{first_year:04d}-"
    hi = f"{f.file_prefix}{last_year + 1:04d}-"
    return (F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi))


def read_trip_records(
    spark: SparkSession,
    path: str,
    fleet: str | Fleet,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    source_column: str = "source_file",
) -> DataFrame:
    """Raw trips of one fleet from a record table with a file-name column.

    Only records of files whose name carries a year in ``[first_year,
    last_year]`` are read; the range predicate reaches the Parquet scan.
    """
    f = resolve_fleet(fleet)
    records = spark.read.parquet(path)
    name = F.col(source_column)
    return (
        records.where(year_range_filter(f, first_year, last_year, source_column))
        .where(name.rlike("^" + f.file_prefix + r"\d{4}-\d{2}\.parquet\z"))
        .select(*canonical_projection(records, f), *month_of_name(name))
    )


def read_trip_records_for_files(
    spark: SparkSession,
    path: str,
    fleet: str | Fleet,
    file_names: list[str],
    source_column: str = "source_file",
) -> DataFrame:
    """Raw trips of the named monthly files only, from a fleet's record table.

    The file list is a bounded set of month names; it becomes an ``IN``
    predicate that Parquet pushes down.
    """
    f = resolve_fleet(fleet)
    records = spark.read.parquet(path)
    name = F.col(source_column)
    wanted = [n for n in file_names if n.startswith(f.file_prefix)]
    return records.where(name.isin(wanted) if wanted else F.lit(False)).select(
        *canonical_projection(records, f), *month_of_name(name)
    )


def expected_months(first_year: int, last_year: int) -> list[tuple[int, int]]:
    return [(y, m) for y in range(first_year, last_year + 1) for m in range(1, 13)]


def present_months(raw: DataFrame) -> DataFrame:
    """Distinct ``(cab_type, source_year, source_month)`` of a raw frame; at most 12 per fleet-year."""
    return raw.select("cab_type", "source_year", "source_month").distinct()


def check_no_gaps(raw: DataFrame, fleets: tuple[Fleet, ...], first_year: int, last_year: int) -> None:
    """Fail when an expected fleet-month has no records.

    The check aggregates to one row per present fleet-month, so what reaches
    the driver is bounded by 12 x years x fleets, not by the data.
    """
    present = {(r[0], r[1], r[2]) for r in present_months(raw).collect()}
    missing = [
        (f.cab_type, y, m)
        for f in fleets
        for (y, m) in expected_months(first_year, last_year)
        if (f.cab_type, y, m) not in present
    ]
    if missing:
        shown = ", ".join(f"{c} {y}-{m:02d}" for c, y, m in missing[:12])
        more = "" if len(missing) <= 12 else f" and {len(missing) - 12} more"
        raise MissingMonthError(f"{len(missing)} expected fleet-months have no file: {shown}{more}")


# --- monthly files -------------------------------------------------------------------------


def monthly_file_of(path: Column, f: Fleet) -> Column:
    """Name of the fleet's monthly file that a path belongs to, empty for other paths."""
    return F.regexp_extract(path, rf"[/=]({f.file_prefix}\d{{4}}-\d{{2}}\.parquet)(?:/[^/]+)?\z", 1)


def list_monthly_files(spark: SparkSession, root: str, fleet: str | Fleet) -> DataFrame:
    """List a fleet's monthly files under ``root`` as (path, file_name, source_year, source_month).

    A month written as a folder of part files has one row per part file, with
    the folder's name as ``file_name``.  Listing uses the binary-file source with
    only path columns selected, so file contents are never read.
    """
    f = resolve_fleet(fleet)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    name = monthly_file_of(F.col("path"), f)
    return files.select(
        F.col("path"),
        name.alias("file_name"),
        file_year(name).alias("source_year"),
        file_month(name).alias("source_month"),
    ).where(name != "")


def _physical_signature(schema: T.StructType, f: Fleet) -> tuple:
    present = {field.name.lower(): field for field in schema.fields}
    sig = []
    for _, (source, _dtype) in source_column_types(f).items():
        field = present.get(source.lower())
        sig.append((field.name, field.dataType.simpleString()) if field else (source, None))
    return tuple(sig)


def read_monthly_files(
    spark: SparkSession,
    root: str,
    fleet: str | Fleet,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    allow_gaps: bool = False,
    months: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Raw trips of a fleet from its monthly Parquet files.

    Files are grouped by the physical types of the columns we keep; each
    group is scanned once with its exact schema and then cast to the canonical
    types, and the groups are unioned by name.  This reconciles type drift
    between files (``int64`` against ``double`` riders, ``int32`` against
    ``int64`` zones), which a single merged scan cannot read.  ``source_year``
    and ``source_month`` come from each file's own name.

    Without ``allow_gaps``, a missing expected month raises
    :class:`MissingMonthError` before any data is read.
    """
    f = resolve_fleet(fleet)
    wanted = months if months is not None else expected_months(first_year, last_year)
    # One path per month, whether it is a file or a folder of many part files.
    whole_month = F.regexp_extract("path", rf"^(.*{f.file_prefix}\d{{4}}-\d{{2}}\.parquet)", 1)
    listed, single_files = defaultdict(list), set()
    single = (F.col("path") == whole_month).alias("single")
    for r in list_monthly_files(spark, root, f).select("file_name", whole_month.alias("path"), single).distinct().collect():
        listed[r.file_name].append(r.path)
        if r.single:
            single_files.add(r.path)
    names = {monthly_file_name(f, y, m): (f.cab_type, y, m) for y, m in wanted}
    missing = [month for name, month in names.items() if name not in listed]
    if missing and not allow_gaps:
        shown = ", ".join(f"{c} {y}-{m:02d}" for c, y, m in missing[:12])
        raise MissingMonthError(f"{len(missing)} expected fleet-months have no file: {shown}")
    paths = [path for name in names for path in sorted(listed[name])]
    if not paths:
        return spark.createDataFrame([], RAW_SCHEMA)

    groups: dict[tuple, list[str]] = defaultdict(list)
    schemas: dict[tuple, T.StructType] = {}
    for group_paths, schema in _alike(spark, paths):
        signature = _physical_signature(schema, f)
        schemas[signature] = schema
        for path in group_paths:
            groups[signature, path in single_files].append(path)
    parts = []
    for (signature, is_file), group_paths in groups.items():
        scan = spark.read.schema(schemas[signature]).parquet(*group_paths)
        path = F.col("_metadata.file_path")
        folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
        parts.append(scan.select(*canonical_projection(scan, f), *month_of_name(path if is_file else folder)))
    return union_fleets(parts)


def _alike(spark: SparkSession, paths: list[str]) -> list[tuple[list[str], T.StructType]]:
    """Split paths, in order of time, into runs whose files agree on their column types.

    Spark reads the footers of all files in one distributed job and merges their schemas.  Only if
    types conflict are the paths halved, down to the part files of a single month, so the number of jobs follows the
    number of changes over the years and not that of files.
    """
    try:
        return [(paths, spark.read.option("mergeSchema", "true").parquet(*paths).schema)]
    except (PySparkException, Py4JJavaError) as conflict:  # raised by the driver or by the tasks of the job
        if "CANNOT_MERGE" not in str(conflict):
            raise
        if len(paths) == 1:
            files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(paths[0])
            paths = sorted(r.path for r in files.select("path").collect())
            if len(paths) == 1:
                raise
    half = len(paths) // 2
    return _alike(spark, paths[:half]) + _alike(spark, paths[half:])


class RecordTableSource:
    """Trip records kept in one record table per fleet (``{fleet: path}``)."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        self.spark = spark
        self.paths = {resolve_fleet(k).name: v for k, v in paths.items()}

    def read_files(self, fleet: str | Fleet, file_names: list[str], allow_gaps: bool = False) -> DataFrame:
        """Records of the named files; a record table cannot tell an empty file from a missing one."""
        f = resolve_fleet(fleet)
        return read_trip_records_for_files(self.spark, self.paths[f.name], f, file_names)


class MonthlyFileSource:
    """Trip records kept as monthly Parquet files under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read_files(self, fleet: str | Fleet, file_names: list[str], allow_gaps: bool = False) -> DataFrame:
        """Records of the named files; a missing one raises :class:`MissingMonthError` unless gaps are allowed."""
        f = resolve_fleet(fleet)
        months = []
        for n in file_names:
            if n.startswith(f.file_prefix):
                y, m = n[len(f.file_prefix):].split(".")[0].split("-")
                months.append((int(y), int(m)))
        return read_monthly_files(self.spark, self.root, f, allow_gaps=allow_gaps, months=months)


def union_fleets(frames: list[DataFrame]) -> DataFrame:
    """Stack raw frames of several fleets by column name; repeats stay."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# Check SQL (DuckDB) for the raw layer over the two record tables named
# yellow_trips and green_trips; used by tests to check the readers.
RAW_TRIPS_SQL = r"""
SELECT 'YELLOW' AS cab_type,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_ts,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_ts,
       CAST(passenger_count AS DOUBLE) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(PULocationID AS BIGINT) AS pu_location_id,
       CAST(DOLocationID AS BIGINT) AS do_location_id,
       CAST(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER) AS source_year,
       CAST(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER) AS source_month
FROM yellow_trips
WHERE regexp_matches(source_file, '^yellow_tripdata_(201[5-9]|202[0-4])-\d{2}\.parquet$')
UNION ALL
SELECT 'GREEN',
       CAST(lpep_pickup_datetime AS TIMESTAMP),
       CAST(lpep_dropoff_datetime AS TIMESTAMP),
       CAST(passenger_count AS DOUBLE),
       CAST(trip_distance AS DOUBLE),
       CAST(fare_amount AS DOUBLE),
       CAST(total_amount AS DOUBLE),
       CAST(PULocationID AS BIGINT),
       CAST(DOLocationID AS BIGINT),
       CAST(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER),
       CAST(regexp_extract(source_file, '_tripdata_(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER)
FROM green_trips
WHERE regexp_matches(source_file, '^green_tripdata_(201[5-9]|202[0-4])-\d{2}\.parquet$')
"""
