"""Read and write Parquet snapshots, with one `run_date=YYYY-MM-DD` partition per load.

A snapshot is complete only once its directory contains the success marker, which is written last.
Partial output from an interrupted load is never read, and the next load of that date overwrites it.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, regexp_extract, unix_date
from pyspark.sql.types import DateType, StructType

from reviewloom.sources import files

_PARTITION_PREFIX = "run_date="


def today() -> date:
    """Return the current UTC date, which is the default run date."""
    return datetime.now(UTC).date()


def snapshot_folder(table_path: str, run_date: date) -> str:
    """Return the partition directory for `run_date`."""
    return f"{table_path}/{_PARTITION_PREFIX}{run_date.isoformat()}"


def folder_date() -> Column:
    """Extract the snapshot date from a row's file path; null if the file is not in a snapshot."""
    return regexp_extract(
        "_metadata.file_path", f"/{_PARTITION_PREFIX}([^/]+)/", 1
    ).try_cast("date")


def claim_date(spark: SparkSession, table_path: str, run_date: date) -> None:
    """Write an ownership marker before loading a date, so partial output is recognized as ours."""
    files.touch(spark, _claim_marker_path(table_path, run_date))


def write_snapshot(
    df: DataFrame, table_path: str, run_date: date | None = None
) -> None:
    """Overwrite only the snapshot for `run_date`, which defaults to today.

    The partition directory is overwritten directly, so an empty load also clears the partition.
    """
    run_date = run_date or today()
    partition_dir = snapshot_folder(table_path, run_date)
    claim_date(df.sparkSession, table_path, run_date)
    df.drop("run_date").write.parquet(
        partition_dir, mode="overwrite", compression="snappy"
    )
    files.touch(df.sparkSession, f"{partition_dir}/{files.SUCCESS_MARKER}")


def write_snapshots(
    df: DataFrame, table_path: str, run_dates: Collection[date] = ()
) -> None:
    """Overwrite the snapshot for every `run_date` in `df` in a single pass.

    Partitions listed in `run_dates` that have no input rows are cleared. All others are unchanged.
    """
    spark = df.sparkSession
    observation = Observation()
    (
        df.observe(observation, collect_set(unix_date("run_date")).alias("days"))
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(
            table_path, mode="overwrite", partitionBy="run_date", compression="snappy"
        )
    )
    epoch = date(1970, 1, 1).toordinal()
    written_dates = {date.fromordinal(epoch + day) for day in observation.get["days"]}
    for run_date in written_dates:
        files.touch(
            spark, f"{snapshot_folder(table_path, run_date)}/{files.SUCCESS_MARKER}"
        )
    for run_date in set(run_dates) - written_dates:
        write_snapshot(df.limit(0), table_path, run_date)


def list_complete_dates(spark: SparkSession, table_path: str) -> list[date]:
    """Return the dates of all complete snapshots, oldest first."""
    markers = files.find(
        spark, table_path, f"{_PARTITION_PREFIX}*/{files.SUCCESS_MARKER}"
    )
    return [_parse_partition_date(marker) for marker in markers]


def list_folder_dates(spark: SparkSession, table_path: str) -> list[date]:
    """Return the dates of all partition directories, complete or not, oldest first."""
    if not files.exists(spark, table_path):
        raise FileNotFoundError(f"there is no folder {table_path}")
    return [
        _parse_partition_date(name)
        for name in files.find(spark, table_path, f"{_PARTITION_PREFIX}*")
    ]


def require_owned_snapshots(spark: SparkSession, table_path: str) -> None:
    """Raise if a partition is neither complete nor claimed by an interrupted load.

    Snapshots from other tools have no marker; ignoring them would yield an empty or partial table.
    """
    all_dates = (
        list_folder_dates(spark, table_path) if files.exists(spark, table_path) else []
    )
    incomplete = sorted(
        set(all_dates).difference(list_complete_dates(spark, table_path))
    )
    unclaimed = [
        str(day)
        for day in incomplete
        if not files.exists(spark, _claim_marker_path(table_path, day))
    ]
    if unclaimed:
        raise FileNotFoundError(
            f"{unclaimed} in {table_path} are not marked as finished; adopt them"
        )


def table_schema(
    spark: SparkSession, table_path: str, run_dates: Collection[date]
) -> StructType:
    """Return the merged schema of the given snapshots, with `run_date` last.

    All files in a snapshot share a schema, so only one Parquet footer per date is read. Conflicting
    column types fail here rather than in a downstream query.
    """
    samples = [
        files.any_data_file(spark, snapshot_folder(table_path, day))
        for day in run_dates
    ]
    if not any(samples):
        raise FileNotFoundError(f"no finished snapshot under {table_path}")
    merged_schema = (
        spark.read.option("mergeSchema", True).parquet(*filter(None, samples)).schema
    )
    return StructType(list(merged_schema)).add("run_date", DateType())


def read_snapshots(
    spark: SparkSession,
    table_path: str,
    schema: StructType | None = None,
    run_dates: Collection[date] = (),
) -> DataFrame:
    """Read the given snapshots, or all complete ones. Columns missing from a snapshot are null."""
    if not (run_dates := run_dates or list_complete_dates(spark, table_path)):
        raise FileNotFoundError(f"no finished snapshot under {table_path}")
    return (
        spark.read.schema(schema or table_schema(spark, table_path, run_dates))
        .option("basePath", table_path)
        .parquet(*(snapshot_folder(table_path, day) for day in run_dates))
    )


def _claim_marker_path(table_path: str, run_date: date) -> str:
    return f"{table_path}/_claimed-{run_date.isoformat()}"


def _parse_partition_date(relative_path: str) -> date:
    return date.fromisoformat(
        relative_path.split("/")[0].removeprefix(_PARTITION_PREFIX)
    )
