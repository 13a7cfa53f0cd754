"""Base class and helpers for streaming jobs: file sources, storage layout and query startup."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, isnull
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reviewloom.sources import deliveries, files, snapshots
from reviewloom.sources.feeds import Feed
from reviewloom.sources.versioned import AppendOnlyTable, VersionedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its checkpoint and tables under `root`, which all executors must share.

    Restarting with the same `root` resumes from the checkpoint: Spark replays the unfinished batch,
    and the tables skip batches they have already committed. Without a trigger `interval`, such as
    "1 minute", the job processes all available files and then stops.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    files_per_batch: int = 1_000

    def _watch_table(self, source_dir: str, feed: Feed) -> DataFrame:
        """Return a streaming DataFrame of the Parquet files found recursively under `source_dir`.

        A data lake cannot be streamed directly because reloads overwrite its files. Instead, each
        start copies the complete snapshots for unseen dates into the job's own landing directory.
        """
        if not self.interval and snapshots.list_folder_dates(self.spark, source_dir):
            lake_dir = source_dir
            source_dir = self._own_landing(feed.name)
            for day in snapshots.list_complete_dates(self.spark, lake_dir):
                if not files.exists(self.spark, f"{source_dir}/{day}"):
                    df = snapshots.read_snapshots(
                        self.spark, lake_dir, feed.table_schema(), [day]
                    )
                    write_atomically(df, f"{source_dir}/{day}")
        is_landing_file = isnull(snapshots.folder_date())
        error_message = "to follow a lake, run the job after each load instead of giving it an interval"
        df = self._reader().schema(feed.table_schema()).parquet(source_dir)
        return df.filter(isnull(assert_true(is_landing_file, error_message)))

    def _for_each_delivery(
        self,
        landing_dir: str,
        handler: Callable[[DataFrame, int], None],
        checkpoint: str = "checkpoint",
    ) -> StreamingQuery:
        """Call `handler` on the lines of new files under `landing_dir`, read as in a batch load."""

        def process_batch(file_listing: DataFrame, batch_id: int) -> None:
            deliveries.require_no_hidden_files(self.spark, landing_dir)
            handler(deliveries.read_listed_lines(file_listing), batch_id)

        deliveries.require_no_hidden_files(self.spark, landing_dir)
        file_stream = self._reader().load(
            landing_dir, "binaryFile", deliveries.LISTING_SCHEMA
        )
        file_listing = file_stream.select("path", "length")
        return self._for_each_batch(file_listing, process_batch, checkpoint=checkpoint)

    def _own_landing(self, name: str) -> str:
        landing_dir = f"{self.root}/landing/{name}"
        files.make_folder(self.spark, landing_dir)
        return landing_dir

    def _keyed_table(
        self, name: str, key: Sequence[str], sorted_by: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{name}", key, sorted_by=sorted_by
        )

    def _log(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.root}/{name}")

    def _for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        checkpoint: str = "checkpoint",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode).foreachBatch(handler).trigger(**trigger)
        )
        with _rocksdb_state_store(self.spark):
            return writer.start(checkpointLocation=f"{self.root}/{checkpoint}")

    def _reader(self) -> DataStreamReader:
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        # By default Spark ignores files more than a week older than the newest one it has seen.
        return self.spark.readStream.options(maxFileAge="36500d", **options)


def write_atomically(df: DataFrame, target_dir: str) -> None:
    """Atomically write `df` to `target_dir` as Parquet, unless the directory already exists."""
    if not files.exists(df.sparkSession, target_dir):
        temp_dir = f"{target_dir.rpartition('/')[0]}/_incoming"
        df.write.parquet(temp_dir, mode="overwrite")
        files.move(df.sparkSession, temp_dir, target_dir)


def make_upsert_handler(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that upserts the output of a stateful operator into `table`."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch, batch_id):
            # This replayed batch is already committed, but must be evaluated to advance the state.
            batch.write.format("noop").mode("append").save()

    return upsert_batch


@contextmanager
def _rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured.

    Spark's default store holds all state on the heap, and state here grows with the catalogue.
    """
    has_provider = spark.conf.get(_STATE_STORE_SETTING, None) is not None
    unset_keys = (
        []
        if has_provider
        else [name for name in _ROCKSDB_SETTINGS if spark.conf.get(name, None) is None]
    )
    for name in unset_keys:
        spark.conf.set(name, _ROCKSDB_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
