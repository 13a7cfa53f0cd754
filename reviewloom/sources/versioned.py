"""Versioned Parquet tables with atomic, idempotent commits.

Each table has a single writer, whose version numbers must be stable across restarts, such as a
batch ID or load date. Every write ends by creating a commit marker, so an interrupted write leaves
the previous version active. Writes for versions that are already committed are skipped.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reviewloom.operators.joins import null_safe_join
from reviewloom.sources import files

DELETED_COLUMN = "_deleted"
_COMMIT_MARKER_PREFIX = "_committed-"
# Defer compaction until upserts reach this fraction of the table size or the maximum count.
_COMPACTION_RATIO = 0.2
_MAX_UPSERTS = 500
_ROWS_PER_SORTED_PAGE = 1_000


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table that stores each version's new rows in a separate directory."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, version: int) -> None:
        """Append `df` as a new version without reading or listing other versions."""
        version_dir = f"{self.path}/version={version}"
        if not files.exists(
            self.spark, f"{version_dir}/{_COMMIT_MARKER_PREFIX}{version}"
        ):
            _commit(df, version_dir, version)

    def read(self) -> DataFrame:
        """Read all committed versions."""
        if not (
            markers := files.find(
                self.spark, self.path, f"version=*/{_COMMIT_MARKER_PREFIX}*"
            )
        ):
            raise FileNotFoundError(f"no finished version under {self.path}")
        return self.spark.read.parquet(
            *(f"{self.path}/{m.partition('/')[0]}" for m in markers)
        )


class _TableState(NamedTuple):
    side: str
    full_version: int
    upserts: list[int]

    @property
    def version(self) -> int:
        return max([self.full_version, *self.upserts])


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table supporting full overwrites and upserts. Keys need not be unique.

    Plain Parquet cannot be updated in place or overwritten while being read. Base snapshots
    therefore alternate between two directories, and upserts are stored as deltas alongside them:

        side-a/*.parquet             base snapshot at version 7
        side-a/upsert-8/*.parquet    rows for the keys upserted in version 8
        side-b/...                   previous base snapshot, overwritten next

    With an empty `key`, upserts only append rows. Setting `sorted_by` lets selective filters on
    those columns skip Parquet pages using their statistics.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    upserts_per_rewrite: int = 16
    sorted_by: Sequence[str] = ()

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if the table does not exist."""
        state = self._state()
        return state.version if state else None

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current version, optionally filtered by a predicate on the key columns."""
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"no finished version under {self.path}")
        return self._read(state, key_filter)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in `keys_df`."""
        return null_safe_join(
            self.read(), keys_df.select(*self.key), self.key, "left_semi"
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with `df`, which may be derived from the current version."""
        state = self._state()
        if state and version <= state.version:
            return
        side = "side-b" if state and state.side == "side-a" else "side-a"
        _commit(df, f"{self.path}/{side}", version, self.sorted_by)

    def upsert(self, changes_df: DataFrame, version: int) -> bool:
        """Replace the rows for each key in `changes_df`; a true `DELETED_COLUMN` deletes the key.

        Only the changes are written until enough deltas accumulate to justify compaction. Return
        whether the version was new.
        """
        state = self._state()
        if state and version <= state.version:
            return False
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        if state is None:
            self.replace(_drop_tombstones(changes_df), version)
        elif self._is_worth_a_rewrite(state):
            self.replace(self._apply(changes_df, self._read(state)), version)
        else:
            delta_df = changes_df.withColumn("_version", lit(version).cast("bigint"))
            _commit(
                delta_df,
                f"{self.path}/{state.side}/upsert-{version}",
                version,
                self.sorted_by,
            )
        return True

    def _is_worth_a_rewrite(self, state: _TableState) -> bool:
        if not self.upserts_per_rewrite <= len(state.upserts) < _MAX_UPSERTS:
            return len(state.upserts) >= _MAX_UPSERTS
        base_dir = f"{self.path}/{state.side}"
        upsert_bytes = sum(
            files.size(self.spark, f"{base_dir}/upsert-{v}") for v in state.upserts
        )
        return upsert_bytes >= _COMPACTION_RATIO * files.size(self.spark, base_dir)

    def _state(self) -> _TableState | None:
        base_markers = files.find(
            self.spark, self.path, f"side-*/{_COMMIT_MARKER_PREFIX}*"
        )
        if not base_markers:
            return None
        latest_marker = max(base_markers, key=_parse_marker_version)
        side = latest_marker.partition("/")[0]
        upsert_markers = files.find(
            self.spark, f"{self.path}/{side}", f"upsert-*/{_COMMIT_MARKER_PREFIX}*"
        )
        return _TableState(
            side,
            _parse_marker_version(latest_marker),
            [_parse_marker_version(m) for m in upsert_markers],
        )

    def _read(self, state: _TableState, key_filter: Column | str = "true") -> DataFrame:
        base_dir = f"{self.path}/{state.side}"
        base_df = self.spark.read.parquet(base_dir).filter(key_filter)
        if not state.upserts:
            return base_df
        schema = f"{base_df.schema.toDDL()}, {DELETED_COLUMN} boolean, _version bigint"
        upsert_dirs = [f"{base_dir}/upsert-{version}" for version in state.upserts]
        changes_df = (
            self.spark.read.schema(schema).parquet(*upsert_dirs).filter(key_filter)
        )
        if self.key:
            max_version = F.max("_version").over(Window.partitionBy(*self.key))
            changes_df = changes_df.withColumn("_newest", max_version).filter(
                "_version = _newest"
            )
        return self._apply(changes_df.drop("_version", "_newest"), base_df)

    def _apply(self, changes_df: DataFrame, base_df: DataFrame) -> DataFrame:
        if self.key:
            base_df = null_safe_join(
                base_df, changes_df.select(*self.key), self.key, "left_anti"
            )
        return base_df.unionByName(_drop_tombstones(changes_df))


def _commit(
    df: DataFrame, output_dir: str, version: int, sorted_by: Sequence[str] = ()
) -> None:
    options = {}
    if sorted_by:
        df = df.hint("rebalance", *sorted_by).sortWithinPartitions(*sorted_by)
        options["parquet.page.row.count.limit"] = _ROWS_PER_SORTED_PAGE
    df.write.options(**options).parquet(output_dir, mode="overwrite")
    files.touch(df.sparkSession, f"{output_dir}/{_COMMIT_MARKER_PREFIX}{version}")


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)


def _parse_marker_version(marker: str) -> int:
    return int(marker.rpartition(_COMMIT_MARKER_PREFIX)[2])
