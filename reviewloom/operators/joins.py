"""Equi-joins for nullable or skewed join keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reviewloom.operators.sizing import fits_broadcast, shuffle_partitions
from reviewloom.sources.scratch import cached, materialize

# Hot keys are split into slices (salt buckets) a quarter the size of an average shuffle partition.
_SLICES_PER_PARTITION = 4
_SALT_COLUMN = "_salt"


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from `left`."""
    right_keys = {name: f"_right_{name}" for name in on}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of `rows` to spread them across tasks.

    Spark only handles skew itself when both sides come directly from a shuffle, which is not true
    of a lookup just aggregated by the join key. This salts the rows of each hot key and replicates
    only those keys' lookup rows, once per salt value. A small enough lookup is broadcast instead.
    Prune `rows` to the required columns before calling.
    """
    _require_inner_or_left(how)
    join = null_safe_join if nulls_match else _join_using
    if fits_broadcast(lookup):
        # Without a hint, Spark may broadcast `rows`, whose size estimate ignores exploded rows.
        return join(rows, broadcast(lookup), on, how)
    hot_keys = _find_hot_keys(rows, on)
    return join(
        _add_salt(rows, hot_keys, on),
        _replicate_per_salt(lookup, hot_keys, on),
        [*on, _SALT_COLUMN],
        how,
    ).drop(_SALT_COLUMN)


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that runs a salted join of the materialized `rows` with a lookup.

    The rows are salted, shuffled and sorted once and then cached, so each iteration shuffles only
    its lookup. Partitions lost with an executor are recomputed from the materialized table.
    """
    _require_inner_or_left(how)
    if fits_broadcast(rows):
        yield lambda lookup: _join_using(rows, lookup, on, how)
        return
    hot_keys = materialize(_find_hot_keys(rows, on))
    join_keys = [*on, _SALT_COLUMN]
    partitioned = _add_salt(rows, hot_keys, on).repartition(
        shuffle_partitions(rows.sparkSession), *join_keys
    )
    with cached(partitioned.sortWithinPartitions(*join_keys)) as cached_rows:
        # Spark only uses a cache's partitioning once the cache is populated.
        cached_rows.count()
        yield lambda lookup: cached_rows.join(
            _replicate_per_salt(lookup, hot_keys, on), join_keys, how
        ).drop(_SALT_COLUMN)


def has_hot_key(rows: DataFrame, on: Sequence[str]) -> bool:
    """Return whether a shuffle on these columns would be skewed. Triggers a row count per key."""
    return _find_hot_keys(rows, on).count() > 0


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count as `_slices`.

    Regardless of the size of `rows`, there are fewer hot keys than total salt buckets, so the
    result is safe to broadcast.
    """
    total_slices = shuffle_partitions(rows.sparkSession) * _SLICES_PER_PARTITION
    key_counts = rows.groupBy(*on).agg(count("*").alias("_rows"))
    rows_per_slice = ceil(key_counts.agg(F.sum("_rows")).scalar() / total_slices)
    slice_counts = key_counts.select(
        *on, ceil(col("_rows") / rows_per_slice).alias("_slices")
    )
    return slice_counts.filter(col("_slices") > 1)


def _add_salt(rows: DataFrame, hot_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add a salt column holding each row's salt bucket, or 0 if its key is not hot."""
    # The partition ID separates identical rows and, unlike a random salt, is stable across retries.
    salt = pmod(xxhash64(*rows.columns, spark_partition_id()), "_slices")
    joined = null_safe_join(rows, broadcast(hot_keys), on, "left")
    return joined.select(*rows.columns, coalesce(salt, lit(0)).alias(_SALT_COLUMN))


def _replicate_per_salt(
    lookup: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Replicate each lookup row once per salt value of its key."""
    salts = sequence(lit(0), coalesce("_slices", lit(1)) - 1)
    joined = null_safe_join(lookup, broadcast(hot_keys), on, "left")
    return joined.select(*lookup.columns, explode(salts).alias(_SALT_COLUMN))


def _require_inner_or_left(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")


def _join_using(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(on), how)
