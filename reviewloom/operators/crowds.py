"""Compare items by their shared hot buckets (`crowds`) without materializing item pairs.

When hot buckets overlap, nearly every pair of items may match. Items are therefore hash-partitioned
into blocks, with each item's buckets in one array, and each task compares two blocks and emits a
summary per item. A row is shuffled once per block it is compared with, rather than once per match.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewloom.operators.sizing import shuffle_partitions
from reviewloom.session import register_modules_by_value

_ENTRIES_PER_BLOCK = 1_000_000
_MIN_ENTRIES_PER_TASK = 2_000


def compare_by_hot_buckets(
    items: DataFrame, entries: int, minimum: int, nearest: int
) -> DataFrame:
    """Summarise the items that share at least `minimum` units with each `item`, including itself.

    `items` has each `item`, the number of `copies` it represents, and its `crowds`: a sorted array
    of hashed (`unit`, `crowd`) structs. `entries` is the total length of those arrays.

    Returns one row per item and block containing matches, with the sum of their `copies`, the
    `nearest` matches (`other`, `overlap`), and just enough `links` to connect the item to them all.
    """
    register_modules_by_value(__name__)
    num_partitions = shuffle_partitions(items.sparkSession)
    column_blocks = max(ceil(entries / _ENTRIES_PER_BLOCK), 1)
    row_blocks = max(
        column_blocks, min(num_partitions, entries // _MIN_ENTRIES_PER_TASK)
    )

    def assign_tiles(
        axis: str, blocks: int, other_axis: str, other_blocks: int
    ) -> DataFrame:
        assigned = items.withColumn(axis, pmod(F.hash("item"), blocks))
        replicated = assigned.withColumn(
            other_axis, explode(sequence(lit(0), lit(other_blocks - 1)))
        )
        return replicated.toDF(*replicated.columns).repartition(
            num_partitions, "row", "column"
        )

    key_type = items.schema["item"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"item {key_type}, copies bigint, nearest array<struct<other: {key_type}, overlap: bigint>>, "
        f"links array<{key_type}>"
    )
    left = assign_tiles("row", row_blocks, "column", column_blocks)
    right = assign_tiles("column", column_blocks, "row", row_blocks)
    summarise = partial(_summarise_overlaps, to_arrow_schema(schema), minimum, nearest)
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    return tiles.applyInArrow(
        lambda left_block, right_block: summarise(left_block, right_block), schema
    )


def _summarise_overlaps(
    schema: pa.Schema, minimum: int, nearest: int, left: pa.Table, right: pa.Table
) -> pa.Table:
    if not (left.num_rows and right.num_rows):
        return schema.empty_table()
    right = right.sort_by("item")
    right_items = right["item"].to_pylist()
    copies = right["copies"].to_numpy()
    inverted_index = _build_inverted_index(right)
    roots, summaries = np.arange(len(right_items)), []
    for item, buckets in zip(left["item"].to_pylist(), left["crowds"]):
        overlaps = _count_overlaps(buckets.as_py(), inverted_index)
        if not (matches := np.flatnonzero(overlaps >= minimum)).size:
            continue
        sort_keys = matches - overlaps[matches] * len(right_items)
        top_matches = np.partition(sort_keys, min(nearest, len(sort_keys) - 1))[
            :nearest
        ] % len(right_items)
        matched_roots = np.flatnonzero(np.bincount(roots[matches]))
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
        summaries.append(
            {
                "item": item,
                "copies": copies[matches].sum(),
                "nearest": [(right_items[i], overlaps[i]) for i in top_matches],
                "links": [right_items[root] for root in matched_roots],
            }
        )
    return pa.Table.from_pylist(summaries, schema)


def _build_inverted_index(block: pa.Table) -> dict[int, np.ndarray]:
    """Map each hot bucket to the row indices of its items."""
    bucket_lists = block["crowds"].combine_chunks()
    bucket_ids = bucket_lists.flatten().field("crowd").to_numpy()
    order = np.argsort(bucket_ids)
    unique_ids, offsets = np.unique(bucket_ids[order], return_index=True)
    row_indices = bucket_lists.value_parent_indices().to_numpy()[order]
    return dict(zip(unique_ids.tolist(), np.split(row_indices, offsets[1:])))


def _count_overlaps(
    buckets: list[dict], inverted_index: dict[int, np.ndarray]
) -> np.ndarray:
    """For each row index in the block, count the distinct units it shares through `buckets`."""
    rows_by_unit = {None: np.zeros(0, np.int64)}
    for entry in buckets:
        if (indices := inverted_index.get(entry["crowd"])) is not None:
            unit = entry["unit"]
            rows_by_unit[unit] = (
                np.union1d(rows_by_unit[unit], indices)
                if unit in rows_by_unit
                else indices
            )
    return np.bincount(np.concatenate(list(rows_by_unit.values())))
