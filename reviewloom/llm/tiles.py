"""Find which members of a group are connected under a pairwise predicate, for groups of any size.

Each group is split into blocks that fit in a task, and its leader (the lowest node id) is
replicated to every block. Members connected to the leader within their own block need not be
compared with each other, so a huge group of near duplicates takes one pass. The remaining,
unmatched members then probe every other block. Every pair that could add a connection is tested,
but pairs exist only inside tasks: a tile emits at most one edge per member. Only a large group of
unconnected members takes quadratic time, and that work is distributed across tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from reviewloom.llm.arrays import prefix_sums, concat_ranges, segment_sums
from reviewloom.operators.sizing import shuffle_partitions
from reviewloom.session import register_modules_by_value
from reviewloom.sources.scratch import materialize, materialize_with_metrics

# Takes rows with their payloads and returns a vectorized predicate over pairs of row indices.
PairPredicate = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_TILE_KEY = ["group", "block", "party"]


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, test: PairPredicate
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connectivity as all matching pairs within groups.

    `members` has one row per `group` and `node`, where `weight` is the fraction of a block that the
    node occupies. `payloads` has one row per node, with the columns that `test` reads.
    """
    group_sizes = members.groupBy("group").agg(
        F.min("node").alias("leader"),
        count("*").alias("nodes"),
        _parts().alias("blocks"),
    )
    groups, maxima = materialize_with_metrics(
        group_sizes.filter(col("nodes") > 1), blocks=F.max("blocks")
    )
    block_assignments = materialize(
        members.join(groups, "group").withColumn(
            "home", pmod(xxhash64("node"), "blocks")
        )
    )
    is_leader = col("node") == col("leader")
    local_tiles = block_assignments.select(
        "group",
        explode(when(is_leader, _index_range("blocks")).otherwise(array("home"))).alias(
            "block"
        ),
        lit(0).alias("party"),
        "node",
        col("node").alias("label"),
        *_role_flags(visits=True, hosts=True),
    )
    edges = materialize(_find_tile_edges(local_tiles, payloads, test))
    if (maxima["blocks"] or 0) > 1:
        probe_tiles = _assign_probe_tiles(
            block_assignments.filter(col("blocks") > 1), edges
        )
        edges = edges.union(_find_tile_edges(probe_tiles, payloads, test))
    return edges.select("src", "dst").distinct()


def _assign_probe_tiles(block_assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Build tiles pairing each bucket (`party`) of unmatched members with each block of its group."""
    labels = edges.select("group", col("src").alias("node"), "dst")
    joined = block_assignments.join(labels, ["group", "node"], "left")
    labelled = materialize(joined.withColumn("label", coalesce("dst", "node")))
    is_unmatched = col("label") != col("leader")
    bucket_counts = materialize(
        labelled.filter(is_unmatched).groupBy("group").agg(_parts().alias("parties"))
    )
    unresolved = labelled.join(bucket_counts, "group")

    def as_build_side(bucket: Column) -> Column:
        roles = _role_flags(visits=False, hosts=True)
        return struct(col("home").alias("block"), bucket.alias("party"), *roles)

    def as_probe_side(block: Column) -> Column:
        bucket = pmod(xxhash64("node", "group"), "parties").alias("party")
        return struct(
            block.alias("block"), bucket, *_role_flags(visits=True, hosts=False)
        )

    other_blocks = when(
        is_unmatched, array_remove(_index_range("blocks"), col("home"))
    ).otherwise(array())
    tile_assignments = concat(
        transform(_index_range("parties"), as_build_side),
        transform(other_blocks, as_probe_side),
    )
    return unresolved.select("group", "node", "label", inline(tile_assignments))


def _parts() -> Column:
    return ceil(F.sum("weight"))


def _index_range(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _role_flags(visits: bool, hosts: bool) -> list[Column]:
    return [lit(visits).alias("visits"), lit(hosts).alias("hosts")]


def _find_tile_edges(
    tile_assignments: DataFrame, payloads: DataFrame, test: PairPredicate
) -> DataFrame:
    """Return an edge from each `label` to the lowest label in its connected component, per tile."""
    register_modules_by_value(__package__)
    return (
        tile_assignments.join(payloads, "node")
        .repartition(shuffle_partitions(tile_assignments.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, desc("visits"), "label")
        .mapInArrow(
            partial(_iter_edge_batches, test), "group bigint, src bigint, dst bigint"
        )
    )


def _iter_edge_batches(
    test: PairPredicate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        labels = table["label"].to_numpy()
        roots = _find_tile_roots(table, test(table))
        min_labels = labels.copy()
        np.minimum.at(min_labels, roots, labels)
        edges = pa.table(
            {"group": table["group"], "src": labels, "dst": min_labels[roots]}
        )
        edges = edges.filter(labels != min_labels[roots])
        yield from edges.group_by(edges.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _find_tile_roots(
    table: pa.Table, is_match: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the root row index of each row's connected component within its tile.

    All tiles are processed in lockstep. Each probe row (`visits`) is tested in turn against the
    later build rows (`hosts`) it isn't yet connected to. A tile is done once every later row is in
    the current probe row's component.
    """
    is_probe, is_build = (table[role].to_numpy() for role in ("visits", "hosts"))
    label_bounds = _run_bounds(table, [*_TILE_KEY, "label"])
    roots = np.repeat(label_bounds[:-1], np.diff(label_bounds))
    tile_bounds = _run_bounds(table, _TILE_KEY)
    probes, stops = tile_bounds[:-1], tile_bounds[1:]
    while (active := is_probe[probes]).any():
        probes, stops = probes[active], stops[active]
        pair_counts = stops - probes - 1
        left = np.repeat(probes, pair_counts)
        right = concat_ranges(probes + 1, pair_counts)
        disconnected = roots[left] != roots[right]
        candidates = np.flatnonzero(disconnected & is_build[right])
        if (matches := candidates[is_match(left[candidates], right[candidates])]).size:
            root_mapping = np.arange(len(roots))
            root_mapping[roots[right[matches]]] = roots[left[matches]]
            roots = root_mapping[roots]
        unfinished = segment_sums(disconnected, prefix_sums(pair_counts)) > 0
        probes = probes[unfinished] + 1
        stops = stops[unfinished]
    return roots


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no tile is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch]).combine_chunks()
        if last_tile_start := _run_bounds(table, _TILE_KEY)[-2]:
            yield table[:last_tile_start]
        buffered = table[last_tile_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _run_bounds(table: pa.Table, columns: list[str]) -> np.ndarray:
    changes = np.any([np.diff(table[name].to_numpy()) != 0 for name in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [table.num_rows]])
