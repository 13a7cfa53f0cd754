"""Connected components and PageRank over an edge list with the columns `src` and `dst`.

Each iteration is materialized to shared storage, so plans stay short and losing an executor only
recomputes one step. Skew from high-degree nodes is handled by salting or, for joins between
materialized tables, by Spark itself.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from reviewloom.functions.measures import total
from reviewloom.operators.joins import repeated_join, salted_join
from reviewloom.session import register_modules_by_value
from reviewloom.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `component` (minimum node ID) and component `size`."""
    roots = component_roots(edges)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["root"]).drop("root")


def component_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with the `root` node that represents its component.

    The graph is contracted until no edges remain. In each step, every task finds the components of
    its own partition, and each node merges into the lowest-hash node that any task connects it to.
    The candidates always include its neighbours, so any graph shrinks by a constant factor in
    expectation (randomised contraction; Boegeholz, Brand and Todor, ICDE 2020).
    """
    mappings = []
    edges = materialize(edges.select("src", "dst"))
    for step in count():
        mappings.append(materialize(_merge_targets(edges, step)))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, mappings[-1]), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = materialize(remap_nodes(mapping, "target", roots))
    return roots.select("node", col("target").alias("root"))


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each `node` to the `target` it merges into. Nodes are rehashed at every step."""
    register_modules_by_value(__name__)
    hashes = {
        f"{endpoint}_hash": xxhash64(lit(step), endpoint) for endpoint in ("src", "dst")
    }
    local_roots = edges.withColumns(hashes).mapInArrow(
        _local_roots, edges.toDF("node", "root").schema
    )
    min_hash_root = min_by("root", xxhash64(lit(step), "root"))
    return local_roots.groupBy("node").agg(min_hash_root.alias("target"))


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node reachable within one file split."""
    if not (non_empty := [batch for batch in batches if batch.num_rows]):
        return
    edges = pa.Table.from_batches(non_empty)
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    hashes = np.concatenate([edges["src_hash"], edges["dst_hash"]])
    nodes = pc.unique(endpoints.take(np.argsort(hashes)))
    links = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)

    roots = np.arange(len(nodes))
    while (links := links[:, links[0] != links[1]]).size:
        np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        links = roots[links]
    yield pa.record_batch([nodes, nodes.take(roots)], names=["node", "root"])


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    remapped = remap_nodes(remap_nodes(edges, "src", node_mapping), "dst", node_mapping)
    return (
        remapped.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def remap_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `target`, leaving unmapped nodes unchanged."""
    lookup = node_mapping.select(
        col("node").alias(column), col("target").alias("_next")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each `node` with `links_in`, `links_out` and its PageRank `score` after `iterations`.

    Edges must be distinct, with both endpoints in `nodes`. A dangling node's score is distributed
    evenly across all nodes, so the scores sum to 1.
    """
    edges = materialize(edges.select("src", "dst"))
    degrees, node_metrics = materialize_with_metrics(
        _degrees(nodes, edges), nodes=F.count("*")
    )
    num_nodes = max(node_metrics["nodes"], 1)
    links = edges.toDF("node", "dst").join(degrees.drop("links_in"), "node")

    # Intermediate scores are scaled by the node count. Each is a damped inflow plus a base that
    # is the same for all nodes, so only the inflows are materialized.
    damped_inflow = damping * coalesce("inflow", lit(0))
    base = 1.0
    inflows = degrees.select("node", lit(0.0).alias("inflow")).limit(0)
    with repeated_join(materialize(links), ["node"], "left") as join_links:
        for _ in range(iterations if node_metrics["nodes"] else 0):
            contribution_sum = F.sum((base + damped_inflow) / col("links_out")).alias(
                "inflow"
            )
            inflows, inflow_metrics = materialize_with_metrics(
                join_links(inflows)
                .groupBy(col("dst").alias("node"))
                .agg(contribution_sum),
                overall=total("inflow"),
            )
            base = 1 - damping * inflow_metrics["overall"] / num_nodes
    score = ((base + damped_inflow) / num_nodes).alias("score")
    return degrees.join(inflows, "node", "left").select(*degrees.columns, score)


def _degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        stack(lit(2), "src", lit(True), "dst", lit(False)).alias("node", "outgoing")
    )
    return (
        endpoints.unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            count_if(~col("outgoing")).alias("links_in"),
            count_if("outgoing").alias("links_out"),
        )
    )
