"""Community detection on a weighted graph using multilevel label propagation.

Each node adopts the highest-weighted label among its neighbours (Raghavan, Albert and Kumara,
2007). Nodes with the same label are then merged and the process repeats, as in the Louvain method,
until no edge is significantly heavier than expected by chance. Each step joins materialized tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, floor, sqrt, struct

from reviewloom.functions.measures import sum_columns
from reviewloom.operators.graphs import remap_nodes
from reviewloom.sources.scratch import materialize, materialize_with_metrics

# Only the weight above this multiple of the expected weight plus this many standard deviations
# counts, so a hub that co-occurs with everything has no significant edges.
_MIN_LIFT = 1.5
_MIN_DEVIATIONS = 2
_ROUNDS_PER_LEVEL = 5


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `community` (a member's ID) and `volume` (weighted degree).

    `edges` must have an integer `weight` for each `src` and `dst`, and include both directions.
    """
    edges = materialize(edges)
    degrees = _weighted_degrees(edges)
    assignments = degrees.select("node", col("node").alias("community"), "volume")
    while True:
        significant_edges, metrics = materialize_with_metrics(
            _significant_edges(edges, degrees), ties=count("*")
        )
        if not metrics["ties"]:
            return assignments
        node_mapping = _propagate_labels(significant_edges)
        assignments = remap_nodes(assignments, "community", node_mapping)
        remapped = remap_nodes(
            remap_nodes(edges, "src", node_mapping), "dst", node_mapping
        )
        edges = materialize(remapped.groupBy("src", "dst").agg(*sum_columns("weight")))
        previous_degrees = degrees
        degrees = _weighted_degrees(edges)
        if degrees.count() == previous_degrees.count():
            return assignments


def _weighted_degrees(edges: DataFrame) -> DataFrame:
    by_node = edges.groupBy(col("src").alias("node"))
    return materialize(by_node.agg(F.sum("weight").alias("volume")))


def _significant_edges(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return significant edges with their `strength` (excess weight x 1000) and source `volume`.

    Each node also gets a self-loop as strong as its strongest edge, so two nodes never swap labels.
    """
    total_volume = degrees.agg(F.sum("volume")).scalar()
    expected = col("volume").cast("double") * col("other_volume") / total_volume
    excess = col("weight") - _MIN_LIFT * expected - _MIN_DEVIATIONS * sqrt(expected)
    significant = (
        edges.filter("src != dst")
        .join(degrees.toDF("src", "volume"), "src")
        .join(degrees.toDF("dst", "other_volume"), "dst")
        .select("src", "dst", "volume", floor(excess * 1000).alias("strength"))
        .filter(col("strength") > 0)
    )
    strongest = significant.groupBy("src", "volume").agg(
        F.max("strength").alias("strength")
    )
    return significant.unionByName(strongest.withColumn("dst", col("src")))


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` to its final label, `target`. Ties go to the higher volume."""
    self_loops = edges.filter("src = dst")
    labels = self_loops.select(
        col("src").alias("node"), struct("volume", "src").alias("label")
    )
    for _ in range(_ROUNDS_PER_LEVEL):
        votes = (
            edges.join(labels.select(col("node").alias("dst"), "label"), "dst")
            .groupBy(col("src").alias("node"), "label")
            .agg(
                *sum_columns("strength"),
                bool_or(col("src") == col("dst")).alias("is_own")
            )
        )
        best = F.max(struct("strength", "label", "is_own")).alias("best")
        labels, metrics = materialize_with_metrics(
            votes.groupBy("node").agg(best).select("node", "best.*"),
            changes=count_if(~col("is_own")),
        )
        if not metrics["changes"]:
            break
    return labels.select("node", col("label.src").alias("target"))
