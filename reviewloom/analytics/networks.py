"""Graph reports on product and reviewer networks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, explode, lit

from reviewloom.functions.cleaning import MAX_STARS, MIN_STARS, clean_text_list
from reviewloom.functions.times import utc_day
from reviewloom.marts.staging import clean_text_column
from reviewloom.operators.graphs import connected_components, page_rank
from reviewloom.operators.joins import salted_join
from reviewloom.operators.loads import latest_load
from reviewloom.operators.overlap import Overlaps, find_overlaps
from reviewloom.sources.scratch import materialize


def bought_together(meta_data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return current products (`node`) and their distinct bought-together edges (`src`, `dst`)."""
    listings = latest_load(meta_data).select(
        clean_text_column("parent_asin").alias("src"),
        clean_text_list(col("bought_together")).alias("to"),
    )
    listings = listings.dropna(subset="src")
    nodes = listings.select(col("src").alias("node")).distinct()
    edges = (
        listings.select("src", explode("to").alias("dst"))
        .filter("src != dst")
        .distinct()
    )
    return nodes, salted_join(edges, nodes.toDF("dst"), ["dst"]).select("src", "dst")


def product_families(meta_data: DataFrame) -> DataFrame:
    """Assign each product to its connected component in the undirected bought-together graph."""
    nodes, edges = bought_together(meta_data)
    return nodes.join(connected_components(edges), "node", "left").select(
        col("node").alias("parent_asin"),
        coalesce("component", "node").alias("family_id"),
        coalesce("size", lit(1)).alias("family_size"),
    )


def compute_pagerank(
    meta_data: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the bought-together graph."""
    ranks = page_rank(*bought_together(meta_data), iterations, damping)
    return ranks.withColumnRenamed("node", "parent_asin")


def co_reviewed_products(
    reviews: DataFrame, min_shared: int = 3, k: int = 10
) -> DataFrame:
    """Return each product's top `k` related products by shared reviewers.

    `confidence` is the fraction of the product's reviewers who also reviewed the related product.
    `lift` divides it by the same fraction among all reviewers. Highly active reviewers are not
    filtered out.
    """
    pairs = materialize(reviews.select("user_id", "parent_asin").dropna().distinct())
    top_overlaps = find_overlaps(pairs, "parent_asin", "user_id", min_shared).closest(k)
    related = top_overlaps.toDF(
        "parent_asin", "related_asin", "shared_reviewers", "position"
    )
    reviewer_counts = materialize(pairs.groupBy("parent_asin").count())
    total_reviewers = pairs.agg(count_distinct("user_id")).scalar()
    shared_count = col("shared_reviewers").cast("double")
    return (
        related.join(reviewer_counts.toDF("parent_asin", "own"), "parent_asin")
        .join(reviewer_counts.toDF("related_asin", "other"), "related_asin")
        .select(
            "parent_asin",
            "position",
            "related_asin",
            "shared_reviewers",
            (shared_count / col("own")).alias("confidence"),
            (
                shared_count
                * total_reviewers
                / (col("own").cast("double") * col("other"))
            ).alias("lift"),
        )
    )


def find_coordinated_reviewers(reviews: DataFrame, min_products: int = 3) -> Overlaps:
    """Find reviewers with matching same-day extreme ratings on at least `min_products` products."""
    extreme_ratings = reviews.filter(col("rating").isin(MIN_STARS, MAX_STARS)).select(
        "user_id", "parent_asin", "rating", utc_day("reviewed_at").alias("day")
    )
    return find_overlaps(
        extreme_ratings.dropna(),
        "user_id",
        "parent_asin",
        min_products,
        matching=["rating", "day"],
    )


def review_rings(reviews: DataFrame, min_members: int = 3) -> DataFrame:
    """Find connected components of coordinated reviewers, with each member's degree."""
    overlaps = find_coordinated_reviewers(reviews)
    rings = connected_components(overlaps.edges()).toDF(
        "user_id", "ring_id", "ring_size"
    )
    partner_counts = overlaps.partner_counts().toDF("user_id", "partners")
    return rings.filter(col("ring_size") >= min_members).join(partner_counts, "user_id")
