"""Full rankings: reviews within each product title, and products by share of reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, lit

from reviewloom.marts.facts import helpfulness_order, aggregate_listings
from reviewloom.marts.staging import JOINED_VIEW_ALIASES
from reviewloom.operators.joins import salted_join
from reviewloom.operators.ranking import explode_and_rank, running_totals


def rank_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Assign a row number `rn` to the joined view's rows per product title, most helpful first.

    Snapshots contain duplicate reviews and listings, so identical rows are collapsed into one row
    with a count before the join and expanded again during ranking.
    """
    review_counts = (
        reviews.groupBy(*reviews.columns)
        .count()
        .withColumnsRenamed(JOINED_VIEW_ALIASES)
    )
    joined = salted_join(
        review_counts,
        aggregate_listings(products).drop("price"),
        ["parent_asin"],
        "left",
    )
    output_cols = [
        "number_of_helpful_votes",
        "review_message",
        "user_rating",
        "seller",
        "parent_asin",
    ]
    joined = joined.select(
        "product_title",
        *output_cols,
        (col("count") * coalesce("copies", lit(1))).alias("copies")
    )
    order = [
        *helpfulness_order(),
        asc_nulls_last("seller"),
        asc_nulls_last("parent_asin"),
    ]
    ranked = explode_and_rank(joined, ["product_title"], order, "copies", "rn")
    return ranked.select("product_title", "rn", *output_cols)


def share_of_total(scorecards: DataFrame) -> DataFrame:
    """Compute each product's share and cumulative share of all reviews, most reviewed first."""
    ranked = running_totals(
        scorecards.select("parent_asin", "total_reviews"),
        group=[],
        order=[desc("total_reviews"), asc_nulls_last("parent_asin")],
        amounts={"products": lit(1), "reviews": col("total_reviews")},
    )
    return ranked.select(
        "parent_asin",
        "total_reviews",
        col("products_so_far").alias("position"),
        (col("total_reviews") * 100 / col("reviews_overall")).alias("pct_of_reviews"),
        (col("reviews_so_far") * 100 / col("reviews_overall")).alias("cumulative_pct"),
    )
