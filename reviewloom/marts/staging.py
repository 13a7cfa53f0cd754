"""The two staging views and their join. They clean values without dropping or persisting rows."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reviewloom.functions import cleaning
from reviewloom.sources.feeds import META_DATA, REVIEWS, Feed


class StagingRule(NamedTuple):
    """A mapping from a raw column to a staged column, with its cleaning function."""

    source: str
    clean: Callable[[Column], Column]
    target: str

    def staged(self) -> Column:
        """Return the cleaned source column, aliased to the target name."""
        return self.clean(col(self.source)).alias(self.target)


REVIEW_RULES = (
    StagingRule("helpful_vote", cleaning.clean_helpful_votes, "helpful_vote"),
    StagingRule("parent_asin", cleaning.clean_text, "parent_asin"),
    StagingRule("rating", cleaning.clean_rating, "rating"),
    StagingRule("text", cleaning.clean_text, "text"),
)
PRODUCT_RULES = (
    StagingRule("parent_asin", cleaning.clean_text, "parent_asin"),
    StagingRule("average_rating", cleaning.clean_average_rating, "average_rating"),
    StagingRule("rating_number", cleaning.clean_rating_count, "number_of_ratings"),
    StagingRule("price", cleaning.clean_price, "price"),
    StagingRule("store", cleaning.clean_text, "seller"),
    StagingRule("title", cleaning.clean_text, "title"),
)
RULES = {REVIEWS: REVIEW_RULES, META_DATA: PRODUCT_RULES}

# Aliases for staged columns in the joined view and everything downstream of it.
JOINED_VIEW_ALIASES = {
    "helpful_vote": "number_of_helpful_votes",
    "rating": "user_rating",
    "text": "review_message",
    "title": "product_title",
}


def staging_input_schema(feed: Feed, *extra_fields: str) -> StructType:
    """Return the schema of the raw feed fields that staging reads, plus any `extra_fields`."""
    return feed.record_schema(*(rule.source for rule in RULES[feed]), *extra_fields)


def stage_reviews(reviews: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the four cleaned review columns, followed by any `extra_cols`."""
    return reviews.select(
        *_staged_columns(REVIEWS, reviews.sparkSession.sparkContext), *extra_cols
    )


def stage_products(meta_data: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the six cleaned product columns, followed by any `extra_cols`."""
    return meta_data.select(
        *_staged_columns(META_DATA, meta_data.sparkSession.sparkContext), *extra_cols
    )


@lru_cache(maxsize=len(RULES))
def _staged_columns(feed: Feed, context: SparkContext) -> tuple[Column, ...]:
    """Build a feed's staged columns, cached per SparkContext because every plan uses them."""
    return tuple(rule.staged() for rule in RULES[feed])


def clean_text_column(name: str) -> Column:
    """Apply the staging text cleanup to a column that has no staging rule."""
    return cleaning.clean_text(col(name)).alias(name)


def join_product_data(
    reviews: DataFrame, products: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join staged reviews to staged products on `parent_asin` and any `extra_keys`.

    Unmatched reviews are kept with null product columns. Nothing is deduplicated, so a key with
    three product rows triples its reviews. Both sides come directly from scans, the plan shape
    that adaptive query execution needs to split a skewed key. A plain join also allows predicate
    pushdown and column pruning for ad-hoc SQL.
    """
    joined = reviews.join(products, [*extra_keys, "parent_asin"], "left")
    return as_joined_view(joined)


def as_joined_view(joined: DataFrame) -> DataFrame:
    """Rename and reorder columns to match the joined view, with `run_date` first if present."""
    date_cols = ["run_date"] if "run_date" in joined.columns else []
    review_cols = ["parent_asin", "helpful_vote", "rating", "text"]
    product_cols = ["title", "seller", "price", "average_rating", "number_of_ratings"]
    return joined.select(*date_cols, *review_cols, *product_cols).withColumnsRenamed(
        JOINED_VIEW_ALIASES
    )


def publish_views(reviews: DataFrame, meta_data: DataFrame) -> dict[str, DataFrame]:
    """Register `stg_reviews`, `stg_meta` and `int_joined_product_data` as temp views."""
    staged_reviews = stage_reviews(reviews)
    staged_products = stage_products(meta_data)
    views = {
        "stg_reviews": staged_reviews,
        "stg_meta": staged_products,
        "int_joined_product_data": join_product_data(staged_reviews, staged_products),
    }
    return {name: publish_view(df, name) for name, df in views.items()}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temp view `name` from `df`, and return `df`."""
    df.createOrReplaceTempView(name)
    return df
