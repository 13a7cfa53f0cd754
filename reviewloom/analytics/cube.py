"""Review measures for every combination of the four dashboard filters."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
    transform,
    when,
    year,
)

from reviewloom.functions.measures import sum_columns
from reviewloom.functions.times import utc_day
from reviewloom.marts.current import with_product_attributes
from reviewloom.sources.scratch import materialize

# Each dimension's bit in the `rolled_up` grouping ID, set when the dimension is rolled up.
DIMENSIONS = {"main_category": 8, "review_year": 4, "rating": 2, "verified": 1}
# Low-cardinality dimensions are packed into one integer at these bit offsets. Each field is wide
# enough for the year of any timestamp.
_BIT_OFFSETS = {"review_year": 40, "rating": 20, "verified": 0}
_FIELD_MASK = 2**20 - 1


def dashboard_cube(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build a cube over `DIMENSIONS`, with one row per grouping set and combination of values.

    Distinct counts are exact. A standard cube would shuffle each review 48 times to compute them,
    so sums are rolled up from the finest grain, and reviewers and products are counted separately.
    """
    facts = materialize(_with_dimensions(products, reviews))
    base_aggregates = facts.groupBy(*DIMENSIONS).agg(
        count("*").alias("reviews"),
        count_if("textless").alias("reviews_without_text"),
        F.sum("helpful_vote").alias("votes"),
    )
    return (
        _expand_grouping_sets(base_aggregates, range(2 ** len(DIMENSIONS)))
        .unionByName(
            _distinct_counts(facts, "user_id", "reviewers"), allowMissingColumns=True
        )
        .unionByName(
            _distinct_counts(facts, "parent_asin", "products"), allowMissingColumns=True
        )
        .groupBy("rolled_up", *DIMENSIONS)
        .agg(
            *sum_columns("reviews", "reviews_without_text", "reviewers", "products"),
            (F.sum("votes") / F.sum("reviews")).alias("avg_helpful_votes"),
        )
    )


def _with_dimensions(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each review's product ID, user ID, dimensions and measures."""
    projected = reviews.select(
        "parent_asin",
        "user_id",
        year(utc_day("reviewed_at")).alias("review_year"),
        "rating",
        "verified",
        "helpful_vote",
        col("text").isNull().alias("textless"),
    )
    return with_product_attributes(projected, products, "main_category")


def _distinct_counts(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Count the distinct non-null `id_col` values in each cube cell, as `output_col`.

    Each ID's cells are collected into one set per category and one across all categories. Set size
    is bounded by the cardinality of year, rating and `verified`, regardless of the ID's review
    count. Each set is rolled up within its row, which avoids grouping, sorting or shuffling by ID
    and rolled-up cell.
    """
    category_bit = DIMENSIONS["main_category"]
    cell_sets = (
        _expand_grouping_sets(
            df.dropna(subset=id_col).withColumn("cell", _pack_dimensions()),
            [0, category_bit],
        )
        .groupBy(id_col, "rolled_up", "main_category")
        .agg(collect_set("cell").alias("cells"))
    )
    grouping_ids = sequence("rolled_up", col("rolled_up") + category_bit - 1)
    bitmask = sum(
        when(_is_grouped_by(d), _FIELD_MASK << offset).otherwise(0)
        for d, offset in _BIT_OFFSETS.items()
    )
    rolled_up_cells = transform("cells", lambda cell: cell.bitwiseAND(col("kept_bits")))
    return (
        cell_sets.withColumn("rolled_up", explode(grouping_ids))
        .withColumn("kept_bits", bitmask)
        .withColumn("cell", explode(array_distinct(rolled_up_cells)))
        .groupBy("rolled_up", "main_category", "cell")
        .agg(count("*").alias(output_col))
        .withColumns(
            {d: _unpack_dimension(d).cast(df.schema[d].dataType) for d in _BIT_OFFSETS}
        )
        .drop("cell")
    )


def _expand_grouping_sets(df: DataFrame, grouping_ids: Iterable[int]) -> DataFrame:
    """Replicate each row per grouping ID (`rolled_up`), setting rolled-up dimensions to null."""
    expanded = df.withColumn("rolled_up", explode(lit(list(grouping_ids))))
    return expanded.withColumns(
        {name: when(_is_grouped_by(name), col(name)) for name in DIMENSIONS}
    )


def _is_grouped_by(dimension: str) -> Column:
    return col("rolled_up").bitwiseAND(DIMENSIONS[dimension]) == 0


def _pack_dimensions() -> Column:
    """Bit-pack the low-cardinality dimensions, encoding each as value + 1, or 0 for null."""
    return sum(
        shiftleft(coalesce(col(name).cast("bigint") + 1, lit(0)), offset)
        for name, offset in _BIT_OFFSETS.items()
    )


def _unpack_dimension(dimension: str) -> Column:
    field = shiftright("cell", _BIT_OFFSETS[dimension]).bitwiseAND(_FIELD_MASK)
    return when(field > 0, field - 1)
