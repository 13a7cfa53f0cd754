"""Compare the dashboard cube with Spark's built-in cube and check its aggregation state size."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnull,
    year,
)

from reviewloom.analytics.cube import DIMENSIONS, dashboard_cube
from tests.builders import settings
from tests.compare import assert_rows_equal, to_tuples


def make_synthetic_tables(
    spark, num_reviews: int, product_expr: str, account_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Return synthetic products and reviews.

    `product_expr` and `account_expr` are SQL expressions over a review's `id`.
    """
    products = spark.range(num_reviews).selectExpr(
        "concat('P', id) AS parent_asin",
        "concat('C', nullif(id % 4, 3)) AS main_category",
    )
    return products, spark.range(num_reviews).selectExpr(
        f"concat('P', {product_expr}) AS parent_asin",
        f"concat('U', {account_expr}) AS user_id",
        "make_timestamp(get(array(2000, 2023, 9999), int(id % 4)), 6, 1, 0, 0, 0) AS reviewed_at",
        "int(nullif(id % 7 % 6, 0)) AS rating",
        "id % 5 < 3 AS verified",
        "int(id % 11) AS helpful_vote",
        "if(id % 13 = 0, NULL, 'fine') AS text",
    )


def groups_per_aggregation(plan_node) -> Iterator[int]:
    """Yield the output row count of each aggregate node in an executed plan."""
    if plan_node.nodeName().endswith("Aggregate"):
        yield plan_node.metrics().apply("numOutputRows").value()
    for index in range(plan_node.children().size()):
        yield from groups_per_aggregation(plan_node.children().apply(index))


def test_cube_does_not_expand_distinct_keys_per_grouping_set(spark):
    tables = make_synthetic_tables(spark, 20_000, "id", "id")
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, no_aqe_conf):
        cells = dashboard_cube(*tables)
        [grand_total] = [cell for cell in cells.collect() if cell.rolled_up == 15]
    assert (
        grand_total.reviews == grand_total.reviewers == grand_total.products == 20_000
    )
    assert (
        max(groups_per_aggregation(cells._jdf.queryExecution().executedPlan()))
        <= 2 * 20_000
    )


def test_matches_builtin_cube_with_skewed_null_and_unmatched_keys(
    spark, without_broadcast
):
    product_expr = "if(id % 3 = 0, 0, nullif(id % 101 - 5, 1))"
    account_expr = "if(id % 3 = 1, 0, nullif(id % 17, 1))"
    products, reviews = make_synthetic_tables(spark, 1_000, product_expr, account_expr)
    joined = reviews.join(products, "parent_asin", "left")
    expected = (
        joined.withColumn("review_year", year("reviewed_at"))
        .cube(*DIMENSIONS)
        .agg(
            grouping_id().alias("rolled_up"),
            count("*").alias("reviews"),
            count_if(isnull("text")).alias("reviews_without_text"),
            count_distinct("user_id").alias("reviewers"),
            count_distinct("parent_asin").alias("products"),
            avg("helpful_vote").alias("avg_helpful_votes"),
        )
    )
    cells = dashboard_cube(products, reviews)
    assert_rows_equal(cells, to_tuples(expected.select(cells.columns)))
