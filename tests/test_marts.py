"""Tests for staging and the eight marts on a small fixed dataset, and for their query plans."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, sha1, when

from reviewloom.functions import cleaning
from reviewloom.functions.measures import quotient_sort_key, percentage
from reviewloom.marts import facts, queries
from reviewloom.marts.staging import join_product_data, stage_products, stage_reviews
from reviewloom.plans import build
from reviewloom.plans import queries as jobs
from reviewloom.sources.datasets import read_meta_data, read_reviews
from reviewloom.sources.feeds import META_DATA, REVIEWS
from reviewloom.sources.warehouse import Warehouse
from tests.builders import (
    LOAD_DATES,
    get_file_mtimes,
    get_final_plan,
    make_dataframe,
    make_listing,
    review,
    settings,
    write_data_folder,
)
from tests.compare import assert_rows_equal, to_tuples

REVIEW_ROWS = [
    review("A", 5.0, 7, "great"),
    review(" A ", 4.5, None, " good "),
    review("A", 1.0, -2, ""),
    review("B", 2.0, 3, "meh"),
    review("B", 3.0, 1, "\t\n"),
    review("B", 6.0, 2, "odd"),
    review("C", 4.0, 4, "ok"),
    review("D", None, 0, None),
    review("X", 1.0, 9, "orphan"),
    review(None, 5.0, 1, "nokey"),
]
LISTING_ROWS = [
    make_listing("A", "Scarf", "Acme", 19.99),
    make_listing(" B ", "Scarf", " Acme ", 0.0),
    make_listing("C", "Hat", "Bolt", 5.0),
    make_listing("C", "Cap", "Zed", 0.004),
    make_listing("D", "  ", "", -3.0),
    make_listing("E", "Belt", "Bolt", 8.5),
    make_listing("", "Ghost", "Acme", 1.0),
]
NAN = float("nan")


@pytest.fixture(scope="module")
def tables(spark):
    return make_dataframe(spark, REVIEWS, REVIEW_ROWS), make_dataframe(
        spark, META_DATA, LISTING_ROWS
    )


@pytest.fixture(scope="module")
def marts(spark, tables):
    return build.build_marts(*tables, Warehouse.scratch(spark))


@pytest.mark.parametrize(
    ("rule", "raw_type", "cases"),
    [
        (
            cleaning.clean_text,
            "string",
            {" a b\n": "a b", "\x1f\N{EM SPACE}": None, "": None},
        ),
        (cleaning.clean_text, "string", {"\xa0": "\xa0", None: None}),
        (cleaning.clean_helpful_votes, "bigint", {None: 0, -2: 0, 7: 7}),
        (cleaning.clean_rating, "double", {1.0: 1, 2.5: 3, 4.4: 4}),
        (cleaning.clean_rating, "double", {0.9: None, 5.1: None, NAN: None}),
        (
            cleaning.clean_average_rating,
            "double",
            {4.445: Decimal("4.45"), 5.001: None, NAN: None},
        ),
        (cleaning.clean_rating_count, "bigint", {None: 0, -1: None, 3: 3}),
        (
            cleaning.clean_price,
            "double",
            {0.004: 0, 1.005: Decimal("1.01"), 0.0: None, NAN: None},
        ),
        (cleaning.clean_price, "string", {"19.99": Decimal("19.99"), None: None}),
    ],
)
def test_cleaning_rule(spark, rule, raw_type, cases):
    raw_df = spark.createDataFrame([(value,) for value in cases], f"raw {raw_type}")
    assert [value for (value,) in to_tuples(raw_df.select(rule(col("raw"))))] == list(
        cases.values()
    )


def test_clean_text_trims_only_whitespace(spark):
    texts = [
        fmt.format(chr(code)) for code in range(0x3100) for fmt in ("{}", "{}a", "a{}")
    ]
    raw_df = spark.createDataFrame([(text,) for text in texts], "raw string")
    cleaned = to_tuples(raw_df.select(cleaning.clean_text(col("raw"))))
    assert cleaned == [(text.strip(cleaning.WHITESPACE) or None,) for text in texts]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("rule", "value"),
    [
        (cleaning.clean_helpful_votes, 3_000_000_000),
        (cleaning.clean_rating_count, 3_000_000_000),
        (cleaning.clean_price, 1e8),
        (cleaning.clean_price, float("inf")),
    ],
)
def test_cleaning_rule_raises_on_overflow(spark, rule, value, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="does not fit"):
            spark.range(1).select(rule(lit(value))).collect()


def test_percentages_are_rounded_from_the_exact_quotient(spark):
    assert to_tuples(spark.range(1).select(percentage(lit(23), lit(4000)))) == [(0.58,)]


def test_quotient_sort_key_exceeds_double_precision(spark):
    n = 10**11
    larger_key, smaller_key = (
        quotient_sort_key(lit(d + 1), lit(d)) for d in (n, n + 1)
    )
    equal_key = quotient_sort_key(lit(3 * n + 3), lit(3 * n))
    assert to_tuples(
        spark.range(1).select(larger_key > smaller_key, larger_key == equal_key)
    ) == [(True, True)]


def test_scorecard_uses_max_of_each_attribute_across_listings(marts):
    expected = [
        ("A", "Scarf", "Acme", Decimal("19.99"), 3, 11 / 3, 2, 1, 1),
        ("B", "Scarf", "Acme", None, 3, 2.5, 0, 0, 1),
        ("C", "Hat", "Zed", Decimal("5.00"), 2, 4.0, 0, 0, 0),
        ("D", None, None, None, 1, None, 0, 0, 1),
        ("X", None, None, None, 1, 1.0, 0, 1, 0),
        (None, None, None, None, 1, 5.0, 1, 0, 0),
    ]
    assert_rows_equal(marts["fact_product_overall"], expected)


def test_product_mart_counts_only_reviews_with_text(marts):
    expected = [
        ("D", None, 0, None, 0, None),
        ("C", "Cap", 1, 4.0, 4, Decimal("0.00")),
        ("C", "Hat", 1, 4.0, 4, Decimal("5.00")),
        ("X", None, 1, 1.0, 9, None),
        (None, None, 1, 5.0, 1, None),
        ("A", "Scarf", 2, 11 / 3, 7, Decimal("19.99")),
        ("B", "Scarf", 2, 2.5, 6, None),
    ]
    assert_rows_equal(marts["fact_product_reviews"], expected)


def test_distribution_excludes_unrated_products_and_empty_buckets(marts):
    expected = [(1.0, 1, 16.67), (3.0, 1, 16.67), (4.0, 3, 50.0), (5.0, 1, 16.67)]
    assert_rows_equal(marts["fact_rating_distribution"], expected)


def test_seller_shares_are_fractions(marts):
    expected = [
        ("Acme", 6, 2, 2, 1, 3.2, 1 / 3, 1 / 3, 1 / 6),
        (None, 3, 1, 1, 1, 3.0, 1 / 3, 1 / 3, 1 / 3),
        ("Bolt", 1, 0, 0, 0, 4.0, 0.0, 0.0, 0.0),
        ("Zed", 1, 0, 0, 0, 4.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(marts["fact_seller_reviews"], expected)


def test_top_helpful_reviews_are_ranked_per_product_title(tables):
    reviews = stage_reviews(tables[0])
    listings = facts.aggregate_listings(stage_products(tables[1]))
    expected = [
        ("great", 5, 7, "Acme", "Scarf"),
        ("meh", 2, 3, "Acme", "Scarf"),
        ("ok", 4, 4, "Bolt", "Hat"),
        ("ok", 4, 4, "Zed", "Cap"),
        ("orphan", 1, 9, None, None),
        ("nokey", 5, 1, None, None),
    ]
    assert_rows_equal(facts.top_helpful_reviews(reviews, listings, k=2), expected)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (jobs.fact_product_reviews, "number_of_reviews", False),
        (jobs.fact_rating_distribution, "rating", False),
        (jobs.fact_seller_reviews, "total_reviews", True),
    ],
)
def test_mart_queries_return_sorted_rows(spark, sample_dir, query, column, descending):
    values = [row[column] for row in query(spark, sample_dir).collect()]
    assert values == sorted(values, reverse=descending)


def test_partial_rebuild_leaves_other_marts_unchanged(spark, tables, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "partly_rebuilt")
    build.build_marts(
        *tables, warehouse, ["fact_product_reviews", "fact_seller_reviews"]
    )
    seller_mtimes = get_file_mtimes(tmp_path / "fact_seller_reviews")

    single_review_df = make_dataframe(spark, REVIEWS, [review("A", 2.0)])
    mart_names = ["fact_rating_distribution", "fact_product_reviews"]
    build.build_marts(single_review_df, tables[1], warehouse, mart_names)
    assert_rows_equal(
        spark.table("partly_rebuilt.fact_rating_distribution"), [(2.0, 1, 100.0)]
    )
    assert get_file_mtimes(tmp_path / "fact_seller_reviews") == seller_mtimes

    rebuilt_marts = build.build_marts(*tables, warehouse, mart_names[:1])
    assert_rows_equal(rebuilt_marts["fact_rating_distribution"], [(2.0, 1, 100.0)])


def test_build_writes_nothing_on_unknown_mart_or_missing_dependency(
    spark, tables, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "never_built")
    with pytest.raises(ValueError, match="fact_typo"):
        build.build_marts(*tables, warehouse, ["fact_seller_reviews", "fact_typo"])
    with pytest.raises(FileNotFoundError):
        build.build_marts(*tables, warehouse, ["fact_rating_distribution"])
    assert not get_file_mtimes(tmp_path)


def test_full_build_scans_listings_once(spark, tables):
    rows_read = spark.sparkContext.accumulator(0)
    tracked_df = (
        tables[1].rdd.map(lambda row: rows_read.add(1) or row).toDF(tables[1].schema)
    )
    build.build_marts(tables[0], tracked_df, Warehouse.scratch(spark))
    assert rows_read.value == len(LISTING_ROWS)


def test_build_counts_duplicate_listings_and_skips_missing_keys(spark, tmp_path):
    listings = [
        make_listing("A"),
        make_listing("A"),
        make_listing(None, price=1e12),
        make_listing(" ", price=1e12),
    ]
    warehouse = Warehouse.scratch(spark)
    data_dir = write_data_folder(tmp_path, [review("A"), review(None)], listings)
    jobs.build_marts(spark, data_dir, warehouse)
    sellers = warehouse.table("fact_seller_reviews").select("seller", "total_reviews")
    assert_rows_equal(sellers, [("Acme", 2), (None, 1)])


def test_backfill_overwrites_only_the_requested_partition(spark, tables, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "backfilled")
    rated_rows = [review(run_date=day) for day in LOAD_DATES[-2:]]
    build.backfill_marts(
        make_dataframe(spark, REVIEWS, rated_rows), tables[1], warehouse
    )
    mtimes_before = get_file_mtimes(
        tmp_path / "fact_seller_reviews" / f"run_date={LOAD_DATES[-2]}"
    )

    unrated_df = make_dataframe(
        spark, REVIEWS, [review(rating=None, run_date=day) for day in LOAD_DATES]
    )
    backfilled = build.backfill_marts(unrated_df, tables[1], warehouse, LOAD_DATES[-1:])
    assert set(backfilled) == set(build.MART_CONTROL_COLUMNS)
    assert_rows_equal(
        backfilled["fact_rating_distribution"], [(5.0, 1, 100.0, LOAD_DATES[-2])]
    )
    sellers = backfilled["fact_seller_reviews"].select(
        "run_date", "seller", "avg_rating"
    )
    assert_rows_equal(
        sellers, [(LOAD_DATES[-2], None, 5.0), (LOAD_DATES[-1], "Acme", None)]
    )
    assert (
        get_file_mtimes(tmp_path / "fact_seller_reviews" / f"run_date={LOAD_DATES[-2]}")
        == mtimes_before
    )


def test_temp_views_support_ad_hoc_sql(spark, odd_dir):
    count_df = queries.materialize_view(
        spark, odd_dir, "SELECT count(*) FROM stg_reviews"
    )
    assert to_tuples(count_df) == [(read_reviews(spark, odd_dir).count(),)]
    assert all(
        spark.catalog.getTable(view).isTemporary for view in ("stg_reviews", "stg_meta")
    )


def test_aggregate_marts_prune_columns_and_avoid_python_udfs(
    spark, sample_dir, without_broadcast
):
    reviews = stage_reviews(read_reviews(spark, sample_dir))
    listings = facts.aggregate_listings(
        stage_products(read_meta_data(spark, sample_dir))
    )
    plan = get_final_plan(
        facts.product_overall(facts.listing_totals(reviews, listings))
    )
    assert "struct<parent_asin:string,rating:double,text:string>" in plan
    assert "Python" not in plan and "Arrow" not in plan
    assert "Partial" in get_final_plan(facts.top_helpful_reviews(reviews, listings))


def test_joined_view_uses_aqe_skew_join_for_hot_key(spark):
    join_key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    reviews = spark.range(60_000, numPartitions=8).select(
        join_key.alias("parent_asin"),
        col("id").alias("helpful_vote"),
        lit(5).alias("rating"),
    )
    staged_df = stage_reviews(
        reviews.withColumn("text", sha1(col("helpful_vote").cast("string")))
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_conf):
        products = stage_products(
            make_dataframe(spark, META_DATA, [make_listing("hot")])
        )
        assert "skew=true" in get_final_plan(join_product_data(staged_df, products))
