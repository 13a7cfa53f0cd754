"""Test iterative and approximate reports against brute-force results and error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
import regex
from pyspark.sql.functions import col, concat_ws, floor, lit, rand, translate

from reviewloom.analytics import queries, sketches, wording
from reviewloom.operators import overlap
from reviewloom.specs import expand_placeholders, spec_sql
from tests.builders import (
    get_final_plan,
    to_epoch_millis,
    review,
    settings,
    write_data_folder,
)
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql, to_tuples


def select(data_dir: str, statement: str) -> list[tuple]:
    return to_tuples(run_sql(data_dir, expand_placeholders(statement)))


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_link_rank(spark, data_dir):
    nodes = [
        key
        for (key,) in select(data_dir, "SELECT parent_asin FROM ${current_products}")
    ]
    links = select(data_dir, "SELECT * FROM ${product_links}")
    out_degree = Counter(src for src, _ in links)
    in_degree = Counter(dst for _, dst in links)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for src, dst in links:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    expected = [
        (node, in_degree[node], out_degree[node], scores[node]) for node in nodes
    ]
    assert_rows_equal(queries.product_link_rank(spark, data_dir), expected)


def test_bias_adjusted_ratings(spark, data_dir):
    rows = select(
        data_dir, "SELECT user_id, parent_asin, rating FROM ${current_reviews}"
    )
    rows = [row for row in rows if None not in row]
    mean = sum(rating for _, _, rating in rows) / max(len(rows), 1)
    by_account = defaultdict(list)
    by_product = defaultdict(list)
    for account, product, rating in rows:
        by_account[account].append((product, rating))
        by_product[product].append((account, rating))

    def fit_biases(groups, fixed_biases):
        return {
            key: sum(
                rating - mean - fixed_biases[other_key] for other_key, rating in ratings
            )
            / (len(ratings) + 5)
            for key, ratings in groups.items()
        }

    account_biases = dict.fromkeys(by_account, 0)
    for _ in range(10):
        product_biases = fit_biases(by_product, account_biases)
        account_biases = fit_biases(by_account, product_biases)
    expected = [
        (
            key,
            len(ratings),
            sum(rating for _, rating in ratings) / len(ratings),
            mean + product_biases[key],
        )
        for key, ratings in by_product.items()
    ]
    assert_rows_equal(queries.bias_adjusted_ratings(spark, data_dir), expected)


@pytest.mark.parametrize("report", [queries.review_rings, queries.co_reviewed_products])
def test_large_groups_of_identical_accounts_and_products(
    spark, tmp_path, report, monkeypatch
):
    monkeypatch.setattr(overlap, "_CROWD", 4)
    # Synthetic review farms: (number of accounts, products that each account rates highly).
    farms = [
        (15, range(14)),
        (4, range(11, 30)),
        (1, range(27, 33)),
        (2, range(40, 43)),
    ]
    farms += [(3, range(50, 53)), (20, range(60, 62))]
    rows = [
        review(f"P{product * 37 % 100:02}", user_id=f"U{account:02}-{farm_id}")
        for farm_id, (num_accounts, products) in enumerate(farms)
        for account in range(num_accounts)
        for product in products
    ]
    data_dir = write_data_folder(tmp_path, rows)
    assert_matches_sql(report(spark, data_dir), data_dir, spec_sql(report.__name__))


def test_summary_window_is_configurable(spark, tmp_path):
    days = [
        "2025-01-06",
        "2025-01-05",
        "2024-12-30",
        "2024-12-29",
        "2024-12-23",
        "2024-12-22",
    ]
    data_dir = write_data_folder(
        tmp_path, [review(timestamp_ms=to_epoch_millis(day)) for day in days]
    )
    summary = queries.product_window_summary(spark, data_dir, summary_window_days=7)
    assert_rows_equal(summary, [("A", None, 2, 2, 5.0, 5.0, 6, 1)])


def test_approx_seller_reviewers_within_tolerance(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT seller, count(*), count(DISTINCT user_id), count(DISTINCT parent_asin)
        FROM ${staged_review_rows} LEFT JOIN ${current_products} USING (parent_asin) GROUP BY 1""",
    )
    actual = {
        row[0]: row[1:]
        for row in to_tuples(queries.approx_seller_reviewers(spark, data_dir))
    }
    assert len(actual) == len(exact)
    for seller, num_rows, num_accounts, num_products in exact:
        assert actual[seller][0] == num_rows
        assert is_within_tolerance(
            actual[seller][1], num_accounts
        ) and is_within_tolerance(actual[seller][2], num_products)


def test_approx_rolling_reviewers_within_tolerance(spark, data_dir):
    rows = select(
        data_dir,
        "SELECT main_category, reviewed_at::DATE, user_id FROM ${categorised_reviews}",
    )
    reviewers_by_category = defaultdict(lambda: defaultdict(list))
    for category, day, account in rows:
        if day and account:
            reviewers_by_category[category][day].append(account)
    actual = to_tuples(queries.approx_rolling_reviewers(spark, data_dir))
    assert len(actual) == sum(map(len, reviewers_by_category.values()))
    for category, day, num_reviews, *estimates in actual:
        reviewers_by_day = reviewers_by_category[category]
        assert num_reviews == len(reviewers_by_day[day])
        for estimate, window_days in zip(estimates, (1, 30, 100_000), strict=True):
            start = day - timedelta(window_days)
            assert is_within_tolerance(
                estimate,
                len(
                    {
                        a
                        for d in reviewers_by_day
                        if start < d <= day
                        for a in reviewers_by_day[d]
                    }
                ),
            )


def test_approx_quantiles_within_rank_error(spark, data_dir):
    values_by_group = defaultdict(list)
    for run_date, measure, value in select(
        data_dir,
        """SELECT run_date, 'text_length', length(text)::DOUBLE AS v FROM ${staged_review_rows}
        UNION ALL SELECT run_date, 'helpful_vote', helpful_vote FROM ${staged_review_rows}
        UNION ALL SELECT run_date, 'price', price FROM ${staged_product_rows} ORDER BY v""",
    ):
        if value is not None:
            values_by_group[run_date, measure].append(value)
    actual = to_tuples(queries.approx_review_quantiles(spark, data_dir))
    expected_keys = [
        (*key, percentile)
        for key in values_by_group
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected_keys)
    for run_date, measure, percentile, count, value in actual:
        values = values_by_group[run_date, measure]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.002 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_phrase_bounds(actual: list[tuple], reviews: list[tuple]) -> None:
    exact = defaultdict(Counter)
    for rating, text in reviews:
        if rating and text:
            words = regex.findall(r"\p{L}+", text.lower())
            sentiment = (
                "positive" if rating > 3 else "neutral" if rating == 3 else "negative"
            )
            exact[sentiment].update(map(" ".join, zip(words, words[1:])))
    totals = {sentiment: counts.total() for sentiment, counts in exact.items()}
    for sentiment, phrase, estimate, total in actual:
        assert total == totals[sentiment] and exact[sentiment][phrase] >= 0.001 * total
        assert abs(estimate - exact[sentiment][phrase]) <= 0.0005 * total
    heavy_hitters = {
        (s, p)
        for s in exact
        for p, count in exact[s].items()
        if count >= 0.002 * totals[s]
    }
    assert heavy_hitters <= {row[:2] for row in actual}


def test_frequent_phrases(spark, data_dir):
    reviews = select(data_dir, "SELECT rating, text FROM ${current_reviews}")
    assert_phrase_bounds(
        to_tuples(queries.approx_frequent_phrases(spark, data_dir)), reviews
    )


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark):
    def encode_as_word(number):
        return translate(number.cast("string"), "0123456789", "abcdefghij")

    skewed_word = encode_as_word(floor(1 / (rand(1) + 1e-4)))
    text = concat_ws(" ", lit("very"), skewed_word, encode_as_word(col("id")))
    reviews = spark.range(150_000).select(lit(5).alias("rating"), text.alias("text"))
    assert_phrase_bounds(
        to_tuples(sketches.frequent_phrases(reviews)), to_tuples(reviews)
    )


def test_near_duplicate_titles_are_never_broadcast(spark):
    titles = [
        "Red Wool Winter Scarf",
        "red wool winter scarf",
        "red wool winter scarf xl",
        "hat",
    ]
    products = spark.createDataFrame([(title,) for title in titles], "title string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        pairs = wording.find_near_duplicate_titles(products)
        broadcast_joins = [
            line
            for line in get_final_plan(pairs).splitlines()
            if "BroadcastHashJoin" in line
        ]
    # Only the sizes of the large buckets, which use the hash as the join key, may be broadcast.
    assert all("BroadcastHashJoin [hash#" in line for line in broadcast_joins)
    assert_rows_equal(pairs, [(titles[1], titles[2], 0.8, 2, 1)])
