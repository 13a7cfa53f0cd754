"""Tests that compare the generic operators with brute-force results on skewed input."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, product
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from reviewloom.functions.text import title_words
from reviewloom.operators import crowds, graphs, overlap, ranking, similarity
from reviewloom.operators.joins import has_hot_key, repeated_join, salted_join
from reviewloom.operators.sessions import with_session
from reviewloom.operators.similarity import similar_pairs
from reviewloom.sources.scratch import materialize
from tests.builders import get_final_plan, settings
from tests.compare import assert_rows_equal, to_tuples

pytestmark = pytest.mark.usefixtures("without_broadcast")


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = Counter(
        to_tuples(df.withColumn("task", spark_partition_id()).select("task", *df))
    )
    partition_sizes = Counter()
    for (partition_id, *_), count in row_counts.items():
        partition_sizes[partition_id] += count
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, nulls_match):
    left = [
        (key, n % 2)
        for key in ["hot"] * 20 + [None] * 15 + ["a", "lost"]
        for n in range(3)
    ]
    right = [("hot", "x"), ("hot", "y"), (None, "z"), ("a", "w"), ("unused", "v")]
    expected = []
    for key, n in left:
        matches = [v for k, v in right if k == key and (nulls_match or key is not None)]
        expected += [(key, n, v) for v in matches or [None] * (how == "left")]
    df = spark.createDataFrame(left, "k string, n int")
    lookup_df = spark.createDataFrame(right, "k string, v string")
    assert_rows_equal(salted_join(df, lookup_df, ["k"], how, nulls_match), expected)


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    df = spark.range(30_000, numPartitions=32).select(join_key)
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            max_partition_share(salted_join(df, df.groupBy("k").count(), ["k"])) < 0.1
        )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_broadcasts_the_lookup_and_not_exploded_rows(spark, nulls_match):
    df = spark.range(10).select(explode(sequence("id", col("id") + 999)).alias("k"))
    lookup_df = spark.range(100).select(col("id").alias("k"), (-col("id")).alias("v"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        joined_df = salted_join(df, lookup_df, ["k"], nulls_match=nulls_match)
        plan = get_final_plan(joined_df)
    assert "BuildRight" in plan and "BuildLeft" not in plan
    assert_rows_equal(
        joined_df, [(k, -k) for start in range(10) for k in range(start, 100)]
    )


def test_repeated_join_distributes_hot_key_and_shuffles_only_lookup(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    df = materialize(spark.range(30_000).select(join_key, "id"))
    lookup_df = spark.range(20_000).select(
        col("id").alias("k"), (-col("id")).alias("v")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        with repeated_join(df, ["k"], "left") as join_with:
            assert_rows_equal(
                join_with(lookup_df), to_tuples(df.join(lookup_df, "k", "left"))
            )
            assert max_partition_share(join_with(lookup_df)) < 0.1
            plan_above_cache = get_final_plan(join_with(lookup_df)).partition(
                "InMemoryTableScan"
            )[0]
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = Random(3)
    groups = ["hot"] * 6 + [None, "a", "z"]
    rows = [(rng.choice(groups), n, rng.randint(-3, 9)) for n in range(400)]
    expected = [
        (*row, sum(a for g, n, a in rows if g == row[0] and n >= row[1]))
        + (sum(a for g, _, a in rows if g == row[0]),)
        for row in rows
    ]
    df = spark.createDataFrame(rows, "g string, n int, amount int")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        totals_df = ranking.running_totals(
            df, ["g"], [desc("n")], {"sum": col("amount")}
        )
        assert_rows_equal(totals_df, expected)
        assert max_partition_share(totals_df) < 0.3


def test_explode_and_rank_distributes_large_counts_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("a", 2), ("b", 30_001), ("c", 1)], "name string, copies bigint"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        ranked_df = ranking.explode_and_rank(counts_df, [], ["name"], "copies", "n")
        assert_rows_equal(ranked_df, zip("aa" + "b" * 30_001 + "c", range(1, 30_005)))
        assert max_partition_share(ranked_df) < 0.3


def test_exact_quantiles_use_nearest_rank(spark):
    rng = Random(4)
    groups = {size: sorted(rng.choices(range(12), k=size)) for size in range(1, 30)}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (n, *(v[ceil(q * n) - 1] for q in quantiles.values()))
        for n, v in groups.items()
    ]
    df = spark.createDataFrame([*rows, (0, None)], "g int, v int")
    assert_rows_equal(ranking.exact_quantiles(df, ["g"], "v", quantiles), expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = list(range(300))
    Random(5).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((1_500, n) for n in range(1_000, 1_400)),
        (7_000, 7_000),
    ]
    edges += [(5_001, 5_000), (5_000, 5_001), (5_000, 5_001)]
    components = [chain, [*range(1_000, 1_400), 1_500], [5_000, 5_001], [7_000]]
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    assert_rows_equal(
        result_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


def expand_item_pairs(overlaps: overlap.Overlaps) -> list[tuple]:
    """Return every pair of overlapping items with its overlap count."""
    members_by_representative = defaultdict(list)
    for item, representative, _ in to_tuples(overlaps.members):
        members_by_representative[representative].append(item)
    neighbors_df = overlaps._compare(nearest=1_000).select("item", inline("nearest"))
    hot_key_pairs = {
        (left, right): shared
        for representative, neighbor, shared in to_tuples(neighbors_df)
        for left, right in product(
            members_by_representative[representative],
            members_by_representative[neighbor],
        )
        if left < right
    }
    direct_pairs = {tuple(sorted(row[:2])): row[2] for row in to_tuples(overlaps.pairs)}
    assert len(direct_pairs) == overlaps.pairs.count()
    return [(*pair, shared) for pair, shared in (hot_key_pairs | direct_pairs).items()]


@pytest.mark.parametrize(("minimum", "crowd"), [(1, 8), (3, 8), (3, 1_000)])
def test_overlaps_match_brute_force(spark, minimum, crowd, monkeypatch):
    monkeypatch.setattr(crowds, "_ENTRIES_PER_BLOCK", 100)
    monkeypatch.setattr(overlap, "_CROWD", crowd)
    rng = Random(6)
    rows = [
        (rng.randrange(40), int(rng.paretovariate(0.6)), rng.randrange(2))
        for _ in range(900)
    ]
    rows += [
        (item + offset, *rest)
        for item, *rest in rows
        if item < 5
        for offset in (100, 200)
    ]
    keys_by_item = defaultdict(set)
    for item, key, day in rows:
        keys_by_item[item].add((key, day))
    shared_keys = {
        (a, b): {key for key, _ in keys_by_item[a] & keys_by_item[b]}
        for a, b in combinations(sorted(keys_by_item), 2)
    }
    df = spark.createDataFrame(rows, "who int, what int, day int")
    overlaps = overlap.find_overlaps(df, "who", "what", minimum, matching=["day"])
    expected = [
        (*pair, len(keys)) for pair, keys in shared_keys.items() if len(keys) >= minimum
    ]
    assert_rows_equal(expand_item_pairs(overlaps), expected)

    neighbors_by_item = defaultdict(list)
    for a, b, count in expected:
        neighbors_by_item[a].append((-count, b))
        neighbors_by_item[b].append((-count, a))
    assert_rows_equal(
        overlaps.partner_counts(),
        [(item, len(neighbors)) for item, neighbors in neighbors_by_item.items()],
    )
    expected_closest = [
        (item, neighbor, -negated_count, position)
        for item, neighbors in neighbors_by_item.items()
        for position, (negated_count, neighbor) in enumerate(
            sorted(neighbors)[:2], start=1
        )
    ]
    assert_rows_equal(overlaps.closest(2), expected_closest)


def test_keys_shared_by_all_items_generate_no_candidate_pairs(spark):
    # A self-join on the two shared keys would produce ten billion rows.
    items = spark.range(100_000).withColumnRenamed("id", "who")
    keys = array(lit(-1), lit(-2), greatest("who", lit(1)))
    df = items.withColumn("what", explode(keys))
    assert_rows_equal(
        expand_item_pairs(overlap.find_overlaps(df, "who", "what", 3)), [(0, 1, 3)]
    )


def test_hot_keys_count_toward_overlap_of_distinct_items(spark):
    # Every item shares two keys with all other items and one more with each adjacent item.
    item_id = col("who")
    keys = array(lit(-1), lit(-2), item_id, item_id + 1)
    df = spark.range(100_000).toDF("who").withColumn("what", explode(keys))
    overlaps = overlap.find_overlaps(df, "who", "what", 3)
    assert_rows_equal(
        expand_item_pairs(overlaps), [(n, n + 1, 3) for n in range(99_999)]
    )


def test_hot_key_pairs_are_not_materialized(spark):
    # All items share four keys (five billion pairs), and each shares a fifth with one other item.
    keys = array(*map(lit, range(-4, 0)), floor(col("who") / 2))
    df = spark.range(100_000).toDF("who").withColumn("what", explode(keys))
    overlaps = overlap.find_overlaps(df, "who", "what", 3)
    assert_rows_equal(
        overlaps.partner_counts().groupBy("partners").count(), [(99_999, 100_000)]
    )
    expected = [(0, 1, 5, 1), (0, 2, 4, 2), (7, 6, 5, 1), (7, 0, 4, 2)]
    assert_rows_equal(overlaps.closest(2).filter("item IN (0, 7)"), expected)


def test_distinct_hot_key_sets_are_aggregated_without_materializing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "_ENTRIES_PER_BLOCK", 15_000)
    membership = np.random.default_rng(0).random((4_000, 30)) < 1 / 3
    df = spark.createDataFrame(
        pa.table(dict(zip(("who", "what"), membership.nonzero())))
    )
    shared_counts = membership.astype(np.float32) @ membership.T.astype(np.float32)
    np.fill_diagonal(shared_counts, 0)
    overlaps = overlap.find_overlaps(df, "who", "what", 3)

    degrees = (shared_counts >= 3).sum(axis=1).tolist()
    assert_rows_equal(
        overlaps.partner_counts(), [(item, n) for item, n in enumerate(degrees) if n]
    )
    nearest = enumerate(shared_counts.argmax(axis=1).tolist())
    assert_rows_equal(
        overlaps.closest(1),
        [(a, b, int(shared_counts[a, b]), 1) for a, b in nearest if degrees[a]],
    )
    assert overlaps.edges().count() < 20 * len(membership) < sum(degrees) / 100
    component_sizes = (
        graphs.connected_components(overlaps.edges()).select("size").distinct()
    )
    assert_rows_equal(component_sizes, [(len(degrees) - degrees.count(0),)])


def test_near_duplicate_titles_are_distributed_across_partitions(spark):
    text = format_string(
        "one two three four five six seven eight nine n%d", "id"
    ).alias("text")
    texts = spark.range(1_000).select(text)
    threshold = Fraction(4, 5)
    assert (
        similar_pairs(texts, "text", title_words, threshold).count() == 1_000 * 999 // 2
    )
    ranked_df = materialize(similarity._words_by_rarity(texts, "text", title_words))
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        candidate_pairs = similarity._tiled_join(
            *similarity._signatures(ranked_df, threshold)
        )
        partition_sizes = [
            size
            for _, size in candidate_pairs.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similar_pairs_match_brute_force_for_short_and_long_texts(spark, threshold):
    rng = Random(7)
    vocabulary = [f"w{n}" for n in range(90)]
    texts = {"", "..."}
    for size in [*range(1, 45), *range(1, 12)]:
        base_words = rng.sample(vocabulary[: 2 * size], size)
        for _ in range(4):
            subset = rng.sample(base_words, size - rng.randint(0, size // 4))
            texts.add(
                " ".join(subset + rng.sample(vocabulary, rng.randint(0, 1 + size // 8)))
            )
    token_sets = {text: set(text.split()) for text in texts if "w" in text}
    jaccard_scores = {
        (a, b): Fraction(
            len(token_sets[a] & token_sets[b]), len(token_sets[a] | token_sets[b])
        )
        for a, b in combinations(sorted(token_sets), 2)
    }
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert_rows_equal(
        similar_pairs(df, "text", title_words, threshold),
        [
            (*pair, float(score))
            for pair, score in jaccard_scores.items()
            if score >= threshold
        ],
    )


def test_templated_texts_avoid_all_pairs_comparison(spark):
    # Every pair has a Jaccard similarity of 6/8, just below the threshold.
    text = format_string("one two three four five six n%d", "id").alias("text")
    texts = spark.range(100_000).select(text)
    assert similar_pairs(texts, "text", title_words, Fraction(4, 5)).isEmpty()


@pytest.mark.parametrize("others", [1, 500], ids=["hot", "even"])
def test_new_session_starts_only_when_inactivity_exceeds_gap(spark, others):
    session_by_time = {
        -1: 0,
        0: 0,
        1_000: 0,
        2_000: 0,
        3_001: 1,
        3_999: 1,
        4_000: 1,
        9_000: 2,
    }
    expected = [("a", time, session) for time, session in session_by_time.items()] * 2
    expected += [(f"b{n}", 2_500, 0) for n in range(others)]
    df = spark.createDataFrame([row[:2] for row in expected], "who string, at bigint")
    assert has_hot_key(df, ["who"]) == (others == 1)
    assert_rows_equal(with_session(df, "who", "at", timedelta(seconds=1)), expected)
