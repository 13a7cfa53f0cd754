"""Tests for weighted source targets and systematic sampling."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest
from pyspark.sql.functions import desc

from reviewloom.llm import queries
from reviewloom.llm.mixing import (
    Mixture,
    cyclic_weights,
    mix_sources,
    plan_mix,
    source_targets,
)
from reviewloom.sources.literals import literal_table
from reviewloom.specs import spec_sql
from tests.builders import settings
from tests.compare import assert_rows_equal, records, to_tuples
from tests.llm.corpus import documents, random_text, run_sql, with_clashing_columns

EDGE_CASE_ROWS = [
    *((n, random_text(n, 1 + n * 7 % 40), "hot") for n in range(300)),
    *[(1000, "said five times", "rare")] * 5,
    (None, "no id at all", "rare"),
    (1001, None, "rare"),
    (1002, " \t\n", "blank"),
    (1003, "no source", None),
    (1003, "same id\xa0other text", None),
    (1004, random_text("long", 50_000), "unweighted"),
]


def weights(spark, source_weights):
    return literal_table(spark, source_weights.items(), "source string, weight double")


def assert_near_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"]].append(row)
        sampling_rate = row["target"] / row["source_size"] if row["size"] else 0
        assert floor(sampling_rate) <= row["copies"] <= ceil(sampling_rate) <= 3
        assert row["taken"] == row["copies"] * row["size"]
    for rows in rows_by_source.values():
        deviation = abs(sum(row["taken"] for row in rows) - rows[0]["target"])
        assert deviation <= max(row["size"] for row in rows)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = [("a", 10), ("b", 90), ("c", 400), ("d", 500), ("e", 0)]
    mixture = Mixture(
        weights(spark, {"a": 5.0, "b": 2.0, "c": 1.0, "d": 1.0, "e": 9.0})
    )
    sizes_df = literal_table(spark, sizes, "source string, source_size bigint")
    assert_rows_equal(
        source_targets(sizes_df, mixture).select("source", "target"),
        [("a", 30.0), ("b", 270.0), ("c", 350.0), ("d", 350.0), ("e", 0.0)],
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["src10", None, "src2", "Z", "～", "😀", "src2"]
    docs = literal_table(spark, [(source,) for source in sources], "source string")
    assert_rows_equal(
        cyclic_weights(docs, (5, 2, 1)),
        [
            ("Z", 5.0),
            ("src10", 2.0),
            ("src2", 1.0),
            ("～", 5.0),
            ("😀", 2.0),
            (None, 1.0),
        ],
    )


def test_mix_of_edge_case_rows_matches_plan_regardless_of_partitioning(
    spark, without_broadcast
):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS, "source string"))
    source_weights = {"hot": 50.0, "rare": 0.3, None: 1.0, "blank": 1.0}
    mixture = Mixture(weights(spark, source_weights), share=0.08)
    plan = records(plan_mix(docs, mixture))
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert_near_targets(plan)
    assert {row["copies"] for row in plan if row["doc_id"] == 1000} == {1, 2}
    assert {row["copies"] for row in plan if row["doc_id"] == 1003} == {3}
    assert not any(row["copies"] for row in plan if row["doc_id"] in (1001, 1002, 1004))

    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        mixed = mix_sources(
            docs.repartition(4).sortWithinPartitions(desc("text")), mixture
        )
        sampled_counts = Counter(to_tuples(mixed.select("doc_id", "copy")))
    assert mixed.columns == docs.columns
    assert sampled_counts == Counter(
        (row["doc_id"], n + 1) for row in plan for n in range(row["copies"])
    )


def test_query_matches_sql_spec_and_meets_targets(spark, sample_dir):
    plan = records(queries.source_mix(spark, sample_dir))
    assert_near_targets(plan)
    expected = run_sql(sample_dir, spec_sql("source_targets"))
    actual = [tuple(row[name] for name in expected.column_names) for row in plan]
    assert_rows_equal(actual, to_tuples(expected))
    total_size = sum(row["size"] for row in plan)
    assert sum(row["taken"] for row in plan) == pytest.approx(total_size, rel=0.05)
