"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reviewloom.llm import near_dedup, queries
from reviewloom.llm.near_dedup import cluster_near_duplicates
from reviewloom.specs import spec_sql
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    run_sql,
    with_clashing_columns,
    words,
)


def brute_force_near_dedup(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    cluster_labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and cluster_labels[a] != cluster_labels[b]
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            min_label, max_label = sorted((cluster_labels[a], cluster_labels[b]))
            cluster_labels = [
                min_label if label == max_label else label for label in cluster_labels
            ]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(cluster_labels)
    ]


def edited(original, num_edits, rng):
    tokens = list(original)
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"new{rng.randrange(3)}"
    return " ".join(tokens)


def test_clusters_near_duplicates_with_edge_case_rows(spark):
    base = words("base", 104)
    long_text = random_text("long", 100_000)
    rows = [
        (10, " ".join(base)),
        (11, " ".join(base[:79])),
        (12, " ".join(base[26:])),
        *[(13, "\n".join(base).upper())] * 2,
        (None, " ".join(base)),
        (None, "no id and no copy"),
        (20, "Few words"),
        (21, " few\tWORDS "),
        (21, "few words more"),
        (22, "É"),
        (23, "é"),
        *[(30 + n, text) for n, text in enumerate([None, None, "", "", " \n"])],
        (41, long_text),
        (40, f"{random_text('other start', 5_000)} {long_text}"),
    ]
    assert_rows_equal(
        cluster_near_duplicates(with_clashing_columns(documents(spark, rows))),
        [
            (10, 100, 10, True),
            (11, 75, 10, False),
            (12, 74, 12, True),
            *[(13, 100, 10, False)] * 2,
            (None, 100, 10, False),
            (None, 1, None, True),
            (20, 1, 20, True),
            (21, 1, 20, False),
            (21, 1, 21, True),
            (22, 1, 22, True),
            (23, 1, 23, True),
            *[(30 + n, 0, 30 + n, True) for n in range(5)],
            (41, 99_996, 40, False),
            (40, 104_996, 40, True),
        ],
    )


def test_clusters_match_brute_force_when_groups_span_many_blocks(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_TEXTS", 16)
    rng = Random(0)
    chain_tokens = words("chain", 700)
    passage = random_text("passage", 60)
    texts = [edited(words("tight", 120), 1, rng) for _ in range(100)]
    texts += [edited(words("loose", 100), rng.randint(2, 4), rng) for _ in range(150)]
    texts += [
        " ".join(chain_tokens[i : i + 100]) for i in range(0, 600, 12) if i != 300
    ]
    texts += [f"{passage} {random_text(n, 5 + n // 2)}" for n in range(80)]
    rng.shuffle(texts)
    expected = brute_force_near_dedup(texts)
    assert 50 < sum(is_representative for *_, is_representative in expected) < 200
    assert_rows_equal(
        cluster_near_duplicates(make_documents(spark, texts).repartition(3)), expected
    )


@pytest.mark.parametrize("shingles", [4, 400])
def test_minhash_estimate_is_unbiased_and_pairs_at_threshold_are_candidates(shingles):
    originals = [words(n, shingles + 4) for n in range(300)]
    texts = [
        " ".join(tokens[: n + 4])
        for tokens in originals
        for n in (shingles, shingles * 3 // 4)
    ]
    batch = pa.record_batch({"key": range(len(texts)), "text": texts})
    ((_, _, signatures, bands),) = near_dedup._sketch_batch(
        near_dedup.band_width(0.75), 5, batch
    )

    bits = np.unpackbits(np.frombuffer(b"".join(signatures.to_pylist()), np.uint8))
    pairs = bits.reshape(-1, 2, near_dedup.BITS_PER_MINHASH, near_dedup.NUM_MINHASHES)
    match_counts = (pairs[:, 0] == pairs[:, 1]).all(axis=1).sum(axis=1)
    estimates = near_dedup.estimated_similarity(match_counts)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.std() < 0.04
    assert estimates.min() >= near_dedup.similarity_cutoff(0.75) > 0.55
    band_keys = bands.to_pylist()
    assert all(
        set(left) & set(right) for left, right in zip(band_keys[::2], band_keys[1::2])
    )


def test_rejects_threshold_too_low_for_lsh_banding():
    with pytest.raises(ValueError, match="can't find"):
        near_dedup.band_width(0.01)


def test_query_matches_sql_spec(spark, sample_dir):
    expected = run_sql(sample_dir, spec_sql("near_duplicates"))
    result = queries.near_duplicates(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, to_tuples(expected))
