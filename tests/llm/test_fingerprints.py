"""Tests for context-independent syncmer anchors and fingerprint similarity."""

from base64 import b64decode

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewloom.llm.fingerprints import (
    ANCHOR_RECORD,
    Syncmers,
    fingerprint_documents,
    hash_smers,
    shared_passages,
)
from tests.compare import records
from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)


def is_closed_syncmer(kmer, s):
    hashes = hash_smers(np.array([ord(character) for character in kmer], np.uint32), s)
    return hashes.min() in (hashes[0], hashes[-1])


@given(
    st.text("abcé😀 ", min_size=30, max_size=150), st.integers(4, 14), st.integers(1, 3)
)
@settings(deadline=None)
def test_anchors_are_context_independent_closed_syncmers(text, k, s):
    positions, hashes = Syncmers(k, s).anchors(text)
    kmers = [text[i : i + k] for i in range(len(text) - k + 1)]
    assert positions.tolist() == [
        i for i, kmer in enumerate(kmers) if is_closed_syncmer(kmer, s)
    ]
    assert np.diff(positions, prepend=-1).max() <= k - s
    anchor_kmers = [kmers[i] for i in positions]
    assert (
        len(set(zip(anchor_kmers, hashes)))
        == len(set(anchor_kmers))
        == len(set(hashes))
    )


def test_rejects_lengths_that_overflow_anchor_record():
    with pytest.raises(ValueError):
        Syncmers(k=300, s=5)


def test_similarity_reflects_text_overlap_including_edge_cases(spark):
    text = random_text(1, 500)
    unrelated = random_text(2, 500)
    long_text = random_text(3, 150_000)
    midpoint = len(text) // 2
    cases = [
        (text, text, 1, 1),
        (text, text, 1, 1),
        (text, unrelated, 0, 0),
        (text, text[:midpoint] + unrelated[:midpoint], 0.45, 0.55),
        (text, text[midpoint:] + text[:midpoint], 0.95, 0.999),
        (long_text, long_text[:-100] + unrelated[:100], 0.99, 0.99999),
        ("a" * 1000, "a" * 500, 1, 1),
        ("short", "short", 1, 1),
        ("short", "shorter", 0, 0),
        (None, "", 1, 1),
        (text, None, 0, 0),
    ]
    rows = [(None, *case[:2]) for case in cases]
    docs = with_clashing_columns(documents(spark, rows, "other string"))
    actual = records(fingerprint_documents(docs, against=["other"]))
    for row, (text, other, min_similarity, max_similarity) in zip(
        actual, cases, strict=True
    ):
        assert min_similarity <= row["near_other"] <= max_similarity
        assert (row["fingerprint"] == row["other_fingerprint"]) == (
            (text or "") == (other or "")
        )
        steps = np.frombuffer(b64decode(row["fingerprint"]), ANCHOR_RECORD)["step"]
        assert steps.cumsum().tolist() == Syncmers().anchors(text or "")[0].tolist()


def test_short_texts_are_similar_to_edited_copies(spark):
    rows = []
    for length in range(9, 200):
        text = random_text(length, 60)[:length]
        unrelated = random_text(-length, 60)[:length]
        prefix_length = length - length // 4
        rows.append(
            (length, text, text[:prefix_length] + unrelated[prefix_length:], unrelated)
        )
    docs = documents(spark, rows, "edited string, unrelated string")
    actual = records(fingerprint_documents(docs, against=["edited", "unrelated"]))
    assert all(row["near_edited"] > row["near_unrelated"] == 0 for row in actual)
    assert (
        0.65
        < np.median([row["near_edited"] for row in actual if row["doc_id"] <= 80])
        < 0.8
    )


def test_shared_passages_reference_earliest_document(spark, without_broadcast):
    passage = random_text("passage", 60)
    texts = {
        n: f"{random_text(n, 10 * n)}{n}{passage}{n}{random_text(-n, 20)}"
        for n in range(1, 6)
    }
    rows = [
        *texts.items(),
        (5, texts[5]),
        (6, random_text("clean", 100)),
        (7, None),
        (8, ""),
    ]
    matches = records(shared_passages(with_clashing_columns(documents(spark, rows))))
    assert sorted(row["doc_id"] for row in matches) == [2, 3, 4, 5]
    for row in matches:
        span = texts[row["doc_id"]][row["start"] : row["end"]]
        assert span in passage and len(span) >= len(passage) - 2 * 27
        assert row["origin_id"] == 1 and texts[1].startswith(span, row["origin_start"])


def test_empty_table(spark):
    assert not records(fingerprint_documents(make_documents(spark, [])))
    assert shared_passages(make_documents(spark, [])).isEmpty()
