"""Tests for detecting benchmark contamination at any offset without false positives."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reviewloom.llm import queries
from reviewloom.llm.corpus import read_benchmark, read_documents
from reviewloom.llm.decontamination import find_benchmark_passages
from reviewloom.llm.simhash import MAX_WINDOW, HammingIndex, sliding_fingerprints
from reviewloom.llm.words import tokenize_alphanumeric
from reviewloom.sources.literals import literal_table
from tests.compare import assert_rows_equal, records, to_tuples
from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)


def make_benchmark(spark, rows):
    return literal_table(spark, rows, "item_id bigint, text string")


def shingles(tokens):
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_search_matches_brute_force(radius):
    rng = Random(radius)
    indexed_hashes = [rng.getrandbits(64) for _ in range(100)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 14)) for n in range(3000)
    )
    query_hashes = [rng.choice(indexed_hashes) ^ mask for mask in flip_masks]
    index = HammingIndex.build(np.array(indexed_hashes, np.uint64), radius)
    assert set(zip(*index.search(np.array(query_hashes, np.uint64)))) == {
        (q, i)
        for q, query_hash in enumerate(query_hashes)
        for i, indexed_hash in enumerate(indexed_hashes)
        if (query_hash ^ indexed_hash).bit_count() <= radius
    }


@pytest.mark.parametrize("size", [1, 24, MAX_WINDOW])
def test_sliding_fingerprints_match_weighted_bitwise_majority(size):
    tokens = tokenize_alphanumeric(
        pa.array([random_text("votes", 12_000) + " overflowing" * 5_000])
    )
    signs = (
        2 * np.unpackbits(tokens.hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    )
    prefix_sums = np.cumsum(
        np.vstack([[0] * 64, signs * np.minimum(tokens.byte_lengths, 8)[:, None]]), 0
    )
    expected = np.packbits(prefix_sums[size:] > prefix_sums[:-size]).view(np.uint64)
    assert np.array_equal(sliding_fingerprints(tokens, [size])[size], expected)


def test_finds_passages_across_shards_with_edge_case_rows(spark, without_broadcast):
    item = words("item", 44)
    long_item = random_text("long item", 6_000)
    items = [*[(1, " ".join(item))] * 2, (2, "Three rare words?"), (None, long_item)]
    items += [(3, None), (4, ""), (5, "?!")]
    rows = [
        (
            1,
            f"{random_text(1, 7)} {' '.join(item)} {random_text(2, 30)} {' '.join(item)}",
        ),
        *[(2, "!!\n".join(item).upper())] * 2,
        (3, " ".join(item[:39])),
        (4, " ".join(item[:25])),
        (5, " ".join(item[25:])),
        (6, " ".join(reversed(item))),
        (None, "just three, rare words"),
        (7, "three rare"),
        (
            8,
            f"{random_text(3, 16_380)} {' '.join(item)} {random_text(4, 60_000)} {long_item}",
        ),
        (9, None),
        (10, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows)).coalesce(1)
    matches = find_benchmark_passages(
        docs, make_benchmark(spark, items), shard_bytes=40_000
    )
    assert_rows_equal(
        matches.drop("item_line"),
        [
            (1, 1, 1.0, 7, 51),
            (2, 1, 1.0, 0, 44),
            (3, 1, 35 / 40, 0, 39),
            (None, 2, 1.0, 1, 4),
            (8, 1, 1.0, 16_380, 16_424),
            (8, None, 1.0, 76_424, 82_424),
        ],
    )


def test_finds_edited_copies_with_exact_similarity(spark):
    rng = Random(0)
    items = [words(n, 20 + n % 45) for n in range(400)]
    texts, expected = [], {}
    for item_id, item in enumerate(items):
        variant = list(item)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = words(
                (item_id, pos), rng.randint(0, 1)
            )
        tokens = (
            words(f"before {item_id}", 30) + variant + words(f"after {item_id}", 30)
        )
        max_overlap = max(
            len(shingles(tokens[pos : pos + len(item)]) & shingles(item))
            for pos in range(60)
        )
        texts.append(" ".join(tokens))
        if max_overlap >= 0.75 * len(shingles(item)):
            expected[item_id, item_id] = max_overlap / len(shingles(item))

    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))
    matches = records(find_benchmark_passages(make_documents(spark, texts), benchmark))
    assert len(matches) >= 0.98 * len(expected) > 250
    errors = [
        expected[row["doc_id"], row["item_id"]] - row["similarity"] for row in matches
    ]
    assert min(errors) > -1e-9 and np.mean(np.array(errors) < 1e-9) >= 0.98


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_finds_best_window_for_all_matches_near_threshold(spark, threshold):
    # The items and their truncated or rephrased copies are synthetic.
    rng = Random(1)
    items = [words(n, 15 + n % 45) for n in range(150)]
    items += [words(f"refrain {n}", 7) * 3 + words(f"verse {n}", 20) for n in range(10)]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        item_shingles, size = shingles(item), len(item)
        truncated_size = 4 + round((size - 4) * (threshold + rng.uniform(-0.02, 0.1)))
        pos = rng.randrange(size - 5)
        phrase = words(f"phrase {item_id}", rng.randint(2, 5))
        for variant in (
            item[:truncated_size],
            item[-truncated_size:],
            item[:pos] + phrase + item[pos + len(phrase) :],
        ):
            prefix, suffix = (
                words((len(texts), side), rng.choice([0, 30])) for side in "ab"
            )
            tokens = prefix + variant + suffix
            overlaps = [
                len(shingles(tokens[n : n + size]) & item_shingles)
                for n in range(len(tokens))
            ]
            if max(overlaps) >= threshold * len(item_shingles):
                start = overlaps.index(max(overlaps))
                stop = min(start + size, len(tokens))
                expected.append(
                    (
                        len(texts),
                        item_id,
                        round(max(overlaps) / len(item_shingles), 9),
                        start,
                        stop,
                    )
                )
            texts.append(" ".join(tokens))

    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))
    matches = find_benchmark_passages(
        make_documents(spark, texts), benchmark, threshold
    )
    assert 300 < len(expected) < len(texts)
    assert_rows_equal(matches.drop("item_line"), expected)


def test_flags_item_specific_lines_but_not_shared_templates(spark):
    template = random_text("template", 60)
    items = [
        (n, f"{template}\n{random_text(n, 10)}\n{random_text(-n - 1, 2)}")
        for n in range(20)
    ]
    texts = [
        f"{template}\n{random_text('own', 12)}",
        items[3][1],
        f"so {random_text(4, 10)}",
        random_text(-1, 2),
    ]
    matches = find_benchmark_passages(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    assert_rows_equal(
        matches.select("doc_id", "item_id", "item_line"), [(1, 3, None), (2, 4, 1)]
    )


def test_query_finds_all_verbatim_items_without_false_positives(spark, sample_dir):
    matches = {row[:2] for row in to_tuples(queries.benchmark_leaks(spark, sample_dir))}
    docs = dict(to_tuples(read_documents(spark, sample_dir).select("doc_id", "text")))
    items = dict(to_tuples(read_benchmark(spark, sample_dir)))
    verbatim = {
        (d, i) for d, text in docs.items() for i, item in items.items() if item in text
    }
    assert verbatim and verbatim <= matches

    def to_shingles(text):
        return shingles(
            "".join(c if c.isalnum() else " " for c in text.casefold()).split()
        )

    assert all(
        len(to_shingles(docs[d]) & to_shingles(items[i]))
        >= 0.7 * len(to_shingles(items[i]))
        for d, i in matches
    )
