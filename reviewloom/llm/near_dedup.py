"""Near-duplicate document detection with b-bit MinHash (Li and Koenig, WWW 2010).

Two documents share an edge if the Jaccard similarity of their ASCII-lowercased word shingle sets
meets a threshold. Clusters are the connected components. The search has four stages:

1. Exact duplicates are collapsed into one text.
2. Texts that share an LSH band of their MinHash values become candidate pairs.
3. The low bits of each MinHash value are packed into a 64-byte signature. A pair's similarity is
   estimated from the number of matching values, corrected for random collisions.
4. Pairs whose estimate meets the cutoff form candidate groups. Only their texts are shuffled
   together, and every edge is verified against the full shingle sets.

There are no false positives. Stages 2 and 3 each miss a pair exactly at the threshold with
probability below `MISS_RATE`, and more similar pairs far less often. Bucket sizes are not capped
(see `tiles`).
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from reviewloom.llm import arrays
from reviewloom.llm.corpus import document_key, join_decisions
from reviewloom.llm.tasks import SLICE_BYTES, Columns, column_ddl, map_text_slices
from reviewloom.llm.tiles import find_spanning_edges
from reviewloom.llm.words import SHINGLE_WORDS, WORD_PATTERN, tokenize_whitespace
from reviewloom.operators.graphs import component_roots
from reviewloom.sources.scratch import materialize

THRESHOLD = 0.75
NUM_MINHASHES = 256
BITS_PER_MINHASH = 2
MISS_RATE = 2e-6

_COLLISION_PROBABILITY = 2.0**-BITS_PER_MINHASH
_BLOCK_TEXTS = 512
_BLOCK_SHINGLES = 2_000_000


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept`
    (whether that is the row's own id).

    A text shorter than `shingle_words` counts as one shingle. A null or blank text has no shingles
    and forms a singleton cluster. Rows that share an id are clustered by their own texts, and
    duplicate rows get the same result. A null id is `kept` only if its cluster has no other id.
    Other columns are ignored.
    """
    sketches = _build_sketches(docs, threshold, shingle_words)
    representatives = _cluster_representatives(docs, sketches, threshold, shingle_words)
    clustered = sketches.select("key.digest", "key", "n_shingles").join(
        representatives, "digest", "left"
    )
    component_id = coalesce("first", "key")["doc_id"]
    return clustered.select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return exactly one row per cluster (smallest id) and all rows without words, unchanged."""
    sketches = _build_sketches(docs, threshold, shingle_words)
    representatives = _cluster_representatives(docs, sketches, threshold, shingle_words)
    canonical_docs = representatives.filter(col("digest") == col("first.digest"))
    joined = join_decisions(
        docs, canonical_docs.select(col("first").alias("key"), "digest")
    )
    is_canonical = isnotnull("digest") & (col("repeat") == 0)
    has_words = coalesce(col("row.text").rlike(WORD_PATTERN), lit(False))
    return joined.filter(is_canonical | ~has_words).select("row.*")


def band_width(threshold: float) -> int:
    """Return the widest LSH band whose miss probability at `threshold` is at most `MISS_RATE`."""
    for width in range(NUM_MINHASHES, 0, -1):
        if (
            0 < threshold <= 1
            and (1 - threshold**width) ** (NUM_MINHASHES // width) <= MISS_RATE
        ):
            return width
    raise ValueError(
        f"{NUM_MINHASHES} minima can't find the pairs of similarity {threshold}"
    )


def estimated_similarity(num_matches: np.ndarray | int) -> np.ndarray | float:
    """Estimate Jaccard similarity from the number of matching values in two signatures."""
    return (num_matches / NUM_MINHASHES - _COLLISION_PROBABILITY) / (
        1 - _COLLISION_PROBABILITY
    )


def similarity_cutoff(threshold: float) -> float:
    """Return the estimate cutoff that keeps the miss probability at `threshold` below `MISS_RATE`."""
    match_prob = threshold + (1 - threshold) * _COLLISION_PROBABILITY
    pmf = (
        comb(NUM_MINHASHES, n) * match_prob**n * (1 - match_prob) ** (NUM_MINHASHES - n)
        for n in range(NUM_MINHASHES + 1)
    )
    return estimated_similarity(sum(cdf < MISS_RATE for cdf in accumulate(pmf)))


def _build_sketches(docs: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    texts = docs.select(document_key(), "text")
    sketch_schema = "n_shingles bigint, signature binary, bands array<bigint>"
    sketch_fn = partial(_sketch_batch, band_width(threshold), shingle_words)
    return materialize(
        map_text_slices(
            texts, sketch_fn, f"{column_ddl(texts, 'key')}, {sketch_schema}"
        )
    )


def _cluster_representatives(
    docs: DataFrame, sketches: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Map the `digest` of each distinct non-blank text to its cluster's smallest key (`first`)."""
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("key.digest")
        .agg(F.min(struct(*sketches.columns)).alias("first"))
        .select("first.*", monotonically_increasing_id().alias("node"))
    )
    cutoff = similarity_cutoff(threshold)
    weight = lit(1 / _BLOCK_TEXTS)
    buckets = nodes.select(
        explode("bands").alias("group"), "node", weight.alias("weight")
    )
    candidate_edges = find_spanning_edges(
        buckets,
        nodes.select("node", "signature"),
        partial(_make_signature_matcher, cutoff),
    )

    candidate_docs = materialize(
        component_roots(candidate_edges)
        .join(nodes.drop("bands"), "node")
        .join(docs.select(document_key(), make_valid_utf8("text").alias("text")), "key")
        .dropDuplicates(["node"])
    )
    weight += least(col("n_shingles") / _BLOCK_SHINGLES, lit(0.4))
    verified_edges = find_spanning_edges(
        candidate_docs.select(
            col("root").alias("group"), "node", weight.alias("weight")
        ),
        candidate_docs.select("node", "signature", "text"),
        partial(_make_pair_verifier, cutoff, Fraction(str(threshold)), shingle_words),
    )

    cluster_members = materialize(
        component_roots(verified_edges).join(
            candidate_docs.select("node", "key"), "node"
        )
    )
    representatives = materialize(
        cluster_members.groupBy("root").agg(F.min("key").alias("first"))
    )
    assignments = cluster_members.join(representatives, "root").select("node", "first")
    return materialize(
        nodes.join(assignments, "node", "left").select(
            "key.digest", coalesce("first", "key").alias("first")
        )
    )


def _sketch_batch(
    width: int, shingle_words: int, docs: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each document's key, distinct shingle count, packed signature and LSH band keys."""
    shingle_sets = _shingle_sets(docs["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets).astype(np.uint32) | 1
    starts = arrays.prefix_sums(sizes)[:-1][sizes > 0]
    seeds = arrays.mix(arrays.salt(np.arange(1, NUM_MINHASHES + 1)))
    minhashes = np.zeros((len(shingle_sets), NUM_MINHASHES), np.uint64)
    minhashes[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(hashes * factor, starts)
            for factor in seeds.astype(np.uint32) | 1
        ]
    )
    # A product's low bits depend on only a few shingle bits. Rehash so that collisions are random.
    minhashes = arrays.mix(minhashes + seeds)

    bit_planes = [
        np.packbits((minhashes >> bit) & 1 == 1, axis=1)
        for bit in range(BITS_PER_MINHASH)
    ]
    num_bands = NUM_MINHASHES // width
    band_keys = (
        minhashes[:, : num_bands * width].reshape(-1, num_bands, width).sum(axis=2)
    )
    yield [
        docs["key"],
        sizes,
        arrays.rows_as_bytes(np.hstack(bit_planes)),
        arrays.segments_as_lists(
            band_keys, np.arange(len(shingle_sets) + 1) * num_bands
        ),
    ]


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, bounds = tokenize_whitespace(pc.ascii_lower(texts)).shingles(shingle_words)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return [
        hashes[start:stop][is_first[start:stop]]
        for start, stop in pairwise(bounds.tolist())
    ]


def _make_signature_matcher(
    cutoff: float, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate for row pairs whose estimated similarity is at least `cutoff`."""
    packed = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64)
    signatures = np.ascontiguousarray(packed.reshape(rows.num_rows, -1).T)

    def meets_cutoff(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        xor_planes = signatures.take(left, axis=1) ^ signatures.take(right, axis=1)
        mismatch_bits = np.bitwise_or.reduce(
            xor_planes.reshape(BITS_PER_MINHASH, NUM_MINHASHES // 64, len(left))
        )
        return (
            estimated_similarity(
                NUM_MINHASHES - np.bitwise_count(mismatch_bits).sum(axis=0)
            )
            >= cutoff
        )

    return meets_cutoff


def _make_pair_verifier(
    cutoff: float, threshold: Fraction, shingle_words: int, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that prefilters pairs by signature, then checks exact Jaccard similarity."""
    meets_cutoff = _make_signature_matcher(cutoff, rows)
    texts = rows["text"].combine_chunks()
    chunks = arrays.chunk_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    shingle_sets = [
        shingles
        for chunk in chunks
        for shingles in _shingle_sets(texts[chunk], shingle_words)
    ]

    def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left_set, right_set, assume_unique=True))
        union_size = len(left_set) + len(right_set) - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = meets_cutoff(left, right)
        for pair in np.flatnonzero(is_match):
            is_match[pair] = meets_threshold(
                shingle_sets[left[pair]], shingle_sets[right[pair]]
            )
        return is_match

    return verify_pairs
