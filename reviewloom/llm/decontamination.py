"""Detect benchmark items in documents, allowing for case, line-wrapping and minor text changes.

A sliding window of the item's length moves over each document one word at a time. Similarity is
the fraction of the item's shingle weight contained in the window. Shingles are IDF-weighted, so
boilerplate shared by all of a benchmark's questions does not count as evidence of contamination.

An item's longer lines are also matched individually, unless other items share them. A question can
leak without its answer choices, and line-level deduplication leaves exactly such fragments.

Each item is indexed by enough of its highest-weighted shingles that the rest cannot reach the
threshold (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). A matching window must
contain an indexed shingle, and all such windows are scored exactly, so no match is missed.

The search never shuffles the corpus. The benchmark is split into shards of bounded size, and each
shard is broadcast for one pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    log,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from reviewloom.llm.arrays import chunk_by_size, concat_ranges, segments_as_lists
from reviewloom.llm.corpus import document_key, keyed_rows
from reviewloom.llm.tasks import Columns, column_ddl, map_text_slices, make_text_udf
from reviewloom.llm.words import SHINGLE_WORDS, tokenize_alphanumeric
from reviewloom.operators.ranking import running_totals
from reviewloom.sources.scratch import materialize, materialize_with_metrics

THRESHOLD = 0.75
MIN_LINE_WORDS = 10
SHARD_BYTES = 64 * 2**20

_INDEX_BYTES_PER_ITEM = 8_000
_BYTES_PER_SHINGLE = 16
_HITS_PER_BATCH = 2**20
_DECIMAL_PLACES = 9


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `similarity` and location for each matching document-item pair.

    `item_line` is null if the whole item matched; otherwise it is the index of the matching line.
    `first_word` and `end_word` delimit the best window, with ties going to the earliest. Indices
    are zero-based and the end is exclusive. Words are alphanumeric sequences. An item shorter than
    a shingle must match in full. Null or empty texts and items never match. Null ids are preserved,
    rows are deduplicated by id and text, and other columns are ignored.
    """
    passages = _match_passages(docs, benchmark, threshold, shard_bytes)
    match = struct("similarity", "first_word", "end_word", "item_line")
    rank = struct(isnotnull("item_line"), -col("similarity"), "first_word", "item_line")
    best_matches = passages.groupBy("key", "item_id").agg(
        min_by(match, rank).alias("best")
    )
    return best_matches.select("key.doc_id", "item_id", "best.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows matched by `find_benchmark_passages` and return the rest unchanged."""
    leaked_keys = (
        _match_passages(docs, benchmark, threshold, shard_bytes)
        .select("key")
        .distinct()
    )
    return (
        keyed_rows(docs).join(materialize(leaked_keys), "key", "anti").select("row.*")
    )


@dataclass(frozen=True)
class _IndexShard:
    """A shard of benchmark items, with a sorted shingle-to-item index for each shingle width."""

    numbers: np.ndarray
    lengths: np.ndarray
    shingles: list[np.ndarray]
    weights: list[np.ndarray]
    indexes: dict[int, tuple[np.ndarray, np.ndarray]]


def _match_passages(
    docs: DataFrame, benchmark: DataFrame, threshold: float, shard_bytes: int
) -> DataFrame:
    items, metrics = materialize_with_metrics(
        _prepare_benchmark_items(benchmark, shard_bytes), last=F.max("shard")
    )
    texts = docs.select(document_key(), "text")
    schema = f"{column_ddl(texts, 'key')}, item bigint, similarity double, start int, stop int"

    def search_shard(shard_id: int) -> DataFrame:
        shard = _build_index(
            items.filter(col("shard") == shard_id).toArrow(), threshold
        )
        shard_bc = docs.sparkSession.sparkContext.broadcast(vars(shard))
        matches = materialize(
            map_text_slices(
                texts, partial(_scan_documents, shard_bc, threshold), schema
            )
        )
        shard_bc.destroy()
        return matches

    matches = reduce(
        lambda a, b: a.union(b), map(search_shard, range((metrics["last"] or 0) + 1))
    )
    matches_with_ids = matches.join(
        items.select("item", "item_id", "item_line"), "item"
    )
    return matches_with_ids.withColumnsRenamed(
        {"start": "first_word", "stop": "end_word"}
    )


def _prepare_benchmark_items(benchmark: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each `item` or line with its length, sorted shingles, weights and `shard`."""
    shingle_udf = make_text_udf(_shingle_items, "length int, hashes array<bigint>")
    is_full_item = isnull("item_line")
    lines = when(col("text").contains("\n"), split("text", "\n")).otherwise(array())
    items, metrics = materialize_with_metrics(
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id", posexplode(concat(array("text"), lines)).alias("place", "part")
        )
        .withColumn("described", shingle_udf("part"))
        .select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            when(col("place") > 0, col("place") - 1).alias("item_line"),
            "described.*",
        ),
        items=count_if(is_full_item & (col("length") > 0)),
    )
    items = items.filter(is_full_item | (col("length") >= MIN_LINE_WORDS))
    item_bytes = (
        col("length").cast("bigint") * _BYTES_PER_SHINGLE + _INDEX_BYTES_PER_ITEM
    )
    with_totals = running_totals(
        items.drop("hashes"), [], ["item"], {"bytes": item_bytes}
    )
    shard_id = floor((col("bytes_so_far") - item_bytes) / shard_bytes)
    return with_totals.withColumn("shard", shard_id).join(
        _weight_shingles(items, metrics["items"]), "item"
    )


def _weight_shingles(items: DataFrame, num_full_items: int) -> DataFrame:
    """Return shingles and IDF weights per `item`, dropping lines mostly shared with other items."""
    is_full_item = isnull("item_line")
    shingles = items.withColumn("shingle", explode(array_distinct("hashes")))
    item_counts = materialize(
        shingles.groupBy("shingle").agg(count_if(is_full_item).alias("uses"))
    )
    weight = log((num_full_items + 1) / col("uses")).alias("weight")
    return (
        shingles.join(item_counts, "shingle")
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("shingle", weight))).alias("sorted"),
            avg((is_full_item | (col("uses") == 1)).cast("int")).alias("telling"),
        )
        .filter(col("telling") > 0.5)
        .select("item", "sorted.shingle", "sorted.weight")
    )


def _shingle_items(texts: pa.Array) -> Columns:
    """Return each text's word count and shingles. A very short text yields one narrower shingle."""
    words = tokenize_alphanumeric(texts)
    shingles, bounds = words.shingles(SHINGLE_WORDS)
    for width in range(1, SHINGLE_WORDS):
        short_rows = np.flatnonzero(words.counts == width)
        short_shingles, short_bounds = words.shingles(width)
        shingles[bounds[short_rows]] = short_shingles[short_bounds[short_rows]]
    return [words.counts, segments_as_lists(shingles, bounds)]


def _build_index(items: pa.Table, threshold: float) -> _IndexShard:
    lengths = items["length"].to_numpy()
    shingles, weights = (list(items[name].to_numpy()) for name in ("shingle", "weight"))
    widths = np.minimum(lengths, SHINGLE_WORDS)
    indexes = {}
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        prefixes = [
            shingles[row][_prefix_filter_indices(weights[row], threshold)]
            for row in rows
        ]
        index_keys = np.concatenate(prefixes)
        postings = np.repeat(rows, list(map(len, prefixes)))
        order = np.argsort(index_keys)
        indexes[width] = index_keys[order], postings[order]
    return _IndexShard(items["item"].to_numpy(), lengths, shingles, weights, indexes)


def _prefix_filter_indices(weights: np.ndarray, threshold: float) -> np.ndarray:
    """Return the indices of the fewest weights whose removal makes the threshold unreachable."""
    order = np.argsort(weights, kind="stable")
    return order[
        weights[order].cumsum() / weights.sum() >= threshold - 10**-_DECIMAL_PLACES
    ]


def _scan_documents(
    shared: Broadcast, threshold: float, docs: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the best window for each document-item pair that meets the threshold."""
    shard = _IndexShard(**shared.value)
    words = tokenize_alphanumeric(docs["text"])
    counts, best = words.counts, {}
    for width, index in shard.indexes.items():
        shingles, bounds = words.shingles(width)
        shingles = shingles.view(np.int64)
        window_sizes = shard.lengths - width + 1
        for doc, item, begin, end in _candidate_ranges(
            *index, window_sizes, shingles, bounds
        ):
            similarity, offset = _best_window(
                shingles[begin:end],
                window_sizes[item],
                shard.shingles[item],
                shard.weights[item],
            )
            if similarity >= threshold and similarity > best.get((doc, item), [-1])[0]:
                start = begin + offset - bounds[doc]
                best[doc, item] = (
                    similarity,
                    start,
                    min(start + shard.lengths[item], counts[doc]),
                )
    if best:
        doc, item = np.array(list(best)).T
        yield [docs["key"].take(doc), shard.numbers[item], *zip(*best.values())]


def _candidate_ranges(
    index_keys: np.ndarray,
    postings: np.ndarray,
    window_sizes: np.ndarray,
    shingles: np.ndarray,
    bounds: np.ndarray,
) -> Iterator[list[int]]:
    """Yield [doc, item, begin, end] ranges of `shingles` covering all windows with an index hit.

    An item's window has `window_sizes[item]` shingles. Its ranges are yielded in text order.
    """
    posting_starts = index_keys.searchsorted(shingles)
    hits = np.flatnonzero(np.append(index_keys, 0)[posting_starts] == shingles)
    posting_starts = posting_starts[hits]
    posting_counts = (
        index_keys.searchsorted(shingles[hits], side="right") - posting_starts
    )
    for batch in chunk_by_size(posting_counts, _HITS_PER_BATCH):
        item = postings[concat_ranges(posting_starts[batch], posting_counts[batch])]
        order = np.argsort(item, kind="stable")
        item = item[order]
        pos = np.repeat(hits[batch], posting_counts[batch])[order]
        doc = bounds.searchsorted(pos, side="right") - 1
        size = window_sizes[item]
        begin = np.maximum(pos - size + 1, bounds[doc])
        end = np.minimum(pos + size, bounds[doc + 1])
        is_boundary = np.ones(len(pos) + 1, bool)
        is_boundary[1:-1] = (item[1:] != item[:-1]) | (begin[1:] >= end[:-1])
        first, last = is_boundary[:-1], is_boundary[1:]
        yield from np.column_stack(
            [doc[first], item[first], begin[first], end[last]]
        ).tolist()


def _best_window(
    doc_shingles: np.ndarray,
    window_size: int,
    item_shingles: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, int]:
    """Return the highest fraction of an item's weight in any window, and its earliest offset.

    A repeated shingle counts once: an occurrence only contributes to windows that start after the
    previous occurrence.
    """
    indices = item_shingles.searchsorted(doc_shingles)
    hits = np.flatnonzero(item_shingles.take(indices, mode="clip") == doc_shingles)
    hits = hits[np.argsort(indices[hits], kind="stable")]
    matched = indices[hits]
    starts = np.maximum(hits - window_size + 1, 0)
    starts[1:] = np.maximum(starts[1:], (hits[:-1] + 1) * (matched[1:] == matched[:-1]))
    added, removed = (
        np.bincount(pos, weights[matched], len(doc_shingles) + 1)
        for pos in (starts, hits + 1)
    )
    similarities = np.round((added - removed).cumsum() / weights.sum(), _DECIMAL_PLACES)
    return float(similarities.max()), int(similarities.argmax())
