"""Exact and near-duplicate line removal across a corpus.

Text is split on line feeds and lines are compared as word sequences, so matching ignores spacing
but is case-sensitive. An edit inserts, deletes or substitutes one word. Two lines within edit
distance k become equal after deleting at most k words from each (Bocek, Hunt and Stiller, "FastSS",
2007). Each deletion variant is hashed into a join key, and matches are verified by edit distance.

A line of n words has about n^k variants, which would produce more rows than the corpus has words.
Two lossless steps reduce the input first: exact duplicates are collapsed, and lines that share none
of their k + 1 segments with another line are pruned, since k edits leave one segment intact (Li,
Deng, Wang and Feng, "Pass-Join", VLDB 2011). To avoid an all-pairs comparison within a variant,
each line is paired only with the earliest line within the edit limit.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    getbit,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reviewloom.llm import arrays
from reviewloom.llm.corpus import document_key, join_decisions
from reviewloom.llm.tasks import Columns, column_ddl, map_text_slices, make_text_udf
from reviewloom.llm.words import WORD_PATTERN, Words, tokenize_whitespace
from reviewloom.sources.scratch import materialize

MAX_EDITS = 1
MIN_WORDS = 5

_VARIANTS_PER_BATCH = 2**18
_HASH_BASE_INVERSE = pow(arrays.GOLDEN_RATIO_64, -1, 2**64)


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate lines from `text` and count them in `lines_removed`, keeping every row.

    A line is removed if any earlier line in the corpus, retained or not, has the same words, or if
    both have at least `min_words` words and are within `max_edits` edits. Lines are ordered by
    `doc_id` (nulls last), then text digest, then line number. Among rows with the same id and text,
    all but one lose every non-blank line. Blank lines are preserved, and null and empty texts pass
    through unchanged. Other columns are preserved, but an existing `lines_removed` is overwritten.
    """
    row_with_count = col("row").withField(
        "lines_removed", col("removed").cast("bigint")
    )
    return (
        _strip_duplicate_lines(docs, max_edits, min_words)
        .select(row_with_count.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate like `dedup_lines`, but omit the count and drop rows that lose all their words."""
    should_keep = (col("removed") == 0) | col("row.text").rlike(WORD_PATTERN)
    # Predicate pushdown would move a plain filter below the text rewrite and evaluate it twice.
    retained_row = inline(when(should_keep, array("row")))
    return _strip_duplicate_lines(docs, max_edits, min_words).select(retained_row)


def find_duplicate_lines(docs: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the document `key` and 0-based `number` of each line that duplicates an earlier one."""
    if not 0 <= 2 * max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than half of min_words")
    texts = docs.select(document_key(), "text")
    lines = materialize(
        map_text_slices(
            texts,
            partial(_extract_line_features, max_edits, min_words),
            f"{column_ddl(texts, 'key')}, number int, digest binary, segments array<bigint>",
        ).select(struct("key", "number").alias("place"), "digest", "segments")
    )
    distinct_lines = materialize(
        lines.groupBy("digest")
        .agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            any_value("segments").alias("segments"),
        )
        .withColumn("line", monotonically_increasing_id())
    )
    duplicate_digests = distinct_lines.filter(col("copies") > 1).select(
        "digest", "first"
    )
    exact_duplicates = (
        lines.join(duplicate_digests, "digest")
        .filter(col("place") != col("first"))
        .select("place")
    )
    near_duplicates = _find_near_duplicates(
        _find_candidate_lines(distinct_lines, texts), max_edits
    )
    return materialize(exact_duplicates.union(near_duplicates).select("place.*"))


def _strip_duplicate_lines(
    docs: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return each `row` with its deduplicated text and the number of lines `removed`."""
    duplicates_by_doc = (
        find_duplicate_lines(docs, max_edits, min_words)
        .groupBy("key")
        .agg(collect_list("number").alias("unwanted"))
    )
    lines = col("lines")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "unwanted")
    retained_lines = (
        when(col("repeat") > 0, F.filter(lines, lambda line: ~line.rlike(WORD_PATTERN)))
        .when(isnull("unwanted"), lines)
        .otherwise(transform(retained_indices, lambda index: lines[index]))
    )
    return (
        join_decisions(docs, duplicates_by_doc)
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("left", retained_lines)
        .select(
            col("row").withField("text", array_join("left", "\n")).alias("row"),
            coalesce(array_size(lines) - array_size("left"), lit(0)).alias("removed"),
        )
    )


def _find_candidate_lines(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the first `place` and `text` of each distinct line sharing a segment with another.

    `line` is an id that increases in `place` order.
    """
    segments = distinct_lines.select("line", explode("segments").alias("segment"))
    candidates = distinct_lines.join(
        _filter_shared_values(segments, "segment").select("line"), "line", "semi"
    )
    sorted_candidates = materialize(candidates.select("first.*")).orderBy(
        "key", "number"
    )
    candidates_by_doc = (
        materialize(sorted_candidates.withColumn("line", monotonically_increasing_id()))
        .groupBy("key")
        .agg(collect_list(struct("line", "number")).alias("wanted"))
    )

    def with_text(candidate: Column) -> Column:
        position = struct("key", candidate["number"].alias("number")).alias("place")
        text = col("lines")[candidate["number"]].alias("text")
        return struct(candidate["line"].alias("line"), position, text)

    split_docs = texts.join(candidates_by_doc, "key").withColumn(
        "lines", split("text", "\n")
    )
    return materialize(split_docs.select(inline(transform("wanted", with_text))))


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each candidate within `max_edits` of an earlier candidate."""
    variants = map_text_slices(
        candidates.select("line", "text"),
        partial(_deletion_variants, max_edits),
        "line bigint, variant bigint, gaps array<int>",
    )
    pairs = materialize(
        _earliest_matches(
            materialize(_filter_shared_values(variants, "variant")), max_edits
        )
    )
    partner_texts = candidates.select(
        col("line").alias("partner"), col("text").alias("other")
    )
    verify_distance_udf = make_text_udf(
        partial(_verify_edit_distance, max_edits), "close boolean"
    )
    return (
        pairs.join(partner_texts, "partner")
        .join(candidates, "line")
        .filter(verify_distance_udf("text", "other")["close"])
        .select("place")
        .distinct()
    )


def _filter_shared_values(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value in `column` also occurs in another `line`.

    The shared values are materialized first so that Spark can split a skewed join key across tasks.
    """
    value_flags = df.groupBy(column).agg(
        (F.min("line") < F.max("line")).alias("is_shared")
    )
    return df.join(
        materialize(value_flags.filter("is_shared").select(column)), column, "semi"
    )


def _earliest_matches(variants: DataFrame, max_edits: int) -> DataFrame:
    """Find the earliest `partner` within `max_edits` for each `line` and shared variant.

    Deletions at the same gap in both lines count as one substitution; any other deletion is a
    separate edit. Each variant is therefore indexed by every subset of its gaps that a partner
    could have in `common`. A partner matches if its `extra` gaps plus all of the variant's own gaps
    total at most `max_edits`.
    """
    subset_masks = sequence(lit(0), F.pow(2.0, size("gaps")).cast("int") - 1)
    common_gaps = F.filter("gaps", lambda _, index: getbit("subset", index) == 1)
    gap_subsets = variants.withColumn("subset", explode(subset_masks)).withColumn(
        "common", common_gaps
    )
    gap_subsets = gap_subsets.select(
        "line",
        xxhash64("variant", "common").alias("meeting"),
        (size("gaps") - size("common")).alias("extra"),
        (max_edits - size("gaps")).alias("allowed"),
    )
    min_line_exprs = [
        F.min(when(col("extra") <= max_extra, col("line")))
        for max_extra in range(max_edits + 1)
    ]
    earliest_lines = materialize(
        gap_subsets.groupBy("meeting").agg(array(*min_line_exprs).alias("firsts"))
    )
    return (
        gap_subsets.join(earliest_lines, "meeting")
        .select("line", get("firsts", "allowed").alias("partner"))
        .filter(col("partner") < col("line"))
        .distinct()
    )


def _extract_line_features(
    max_edits: int, min_words: int, docs: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the document key, line number, digest and segment keys of each non-blank line."""
    lines = pc.split_pattern(docs["text"], "\n")
    words = tokenize_whitespace(lines.flatten())
    positional_hashes = arrays.mix(
        words.hashes + arrays.salt(arrays.concat_ranges(0, words.counts))
    )
    digest_halves = [
        arrays.segment_sums(terms, words.bounds)
        for terms in (positional_hashes, arrays.mix(positional_hashes))
    ]
    has_words = words.counts > 0
    has_min_words = words.counts >= min_words
    segments = _segment_keys(words, has_min_words, max_edits)
    yield [
        docs["key"].take(lines.value_parent_indices().filter(has_words)),
        arrays.concat_ranges(0, lines.value_lengths().to_numpy())[has_words],
        arrays.rows_as_bytes(np.column_stack(digest_halves)[has_words]),
        arrays.segments_as_lists(
            segments, arrays.prefix_sums(has_min_words[has_words]) * segments.shape[1]
        ),
    ]


def _segment_keys(words: Words, line_mask: np.ndarray, max_edits: int) -> np.ndarray:
    """Return a matrix of Pass-Join segment keys with one row per selected line.

    Each key hashes a word range that could match a segment of a near duplicate of equal or shorter
    length.
    """
    prefix_hashes = _polynomial_sums(words)
    line_starts = words.bounds[:-1][line_mask]
    word_counts = words.counts[line_mask]
    inverse_powers = _powers(_HASH_BASE_INVERSE, word_counts.max(initial=0))
    keys = []
    for length_diff, segment in product(range(max_edits + 1), repeat=2):
        match_lengths, segments_after = word_counts - length_diff, max_edits - segment
        start, stop = (
            match_lengths * boundary // (max_edits + 1)
            for boundary in (segment, segment + 1)
        )
        for shift in range(
            max(-segment, length_diff - segments_after),
            min(segment, length_diff + segments_after) + 1,
        ):
            range_hash = (
                prefix_hashes[line_starts + stop + shift]
                - prefix_hashes[line_starts + start + shift]
            )
            segment_salt = arrays.salt(match_lengths * (max_edits + 1) + segment)
            keys.append(
                arrays.mix(range_hash * inverse_powers[start + shift] + segment_salt)
            )
    return np.column_stack(keys)


def _deletion_variants(max_edits: int, lines: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the line id, hash and gap positions of each variant with up to `max_edits` deletions."""
    words = tokenize_whitespace(lines["text"])
    prefix_hashes = _polynomial_sums(words)
    starts = words.bounds[:-1]
    stops = words.bounds[1:]

    def emit_variants(
        line_idx: np.ndarray,
        head_hash: np.ndarray,
        tail_start: np.ndarray,
        gaps: np.ndarray,
    ):
        """Yield the current variants, then recursively delete words from `tail_start` onward.

        `head_hash` is the hash of the words retained before `tail_start`.
        """
        num_deleted = gaps.shape[1]
        shift_factor = pow(_HASH_BASE_INVERSE, num_deleted, 2**64)
        variant_hash = (
            head_hash
            + (prefix_hashes[stops[line_idx]] - prefix_hashes[tail_start])
            * shift_factor
        )
        gap_lists = arrays.segments_as_lists(
            gaps, np.arange(len(line_idx) + 1) * num_deleted
        )
        yield [lines["line"].take(line_idx), variant_hash.view(np.int64), gap_lists]
        if num_deleted == max_edits:
            return
        tail_lengths = stops[line_idx] - tail_start
        for chunk in arrays.chunk_by_size(tail_lengths, _VARIANTS_PER_BATCH):
            parent = np.repeat(np.arange(chunk.start, chunk.stop), tail_lengths[chunk])
            word_idx = arrays.concat_ranges(tail_start[chunk], tail_lengths[chunk])
            next_head_hash = (
                head_hash[parent]
                + (prefix_hashes[word_idx] - prefix_hashes[tail_start[parent]])
                * shift_factor
            )
            next_gaps = np.column_stack(
                [gaps[parent], word_idx - starts[line_idx[parent]] - num_deleted]
            )
            yield from emit_variants(
                line_idx[parent], next_head_hash, word_idx + 1, next_gaps
            )

    empty_gaps = np.zeros((lines.num_rows, 0), np.int64)
    return emit_variants(
        np.arange(lines.num_rows),
        np.zeros(lines.num_rows, np.uint64),
        starts,
        empty_gaps,
    )


def _polynomial_sums(words: Words) -> np.ndarray:
    """Return polynomial hash prefix sums, weighting each word by base ** (position in its line)."""
    powers = _powers(arrays.GOLDEN_RATIO_64, words.counts.max(initial=0))
    return arrays.prefix_sums(
        words.hashes * powers[arrays.concat_ranges(0, words.counts)]
    )


def _powers(base: int, max_exponent: int) -> np.ndarray:
    return np.uint64(base) ** np.arange(max_exponent + 1, dtype=np.uint64)


def _verify_edit_distance(max_edits: int, lines: pa.Array, others: pa.Array) -> Columns:
    pairs = zip(
        *(texts.cast(pa.large_binary()).to_pylist() for texts in (lines, others))
    )
    return [
        [
            _is_within_edit_distance(line.split(), other.split(), max_edits)
            for line, other in pairs
        ]
    ]


def _is_within_edit_distance(
    left: list[bytes], right: list[bytes], max_edits: int
) -> bool:
    """Check whether the word-level edit distance is at most `max_edits`.

    Skips the common prefix, then recursively tries a substitution, a deletion and an insertion.
    """
    if max_edits == 0 or left == right:
        return left == right
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    prefix_len = next(mismatches, min(len(left), len(right)))
    edit_steps = ((1, 1), (1, 0), (0, 1))
    return any(
        _is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in edit_steps
    )
