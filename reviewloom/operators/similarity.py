"""Exact set-similarity join for finding near-duplicate texts."""

from collections.abc import Callable
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reviewloom.operators.joins import salted_join
from reviewloom.operators.sizing import shuffle_partitions
from reviewloom.sources.scratch import materialize

# Maximum slack (unmatched words) for a text that uses word triples as signatures. Longer texts
# would need too many triples, and their rarest single words are selective enough.
_MAX_SLACK_FOR_TRIPLES = 6
_TILE_SIDE = 200


def similar_pairs(
    texts: DataFrame,
    column: str,
    tokenize: Callable[[str], Column],
    threshold: Fraction,
) -> DataFrame:
    """Return distinct texts `first` < `second` with a Jaccard `similarity` of at least `threshold`.

    `tokenize` returns the distinct words of a column. Only a few of a text's words (its slack) can
    be missing from a match. With words ordered by rarity, the three rarest shared words therefore
    fall in a short prefix of both texts, so it is enough to join on triples from those prefixes.
    The shorter text has even less slack (prefix filtering; Xiao et al., WWW 2008; Wang, Li and
    Feng, SIGMOD 2012). Frequent words, such as a brand found in a third of all titles, never
    generate candidates on their own.

    Texts are joined as an ID and hashed words. To deduplicate, each pair is only kept for its
    rarest shared triple.
    """
    tokenized = materialize(_words_by_rarity(texts, column, tokenize))
    shorter_size = F.size("shorter.words")
    longer_size = F.size("longer.words")
    min_overlap = _min_overlap(shorter_size + longer_size, threshold)
    # Each bit that differs between the bitmaps implies a word found in only one of the texts.
    hamming_distance = bit_count(col("shorter.bitmap").bitwiseXOR(col("longer.bitmap")))
    could_match = (
        least(shorter_size, (shorter_size + longer_size - hamming_distance) / 2)
        >= min_overlap
    )
    is_ordered = array(shorter_size, "shorter.number") < array(
        longer_size, "longer.number"
    )
    shared_words = array_intersect("shorter.words", "longer.words")
    rarest_words = F.slice(
        shared_words,
        1,
        when(shorter_size <= _max_size_for_triples(threshold), 3).otherwise(1),
    )
    is_canonical_match = (xxhash64(rarest_words) == col("hash")) & (
        F.size(shared_words) >= min_overlap
    )
    pairs = (
        _tiled_join(*_signatures(tokenized, threshold))
        .filter(when(is_ordered & could_match, is_canonical_match))
        .select(
            "shorter.number",
            "longer.number",
            F.size(shared_words),
            shorter_size + longer_size,
        )
        .toDF("one", "other", "shared", "sizes")
    )
    # Materialized texts can look small enough to broadcast but be far larger once decompressed.
    text_lookup = tokenized.select("number", column).hint("shuffle_merge")
    return (
        pairs.join(text_lookup.toDF("one", "one_text"), "one")
        .join(text_lookup.toDF("other", "other_text"), "other")
        .select(
            least("one_text", "other_text").alias("first"),
            greatest("one_text", "other_text").alias("second"),
            (col("shared") / (col("sizes") - col("shared"))).alias("similarity"),
        )
    )


def _words_by_rarity(
    texts: DataFrame, column: str, tokenize: Callable[[str], Column]
) -> DataFrame:
    """Return each text with an ID (`number`), hashed `words` (rarest first) and their `bitmap`."""
    words = texts.select(column, explode(tokenize(column)).alias("word"))
    words = words.withColumn("word", xxhash64("word"))
    # Materialize the vocabulary so the join strategy is chosen from its actual size.
    with_counts = salted_join(
        words, materialize(words.groupBy("word").count()), ["word"]
    )
    tokenized = with_counts.groupBy(column).agg(
        sort_array(collect_list(struct("count", "word")))["word"].alias("words"),
        bit_or(expr("shiftleft(1L, hash(word))")).alias("bitmap"),
    )
    return tokenized.withColumn("number", monotonically_increasing_id())


def _tiled_join(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    """Join on `hash`, splitting large buckets into tiles that are distributed across all tasks.

    Adaptive query execution detects skew by input size, so it would leave a small group of similar
    titles in one task even though it produces very many pairs.
    """
    all_hashes = shorter.select("hash", lit("row").alias("axis")).union(
        longer.select("hash", lit("column"))
    )
    axes = ["row", "column"]
    block_counts = all_hashes.groupBy("hash").agg(
        *(ceil(count_if(col("axis") == axis) / _TILE_SIDE).alias(axis) for axis in axes)
    )
    large_buckets = materialize(block_counts.filter(greatest(*axes) > 1))
    tile_keys = ["hash", *axes]

    def assign_tiles(
        df: DataFrame, side: str, split_axis: str, other_axis: str
    ) -> DataFrame:
        blocks, other_blocks = (
            greatest(axis, lit(1)) for axis in (split_axis, other_axis)
        )
        replicated = df.join(large_buckets, "hash", "left").select(
            side,
            "hash",
            pmod(xxhash64(f"{side}.number"), blocks).alias(split_axis),
            explode(sequence(lit(0), other_blocks - 1)).alias(other_axis),
        )
        return replicated.repartition(shuffle_partitions(df.sparkSession), *tile_keys)

    longer_tiles = assign_tiles(longer, "longer", "column", "row").hint("shuffle_merge")
    return assign_tiles(shorter, "shorter", "row", "column").join(
        longer_tiles, tile_keys
    )


def _max_size_for_triples(threshold: Fraction) -> int:
    return int(_MAX_SLACK_FOR_TRIPLES / max(1 - threshold, Fraction(1, 100)))


def _signatures(
    tokenized: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Generate each text's join keys (`hash`) for the `shorter` and `longer` sides of a pair.

    The size of the shorter text determines whether a pair joins on triples or on single words.
    """
    size = F.size("words")
    max_size_for_triples = _max_size_for_triples(threshold)
    max_slack = int(max_size_for_triples / threshold * (1 - threshold))
    payload = struct("number", "words", "bitmap")

    def explode_signatures(
        side: str, slack: Column, min_shorter_size: Column
    ) -> DataFrame:
        triples = when(
            min_shorter_size <= max_size_for_triples,
            _triple_signatures(slack, max_slack),
        )
        singles = when(size > max_size_for_triples, _single_word_signatures(slack))
        hashes = array_distinct(flatten(array_compact(array(triples, singles))))
        return tokenized.select(payload.alias(side), explode(hashes).alias("hash"))

    min_match_size = _ceil_fraction(size, threshold)
    return (
        explode_signatures("shorter", size - _min_overlap(2 * size, threshold), size),
        explode_signatures("longer", size - min_match_size, min_match_size),
    )


def _min_overlap(combined_size: Column, threshold: Fraction) -> Column:
    """Return how many words two texts of this combined size must share to meet `threshold`."""
    return _ceil_fraction(combined_size, threshold / (1 + threshold))


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return ceil(`size` * `fraction`) as an integer."""
    return ceil(size * fraction.numerator / fraction.denominator).cast("int")


def _triple_signatures(slack: Column, max_slack: int) -> Column:
    """Hash every combination of three of the first `slack + 3` words; missing words are null."""
    # Sorting by last position puts the triples of any prefix at the start of the list.
    positions = sorted(combinations(range(max_slack + 3), 3), key=max)
    positions_array = expr(
        "array(" + ", ".join(f"array{triple}" for triple in positions) + ")"
    )
    num_triples = ((slack + 3) * (slack + 2) * (slack + 1) / 6).cast("int")
    return transform(
        F.slice(positions_array, 1, num_triples),
        lambda triple: xxhash64(*(get("words", triple[i]) for i in range(3))),
    )


def _single_word_signatures(slack: Column) -> Column:
    return transform(F.slice("words", 1, slack + 1), lambda word: xxhash64(word))
