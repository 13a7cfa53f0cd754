"""Tokenisation and bigram extraction for review text and product titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase sequences of Unicode letters, preserving order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def title_words(title: Column | str) -> Column:
    """Return a title's distinct lowercase alphanumeric tokens, so sizes count as tokens too."""
    return array_distinct(regexp_extract_all(lower(title), lit(r"[\p{L}0-9]+"), 0))


def phrases(tokens: Column) -> Column:
    """Return the bigrams of a token array, each joined by a space."""
    bigram_count = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, bigram_count),
        F.slice(tokens, 2, bigram_count),
        lambda first, second: concat_ws(" ", first, second),
    )
