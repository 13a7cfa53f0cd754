"""Test that word and shingle hashes are equal if and only if the words are equal."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewloom.llm.words import (
    WORD_PATTERN,
    tokenize_alphanumeric,
    tokenize_whitespace,
)

TEXTS = st.lists(st.text("ab\0é😀 \t\n\x0b\xa0", max_size=60), min_size=1, max_size=6)


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(zip(values, hashes))) == len(set(values)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None)
def test_words_and_shingles_match_regex_tokenization(texts):
    tokens = tokenize_whitespace(pa.array(texts))
    expected = [re.findall(WORD_PATTERN, text) for text in texts]
    assert tokens.counts.tolist() == [len(words) for words in expected]
    assert_one_to_one(
        [word for words in expected for word in words], tokens.hashes.tolist()
    )

    shingles = [
        tuple(w[i : i + 3]) for w in expected if w for i in range(max(len(w) - 2, 1))
    ]
    assert_one_to_one(shingles, tokens.shingles(3)[0].tolist())


def test_long_word_hash_depends_on_every_character():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    assert len(set(tokenize_whitespace(pa.array(variants)).hashes.tolist())) == 100


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    normalized, raw = (
        tokenize_alphanumeric(pa.array([t]))
        for t in ("grosse été 2 漢 字", "«GROßE»—Été,\xa02漢字!")
    )
    assert normalized.hashes.tolist() == raw.hashes.tolist()
