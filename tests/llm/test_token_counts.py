"""Tests that automaton token counts match greedy longest-match tokenization."""

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reviewloom.llm import queries
from reviewloom.llm.corpus import read_documents
from reviewloom.llm.token_counts import PieceAutomaton, count_tokens, read_vocabulary
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)


def greedy_token_count(word, vocab):
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (n for n in range(len(remaining), 0, -1) if remaining[:n] in vocab), 0
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@given(
    st.sets(st.from_regex(" ?[abc]{1,5}", fullmatch=True).map(str.encode), max_size=25),
    st.sets(st.sampled_from([b" ", b"a", b"b", b"c"])),
    st.lists(st.text("abc", min_size=1, max_size=14).map(str.encode), max_size=20),
)
@settings(deadline=None)
def test_automaton_matches_greedy_tokenization(subwords, characters, sample_words):
    vocab = subwords | characters
    automaton = PieceAutomaton.build(vocab)
    for word in sample_words:
        assert automaton.count_pieces(word) == greedy_token_count(word, vocab)


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    subwords = sorted(
        {word[:n] for word in words("pieces", 40, "abcé") for n in (1, 3, 4)}
    )
    vocab = [
        "[UNK]",
        ",",
        "«",
        *subwords,
        *(f"##{subword}" for subword in subwords if subword != "c"),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(vocab), encoding="utf-8")
    tokenizer = Tokenizer(models.WordPiece({piece: n for n, piece in enumerate(vocab)}))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    texts = [random_text(n, 40, "aaabbbcéé,«$\n\xa0") for n in range(50)]
    result = count_tokens(
        make_documents(spark, texts), read_vocabulary(tmp_path / "vocab.txt")
    )
    tokenized = [tokenizer.encode(text).tokens for text in texts]
    expected = [
        (n, len(tokens), tokens.count("[UNK]")) for n, tokens in enumerate(tokenized)
    ]
    assert_rows_equal(result.select("doc_id", "n_tokens", "n_unknown"), expected)


def test_handles_edge_case_rows_and_quadratic_backtracking_input(spark):
    vocab = [b" a", b"a", b"a" * 5_000 + b"b"]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(None, "aa ax")] * 2,
        (4, "a" * 1_000_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert_rows_equal(
        count_tokens(docs, vocab).select("doc_id", "n_words", "n_tokens", "n_unknown"),
        [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
            (3, 0, 0, 0),
            *[(None, 2, 3, 1)] * 2,
            (4, 1, 1_000_000, 0),
        ],
    )
    assert not to_tuples(count_tokens(docs.limit(0), vocab))


def test_query_matches_greedy_tokenization(spark, sample_dir):
    try:
        vocab = set(read_vocabulary(queries.default_vocabulary()))
    except ValueError as exc:
        pytest.skip(str(exc))

    def build_expected_row(doc_id, text):
        doc_words = regex.sub(r"[\p{P}$+<=>^`|~]", r" \g<0> ", text).split()
        return (
            doc_id,
            len(doc_words),
            sum(greedy_token_count(word.encode(), vocab) for word in doc_words),
            0,
        )

    docs = to_tuples(read_documents(spark, sample_dir).select("doc_id", "text"))
    assert_rows_equal(
        queries.document_tokens(spark, sample_dir),
        [build_expected_row(*doc) for doc in docs],
    )
