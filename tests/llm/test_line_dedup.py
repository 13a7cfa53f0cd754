"""Tests that line deduplication keeps first occurrences and matches a brute-force reference."""

from random import Random

import pytest

from reviewloom.llm.line_dedup import dedup_lines
from tests.compare import assert_rows_equal, records
from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)

LINE = "one two three four five six seven eight nine"


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(texts, max_edits, min_words):
    seen_lines = []

    def should_keep(line):
        tokens = line.split()
        is_duplicate = tokens in seen_lines or any(
            min(len(tokens), len(seen_tokens)) >= min_words
            and edit_distance(tokens, seen_tokens) <= max_edits
            for seen_tokens in seen_lines
            if abs(len(tokens) - len(seen_tokens)) <= max_edits
        )
        seen_lines.append(tokens)
        return not (tokens and is_duplicate)

    for doc_id, text in enumerate(texts):
        retained_lines = [line for line in text.split("\n") if should_keep(line)]
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def test_removes_duplicate_lines_with_edge_case_rows(spark):
    long_line = words("long", 60_000)
    edited_long_line = " ".join(long_line[:41_000] + long_line[41_001:])
    swapped = LINE.replace("two three", "three two")
    two_edits = f"zero {LINE} ten"
    rows = [
        (1, f"{LINE}\n\nshort line\nshort line"),
        (2, f"  {LINE.replace(' ', '\t')}\r\n\nshort lines\nShort line"),
        (
            3,
            f"{LINE.replace('five', 'FIVE')}\n{LINE.replace('one ', '')}\n{swapped}\n{two_edits}",
        ),
        *[(4, "said twice\n ")] * 2,
        (None, "only here\nsaid twice"),
        (5, None),
        (6, ""),
        (7, " ".join(long_line)),
        (8, f"{edited_long_line}\nend"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    actual = records(result)
    assert {row["key"] for row in actual} == {row["a.b"] for row in actual} == {"extra"}
    assert_rows_equal(
        [(row["doc_id"], row["text"], row["lines_removed"]) for row in actual],
        [
            (1, f"{LINE}\n\nshort line", 1),
            (2, "\nshort lines\nShort line", 1),
            (3, f"{swapped}\n{two_edits}", 2),
            (4, "said twice\n ", 0),
            (4, " ", 1),
            (None, "only here", 1),
            (5, None, 0),
            (6, "", 0),
            (7, " ".join(long_line), 0),
            (8, "end", 1),
        ],
    )


@pytest.mark.parametrize("max_edits, alphabet", [(1, "ab"), (2, "abc")])
def test_line_dedup_matches_brute_force(spark, without_broadcast, max_edits, alphabet):
    rng = Random(max_edits)
    lines = [" ".join(rng.choices(alphabet, k=rng.randint(4, 11))) for _ in range(400)]
    lines += [f"posted by user{n} on the board for all to see" for n in range(150)]
    lines += [f"the same first half of words {random_text(n, 5)}" for n in range(50)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    expected = list(brute_force_line_dedup(texts, max_edits, 6))
    assert 250 < sum(lines_removed for *_, lines_removed in expected) < 500
    assert_rows_equal(
        dedup_lines(make_documents(spark, texts).repartition(3), max_edits, 6), expected
    )


def test_removes_near_duplicates_with_at_least_five_words(spark):
    lines = [words(count, count) for count in range(4, 9)]
    near_duplicates = [[*line[:2], "other", *line[3:]] for line in lines]
    texts = [
        "\n".join(map(" ".join, doc_lines)) for doc_lines in (lines, near_duplicates)
    ]
    expected = [(0, texts[0], 0), (1, " ".join(near_duplicates[0]), 4)]
    assert_rows_equal(dedup_lines(make_documents(spark, texts)), expected)


def test_max_edits_must_be_less_than_half_of_min_words(spark):
    with pytest.raises(ValueError, match="half of min_words"):
        dedup_lines(make_documents(spark, [LINE]), max_edits=2, min_words=4)
