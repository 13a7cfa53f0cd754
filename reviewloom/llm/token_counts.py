"""Count WordPiece tokens without materializing them.

Words are split by greedy longest match against a vocabulary. A naive implementation backtracks and
takes quadratic time. Here the vocabulary is a trie in which each node stores a failure link, and
the number of pieces emitted by following it, for when the next byte has no edge (Song et al., "Fast
WordPiece Tokenization", EMNLP 2021). Each byte is read once, and each distinct word is tokenized
once per slice of texts.
"""

from base64 import b64decode
from collections import deque
from collections.abc import Iterable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reviewloom.llm.arrays import prefix_sums, segment_sums
from reviewloom.llm.tasks import Columns, make_text_udf

_ROOT = 0
_PUNCTUATION = r"[\pP[:punct:]]"
_SLICE_BYTES = 8 * 2**20


class PieceAutomaton(NamedTuple):
    """A byte-level trie of vocabulary pieces. Word-initial pieces are prefixed with a space.

    On a mismatch, a node emits its `popped` count of pieces and follows its `failure` link to the
    node for the remaining suffix. If it has no failure link, the word is out of vocabulary.
    """

    edges: list[dict[int, int]]
    failure: list[int | None]
    popped: list[int]

    @classmethod
    def build(cls, vocabulary: Iterable[bytes]) -> "PieceAutomaton":
        """Build the automaton for a vocabulary."""
        edges, terminals = _build_trie(vocabulary)
        failure = [None] * len(edges)
        popped = [0] * len(edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in edges[parent].items():
                queue.append(node)
                fallback = failure[parent]
                piece_count = popped[parent]
                while fallback is not None and byte not in edges[fallback]:
                    fallback, piece_count = (
                        failure[fallback],
                        piece_count + popped[fallback],
                    )
                if node in terminals:
                    failure[node], popped[node] = _ROOT, 1
                elif fallback is not None:
                    failure[node], popped[node] = edges[fallback][byte], piece_count
        return cls(edges, failure, popped)

    def count_pieces(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it is out of vocabulary."""
        edges, failure, popped = self
        node, piece_count = _ROOT, 0
        for byte in b" " + word:
            while byte not in edges[node]:
                piece_count += popped[node]
                if (node := failure[node]) is None:
                    return 0
            node = edges[node][byte]
        while node != _ROOT:
            piece_count += popped[node]
            if (node := failure[node]) is None:
                return 0
        return piece_count


def read_vocabulary(path: str | Path) -> list[bytes]:
    """Read pieces from a local `.tiktoken` rank file or a WordPiece list with `##` prefixes."""
    lines = [
        line.split()[0] for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    if Path(path).suffix == ".tiktoken":
        return [b64decode(line) for line in lines]
    return [line[2:] if line.startswith(b"##") else b" " + line for line in lines]


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` counts for each row's full `text`.

    Words are split on whitespace, and each punctuation mark is a separate word. There is no limit
    on word length. An out-of-vocabulary word is unknown and counts as one token. All three counts
    are zero for null or empty text. Rows are processed independently, so null ids and duplicates
    pass through. Existing columns with these names are replaced.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(
        tuple(PieceAutomaton.build(vocabulary))
    )
    count_cols = ("n_words", "n_tokens", "n_unknown")
    schema_ddl = ", ".join(f"{name} bigint" for name in count_cols)
    counts = make_text_udf(
        partial(_count_batch_tokens, automaton), schema_ddl, _SLICE_BYTES
    )("text")
    return docs.withColumns({name: counts[name] for name in count_cols})


def _build_trie(vocabulary: Iterable[bytes]) -> tuple[list[dict[int, int]], set[int]]:
    """Return each node's outgoing edges and the set of terminal nodes."""
    edges, terminals = [{}], set()
    for piece in vocabulary:
        node = _ROOT
        for byte in piece:
            if byte not in edges[node]:
                edges[node][byte] = len(edges)
                edges.append({})
            node = edges[node][byte]
        terminals.add(node)
    return edges, terminals


def _count_batch_tokens(automaton: Broadcast, texts: pa.Array) -> Columns:
    words = pc.utf8_split_whitespace(
        pc.replace_substring_regex(texts, _PUNCTUATION, r" \0 ")
    )
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    piece_counts = np.fromiter(
        map(PieceAutomaton(*automaton.value).count_pieces, distinct_words), np.int64
    )

    indices = encoded.indices.to_numpy()
    bounds = prefix_sums(words.value_lengths().to_numpy())
    counts_per_word = (
        is_word,
        is_word * np.maximum(piece_counts, 1),
        is_word & (piece_counts == 0),
    )
    return [segment_sums(values[indices], bounds) for values in counts_per_word]
