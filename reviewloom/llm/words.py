"""Tokenize a slice of texts into 64-bit word hashes and shingle hashes."""

from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewloom.llm.arrays import GOLDEN_RATIO_64, mix, prefix_sums, concat_ranges, salt

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_NOT_SPACE = bytes(byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256))
_NOT_PUNCTUATION = bytes(
    byte > 0x7F or chr(byte) in ascii_letters + digits for byte in range(256)
)
_IDEOGRAPH_OR_WIDE_PUNCTUATION = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pM\pN]"
)


class Words(NamedTuple):
    """The words of several texts in flat arrays. Text i starts at offset `bounds[i]`."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def part(self, span: slice) -> "Words":
        """Return the words in `span` as a single text."""
        hashes = self.hashes[span]
        return Words(hashes, self.byte_lengths[span], np.array([0, len(hashes)]))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in order, and their offsets per text.

        A text with fewer than `width` words yields one shingle, or none if it has no words.
        """
        counts = self.counts
        starts = self.bounds[:-1] + np.arange(len(counts)) * width
        padded = np.zeros(len(self.hashes) + (len(counts) + 1) * width, np.uint64)
        padded[concat_ranges(starts, counts)] = self.hashes
        rolling_hashes = padded[:-width].copy()
        for offset in range(1, width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[offset : offset - width]
        shingle_counts = np.maximum(counts - width + 1, counts > 0)
        return mix(rolling_hashes[concat_ranges(starts, shingle_counts)]), prefix_sums(
            shingle_counts
        )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, equivalent to matching `WORD_PATTERN`."""
    return _tokenize(texts, _NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric runs. Each ideograph or kana is a separate word."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    separated = pc.replace_substring_regex(
        casefolded, _IDEOGRAPH_OR_WIDE_PUNCTUATION, r" \1 "
    )
    return _tokenize(separated, _NOT_PUNCTUATION)


def _tokenize(texts: pa.Array, is_word_byte: bytes) -> Words:
    data = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
    in_word = np.frombuffer(data.translate(is_word_byte), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = prefix_sums(pc.binary_length(texts).to_numpy() + 1)
    return Words(
        _hash_byte_ranges(data, starts, lengths),
        lengths,
        np.searchsorted(starts, text_starts),
    )


def _hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks, salting each chunk with the number of bytes remaining."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
        return mix((uint64_view[offsets] << excess_bits) + salt(remaining))

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, extra_chunks)
    chunk_offsets = concat_ranges(1, extra_chunks) * 8
    np.add.at(
        hashes,
        range_idx,
        hash_chunks(
            starts[range_idx] + chunk_offsets, lengths[range_idx] - chunk_offsets
        ),
    )
    return hashes
