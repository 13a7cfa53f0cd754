"""64-bit SimHash of word windows (Charikar, STOC 2002), and an exact search by Hamming distance."""

from collections.abc import Collection
from typing import NamedTuple

import numpy as np

from reviewloom.llm.arrays import prefix_sums
from reviewloom.llm.words import Words

# Words are weighted by length up to this cap, so short, frequent words don't dominate a window.
_MAX_WEIGHT = 8
# Votes for this many words fit in 16-bit counters; the smaller window batch fits in the CPU cache.
_WORDS_PER_TALLY = (2**15 - 1) // _MAX_WEIGHT
_WINDOWS_PER_TALLY = 2_047
MAX_WINDOW = _WORDS_PER_TALLY - _WINDOWS_PER_TALLY

# Lookup table of the eight bit votes for each weight and hash byte, offset to be non-negative.
_SIGNS = (
    2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(int) - 1
)
_BYTE_VOTES = np.vstack(
    [_MAX_WEIGHT + w * _SIGNS for w in range(_MAX_WEIGHT + 1)]
).astype("u2")
_EVERY_COUNTER = 0x0001_0001_0001_0001

_BLOCKS = 4
_VALUES_PER_BLOCK = 2**16


def sliding_fingerprints(words: Words, sizes: Collection[int]) -> dict[int, np.ndarray]:
    """Fingerprint all sliding windows of each size (at most `MAX_WINDOW`), ordered by start."""
    chunks_by_size = {size: [] for size in sizes}
    for start in range(0, len(words.hashes) + 1, _WINDOWS_PER_TALLY):
        votes = _cumulative_bit_votes(
            words.part(slice(start, start + _WINDOWS_PER_TALLY + max(sizes)))
        )
        for size, chunks in chunks_by_size.items():
            end_votes = votes[size : size + _WINDOWS_PER_TALLY]
            chunks.append(np.packbits(end_votes > votes[: len(end_votes)]))
    return {
        size: np.concatenate(chunks).view(np.uint64)
        for size, chunks in chunks_by_size.items()
    }


def fingerprints_at(words: Words, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprint a small number of windows, given their starts and sizes."""
    window_votes = (
        _cumulative_bit_votes(words.part(slice(start, start + size)))
        for start, size in zip(starts, sizes)
    )
    return np.packbits(
        np.array([votes[-1] > votes[0] for votes in window_votes], bool)
    ).view(np.uint64)


class HammingIndex(NamedTuple):
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

    Two fingerprints within `radius` differ by at most `radius // 4` bits in one of their four
    blocks. Each fingerprint is indexed under every block value within that distance of its own, so
    a search takes four lookups and has no false negatives.
    """

    fingerprints: np.ndarray
    radius: int
    # One inverted index per block: non-empty bucket mask, bucket offsets and postings.
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        """Index `fingerprints` for searches within `radius`."""
        values = np.arange(_VALUES_PER_BLOCK, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        tables = []
        for block in _split_into_blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(bucket_keys, minlength=_VALUES_PER_BLOCK)
            postings = np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            tables.append(
                (counts > 0, prefix_sums(counts).astype("i4"), postings.astype("i4"))
            )
        return cls(fingerprints, radius, tables)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius.

        Pairs are not deduplicated: each appears once per matching block.
        """
        matches = [np.zeros((2, 0), int)]
        for values, (has_postings, offsets, postings) in zip(
            _split_into_blocks(queries), self.tables
        ):
            query_idx = np.flatnonzero(_take_unchecked(has_postings, values))
            bucket_keys = values[query_idx].astype(np.intp)
            cursors = _take_unchecked(offsets, bucket_keys)
            stops = _take_unchecked(offsets[1:], bucket_keys)
            while query_idx.size:
                candidate_idx = _take_unchecked(postings, cursors)
                distance = np.bitwise_count(
                    _take_unchecked(queries, query_idx)
                    ^ _take_unchecked(self.fingerprints, candidate_idx)
                )
                if (hits := np.flatnonzero(distance <= self.radius)).size:
                    matches.append([query_idx[hits], candidate_idx[hits]])
                cursors += 1
                active = np.flatnonzero(cursors < stops)
                query_idx = query_idx[active]
                cursors = cursors[active]
                stops = stops[active]
        return tuple(np.concatenate(matches, axis=1))


def _cumulative_bit_votes(words: Words) -> np.ndarray:
    """Return cumulative votes per bit, offset by 2**15. Sums four 16-bit counters per uint64."""
    lookup_idx = np.repeat(np.minimum(words.byte_lengths, _MAX_WEIGHT) * 256, 8)
    lookup_idx += words.hashes.view(np.uint8)
    deltas = np.empty((len(words.hashes) + 1, 16), np.uint64)
    deltas[0] = 2**15 * _EVERY_COUNTER
    _BYTE_VOTES.take(
        lookup_idx, axis=0, out=deltas[1:].view(np.uint16).reshape(-1, 8), mode="clip"
    )
    deltas[1:] -= _MAX_WEIGHT * _EVERY_COUNTER
    return np.cumsum(deltas, axis=0, out=deltas).view(np.uint16)


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index into `table` without the cost of bounds checking."""
    return table.take(indices, mode="clip")


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
