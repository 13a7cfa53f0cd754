"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021).

A k-mer (k consecutive code points) is an anchor if its first or last s-mer has the minimum hash.
Selection depends only on the k-mer, so a passage has the same anchors at any position, and an edit
only affects the anchors it overlaps. Anchors are at most k - s apart, with a density of about
2 / (k - s + 1).

Matching is positional: two anchors match only if their neighbours also match at the same distance.
This requires up to 3k - 2s shared code points, so short texts are compared using a smaller k.

Null text is treated as empty and has no anchors. Any other text without an anchor, such as one
shorter than k, is hashed in full as a single anchor.
"""

from base64 import b64encode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, struct

from reviewloom.llm.arrays import GOLDEN_RATIO_64, mix, salt
from reviewloom.llm.corpus import document_key
from reviewloom.llm.tasks import Columns, column_ddl, map_text_slices, make_text_udf
from reviewloom.sources.scratch import materialize

# A fingerprint is one record per anchor (offset from the previous anchor, hash), encoded as Base64.
ANCHOR_RECORD = np.dtype([("step", "u1"), ("hash", "<u4")])


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the anchor length `k` and s-mer length `s`, in code points."""

    k: int = 32
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k < self.s + 256:
            raise ValueError("s must be positive, and k larger by 1 to 255")

    def anchors(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and 64-bit hashes of a text's anchors."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if (
            len(code_points) >= self.k
            and (positions := self._positions(code_points)).size
        ):
            kmers = np.ndarray(
                (len(code_points) - self.k + 1, self.k),
                np.uint32,
                code_points,
                strides=(4, 4),
            )
            return positions, _hash_rows(kmers[positions])
        fallback = slice(0, min(len(code_points), 1))
        return (
            np.zeros(1, np.int64)[fallback],
            _hash_rows(code_points[None, :])[fallback],
        )

    def fitted_to(self, length: int) -> "Syncmers":
        """Return parameters with k capped to fit two anchors in half of `length`, keeping k > s."""
        max_k = max((length // 2 + 2 * self.s) // 3, self.s + 1)
        return Syncmers(max_k, self.s) if max_k < self.k else self

    def _positions(self, code_points: np.ndarray) -> np.ndarray:
        hashes = hash_smers(code_points, self.s)
        span = self.k - self.s + 1
        minima = hashes
        covered = 1
        while step := min(covered, span - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return np.flatnonzero(
            (hashes[: len(minima)] == minima) | (hashes[span - 1 :] == minima)
        )


def hash_smers(code_points: np.ndarray, length: int) -> np.ndarray:
    """Hash every s-mer of `length` code points. The hashes determine which s-mer is the minimum."""
    count = len(code_points) - length + 1
    hashes = np.zeros(count, np.uint32)
    for offset in range(length):
        hashes ^= code_points[offset : offset + count]
        hashes *= GOLDEN_RATIO_64 >> 32
    return hashes


def fingerprint_documents(
    docs: DataFrame, against: Sequence[str] = (), syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add a `fingerprint` of the full `text` to each row. Equal texts have equal fingerprints.

    For each text column in `against`, also add `<name>_fingerprint` and `near_<name>`, the fraction
    of both texts' anchors that match an anchor in the other text. For this comparison, anchors are
    sized to the shorter text, so a shared half of it is always detected if it has at least s + 2
    code points. Two empty texts have similarity 1. Rows are processed independently, so null ids
    and duplicates pass through. Existing columns with these names are overwritten.
    """
    output_cols = [
        "fingerprint",
        *(n for c in against for n in (f"{c}_fingerprint", f"near_{c}")),
    ]
    dtypes = ["string", *["string", "double"] * len(against)]
    schema = ", ".join(f"field_{i} {dtype}" for i, dtype in enumerate(dtypes))
    result = make_text_udf(partial(_compare, syncmers), schema)("text", *against)
    return docs.withColumns(
        {name: result[f"field_{i}"] for i, name in enumerate(output_cols)}
    )


def shared_passages(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Find passages duplicated from an earlier document.

    Code points `start` to `end` of `doc_id` also occur at `origin_start` in `origin_id`, the first
    document containing them. A passage extends from its first anchor to its last, so detection is
    guaranteed from 3k - 2s code points, and either end may be truncated by up to k - s. Documents
    are ordered by id, with nulls last. Rows with the same id and text count once.
    """
    texts = docs.select(document_key(), "text")
    schema = f"{column_ddl(texts, 'key')}, start bigint, end bigint, link bigint"
    links = materialize(
        map_text_slices(texts, partial(_extract_anchor_links, syncmers), schema)
    )
    origins = links.groupBy("link").agg(
        F.min(struct("key", "start")).alias("origin"), F.count("*").alias("uses")
    )
    duplicate_links = (
        links.join(materialize(origins.filter(col("uses") > 1)), "link")
        .filter(col("origin.key") != col("key"))
        .select(
            "key",
            col("origin.key").alias("source"),
            (col("origin.start") - col("start")).alias("shift"),
            "start",
            "end",
        )
    )
    alignment_window = Window.partitionBy("key", "source", "shift").orderBy("start")
    is_passage_start = col("start") > lag("end", default=-1).over(alignment_window)
    return (
        duplicate_links.withColumn("opens", is_passage_start)
        .withColumn("passage", count_if("opens").over(alignment_window))
        .groupBy("key", "source", "shift", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(
            "key.doc_id",
            "start",
            "end",
            col("source.doc_id").alias("origin_id"),
            (col("start") + col("shift")).alias("origin_start"),
        )
    )


def _compare(syncmers: Syncmers, *columns: pa.Array) -> Columns:
    rows = []
    for text, *others in zip(*(column.to_pylist() for column in columns)):
        text_anchors = syncmers.anchors(text)
        row = [_encode_anchors(*text_anchors)]
        text_links = _hash_anchor_links(*text_anchors)
        for other in others:
            other_anchors = syncmers.anchors(other)
            resized = syncmers.fitted_to(min(len(text), len(other)))
            if resized is syncmers:
                links = text_links, _hash_anchor_links(*other_anchors)
            else:
                links = _hash_anchor_links(*resized.anchors(text)), _hash_anchor_links(
                    *resized.anchors(other)
                )
            row += [_encode_anchors(*other_anchors), _anchor_similarity(*links)]
        rows.append(row)
    return list(zip(*rows))


def _extract_anchor_links(
    syncmers: Syncmers, docs: pa.RecordBatch
) -> Iterator[Columns]:
    anchors = [syncmers.anchors(text) for text in docs["text"].to_pylist()]
    counts = [len(positions[1:]) for positions, _ in anchors]
    yield [
        docs["key"].take(np.repeat(np.arange(docs.num_rows), counts)),
        np.concatenate([positions[:-1] for positions, _ in anchors]),
        np.concatenate([positions[1:] for positions, _ in anchors]) + syncmers.k,
        np.concatenate(
            [_hash_anchor_links(*a)[:count] for a, count in zip(anchors, counts)]
        ).view(np.int64),
    ]


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    return mix(
        rows @ np.full(rows.shape[1], GOLDEN_RATIO_64, np.uint64).cumprod()
        + rows.shape[1]
    )


def _encode_anchors(positions: np.ndarray, hashes: np.ndarray) -> str:
    records = np.empty(len(positions), ANCHOR_RECORD)
    records["step"], records["hash"] = positions, hashes
    records["step"][1:] = positions[1:] - positions[:-1]
    return b64encode(records.tobytes()).decode()


def _hash_anchor_links(positions: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent anchors with their distance. A single anchor keeps its hash."""
    if len(hashes) == 1:
        return hashes
    return (
        hashes[:-1] + salt(positions[1:] - positions[:-1])
    ) * GOLDEN_RATIO_64 + hashes[1:]


def _anchor_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the fraction of both texts' anchors that are endpoints of a shared link."""
    if not (left.size and right.size):
        return float(left.size == right.size)
    num_matches = 0
    for links, other_links in ((left, np.sort(right)), (right, np.sort(left))):
        shared = other_links.take(other_links.searchsorted(links), mode="clip") == links
        num_matches += 2 * np.count_nonzero(shared) - np.count_nonzero(
            shared[1:] & shared[:-1]
        )
    return num_matches / (left.size + right.size + 2)
