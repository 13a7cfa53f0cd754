"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. Each bit has a binary naive Bayes classifier over hashed UTF-8 byte
n-grams that separates its positive and negative languages (Ghani, ICML 2000). The prediction is the
language whose codeword minimises the exponential loss over the classifier margins, with each bit
weighted by its accuracy for that language (Escalera, Pujol and Radeva, TPAMI 2010). This tolerates
a few bit errors. A text that fits two codewords about equally well is flagged as ambiguous.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    log,
    pmod,
    posexplode,
    signum,
    when,
    xxhash64,
)

from reviewloom.llm.tasks import Columns, map_text_slices, make_text_udf
from reviewloom.sources.literals import literal_table
from reviewloom.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
ROWS_PER_LANGUAGE = 2_000
MIN_LOSS_RATIO = 1.1

# The log loss ratio can reach _NOISE / sqrt(text length in bytes) by chance alone.
_NOISE = 3.5
_CODE_BITS = 31
_CODE_DISTANCE = 8
_BUCKET_BITS = 18
_UNSEEN_FREQUENCY = 1e-6
_NGRAMS_PER_BATCH = 2**15
_NGRAM_MASKS = np.array([[2 ** (8 * length) - 1] for length in (2, 3, 4)], np.uint32)
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size depends only on the language count (33 MB at most)."""

    languages: list[str]
    # Shape (languages, bits): codewords as -1 and 1, and each bit's weight in the language's loss.
    codewords: np.ndarray
    bit_weights: np.ndarray
    # Shape (n-gram buckets, bits): the log odds that the bit is 1.
    log_odds: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Train on rows with a non-null `lang` and a `text` containing at least one letter.

    Languages with more than `rows_per_language` such rows are downsampled to about that many by
    text hash; exact duplicates count once. Raises ValueError for more than `MAX_LANGUAGES` labels.
    """
    languages, sample = _training_sample(labelled_docs, rows_per_language)
    codebook = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codebook, codebook, np.zeros((2**_BUCKET_BITS, 0), np.float32)
        )
    log_odds = _fit_bit_classifiers(sample, codebook)
    accuracy = _bit_accuracy(sample, codebook, log_odds)
    return LanguageModel(
        languages, codebook, accuracy / accuracy.sum(axis=1, keepdims=True), log_odds
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_loss_ratio: float = MIN_LOSS_RATIO
) -> DataFrame:
    """Classify each row's full text, adding `lang_pred`, a `score` from 0 to 1, and `ambiguous`.

    The score is the language's normalised inverse loss. A text is ambiguous unless the second-best
    loss is at least `min_loss_ratio` times the best; short texts need a higher ratio to rule out
    noise. Ties go to the first language by name. Text that is null or has no letters gets `und`
    with score 0, as does all text if the model had no training data. Only the text is read, row by
    row, so null ids and duplicates pass through. Existing columns with these names are overwritten.
    """
    prediction = _predict_language(docs, model, min_loss_ratio)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_loss_ratio: float = MIN_LOSS_RATIO
) -> DataFrame:
    """Return rows whose text contains a letter and has an unambiguous language, unchanged.

    If the model had no training data, every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(_text_if_has_letters().isNotNull())
    prediction = _predict_language(docs, model, min_loss_ratio)
    return docs.filter((prediction["score"] > 0) & ~prediction["ambiguous"])


def codewords(num_languages: int) -> np.ndarray:
    """Build a codebook with one row of -1 and 1 values per language.

    Up to six languages use an exhaustive code, with one bit per binary split. Larger sets use
    random codewords of `_CODE_BITS` bits with a minimum Hamming distance of `_CODE_DISTANCE`.
    """
    if num_languages <= _CODE_BITS.bit_length() + 1:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        bits = (splits >> np.arange(num_languages)[:, None]) & 1
    else:
        rng, codes = Random(0), []
        while len(codes) < num_languages:
            candidate = rng.getrandbits(_CODE_BITS)
            if all(
                (candidate ^ other).bit_count() >= _CODE_DISTANCE for other in codes
            ):
                codes.append(candidate)
        bits = (np.array(codes)[:, None] >> np.arange(_CODE_BITS)) & 1
        bits = bits[:, np.ptp(bits, axis=0) > 0]
    return 2 * bits - 1


def _training_sample(
    labelled_docs: DataFrame, rows_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted language names and the sampled texts with their `language` index."""
    valid_docs = labelled_docs.select(
        col("lang").cast("string"), _text_if_has_letters().alias("text")
    ).dropna()
    by_language = valid_docs.groupBy("lang").agg(approx_count_distinct("text"))
    counts = by_language.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    fractions = literal_table(
        labelled_docs.sparkSession,
        [
            (lang, index, rows_per_language / count)
            for index, (lang, count) in enumerate(counts)
        ],
        "lang string, language int, share double",
    )
    uniform_hash = pmod(xxhash64("text"), 2**40) / 2**40
    sample = valid_docs.join(broadcast(fractions), "lang").filter(
        uniform_hash < col("share")
    )
    return [lang for lang, _ in counts], materialize(
        sample.select("language", "text").distinct()
    )


def _fit_bit_classifiers(sample: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """Compute log odds per bucket and bit, weighting the languages within each class equally."""
    counts = materialize(
        map_text_slices(
            sample, _count_ngrams, "language int, bucket int, ngrams bigint"
        )
        .groupBy("language", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
    )
    totals = counts.groupBy("language").agg(F.sum("ngrams").alias("total"))
    frequency = (col("ngrams") / col("total")).cast("decimal(19,18)")

    def log_frequency(class_mask: np.ndarray) -> Column:
        in_class = col("language").isin(np.flatnonzero(class_mask).tolist())
        frequency_sum = F.sum(when(in_class, frequency).otherwise(0)).cast("double")
        return log(frequency_sum / int(class_mask.sum()) + _UNSEEN_FREQUENCY)

    odds = array(
        *(log_frequency(bit > 0) - log_frequency(bit < 0) for bit in codebook.T)
    )
    by_bucket = counts.join(broadcast(totals), "language").groupBy("bucket")
    odds_table = by_bucket.agg(odds.alias("odds")).toArrow()
    log_odds = np.zeros((2**_BUCKET_BITS, codebook.shape[1]), np.float32)
    values = odds_table["odds"].combine_chunks().flatten().to_numpy()
    log_odds[odds_table["bucket"].to_numpy()] = values.reshape(-1, codebook.shape[1])
    return log_odds


def _bit_accuracy(
    sample: DataFrame, codebook: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Compute each bit classifier's smoothed accuracy for each language."""
    log_odds_bc = sample.sparkSession.sparkContext.broadcast(log_odds)
    margins_udf = make_text_udf(
        lambda texts: [_margins(texts, log_odds_bc.value).tolist()],
        "margins array<double>",
    )
    sign_stats = (
        sample.select(
            "language",
            posexplode(margins_udf("text")["margins"]).alias("bit", "margin"),
        )
        .groupBy("language", "bit")
        .agg(F.sum(signum("margin")) / (F.count("*") + 2))
    )
    mean_signs = np.zeros(codebook.shape)
    for language, bit, mean_sign in sign_stats.collect():
        mean_signs[language, bit] = mean_sign
    return (1 + codebook * mean_signs) / 2


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_loss_ratio: float
) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = "lang_pred string, score double, ambiguous boolean"
    return make_text_udf(
        partial(_decode_predictions, model_bc, min_loss_ratio), schema
    )(_text_if_has_letters())


def _text_if_has_letters() -> Column:
    return when(col("text").rlike(r"\p{L}"), col("text"))


def _decode_predictions(
    shared: Broadcast, min_loss_ratio: float, texts: pa.Array
) -> Columns:
    model = LanguageModel(**shared.value)
    if not model.languages:
        return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [False] * len(texts)]
    margins = _margins(texts, model.log_odds)
    losses = np.full((len(texts), len(model.languages)), 1e-12)
    for margin, signs, weights in zip(
        margins.T, model.codewords.T, model.bit_weights.T
    ):
        losses += weights * np.exp(-np.outer(margin, signs))
    min_loss = losses.min(axis=1, keepdims=True)
    byte_lengths = pc.binary_length(texts).to_numpy()
    has_text = byte_lengths > 0
    required_ratio = np.maximum(
        min_loss_ratio, np.exp(_NOISE / np.sqrt(byte_lengths + 1))
    )
    return [
        np.where(
            has_text,
            np.array(model.languages, object)[losses.argmin(axis=1)],
            UNDETERMINED,
        ),
        has_text / (min_loss / losses).sum(axis=1),
        has_text & ((losses < min_loss * required_ratio[:, None]).sum(axis=1) > 1),
    ]


def _margins(texts: pa.Array, log_odds: np.ndarray) -> np.ndarray:
    """Return the mean log odds of each text's n-grams, with shape (texts, bits)."""
    margins = np.zeros((len(texts), log_odds.shape[1]))
    ones = np.ones(_NGRAMS_PER_BATCH, np.float32)
    for margin, text in zip(margins, texts.to_pylist()):
        buckets = _ngram_buckets(text)
        for start in range(0, len(buckets), _NGRAMS_PER_BATCH):
            odds = log_odds.take(buckets[start : start + _NGRAMS_PER_BATCH], axis=0)
            margin += ones[: len(odds)] @ odds / len(buckets)
    return margins


def _count_ngrams(rows: pa.RecordBatch) -> Iterator[Columns]:
    languages = rows["language"].to_numpy()
    for language in np.unique(languages):
        texts = rows["text"].filter(languages == language).to_pylist()
        counts = np.bincount(np.concatenate([_ngram_buckets(text) for text in texts]))
        buckets = np.flatnonzero(counts)
        yield [np.full(len(buckets), language), buckets, counts[buckets]]


def _ngram_buckets(text: str) -> np.ndarray:
    """Hash the byte 2-, 3- and 4-grams of the lower-cased, space-separated words into buckets."""
    padded = b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b"  "]
    )
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
    hashes = (four_grams & _NGRAM_MASKS).ravel() * 0x9E3779B1
    return hashes >> (32 - _BUCKET_BITS)
