"""Named queries that each apply one operator to a full table in a corpus directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from reviewloom.llm import language, mixing, personal_data
from reviewloom.llm.corpus import read_benchmark, read_documents
from reviewloom.llm.decontamination import find_benchmark_passages
from reviewloom.llm.fingerprints import shared_passages
from reviewloom.llm.licenses import scan_licenses
from reviewloom.llm.line_dedup import dedup_lines
from reviewloom.llm.near_dedup import cluster_near_duplicates
from reviewloom.llm.token_counts import count_tokens, read_vocabulary

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the standard mixture."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(docs, standard_mixture(docs))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known license texts and notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or within one word edit."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout split."""
    docs = read_documents(spark, data_dir)
    return language.identify_languages(docs, corpus_language_model(docs)).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their positions."""
    return find_benchmark_passages(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use fingerprints to find passages that each document shares with an earlier one."""
    return shared_passages(read_documents(spark, data_dir))


def document_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the subword tokens in each document using the `vocabulary` file."""
    vocab = read_vocabulary(vocabulary or default_vocabulary())
    token_counts = count_tokens(read_documents(spark, data_dir), vocab)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def default_vocabulary() -> Path:
    """Return the path to the multilingual vocabulary file in `$TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a vocabulary, or set TOKENIZER_DIR to where {VOCABULARY_FILE} is"
        )
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def standard_mixture(docs: DataFrame) -> mixing.Mixture:
    """Build a mixture matching the corpus word count, assigning `SOURCE_WEIGHTS` round-robin."""
    return mixing.Mixture(mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def corpus_language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit a language identification model on the labeled documents outside the holdout split."""
    return language.fit_language_model(docs.filter(~_is_held_out()))


def _is_held_out() -> Column:
    """Assign 20% of ids to the holdout split by hash. Null ids belong to neither split."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
