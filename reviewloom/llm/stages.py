"""Pipeline stages that turn raw documents into a training mix.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve the input columns, whatever their names. Texts are never truncated, null ids sort last, and
every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reviewloom.llm.corpus import read_benchmark
from reviewloom.llm.decontamination import drop_contaminated
from reviewloom.llm.language import filter_identified_documents
from reviewloom.llm.line_dedup import drop_repeated_lines
from reviewloom.llm.mixing import mix_sources
from reviewloom.llm.near_dedup import drop_near_duplicates
from reviewloom.llm.queries import corpus_language_model, standard_mixture


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match one labelled language.

    This includes null and empty texts, and ties between two languages. A null `lang` only excludes
    a document from training the language model. Duplicate rows are all kept or all dropped.
    """
    return filter_identified_documents(docs, corpus_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents left empty as a result, and recompute `n_chars`.

    Duplicate rows are reduced to one. Texts that were already null or blank are kept unchanged.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Ties on id are broken by a digest of the text, and duplicate rows are reduced to one. All null
    and blank texts are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `data_dir`.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_benchmark(spark, data_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents according to the standard mixture, returning one row per sampled `copy`.

    Null and blank texts are excluded, a null source is treated as its own source, and duplicate
    rows are sampled separately.
    """
    return mix_sources(docs, standard_mixture(docs))
