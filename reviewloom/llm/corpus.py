"""Read corpus tables and join per-document decisions back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, md5, row_number, struct, unhex


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def document_key(*extra_key_cols: str) -> Column:
    """Build a composite `key` column from `doc_id`, the text's MD5 `digest` and `extra_key_cols`.

    The key distinguishes documents with null or duplicate IDs, and sorts by ID with nulls last.
    """
    digest = unhex(md5(col("text").cast("string"))).alias("digest")
    return struct(
        isnull("doc_id").alias("unnumbered"), "doc_id", digest, *extra_key_cols
    ).alias("key")


def keyed_rows(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Return each document's `key`, with its columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key(*extra_key_cols), struct("*").alias("row"))


def join_decisions(
    docs: DataFrame, decisions: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Left-join the `keyed_rows` of `docs` to `decisions`, which has at most one row per key.

    `repeat` numbers rows with the same key from 0, ordered by their non-text columns. The text is
    shuffled only once, on a key that spreads even identical texts across partitions.
    """
    sort_key = col("row").dropFields("text").cast("string")
    duplicate_index = row_number().over(Window.partitionBy("key").orderBy(sort_key)) - 1
    # Match the key types exactly: even a nullability difference would add a shuffle for the join.
    join_key = col("key").cast(decisions.schema["key"].dataType)
    keyed_docs = keyed_rows(docs, *extra_key_cols).withColumn("key", join_key)
    return keyed_docs.withColumn("repeat", duplicate_index).join(
        decisions, "key", "left"
    )
