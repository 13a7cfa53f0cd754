"""Read a delivery of gzipped JSON Lines files without dropping any input.

By default, Spark silently skips subdirectories and hidden files. It also strips a leading byte
order mark (BOM), even though a line that starts with one is not valid JSON.
"""

from collections.abc import Mapping
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from reviewloom.operators.joins import salted_join
from reviewloom.session import run_concurrently
from reviewloom.sources import files
from reviewloom.sources.scratch import materialize

LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_DATA_FILE_GLOB = "*.{gz,json,jsonl}"


def read_lines(spark: SparkSession, location: str, numbered: bool = False) -> DataFrame:
    """Read the files at `location` recursively, returning `file_name` and `raw_line` per line.

    If `numbered` is true, also include `line_no`, the 1-based line number within each file.
    """
    require_no_hidden_files(spark, location)
    listing_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return read_listed_lines(listing_df, numbered)


def read_listed_lines(listing_df: DataFrame, numbered: bool = False) -> DataFrame:
    """Read lines like `read_lines`, from a file listing with `path` and `length` columns.

    Gzip files are not splittable. If any file exceeds the average input size per core, the lines
    are rebalanced so that the much more expensive parsing step uses the whole cluster.
    """
    spark = listing_df.sparkSession
    sizes = dict(listing_df.select("path", "length").collect())
    bom = _BYTE_ORDER_MARK.encode()
    prefixes = run_concurrently(
        spark, lambda path: files.opening(spark, path, len(bom)), sizes
    )
    bom_paths = {path for path, prefix in zip(sizes, prefixes) if prefix == bom}

    lines_df = _scan_text_files(spark, sizes.keys() - bom_paths)
    lines_df = (
        _number(lines_df) if numbered else lines_df.select("file_name", "raw_line")
    )
    if bom_paths:
        stripped_bom = when(col("line_no") == 1, _BYTE_ORDER_MARK)
        restored_df = _number(_scan_text_files(spark, bom_paths)).withColumn(
            "raw_line", concat_ws("", stripped_bom, "raw_line")
        )
        lines_df = lines_df.union(restored_df.select(lines_df.columns))
    return lines_df.hint("rebalance") if _is_skewed(spark, sizes) else lines_df


def require_no_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise if a data file or its parent directory has a hidden name that Spark would skip."""
    levels = ("*/" * depth for depth in count())
    for level in takewhile(
        lambda level: files.has_match(spark, folder, f"{level}*"), levels
    ):
        for pattern in (
            f"{level}[_.]{_DATA_FILE_GLOB}",
            f"{level}[_.]*/{_DATA_FILE_GLOB}",
        ):
            if hidden := files.find(spark, folder, pattern):
                raise ValueError(
                    f"can't read {hidden} in {folder}: a name starts with _ or a dot"
                )


def _is_skewed(spark: SparkSession, sizes: Mapping[str, int]) -> bool:
    bytes_per_core = sum(sizes.values()) / spark.sparkContext.defaultParallelism
    return max(sizes.values(), default=0) > bytes_per_core


def _scan_text_files(spark: SparkSession, paths: set[str]) -> DataFrame:
    # Spark percent-encodes file names but leaves "+" as is, which would decode to a space.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return spark.read.text(sorted(map(files.without_wildcards, paths))).select(
        url_decode(encoded_name).alias("file_name"),
        col("value").alias("raw_line"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
    )


def _number(lines_df: DataFrame) -> DataFrame:
    """Compute line numbers as row ID plus a per-split offset, since each split is read in order."""
    indexed_df = materialize(
        lines_df.withColumn("place", monotonically_increasing_id())
    )
    splits_df = indexed_df.groupBy("path", "split").agg(
        F.max("place").alias("last"), F.count("*").alias("lines")
    )
    running_count = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    offsets_df = splits_df.select(
        "path", "split", (running_count - col("last")).alias("shift")
    )
    return salted_join(indexed_df, materialize(offsets_df), ["path", "split"]).select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "raw_line"
    )
