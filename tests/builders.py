"""Helpers for building small test tables and files."""

import gzip
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reviewloom.sources.feeds import META_DATA, REVIEWS, Feed

LOAD_DATES = [date(2024, 1, 8), date(2024, 4, 1), date(2024, 7, 1), date(2025, 1, 6)]
# Force the shuffle joins used for large tables, and use a time zone far from UTC.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def to_epoch_millis(text: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return round(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000)


def review(
    parent_asin="A", rating=5.0, helpful_vote=0, text="fine", **overrides
) -> dict:
    """Build a `reviews` row, defaulting to the latest load date."""
    row = dict(
        parent_asin=parent_asin, rating=rating, helpful_vote=helpful_vote, text=text
    )
    defaults = {
        "user_id": "U",
        "timestamp_ms": to_epoch_millis("2024-01-01"),
        "run_date": LOAD_DATES[-1],
    }
    return row | defaults | overrides


def make_listing(
    parent_asin="A", title="Scarf", store="Acme", price=10.0, **overrides
) -> dict:
    """Build a `meta_data` row, defaulting to the latest load date."""
    row = dict(parent_asin=parent_asin, title=title, store=store, price=price)
    return row | {"run_date": LOAD_DATES[-1]} | overrides


def make_arrow_table(feed: Feed, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the feed's table schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(feed.table_schema()))


def make_dataframe(spark: SparkSession, feed: Feed, rows: Sequence[dict]) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(feed, rows))


def write_data_folder(
    data_dir: Path,
    reviews: Sequence[dict] = (),
    listings: Sequence[dict] = (),
    review_lines: Sequence[str] = (),
    product_lines: Sequence[str] = (),
) -> str:
    """Write all four tables to `data_dir`, assigning lines round-robin to three file names."""
    pq.write_table(make_arrow_table(REVIEWS, reviews), data_dir / "reviews.parquet")
    pq.write_table(
        make_arrow_table(META_DATA, listings), data_dir / "meta_data.parquet"
    )
    schema = pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "raw_line": pa.string()}
    )
    for name, lines in {
        "review_feed": review_lines,
        "meta_feed": product_lines,
    }.items():
        rows = [
            {
                "line_id": 2 * n,
                "file_name": f"part {n % 3}+50%.jsonl.gz",
                "raw_line": line,
            }
            for n, line in enumerate(lines)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_gzip(path: Path, lines: Sequence[str | bytes]) -> str:
    """Write a gzipped JSON Lines file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    encoded = (line if isinstance(line, bytes) else line.encode() for line in lines)
    path.write_bytes(gzip.compress(b"".join(line + b"\n" for line in encoded)))
    return str(path.parent)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def run_concurrently(
    query: Callable[..., DataFrame], cases: Iterable
) -> dict[object, Future]:
    """Return a completed future per case. Cases run concurrently as small jobs mostly wait."""
    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(lambda case: query(case).toArrow(), case)
            for case in cases
        }


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
