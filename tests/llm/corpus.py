"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewloom.sources.literals import literal_table

# Names that the operators use for intermediate or output columns, plus two that need quoting.
CLASHING_COLUMN_NAMES = (
    "key row repeat digest lines left removed unwanted lines_removed size rows start expected copy "
    "weight target spans score lang_pred language share node group first kept n_shingles item "
    "item_id similarity fingerprint n_tokens license rank wording rule action blocked entry period"
).split() + ["a.b", "with space"]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text` and any columns declared in `extra_schema`."""
    return literal_table(
        spark,
        rows,
        "doc_id bigint, text string" + (extra_schema and f", {extra_schema}"),
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value "extra" for each name in `CLASHING_COLUMN_NAMES`."""
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMN_NAMES})


def words(seed: object, count: int, letters: str = ascii_lowercase) -> list[str]:
    """Generate random words deterministically from `seed`."""
    rng = Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(count)]


def random_text(seed: object, count: int, letters: str = ascii_lowercase) -> str:
    """Return the output of `words` as a space-separated string."""
    return " ".join(words(seed, count, letters))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the documents table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
