"""Tests that `join_decisions` handles duplicate and null IDs and shuffles the text only once."""

from pyspark.sql.functions import lit

from reviewloom.llm.corpus import document_key, join_decisions
from reviewloom.sources.scratch import materialize
from tests.builders import get_final_plan
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents


def test_join_decisions_shuffles_text_once_and_numbers_duplicates(
    spark, without_broadcast
):
    rows = [(1, "a", "web"), (1, "a", "books"), (1, "b", "web"), (None, None, "web")]
    docs = materialize(documents(spark, rows, "source string"))
    selected_keys = (
        docs.filter("text IS DISTINCT FROM 'b'").select(document_key()).distinct()
    )
    joined = join_decisions(
        docs, materialize(selected_keys.withColumn("chosen", lit(True)))
    )
    assert get_final_plan(joined).partition("Initial Plan")[0].count("Exchange") == 2
    assert_rows_equal(
        joined.select("row.*", "repeat", "chosen"),
        [
            (*rows[0], 1, True),
            (*rows[1], 0, True),
            (*rows[2], 0, None),
            (*rows[3], 0, True),
        ],
    )
