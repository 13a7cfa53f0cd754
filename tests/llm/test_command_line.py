"""Tests for running a corpus query from the command line."""

from reviewloom.llm.__main__ import main
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents, random_text


def test_writes_result_to_output_directory(spark, tmp_path):
    texts = [
        random_text("passage", 60),
        f"{random_text('own', 20)} {random_text('passage', 60)}",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    main(["shared-passages", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "origin_id"), [(1, 0)]
    )
