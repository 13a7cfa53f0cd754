"""Tests for versioned tables and scratch directories."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, raise_error, when

from reviewloom.sources import scratch
from reviewloom.sources.versioned import DELETED_COLUMN, AppendOnlyTable, VersionedTable
from tests.builders import get_file_mtimes
from tests.compare import assert_rows_equal


def changes(spark, *rows):
    values = ", ".join(f"({key}, {value})" for key, value in rows)
    df = spark.sql(f"SELECT int(k) AS k, int(v) AS v FROM VALUES {values} AS t (k, v)")
    return df.withColumn(DELETED_COLUMN, isnull("v"))


def test_upserts_replace_and_delete_keys_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["k"], upserts_per_rewrite=2)
    batches = [
        ([(1, 1), (2, 2), ("NULL", 3), (9, "NULL")], [(1, 1), (2, 2), (None, 3)]),
        ([(1, 4), (1, 5)], [(1, 4), (1, 5), (2, 2), (None, 3)]),
        ([(1, 6), (2, "NULL"), ("NULL", 7)], [(1, 6), (None, 7)]),
        ([(2, 8)], [(1, 6), (2, 8), (None, 7)]),
        ([("NULL", "NULL")], [(1, 6), (2, 8)]),
        ([("NULL", 9)], [(1, 6), (2, 8), (None, 9)]),
        ([(1, "NULL")], [(2, 8), (None, 9)]),
    ]
    for version, (rows, expected) in enumerate(batches):
        assert table.upsert(changes(spark, *rows), version)
        assert not table.upsert(changes(spark, (1, 99)), version)
        assert table.version == version
        assert_rows_equal(table.read(), expected)
    assert len(list(tmp_path.iterdir())) == 2


@pytest.mark.parametrize("upserts_per_rewrite", [0, 5])
def test_failed_upsert_preserves_previous_version(spark, tmp_path, upserts_per_rewrite):
    table = VersionedTable(spark, str(tmp_path), ["k"], upserts_per_rewrite)
    table.upsert(changes(spark, (1, 1)), 0)
    key = col("id").cast("int")
    value = when(key < 3, key).otherwise(raise_error("stop"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(spark.range(4).select(key.alias("k"), value.alias("v")), 1)
    assert table.version == 0
    assert_rows_equal(table.read(), [(1, 1)])
    table.upsert(changes(spark, (2, 2)), 1)
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])


def test_append_only_table_commits_each_version_once(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2), 0)
    spark.range(50, 60).write.parquet(f"{tmp_path}/version=1")
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.append(spark.range(2, 3), 1)
    table.append(spark.range(9), 1)
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_small_upserts_do_not_compact_large_table(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), [], upserts_per_rewrite=1, sorted_by=["id"]
    )
    table.upsert(spark.range(100_000), 0)
    mtimes_before = get_file_mtimes(tmp_path)
    for version in (1, 2, 3):
        table.upsert(spark.range(7, 8), version)
    assert [path.name for path in tmp_path.iterdir()] == ["side-a"]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_rows_equal(table.read("id = 7"), [(7,)] * 4)


def test_cluster_requires_shared_checkpoint_directory():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=cluster_context, conf={scratch.CHECKPOINT_SETTING: "hdfs:///x/"}
    )
    assert scratch.new_scratch_folder(configured_spark, "work").startswith(
        "hdfs:///x/work_"
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
