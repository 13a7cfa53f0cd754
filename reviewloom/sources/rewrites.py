"""Overwrite a completed directory with rows derived from it, without data loss on interruption.

The new rows are first written in full to a staging directory. The target is then cleared by an
empty overwrite and the staged files are moved in. The staging marker is moved last, and its name
tracks the progress of the commit.
"""

from pyspark.sql import SparkSession

from reviewloom.sources import files

_MOVING_MARKER = "_MOVING"
_STALE_MARKER = "_STALE"


def staging_folder(parent: str) -> str:
    """Return the staging root for `parent`, where each rewrite is named after its target."""
    return f"{parent}/.rewrites"


def commit_rewrites(spark: SparkSession, parent: str) -> None:
    """Commit every fully staged rewrite, unless its target was overwritten after staging."""
    for staging_dir, target_dir in _find_marked_rewrites(
        spark, parent, files.SUCCESS_MARKER
    ):
        staging_marker, target_marker = (
            f"{path}/{files.SUCCESS_MARKER}" for path in (staging_dir, target_dir)
        )
        if files.modification_time(spark, target_marker) > files.modification_time(
            spark, staging_marker
        ):
            files.move(spark, staging_marker, f"{staging_dir}/{_STALE_MARKER}")
            continue
        empty_writer = (
            spark.range(0).selectExpr("id", "id AS part").write.partitionBy("part")
        )
        no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
        empty_writer.options(
            partitionOverwriteMode="static", **no_marker_options
        ).parquet(target_dir, "overwrite")
        files.move(spark, staging_marker, f"{staging_dir}/{_MOVING_MARKER}")

    for staging_dir, target_dir in _find_marked_rewrites(spark, parent, _MOVING_MARKER):
        for name in files.find(spark, staging_dir, "[^_.]*"):
            files.move(spark, f"{staging_dir}/{name}", f"{target_dir}/{name}")
        files.move(
            spark,
            f"{staging_dir}/{_MOVING_MARKER}",
            f"{target_dir}/{files.SUCCESS_MARKER}",
        )


def _find_marked_rewrites(
    spark: SparkSession, parent: str, marker: str
) -> list[tuple[str, str]]:
    staging_root = staging_folder(parent)
    names = (
        path.partition("/")[0]
        for path in files.find(spark, staging_root, f"*/{marker}")
    )
    return [(f"{staging_root}/{name}", f"{parent}/{name}") for name in names]
