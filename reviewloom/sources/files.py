"""File system operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they work on any storage the session can read.
"""

import re
from contextlib import closing
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in _glob(spark, folder, pattern))
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under `folder` matches a glob pattern."""
    return len(_glob(spark, folder, pattern)) > 0


def without_wildcards(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory tree in bytes."""
    file_system, path = resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def modification_time(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in epoch milliseconds, or 0 if it does not exist."""
    file_system, path = resolve(spark, location)
    return (
        file_system.getFileStatus(path).getModificationTime()
        if file_system.exists(path)
        else 0
    )


def list_file_stats(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """List each file's path, size and modification time, recursing into the glob's matches."""
    file_system, glob = resolve(spark, pattern)
    pending = list(file_system.globStatus(glob) or [])
    stats = []
    while pending:
        entry = pending.pop()
        if entry.isDirectory():
            pending.extend(file_system.listStatus(entry.getPath()))
        else:
            stats.append(
                (
                    entry.getPath().toString(),
                    entry.getLen(),
                    entry.getModificationTime(),
                )
            )
    return sorted(stats)


def opening(spark: SparkSession, location: str, length: int) -> bytes:
    """Read the first `length` bytes of a file, decompressing it based on its extension."""
    file_system, path = resolve(spark, location)
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codecs.getCodec(path)
    raw_stream = file_system.open(path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(stream.readNBytes(length))


def any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the first non-hidden path in `folder`, or None, without listing the rest."""
    file_system, path = resolve(spark, folder)
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return f"{folder}/{name}"
    return None


def require_owned_folder(spark: SparkSession, folder: str, own_name: str) -> None:
    """Raise if a directory that is about to be overwritten appears to contain unrelated data.

    Only one entry is checked; it must match the glob pattern `own_name`.
    """
    entry = any_data_file(spark, folder) if exists(spark, folder) else None
    if entry and not fnmatchcase(entry.rpartition("/")[2], own_name):
        raise FileExistsError(
            f"will not replace {folder}: this job did not write {entry}"
        )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = resolve(spark, location)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, path = resolve(spark, location)
    file_system.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory so that it appears at `target` atomically."""
    file_system, source_path = resolve(spark, source)
    if not file_system.rename(source_path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob(spark: SparkSession, folder: str, pattern: str):
    file_system, glob = resolve(spark, f"{without_wildcards(folder)}/{pattern}")
    return file_system.globStatus(glob) or []
