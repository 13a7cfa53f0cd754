"""Receipt markers that let a restarted job skip outputs it has already written.

A receipt is an empty marker file in a completed output directory, named with a hash of its inputs.
Overwriting the directory also removes the receipt. A job closes its receipts on completion, so only
the output of an interrupted job is ever reused.
"""

import hashlib
import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from reviewloom.sources import files

logger = logging.getLogger(__name__)

_OPEN, _CLOSED = "_open-", "_closed-"


def compute_receipt(spark: SparkSession, source: str, *settings: str) -> str:
    """Hash `settings` together with the path, size and modification time of every source file."""
    payload = json.dumps([settings, files.list_file_stats(spark, source)])
    return hashlib.sha256(payload.encode()).hexdigest()


def write_once(
    spark: SparkSession, folder: str, receipt: str | None, write_fn: Callable[[], None]
) -> None:
    """Call `write_fn` unless an interrupted job already completed `folder` with this receipt."""
    open_marker = f"{folder}/{_OPEN}{receipt}"
    success_marker = f"{folder}/{files.SUCCESS_MARKER}"
    if receipt is None:
        write_fn()
    elif files.exists(spark, open_marker) and files.exists(spark, success_marker):
        logger.info("keeping %s, which was finished before the stop", folder)
    else:
        write_fn()
        files.touch(spark, open_marker)


def close_receipt(spark: SparkSession, folder: str, receipt: str) -> None:
    """Mark the job as complete, so that the next run overwrites `folder`."""
    files.move(spark, f"{folder}/{_OPEN}{receipt}", f"{folder}/{_CLOSED}{receipt}")
