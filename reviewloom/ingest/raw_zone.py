"""Raw zone storage for each feed's latest delivery, as validated, key-normalised JSON lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from reviewloom.ingest.lines import normalize_documents
from reviewloom.sources import files
from reviewloom.sources.feeds import Feed

REJECT_COLUMNS = ("file_name", "raw_line", "reason")
_STATUSES = ("valid", "quarantined")


@dataclass(frozen=True)
class RawZone:
    """Documents lie in `root/<feed>/status=valid`, rejects in `root/<feed>/status=quarantined`.

    Being two partitions of one write, they come from a single pass and always belong together.
    """

    spark: SparkSession
    root: str

    def write(self, feed: Feed, lines: DataFrame) -> int:
        """Overwrite the feed's previous delivery with `lines` and return the rejected line count."""
        return self.store(feed, normalize_documents(lines))

    def store(self, feed: Feed, parsed: DataFrame) -> int:
        """Like `write`, but for rows already parsed by `normalize_documents`."""
        is_rejected = col("reason").isNotNull()
        observation = Observation()
        output = parsed.observe(
            observation, count_if(is_rejected).alias("rejected")
        ).select(
            when(is_rejected, "quarantined").otherwise("valid").alias("status"),
            coalesce("document", to_json(struct(*REJECT_COLUMNS))).alias("value"),
        )
        folder = f"{self.root}/{feed.name}"
        files.require_owned_folder(self.spark, folder, "status=*")
        writer = output.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("status").text(folder)
        for status in _STATUSES:
            files.make_folder(self.spark, f"{folder}/status={status}")
        files.touch(self.spark, f"{folder}/{files.SUCCESS_MARKER}")
        return observation.get["rejected"]

    def documents(self, feed: Feed) -> DataFrame:
        """Read the feed's valid documents as JSON text in a `document` column."""
        return self.spark.read.text(self._finished_folder(feed, "valid")).toDF(
            "document"
        )

    def rejects(self, feed: Feed) -> DataFrame:
        """Read the `file_name`, `raw_line` and `reason` of each rejected line."""
        schema = ", ".join(f"{name} string" for name in REJECT_COLUMNS)
        return self.spark.read.json(self._finished_folder(feed, "quarantined"), schema)

    def summary(self, feed: Feed) -> DataFrame:
        """Count the `lines` and `bytes` in each non-empty `status` partition."""
        folders = [self._finished_folder(feed, status) for status in _STATUSES]
        line_sizes = [
            self.spark.read.text(folder).select(
                lit(status).alias("status"), (octet_length("value") + 1).alias("bytes")
            )
            for status, folder in zip(_STATUSES, folders)
        ]
        by_status = line_sizes[0].union(line_sizes[1]).groupBy("status")
        return by_status.agg(count("*").alias("lines"), F.sum("bytes").alias("bytes"))

    def _finished_folder(self, feed: Feed, status: str) -> str:
        folder = f"{self.root}/{feed.name}"
        if not files.exists(self.spark, f"{folder}/{files.SUCCESS_MARKER}"):
            raise FileNotFoundError(f"no finished delivery under {folder}")
        return f"{folder}/status={status}"
