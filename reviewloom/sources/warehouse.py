"""Store reporting tables under one root directory and register them in one database."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from reviewloom.session import run_concurrently
from reviewloom.sources import catalog, files, snapshots
from reviewloom.sources.scratch import new_scratch_folder

logger = logging.getLogger(__name__)

_BUILT, _RELEASED = "_build-", "_released-"


@dataclass(frozen=True)
class Warehouse:
    """A set of Parquet tables, each stored at `root/name` and registered as `database.name`."""

    spark: SparkSession
    root: str
    database: str = "reporting"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse with its own database under the session's scratch root."""
        root = new_scratch_folder(spark, "warehouse")
        return cls(spark, root, root.rpartition("/")[2])

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in place and return the stored table."""
        table = f"{self.database}.{name}"
        catalog.create_database(self.spark, self.database, self.root)
        location = files.qualify_path(self.spark, f"{self.root}/{name}")
        files.require_owned_folder(self.spark, location, "part-*.parquet")
        df.write.saveAsTable(table, format="parquet", mode="overwrite", path=location)
        logger.info("stored %s in %s", table, location)
        return self.table(name)

    def store_dates(
        self, name: str, df: DataFrame, run_dates: Collection[date]
    ) -> DataFrame:
        """Overwrite selected `run_date` partitions and return the full table."""
        table = f"{self.database}.{name}"
        location = f"{self.root}/{name}"
        snapshots.write_snapshots(df, location, run_dates)
        catalog.register_snapshot_table(
            self.spark, table, location, df.schema.toNullable()
        )
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Read a table from the session catalog."""
        return self.spark.table(f"{self.database}.{name}")

    def release(self) -> "Release":
        """Start a release that replaces several tables together."""
        return Release(self)


class Release:
    """A set of table builds that are published atomically using blue-green directories.

    Each table has two directories, `side-a` and `side-b`. A build is written to the inactive one
    and tagged with its release number. A final commit marker activates all builds in the release,
    and the catalog is then updated. Previous builds are retained until the next release so that
    in-flight queries can finish. Only one release per warehouse may be in progress at a time.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._staged = {}
        self._sides = {}
        spark, root = warehouse.spark, warehouse.root
        markers = (
            path.split("/") for path in files.find(spark, root, f"*/side-?/{_BUILT}*")
        )
        builds = sorted(
            (int(m.removeprefix(_BUILT)), name, side) for name, side, m in markers
        )
        for release_number, name, side in builds:
            if files.exists(spark, f"{root}/{_RELEASED}{release_number}"):
                self._sides[name] = side
        self._number = builds[-1][0] + 1 if builds else 1
        # A release interrupted after its commit may have left tables pointing at inactive sides.
        run_concurrently(spark, self._point_at_published, self._sides)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table build without exposing it to readers, and return the staged data."""
        spark = self._warehouse.spark
        staging_dir = self._free_folder(name)
        files.require_owned_folder(spark, f"{self._warehouse.root}/{name}", "side-?")
        df.write.parquet(staging_dir, mode="overwrite")
        files.touch(spark, f"{staging_dir}/{_BUILT}{self._number}")
        self._staged[name] = spark.read.schema(df.schema).parquet(staging_dir)
        return self._staged[name]

    def published(self, name: str) -> DataFrame | None:
        """Read the build that was active when this release began, if any, bypassing the catalog."""
        if name not in self._sides:
            return None
        return self._warehouse.spark.read.parquet(self._folder(name, self._sides[name]))

    def read(self, name: str) -> DataFrame:
        """Read a table's staged build, falling back to its published build."""
        if (df := self._staged.get(name, self.published(name))) is None:
            raise FileNotFoundError(
                f"{name} has no finished build under {self._warehouse.root}"
            )
        return df

    def publish(self) -> dict[str, DataFrame]:
        """Commit all staged builds and return the updated catalog tables by name."""
        files.touch(
            self._warehouse.spark, f"{self._warehouse.root}/{_RELEASED}{self._number}"
        )
        for name, df in self._staged.items():
            self._point(name, self._free_folder(name), df)
        logger.info("published %s in %s", sorted(self._staged), self._warehouse.root)
        return {name: self._warehouse.table(name) for name in self._staged}

    def _point_at_published(self, name: str) -> None:
        self._point(name, self._folder(name, self._sides[name]), self.published(name))

    def _point(self, name: str, location: str, df: DataFrame) -> None:
        spark = self._warehouse.spark
        database = self._warehouse.database
        catalog.create_database(spark, database, self._warehouse.root)
        catalog.set_table_location(spark, f"{database}.{name}", location, df.schema)

    def _free_folder(self, name: str) -> str:
        return self._folder(
            name, "side-b" if self._sides.get(name) == "side-a" else "side-a"
        )

    def _folder(self, name: str, side: str) -> str:
        return f"{self._warehouse.root}/{name}/{side}"
