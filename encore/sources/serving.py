"""The serving store: tables the bot and the next refresh read.

Parquet files cannot be edited in place, and overwriting a path while it is
being read destroys it.  The store therefore writes every change as a new
version of each table (``<root>/<table>/version=<n>``) and commits versions
by appending one row to ``<root>/_commits``.  Readers take the newest
committed version, so they see either the old timetable with the old
alerts or the new timetable with the new alerts, never a mix.  A version
that was written but not committed (a failed job) is simply never read, and
a retried job writes the same version number again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.sources.tables import conform

TABLE_SCHEMAS = {
    "performances": schemas.SERVING_PERFORMANCES,
    "alerts": schemas.ALERTS,
    "users": schemas.BOT_USERS,
    "subscriptions": schemas.STANDING_SUBSCRIPTIONS,
    "ended_subscriptions": schemas.SUBSCRIPTION_HISTORY,
    "outcomes": schemas.OUTCOMES,
    "merged_snapshots": schemas.MERGED_SNAPSHOTS,
    "standing_versions": schemas.SHOW_VERSIONS,
    "ended_versions": schemas.SHOW_VERSIONS,
    "listed_shows": schemas.CURRENT_SHOWS,
    "vanished_shows": schemas.CURRENT_SHOWS,
    "welcome_messages": schemas.WELCOME_MESSAGES,
    "dashboard": schemas.DASHBOARD,
}
#: Tables of which every version holds new rows only.
LOGS = ("ended_subscriptions", "outcomes", "ended_versions", "vanished_shows")
#: Tables that stand from the start on.
SERVED = ("performances", "alerts", "users", "subscriptions")
COMMITS = T.StructType([T.StructField("version", T.LongType()), T.StructField("tables", T.StringType())])


class ServingStore:
    """Versioned serving tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, table: str, version: int) -> str:
        return os.path.join(self.root, table, f"version={version}")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS).parquet(os.path.join(self.root, "_commits"))
        except AnalysisException as error:
            # Only a missing folder means that nothing is committed yet.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current_version(self) -> int | None:
        commits = self._commits()
        return None if commits is None else commits.agg(F.max("version")).first()[0]

    def _versions_of(self, table: str) -> list[int]:
        """Committed versions that wrote ``table``, the newest one last."""
        commits = self._commits()
        if commits is None:
            return []
        wrote = commits.where(F.array_contains(F.split("tables", ","), table))
        return sorted(row[0] for row in wrote.select("version").collect())

    def read(self, table: str) -> DataFrame:
        """The committed content of ``table`` (empty before the first commit).

        That is its newest version, or all versions of a table that only grows.
        """
        versions = self._versions_of(table)
        if not versions:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[table])
        paths = [self._path(table, version) for version in (versions if table in LOGS else versions[-1:])]
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths)

    def commit(self, tables: dict[str, DataFrame]) -> int:
        """Write each table as a new version, then commit them together.

        Columns that a table lacks are stored as null.
        """
        version = (self.current_version() or 0) + 1
        for name, df in tables.items():
            conform(df, TABLE_SCHEMAS[name]).write.mode("overwrite").parquet(self._path(name, version))
        row = self.spark.createDataFrame([(version, ",".join(sorted(tables)))], COMMITS)
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "_commits"))
        return version

    def create(self) -> int:
        """Create the four tables empty (a no-op when they exist)."""
        if self.current_version() is not None:
            return self.current_version()
        return self.commit({name: self.spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in SERVED})

    def counts(self) -> DataFrame:
        """Row count of every table, one row per table."""
        parts = [self.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count") for name in SERVED]
        found = parts[0]
        for p in parts[1:]:
            found = found.unionByName(p)
        return found
