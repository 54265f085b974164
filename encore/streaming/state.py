"""Exactly-once outputs and state for ``foreachBatch`` jobs.

Every table a micro-batch writes has one folder per batch.  When a batch is
retried after a failure or a restart, Spark hands it the same id and the
same rows, so the retry replaces exactly what the first attempt wrote and
nothing is duplicated.  State is read from batches before the current one, so
a retried batch never sees its own half-written state.  Folders are read by
their names: a batch takes no longer after years than on the first day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


class BatchTable:
    """A table with one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace what this batch wrote with ``df``, which may be empty."""
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        rows.write.mode("overwrite").parquet(self._folder(batch_id))

    def _read(self, *paths: str) -> DataFrame:
        try:
            return self.spark.read.schema(self._stored).option("basePath", self.path).parquet(*paths)
        except AnalysisException as error:
            # Only a missing folder means that nothing is written yet.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self._stored)

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def all_batches(self) -> DataFrame:
        """Every batch's rows (the union of all partitions)."""
        return self.with_batch_ids().drop(BATCH)

    def with_batch_ids(self) -> DataFrame:
        """Every stored row with its ``batch_id`` column (for joins that pick
        one batch per key; a join on ``batch_id`` prunes partitions)."""
        return self._read(self.path)

    def of(self, batch_ids: Iterable[int]) -> DataFrame:
        """The rows of the named batches, all of which must exist, with their ``batch_id``."""
        folders = [self._folder(batch_id) for batch_id in sorted(batch_ids)]
        return self._read(*folders) if folders else self.spark.createDataFrame([], self._stored)

    def last_id_before(self, batch_id: int | None = None) -> int | None:
        """The largest batch id written below ``batch_id`` (any when None)."""
        rows = self.with_batch_ids()
        return (rows if batch_id is None else rows.where(F.col(BATCH) < batch_id)).agg(F.max(BATCH)).first()[0]

    def at(self, batch_id: int | None) -> DataFrame:
        """Exactly the rows batch ``batch_id`` wrote; none when it is None."""
        return self.empty() if batch_id is None else self._read(self._folder(batch_id)).drop(BATCH)


BATCH_LOG = T.StructType([T.StructField("done", T.BooleanType())])


class BatchLog(BatchTable):
    """One row per finished micro-batch, written last.

    The newest row tells which batch holds the current state.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BATCH_LOG)

    def finish(self, batch_id: int) -> None:
        self.write(self.spark.createDataFrame([(True,)], BATCH_LOG), batch_id)

    def previous(self, batch_id: int | None) -> int | None:
        """The newest finished batch before ``batch_id`` (any when None)."""
        return self.last_id_before(batch_id)
