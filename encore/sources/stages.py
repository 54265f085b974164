"""Stage tables that are replaced run by run.

Each write adds one folder, ``batch=<n>``, with the rows of all its runs, so it makes as many
files as it has tasks, however many runs there are.  A run stands as its newest batch
has it.  A repeated run thus replaces what it wrote before, even when it now has no
rows: each batch holds one marker row per run, which readers never see.

Only the outbox is also partitioned by run within a batch, so that a sender finds the messages
of one run in one folder.  Its rows may name all chats that get a message, in ``chat_ids``,
or go to all followers of a title or weekday, who are saved beside them as they were then;
readers see one row per chat.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.addressing import SENT_AT, timed_followers, to_followers
from encore.schemas import FOLLOWERS

ROW, BATCH = "_row", "batch"
#: Tables that have a folder for each run.
PARTITIONED = ("outbox",)
#: A task writes the folders of about so many runs.  Messages are small; what takes time is opening files.
RUNS_PER_TASK = 50


def one_per_chat(rows: DataFrame) -> DataFrame:
    """Rows with ``chat_ids`` as one row per ``chat_id``; others as they are."""
    if "chat_ids" not in rows.columns:
        return rows
    return rows.select(*[F.explode(c).alias("chat_id") if c == "chat_ids" else c for c in rows.columns])


class RunStages:
    """Named tables under one folder, each replaced by ``run_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _last_batch(self, name: str) -> int:
        batches = self._found(f"{ROW} boolean, {BATCH} int", name)
        return (batches.agg(F.max(BATCH)).first()[0] or 0) if batches is not None else 0

    def _found(self, schema: T.StructType | str, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(os.path.join(self.root, name))
        except AnalysisException as error:
            # Only a missing folder means that nothing is saved yet.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def replace(self, name: str, rows: DataFrame, runs: DataFrame) -> DataFrame:
        """Make ``rows`` all that table ``name`` holds of ``runs`` (one row per
        ``run_id``); other runs keep theirs.  Returns the runs' rows as readers see them."""
        return one_per_chat(self._replace(name, self._last_batch(name) + 1, rows, runs))

    def replace_messages(self, name: str, messages: DataFrame, subscriptions: DataFrame, runs: DataFrame) -> DataFrame:
        """As :meth:`replace`, for messages that go to all followers of what they ``matched``.

        Returns one row per message and chat.  The followers are saved first: no reader finds messages without them.
        """
        batch = self._last_batch(name) + 1
        path = os.path.join(self.root, f"{name}_followers", f"{BATCH}={batch}")
        timed_followers(subscriptions).write.mode("overwrite").parquet(path)
        if SENT_AT not in messages.columns:
            messages = messages.withColumn(SENT_AT, F.lit(None).cast("timestamp_ntz"))
        tasks = runs.count() // RUNS_PER_TASK + 1
        return to_followers(self._replace(name, batch, messages, runs, tasks), self.spark.read.schema(FOLLOWERS).parquet(path))

    def _replace(self, name: str, batch: int, rows: DataFrame, runs: DataFrame, tasks: int | None = None) -> DataFrame:
        path = os.path.join(self.root, name, f"{BATCH}={batch}")
        markers = runs.select("run_id", F.lit(False).alias(ROW))
        saved = rows.withColumn(ROW, F.lit(True)).unionByName(markers, allowMissingColumns=True)
        if tasks:
            saved = saved.repartition(tasks, "run_id")
        elif name in PARTITIONED:
            # A run is then in few files, and a very large one still in several tasks.
            saved = saved.hint("rebalance", "run_id")
        saved.write.mode("overwrite").partitionBy(*["run_id"] * (name in PARTITIONED)).parquet(path)
        return self._stored(path, rows.schema).where(ROW).select(*rows.columns)

    def _stored(self, path: str, schema: T.StructType, *more: T.StructField) -> DataFrame:
        # Markers hold nulls in every other column.
        fields = [T.StructField(f.name, f.dataType) for f in schema.fields]
        return self.spark.read.schema(T.StructType([*fields, T.StructField(ROW, T.BooleanType()), *more])).parquet(path)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows of every run in table ``name``."""
        addressed = "chat_id" in schema.names and name in PARTITIONED
        more = [T.StructField("chat_ids", T.ArrayType(T.LongType())), T.StructField(SENT_AT, T.TimestampNTZType())] * addressed
        stored = self._stored(os.path.join(self.root, name), schema, T.StructField(BATCH, T.IntegerType()), *more)
        newest = stored.where(~F.col(ROW)).groupBy("run_id").agg(F.max(BATCH).alias(BATCH))
        rows = stored.where(ROW).join(newest, ["run_id", BATCH], "left_semi")
        if not addressed:
            return rows.select(*schema.names)
        named = rows.withColumn("chat_ids", F.coalesce("chat_ids", F.when(F.col("chat_id").isNotNull(), F.array("chat_id"))))
        found = one_per_chat(named.drop("chat_id")).select(*schema.names)
        followers = self._found(T.StructType([*FOLLOWERS.fields, T.StructField(BATCH, T.IntegerType())]), f"{name}_followers")
        if followers is not None:
            unnamed = named.where("chat_ids is null").drop("chat_id", "chat_ids")
            found = found.unionByName(to_followers(unnamed, followers, (BATCH,)).select(*schema.names))
        return found
