"""Continuous landing jobs: typed rows, deduplicated rows, rows from pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.functions.labels import with_typed_labels
from encore.operators import extract
from encore.streaming.state import BATCH, BatchTable

NORMALIZED_SCHEMA = T.StructType(list(schemas.PERFORMANCE_ROWS.fields)
                                 + [T.StructField(n, t) for n, t in schemas.NORMALIZED_COLUMNS])
PROBLEM_SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("run_id", T.LongType()),
                               T.StructField("venue_id", T.LongType()), T.StructField("problem", T.StringType())])


def _sink(df: DataFrame, root: str, trigger: dict | None) -> StreamingQuery:
    """Append to a Parquet folder with the file sink's exactly-once log."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", os.path.join(root, "out"))
            .option("checkpointLocation", os.path.join(root, "_checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).start())


def read_output(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The committed output of a file-sink job (through the sink's log)."""
    return spark.read.schema(schema).parquet(os.path.join(root, "out"))


def start_normalize(rows_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving raw row with its ticket count and prices."""
    return _sink(with_typed_labels(rows_stream), root, trigger)


class DistinctRowTables:
    """The distinct raw rows, and which runs each micro-batch added rows to."""

    def __init__(self, spark: SparkSession, root: str):
        self.rows = BatchTable(spark, os.path.join(root, "rows"), schemas.PERFORMANCE_ROWS)
        self.runs = BatchTable(spark, os.path.join(root, "runs"), T.StructType([T.StructField("run_id", T.LongType())]))


def start_dedupe(rows_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each distinct raw row once, however late it or its copy arrives.

    Copies belong to the same run, so a micro-batch is compared only with the
    stored rows of its own runs, read from the batches that hold them.
    """
    tables = DistinctRowTables(rows_stream.sparkSession, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        runs = batch.select("run_id").distinct()
        held = (tables.runs.with_batch_ids().where(F.col(BATCH) < batch_id).join(runs, "run_id", "left_semi"))
        stored = tables.rows.with_batch_ids().join(held, ["run_id", BATCH], "left_semi").select(*batch.columns)
        tables.rows.write(batch.subtract(stored), batch_id)
        tables.runs.write(runs, batch_id)

    return (rows_stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", os.path.join(root, "_checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).start())


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row that :func:`start_dedupe` stored under ``root``."""
    return DistinctRowTables(spark, root).rows.all_batches()


class PageIngestTables:
    def __init__(self, spark: SparkSession, root: str):
        card_fields = [T.StructField(n, T.StringType()) for n in extract.TIMETABLE_LAYOUT.field_names]
        self.rows = BatchTable(spark, os.path.join(root, "rows"), T.StructType(
            schemas.RAW_PAGE_ROWS.fields[:4] + card_fields))
        self.problems = BatchTable(spark, os.path.join(root, "problems"), PROBLEM_SCHEMA)


def start_page_ingest(pages_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Extract rows from every newly stored page exactly once.

    Pages may arrive in any order and twice; the stream remembers every
    ``page_id`` it has taken (state store) and drops repeats.
    """
    spark = pages_stream.sparkSession
    tables = PageIngestTables(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = extract.parse_pages(batch).persist()
        try:
            tables.rows.write(extract.page_cards(parsed), batch_id)
            tables.problems.write(extract.page_problems(parsed), batch_id)
        finally:
            parsed.unpersist()

    return (pages_stream.dropDuplicates(["page_id"]).writeStream.foreachBatch(process)
            .option("checkpointLocation", os.path.join(root, "_checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).start())


def page_rows(spark: SparkSession, root: str) -> DataFrame:
    return PageIngestTables(spark, root).rows.all_batches()


def page_problems(spark: SparkSession, root: str) -> DataFrame:
    return PageIngestTables(spark, root).problems.all_batches()

