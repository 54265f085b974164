"""Continuous jobs over a folder of tables, run until the input is drained.

Each job reads its table as a file stream, runs with an ``availableNow``
trigger under a fresh folder inside the session's shared checkpoint
folder, and returns its final output read back as a DataFrame.  The same
functions with a fixed folder and a ``processingTime`` trigger run the job
continuously; a restart with the same folder resumes from the checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from encore import schemas
from encore.operators import catalog, snapshots
from encore.session import scratch_path
from encore.sources.tables import Tables, table_path
from encore.streaming import alerts as alert_stream
from encore.streaming import ingest
from encore.streaming import requests as request_stream


def _root(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, os.path.join(job, uuid.uuid4().hex))


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` under ``base`` (a file, a folder or a glob of landing
    files) as a stream with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A brace glob names exactly this table and works for a single file too.
    return reader.parquet(table_path(base, "{" + name + "}"))


def run_alert_stream(spark: SparkSession, base: str, root: str | None = None,
                     with_outbox: bool = False, max_files: int | None = None) -> alert_stream.AlertStreamTables:
    """Drain the raw-row stream through the continuous alert job."""
    tables = alert_stream.AlertStreamTables(spark, root or _root(spark, "stream_alerts"))
    t = Tables(spark, base)
    subs = t.subscriptions if with_outbox else None
    query = alert_stream.start_alert_stream(table_stream(spark, base, "performance_rows", max_files),
                                            t.fetch_runs, tables, subs)
    query.awaitTermination()
    # The trigger drained every landed file, so runs still held are complete.
    alert_stream.flush_pending(spark, t.fetch_runs, tables, subs)
    return tables


def stream_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Final alerts of the continuous comparison over the whole table."""
    tables = run_alert_stream(spark, base)
    return tables.current(tables.alerts).select("venue_id", "run_id", "date", "time", "name", "message")


def stream_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Final outbox of the continuous alert job."""
    tables = run_alert_stream(spark, base, with_outbox=True)
    return tables.current(tables.outbox)


def venue_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per venue, the newest committed snapshot and the runs set aside."""
    return alert_stream.venue_freshness(run_alert_stream(spark, base))


def hourly_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts per fetch hour and kind, maintained from the alert stream."""
    return alert_stream.hourly_alert_counts(run_alert_stream(spark, base))


def stream_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows with typed labels, as a continuous job."""
    root = _root(spark, "stream_normalize")
    query = ingest.start_normalize(table_stream(spark, base, "performance_rows"), root)
    query.awaitTermination()
    return ingest.read_output(spark, root, ingest.NORMALIZED_SCHEMA)


def stream_dedupe_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows with repeated loads removed, as a continuous job."""
    root = _root(spark, "stream_dedupe_rows")
    query = ingest.start_dedupe(table_stream(spark, base, "performance_rows"), root)
    query.awaitTermination()
    return ingest.distinct_rows(spark, root)


def stream_page_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows extracted from every distinct page, exactly once."""
    root = _root(spark, "stream_page_ingest")
    query = ingest.start_page_ingest(table_stream(spark, base, "timetable_pages"), root)
    query.awaitTermination()
    return ingest.page_rows(spark, root)


def stream_bot_requests(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes of both request tables applied as they arrive."""
    t = Tables(spark, base)
    current = snapshots.newest_snapshot_rows(t.fetch_runs, t.performance_rows)
    titles = catalog.title_catalog(current)
    root = _root(spark, "stream_bot_requests")
    query = request_stream.start_request_stream(
        table_stream(spark, base, "registration_requests"), table_stream(spark, base, "subscription_requests"),
        t.bot_users, t.subscriptions, titles, root)
    query.awaitTermination()
    return request_stream.outcomes(spark, root).select("request_seq", "chat_id", "command", "status", "target")

