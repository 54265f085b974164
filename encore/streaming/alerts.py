"""Continuous alerts: compare each arriving snapshot with the one before it.

Raw rows arrive in landing order (``loaded_at``), and the rows of a run may be
spread over micro-batches, even with other runs between.  Every batch stores its rows, and
for each venue one record per run: when it landed, which batches hold its rows, and
which run it was compared with.  A batch lines up the runs of the venues it touches anew,
as a single batch over all rows would, and compares those runs again whose
rows, or whose predecessor, have changed.  Their new alerts and messages replace the earlier
ones: a run's record names the batch whose results count.  So any split of the
input gives the same final result.

A run whose last row is at the newest landing time may still grow and waits for the
next batch, which keeps most alerts from being revised.  When the input is
drained, :func:`flush_pending` takes what is still waiting.  Per venue, runs are taken in
the order in which they were complete; a run fetched no later than one before
it is set aside and compared with nothing.

Records, rows and results are found through the batch ids that the venues' progress and the
records name, never by looking through earlier batches.  Progress is
written after the results and counts once the batch has finished, and a repeated batch replaces
all that it wrote, so a restart neither drops nor repeats anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.functions.labels import ticket_count
from encore.operators import routing
from encore.operators.addressing import SENT_AT, timed_followers, to_followers
from encore.operators.analytics import alert_kind
from encore.operators.changes import TicketRule, default_rules, evaluate_rules
from encore.operators.snapshots import SUCCESS
from encore.schemas import ALERT_KEY, RAW_FIELDS
from encore.streaming.state import BATCH, BatchLog, BatchTable

S, L, TS, B = T.StringType(), T.LongType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


ALERT_SCHEMA = _schema(("venue_id", L), ("run_id", L), ("fetched_at", TS), ("date", S), ("time", S), ("name", S), ("message", S))
HOURLY_SCHEMA = _schema(("run_id", L), ("window_start", TS), ("kind", S), ("venue_id", L), ("alerts", L))
#: ``row_batches`` hold the run's rows.  ``changed``: rows have come since it was last lined up.
#: ``result_batch`` holds its alerts and messages; null while it has only waited.
RUN_SCHEMA = _schema(("venue_id", L), ("run_id", L), ("fetched_at", TS), ("landed", TS), ("complete", TS), ("row_batches", T.ArrayType(L)),
                     ("changed", B), ("set_aside", B), ("previous_run", L), ("result_batch", L))
#: ``run_batch`` holds the records of the venue's runs.
PROGRESS_SCHEMA = _schema(("venue_id", L), ("last_run_id", L), ("last_fetched_at", TS), ("last_landed", TS), ("set_aside", L),
                          ("waiting", B), ("run_batch", L))


class AlertStreamTables:
    """The tables of one continuous alert job under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.rows = BatchTable(spark, os.path.join(root, "rows"), schemas.PERFORMANCE_ROWS)
        self.runs = BatchTable(spark, os.path.join(root, "runs"), RUN_SCHEMA)
        self.alerts = BatchTable(spark, os.path.join(root, "alerts"), ALERT_SCHEMA)
        self.outbox = BatchTable(spark, os.path.join(root, "outbox"), schemas.MESSAGES)
        self.followers = BatchTable(spark, os.path.join(root, "followers"), schemas.FOLLOWERS)
        self.hourly = BatchTable(spark, os.path.join(root, "hourly"), HOURLY_SCHEMA)
        self.progress = BatchTable(spark, os.path.join(root, "progress"), PROGRESS_SCHEMA)
        self.batches = BatchLog(spark, os.path.join(root, "batches"))

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")

    def records(self, progress: DataFrame) -> DataFrame:
        """The records of the runs of all venues in ``progress``."""
        pointers = progress.select("venue_id", F.col("run_batch").alias(BATCH)).where(F.col(BATCH).isNotNull())
        batches = [row[0] for row in pointers.select(BATCH).distinct().collect()]
        return self.runs.of(batches).join(pointers, ["venue_id", BATCH], "left_semi").drop(BATCH)

    def current_runs(self) -> DataFrame:
        """One record per run seen so far; ``set_aside`` marks those that came too late."""
        return self.records(self.progress.at(self.batches.previous(None)))

    def current(self, results: BatchTable) -> DataFrame:
        """The rows of ``alerts``, ``outbox`` or ``hourly`` that no later batch has replaced.

        Of the outbox, one row per message and chat.
        """
        counted = self.current_runs().select("run_id", F.col("result_batch").alias(BATCH))
        rows = results.with_batch_ids().join(counted, ["run_id", BATCH], "left_semi")
        if results is self.outbox:
            untimed = rows.withColumn(SENT_AT, F.lit(None).cast("timestamp_ntz"))
            return routing.outbox(to_followers(untimed, self.followers.with_batch_ids(), (BATCH,)))
        return rows.select(*results.schema.names)


def _line_up(runs: DataFrame, batch_id: int) -> DataFrame:
    """Decide for each run whether it is set aside and which run comes before it.

    Runs whose result must be worked out again get this batch as ``result_batch``.
    """
    earlier = (Window.partitionBy("venue_id").orderBy("complete", "fetched_at", "run_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    late = F.coalesce(F.col("fetched_at") <= F.max("fetched_at").over(earlier), F.lit(False))
    runs = runs.withColumn("_late", late)
    # Set-aside runs are lined up apart, so the one before a kept run is a kept run.
    order = Window.partitionBy("venue_id", "_late").orderBy("fetched_at", "run_id")
    kept = ~F.col("_late")
    runs = (runs.withColumn("_previous", F.when(kept, F.lag("run_id").over(order)))
            .withColumn("_moved", F.when(kept, F.lag("changed").over(order))))
    again = (F.col("changed") | F.coalesce("_moved", F.lit(False)) | ~F.col("set_aside").eqNullSafe(F.col("_late"))
             | ~F.col("previous_run").eqNullSafe(F.col("_previous")))
    return runs.select("venue_id", "run_id", "fetched_at", "landed", "complete", "row_batches", F.lit(False).alias("changed"),
                       F.col("_late").alias("set_aside"), F.col("_previous").alias("previous_run"),
                       F.when(again, F.lit(batch_id)).otherwise(F.col("result_batch")).cast("long").alias("result_batch"))


def _snapshots(tables: AlertStreamTables, runs: DataFrame) -> DataFrame:
    """The distinct rows of ``runs`` (run_id, row_batches), from whichever batches they came in."""
    batches = [row[0] for row in runs.select(F.explode("row_batches")).distinct().collect()]
    rows = tables.rows.of(batches).drop(BATCH).join(runs.select("run_id").distinct(), "run_id", "left_semi")
    return rows.dropDuplicates().withColumn("tickets_num", ticket_count(F.col("tickets")))


def process_batch(batch: DataFrame, batch_id: int, fetch_runs: DataFrame, tables: AlertStreamTables,
                  subscriptions: DataFrame | None = None, rules: list[TicketRule] | None = None,
                  flush: bool = False) -> None:
    """Store the rows of one micro-batch and bring the results of the runs they affect up to date."""
    tables.rows.write(batch, batch_id)
    landed = tables.rows.at(batch_id).groupBy("run_id").agg(F.min("loaded_at").alias("landed"), F.max("loaded_at").alias("complete"))
    arrived = (fetch_runs.where(F.col("status") == SUCCESS).select("venue_id", "run_id", F.col("started_at").alias("fetched_at"))
               .join(landed, "run_id")
               .select("*", F.array(F.lit(batch_id).cast("long")).alias("row_batches"), F.lit(True).alias("changed")))

    # Micro-batches are numbered without gaps.
    progress = tables.progress.at(batch_id - 1 if batch_id else None)
    venues = arrived.select("venue_id").union(progress.where("waiting").select("venue_id")).distinct()
    known = tables.records(progress.join(venues, "venue_id", "left_semi"))
    runs = (known.unionByName(arrived, allowMissingColumns=True).groupBy("venue_id", "run_id", "fetched_at").agg(
        F.min("landed").alias("landed"), F.max("complete").alias("complete"),
        F.array_distinct(F.flatten(F.collect_list("row_batches"))).alias("row_batches"), F.max("changed").alias("changed"),
        F.max("set_aside").alias("set_aside"), F.max("previous_run").alias("previous_run"), F.max("result_batch").alias("result_batch")))
    if not flush:
        # Text, so that no time zone can shift the newest landing time.
        newest = tables.rows.at(batch_id).agg(F.max("loaded_at").cast("string")).first()[0]
        complete = F.col("result_batch").isNotNull() | F.coalesce(F.col("complete") < F.lit(newest).cast("timestamp_ntz"), F.lit(False))
        tables.runs.write(_line_up(runs.where(complete), batch_id).unionByName(runs.where(~complete)), batch_id)
    else:
        tables.runs.write(_line_up(runs, batch_id), batch_id)
    records = tables.runs.at(batch_id)

    compared = records.where((F.col("result_batch") == batch_id) & F.col("previous_run").isNotNull())
    before = compared.select(F.col("previous_run").alias("run_id"), F.col("run_id").alias("_next"))
    needed = records.join(compared.select("run_id").union(before.select("run_id")).distinct(), "run_id", "left_semi")
    rows = _snapshots(tables, needed).persist()
    try:
        new = rows.join(compared.select("run_id", F.col("fetched_at").alias("_at")), "run_id")
        old = rows.join(before, "run_id").select(F.col("_next").alias("run_id"), *ALERT_KEY, "tickets_num")
        found = evaluate_rules(new.select("venue_id", "run_id", "_at", *ALERT_KEY, "tickets_num"), old, ["run_id"], rules or default_rules())
        tables.alerts.write(found.withColumnRenamed("_at", "fetched_at"), batch_id)
        alerts = tables.alerts.at(batch_id)
        hour = F.date_trunc("hour", F.col("fetched_at").cast("timestamp")).cast("timestamp_ntz")
        tables.hourly.write(alerts.groupBy("run_id", hour.alias("window_start"), alert_kind(F.col("message")).alias("kind"), "venue_id")
                            .agg(F.count("*").alias("alerts")), batch_id)
        if subscriptions is not None:
            details = routing.alert_details(alerts.drop("fetched_at"), new.select("venue_id", "run_id", *RAW_FIELDS))
            tables.outbox.write(routing.outbox(routing.messages(details)), batch_id)
            # Only of the titles and weekdays that this batch has messages about.
            about = tables.outbox.at(batch_id).select("route", F.lower("matched").alias("_key")).distinct()
            tables.followers.write(timed_followers(subscriptions).join(about, ["route", "_key"], "left_semi"), batch_id)
    finally:
        rows.unpersist()

    kept = F.col("result_batch").isNotNull() & ~F.col("set_aside")
    last = F.max(F.when(kept, F.struct("fetched_at", "run_id", "landed")))
    moved = records.groupBy("venue_id").agg(last.alias("_last"), F.count_if("set_aside").alias("set_aside"), F.max("changed").alias("waiting"))
    moved = moved.select("venue_id", F.col("_last.run_id").alias("last_run_id"), F.col("_last.fetched_at").alias("last_fetched_at"),
                         F.col("_last.landed").alias("last_landed"), "set_aside", "waiting", F.lit(batch_id).cast("long").alias("run_batch"))
    tables.progress.write(progress.join(venues, "venue_id", "left_anti").unionByName(moved), batch_id)
    # Written last: the batch counts as finished only when all its outputs are.
    tables.batches.finish(batch_id)


def start_alert_stream(rows_stream: DataFrame, fetch_runs: DataFrame, tables: AlertStreamTables,
                       subscriptions: DataFrame | None = None, rules: list[TicketRule] | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the continuous alert job over a stream of raw rows."""
    writer = (rows_stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, fetch_runs, tables, subscriptions, rules))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def flush_pending(spark: SparkSession, fetch_runs: DataFrame, tables: AlertStreamTables,
                  subscriptions: DataFrame | None = None, rules: list[TicketRule] | None = None) -> None:
    """Take the runs that still wait once the input is known to be drained.

    Runs as the batch after the newest committed one.  If the stream later
    resumes with new rows, its next micro-batch has that same id: it reads
    the state from before this flush and replaces every output of the flush, so
    nothing is lost or repeated.
    """
    last = tables.batches.previous(None)
    if last is None or tables.progress.at(last).where("waiting").isEmpty():
        return
    empty = spark.createDataFrame([], schemas.PERFORMANCE_ROWS)
    process_batch(empty, last + 1, fetch_runs, tables, subscriptions, rules, flush=True)


def venue_freshness(tables: AlertStreamTables) -> DataFrame:
    """Per venue with a compared snapshot: the newest one and set-aside count."""
    return (tables.progress.at(tables.batches.previous(None)).where(F.col("last_run_id").isNotNull())
            .select("venue_id", "last_run_id", "last_fetched_at", "last_landed", "set_aside"))


def hourly_alert_counts(tables: AlertStreamTables) -> DataFrame:
    """Alerts per one-hour window of fetch time and kind, with distinct venues,
    merged from the per-run counts the job keeps up to date."""
    return tables.current(tables.hourly).groupBy("window_start", "kind").agg(
        F.sum("alerts").cast("long").alias("alerts"), F.count_distinct("venue_id").alias("venues"))
