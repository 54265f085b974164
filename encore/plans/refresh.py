"""The refresh cycle and the serving tables it publishes.

One refresh takes each venue's newest fetched pages to raw rows, typed
rows, alerts against the stored baseline and an outbox of messages, then
publishes the new timetable as the next baseline.  Comparing happens before
the baseline is replaced, and publishing happens last, after every other
output of the run is written.  All stage outputs are saved and replaced by run,
never appended to it, so a rerun after a stop writes the same data.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.labels import with_typed_labels
from encore.operators import changes, extract, routing, sending, snapshots
from encore.operators.snapshots import SUCCESS
from encore.schemas import ALERT_KEY, RAW_FIELDS
from encore.session import checkpoint_root, scratch_path
from encore.sources.serving import TABLE_SCHEMAS, ServingStore
from encore.sources.stages import RunStages
from encore.sources.tables import Tables

SERVING_COLUMNS = ["venue_id", "run_id", *RAW_FIELDS, "tickets_num", "min_price", "max_price"]


def unpublished_runs(fetch_runs: DataFrame, published: DataFrame) -> DataFrame:
    """Successful runs newer than the one published for their venue.

    Columns: run_id, venue_id, started_at.  Without a published run, all count.
    """
    times = fetch_runs.select("venue_id", "run_id", "started_at")
    last = (published.select("venue_id", "run_id").distinct().join(times, ["venue_id", "run_id"])
            .select("venue_id", F.struct("started_at", "run_id").alias("_last")))
    newer = F.col("_last").isNull() | (F.struct("started_at", "run_id") > F.col("_last"))
    return (fetch_runs.where(F.col("status") == SUCCESS).join(last, "venue_id", "left").where(newer)
            .select("run_id", "venue_id", "started_at"))


def runs_to_compare(parsed: DataFrame, candidates: DataFrame, published: DataFrame, every_run: bool) -> DataFrame:
    """Per venue, the candidates whose pages yield at least one card, or only the newest of them.

    Columns: venue_id, run_id, snapshot_seq, newest.  Numbers follow the time of
    the fetch.  They start at 2 where a published timetable, which counts as 1,
    comes before, else at 1.
    """
    with_cards = candidates.join(parsed.where(F.size("cards") > 0).select("run_id"), "run_id", "left_semi")
    order = Window.partitionBy("venue_id").orderBy("started_at", "run_id")
    ranked = with_cards.select("venue_id", "run_id", F.row_number().over(order).alias("_n"),
                               F.lead("run_id").over(order).isNull().alias("newest"))
    if not every_run:
        ranked = ranked.where("newest").withColumn("_n", F.lit(1))
    based = published.select("venue_id").distinct().withColumn("_base", F.lit(1))
    number = F.col("_n") + F.coalesce("_base", F.lit(0))
    return ranked.join(based, "venue_id", "left").select("venue_id", "run_id", number.cast("long").alias("snapshot_seq"),
                                                         "newest")


def skipped_runs(fetch_runs: DataFrame, timetable_pages: DataFrame, candidates: DataFrame, parsed: DataFrame,
                 compared: DataFrame) -> DataFrame:
    """Runs with stored pages that were not compared, each with the reason."""
    runs = fetch_runs.join(timetable_pages.select("run_id"), "run_id", "left_semi").join(
        compared.select("run_id"), "run_id", "left_anti")
    new = candidates.select("run_id", F.lit(True).alias("_new"))
    cards = parsed.groupBy("run_id").agg(F.sum(F.size("cards")).alias("_cards"))
    reason = (F.when(F.coalesce("status", F.lit("")) != SUCCESS, F.lit("not_successful"))
              .when(F.col("_new").isNull(), F.lit("not_newer")).when(F.col("_cards") > 0, F.lit("newer_run_taken"))
              .otherwise(F.lit("no_cards")))
    return (runs.join(new, "run_id", "left").join(cards, "run_id", "left")
            .select("venue_id", "run_id", reason.alias("reason")))


def skipped_venues(fetch_runs: DataFrame, compared: DataFrame, published: DataFrame) -> DataFrame:
    """Venues that this refresh cannot compare, each with the reason."""
    fresh = compared.select("venue_id").distinct().withColumn("_new", F.lit(True))
    based = published.select("venue_id").distinct().withColumn("_base", F.lit(True))
    return (fetch_runs.select("venue_id").distinct().join(fresh, "venue_id", "left").join(based, "venue_id", "left")
            .where(F.col("_new").isNull() | F.col("_base").isNull())
            .select("venue_id", F.when(F.col("_new").isNull(), F.lit("no_new_pages"))
                    .otherwise(F.lit("no_baseline")).alias("reason")))


def run_refresh(spark: SparkSession, base: str, stage_root: str, store: ServingStore,
                every_run: bool = False) -> dict[str, DataFrame]:
    """Run one refresh and publish it; returns what it wrote, read back.

    Per venue, the newest successful fetch with cards that is newer than the
    published one is compared with the published timetable.  With ``every_run``,
    as after an outage, all such fetches are compared, each with the one before
    it, which raises what the missed refreshes would have.  Written in this
    order: raw and normalized rows, alerts and outbox, each replacing what the
    same run wrote before; the reports of skipped venues and runs and of page problems; and
    last, in one commit, the new timetable and its alerts.  A refresh stopped
    before that commit can run again from the start, one that runs after it
    finds nothing new.  A venue without a published timetable raises no
    alerts.  Errors are never caught.
    """
    checkpoint_root(spark)
    t = Tables(spark, base)
    stages = RunStages(spark, stage_root)
    published = store.read("performances")
    candidates = unpublished_runs(t.fetch_runs, published)
    pages = t.timetable_pages.join(candidates.select("run_id"), "run_id", "left_semi")
    parsed = extract.parse_pages(pages).checkpoint()
    # One row per run; every stage below is limited to these runs.
    runs = runs_to_compare(parsed, candidates, published, every_run).checkpoint()

    cards = extract.page_cards(parsed).join(runs.select("run_id"), "run_id", "left_semi")
    # Cards equal in all text fields count once within a run.
    distinct = cards.groupBy("run_id", "venue_id", *RAW_FIELDS).agg(F.min("fetched_at").alias("fetched_at"))
    raw = stages.replace("raw", distinct.select("run_id", "venue_id", "fetched_at", *RAW_FIELDS), runs)
    rows = stages.replace("normalized", with_typed_labels(raw), runs)
    compared = ["venue_id", "run_id", "snapshot_seq", *ALERT_KEY, "tickets_num"]
    numbered = rows.join(runs.select("run_id", "snapshot_seq"), "run_id").select(*compared).unionByName(
        published.withColumn("snapshot_seq", F.lit(1).cast("long")).join(runs, "venue_id", "left_semi").select(*compared))
    found = changes.evaluate_consecutive(numbered, changes.default_rules())
    alerts = stages.replace("alerts", found.select("venue_id", "run_id", *ALERT_KEY, "message"), runs)
    messages = routing.outbox(routing.messages(routing.alert_details(alerts, rows)))
    outbox = routing.outbox(stages.replace_messages("outbox", messages, t.subscriptions, runs))
    reports = {"skipped": skipped_venues(t.fetch_runs, runs, published),
               "skipped_runs": skipped_runs(t.fetch_runs, t.timetable_pages, candidates, parsed, runs),
               "problems": extract.page_problems(parsed)}
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(os.path.join(stage_root, name))
        reports[name] = spark.read.schema(report.schema).parquet(os.path.join(stage_root, name))

    if not runs.isEmpty():
        publish(store, rows.join(runs.where("newest").select("run_id"), "run_id", "left_semi").select(*SERVING_COLUMNS), alerts)
    return {"raw": raw, "normalized": rows, "alerts": alerts, "outbox": outbox, **reports}


def _refresh_from_rows(spark: SparkSession, base: str, job: str, every_run: bool) -> dict[str, DataFrame]:
    """Publish each venue's newest accepted snapshot, then refresh from the stored pages."""
    t = Tables(spark, base)
    store = fresh_store(spark, job)
    publish(store, current_timetable(t.fetch_runs, t.performance_rows), store.read("alerts"))
    return run_refresh(spark, base, os.path.join(store.root, "stages"), store, every_run)


def refresh_cycle(spark: SparkSession, base: str) -> DataFrame:
    """The outbox of one refresh with the newest pages."""
    return _refresh_from_rows(spark, base, "refresh_cycle", every_run=False)["outbox"]


def catch_up_refreshes(spark: SparkSession, base: str) -> DataFrame:
    """The alerts of every stored fetch that no refresh has worked through."""
    return _refresh_from_rows(spark, base, "catch_up_refreshes", every_run=True)["alerts"]


def publish(store: ServingStore, timetable: DataFrame, alerts: DataFrame) -> int:
    """Replace the serving timetable and alerts of the venues in ``timetable``
    in one commit; other venues keep theirs."""
    venues = timetable.select("venue_id").distinct()
    keep_perf = store.read("performances").join(venues, "venue_id", "left_anti")
    keep_alerts = store.read("alerts").join(venues, "venue_id", "left_anti")
    return store.commit({
        "performances": keep_perf.unionByName(timetable.select(*keep_perf.columns)),
        "alerts": keep_alerts.unionByName(alerts.select(*keep_alerts.columns)),
    })


def current_timetable(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Typed distinct rows of each venue's newest accepted snapshot."""
    return snapshots.newest_snapshot_rows(fetch_runs, performance_rows).select(*SERVING_COLUMNS)


def fresh_store(spark: SparkSession, job: str) -> ServingStore:
    """An empty store of its own for one run of ``job``."""
    return ServingStore(spark, scratch_path(spark, os.path.join(job, uuid.uuid4().hex)))


def publish_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Publish the newest timetable and its alerts; returns what the serving
    performances table holds afterwards."""
    t = Tables(spark, base)
    store = fresh_store(spark, "publish_snapshot")
    store.create()
    publish(store, current_timetable(t.fetch_runs, t.performance_rows),
            changes.detect_alerts(t.fetch_runs, t.performance_rows, sort=False))
    return store.read("performances")


def reset(store: ServingStore) -> int:
    """Empty the serving timetable and alerts; users and subscriptions stay.
    The next refresh finds no baseline and raises no alerts."""
    spark = store.spark
    return store.commit({"performances": spark.createDataFrame([], TABLE_SCHEMAS["performances"]),
                         "alerts": spark.createDataFrame([], TABLE_SCHEMAS["alerts"])})


def reset_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Create and load the serving tables, reset them, and report row counts."""
    t = Tables(spark, base)
    store = fresh_store(spark, "reset_snapshots")
    store.create()
    store.commit({"users": t.bot_users, "subscriptions": t.subscriptions,
                  "performances": current_timetable(t.fetch_runs, t.performance_rows),
                  "alerts": changes.detect_alerts(t.fetch_runs, t.performance_rows, sort=False)})
    reset(store)
    return store.counts()


def read_serving_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Publish the newest timetable, then read it back as the baseline.

    The store is read by a parallel Parquet scan; a JDBC serving database is
    read the same way with :func:`encore.sources.jdbc.read_parallel` split on
    ``venue_id``.
    """
    t = Tables(spark, base)
    store = fresh_store(spark, "read_serving_baseline")
    store.create()
    publish(store, current_timetable(t.fetch_runs, t.performance_rows),
            changes.detect_alerts(t.fetch_runs, t.performance_rows, sort=False))
    return store.read("performances")


def prune_subscriptions(store: ServingStore, delivery_log: DataFrame) -> DataFrame:
    """Drop the stored subscriptions of chats that cannot be reached; returns them.

    The store keeps the version before, from which the dropped rows are read.
    """
    subscriptions = store.read("subscriptions")
    gone = sending.unreachable_chats(delivery_log)
    store.commit({"subscriptions": subscriptions.join(gone, "chat_id", "left_anti")})
    return subscriptions.join(gone, "chat_id").select("chat_id", "perf_name", "day_of_week", "refused_at")


def prune_unreachable_chats(spark: SparkSession, base: str) -> DataFrame:
    """Load the serving subscriptions and prune them by the sender's log."""
    t = Tables(spark, base)
    store = fresh_store(spark, "prune_unreachable_chats")
    store.commit({"subscriptions": t.subscriptions})
    return prune_subscriptions(store, t.delivery_log)
