"""Histories of shows, kept up to date snapshot by snapshot.

A history is stored in two tables: what the newest merged snapshot lists, and a log of
what ended before.  Merging further snapshots reads them and the first table, adds to
the log and replaces the first table, in one commit.  So its cost follows the new
snapshots, however long the history is, and a stopped job goes on at the first snapshot that isn't merged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import booking, changes, history, snapshots
from encore.operators.changes import unique_shows
from encore.plans.refresh import fresh_store
from encore.schemas import SHOW_KEY
from encore.sources.serving import ServingStore
from encore.sources.tables import Tables


def new_snapshots(merged: DataFrame, fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Accepted runs after each venue's last merged one, numbered on from it.

    A run that lands after a later fetch of its venue was merged is left out.
    """
    last = merged.select("venue_id", F.col("snapshot_seq").alias("_seq"), F.struct("fetched_at", "run_id").alias("_last"))
    runs = snapshots.accepted_runs(fetch_runs, performance_rows).join(last, "venue_id", "left")
    runs = runs.where(F.col("_last").isNull() | (F.struct("fetched_at", "run_id") > F.col("_last")))
    number = F.row_number().over(Window.partitionBy("venue_id").orderBy("fetched_at", "run_id")) + F.coalesce("_seq", F.lit(0))
    return runs.select("venue_id", number.cast("long").alias("snapshot_seq"), "run_id", "fetched_at")


def _merge(store: ServingStore, fetch_runs: DataFrame, performance_rows: DataFrame, standing: str, ended: str, values: list[str],
           carried: list[str], fold: Callable[[DataFrame, DataFrame], DataFrame], stands: str) -> None:
    """Fold new snapshots into the table ``standing`` and the log ``ended``.

    A show has ``values`` in each snapshot; ``carried`` are what is known of it from before.
    """
    merged = store.read("merged_snapshots")
    new = new_snapshots(merged, fetch_runs, performance_rows)
    venues = new.select("venue_id").distinct()
    # The last merged snapshot takes part again, as its shows are those that may go on.
    before = store.read(standing)
    times = merged.join(venues, "venue_id", "left_semi").unionByName(new).select("venue_id", "snapshot_seq", "fetched_at")
    rows = snapshots.snapshot_rows(new, performance_rows, cluster_by=snapshots.SHOW_CLUSTER)
    listed = before.join(merged.select("venue_id", "snapshot_seq"), "venue_id").join(venues, "venue_id", "left_semi")
    shows = unique_shows(rows, values).unionByName(
        listed.select("venue_id", "snapshot_seq", *SHOW_KEY, *values, *carried), allowMissingColumns=True)
    folded = fold(shows, times)
    last = F.max(F.struct("snapshot_seq", "run_id", "fetched_at")).alias("_last")
    store.commit({
        standing: before.join(venues, "venue_id", "left_anti").unionByName(folded.where(stands)),
        ended: folded.where(f"not ({stands})"),
        "merged_snapshots": merged.unionByName(new).groupBy("venue_id").agg(last).select("venue_id", "_last.*")})


def merge_versions(store: ServingStore, fetch_runs: DataFrame, performance_rows: DataFrame) -> None:
    """Merge all new snapshots into the versions of ticket labels and prices."""
    _merge(store, fetch_runs, performance_rows, "standing_versions", "ended_versions", ["tickets", "price", "tickets_num"],
           ["from_seq", "valid_from"], history.fold_versions, "valid_to is null")


def merge_current(store: ServingStore, fetch_runs: DataFrame, performance_rows: DataFrame) -> None:
    """Merge all new snapshots into the current row of each show."""
    _merge(store, fetch_runs, performance_rows, "listed_shows", "vanished_shows", history.SHOW_VALUES,
           ["first_seen"], history.fold_current, "listed")


def show_versions(store: ServingStore) -> DataFrame:
    """Every stored version of every show."""
    return store.read("ended_versions").unionByName(store.read("standing_versions"))


def current_shows(store: ServingStore) -> DataFrame:
    """One row per show ever seen."""
    return history.latest_of_each_show(store.read("vanished_shows").unionByName(store.read("listed_shows")))


def performance_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Versioned history of each show's ticket label and price."""
    t, store = Tables(spark, base), fresh_store(spark, "performance_history_scd2")
    merge_versions(store, t.fetch_runs, t.performance_rows)
    return show_versions(store)


def upsert_current_performances(spark: SparkSession, base: str) -> DataFrame:
    """One current row per show ever seen."""
    t, store = Tables(spark, base), fresh_store(spark, "upsert_current_performances")
    merge_current(store, t.fetch_runs, t.performance_rows)
    return current_shows(store)


def dashboard_cube(spark: SparkSession, base: str) -> DataFrame:
    """Shows, tickets left and tickets sold for any combination of venue, weekday, type and age rating.

    They are committed to the store as the dashboard's table.
    """
    t, store = Tables(spark, base), fresh_store(spark, "dashboard_cube")
    merge_current(store, t.fetch_runs, t.performance_rows)
    sales = changes.snapshot_changes(t.fetch_runs, t.performance_rows)
    store.commit({"dashboard": booking.dashboard_cube(current_shows(store), sales)})
    return store.read("dashboard")
