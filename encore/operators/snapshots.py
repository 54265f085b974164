"""Snapshots: which fetches count, their order, and their rows.

A snapshot is the set of distinct rows one successful fetch produced.  Each
venue's snapshots are numbered densely in time order (``snapshot_seq``), so
the previous snapshot of ``n`` is always ``n - 1`` of the same venue.  All
comparisons are equi-joins on ``(venue_id, snapshot_seq)`` and never need a
per-key "last value", which would miss shows that vanish and come back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.labels import with_typed_labels

SUCCESS = "success"


def all_present(cols: list[str]):
    """True when every column in ``cols`` is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def distinct_rows(performance_rows: DataFrame) -> DataFrame:
    """Rows that a repeated load wrote twice, once (all columns compared)."""
    return performance_rows.dropDuplicates()


def runs_with_rows(performance_rows: DataFrame) -> DataFrame:
    """Ids of runs holding at least one raw row.

    Reads the ``run_id`` column only and is combined map-side, so each task
    ships one row per run it saw, not its rows.
    """
    return performance_rows.select("run_id").distinct()


def accepted_runs(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """One row per usable fetch: status exactly 'success' and at least one row.

    ``snapshot_seq`` ranks the run among its venue's accepted runs by
    ``fetched_at`` then ``run_id``.  Columns: venue_id, snapshot_seq, run_id,
    fetched_at.  The window is per venue over its runs (one row per fetch),
    never over raw rows.
    """
    ok = (fetch_runs.where(F.col("status") == SUCCESS)
          .select("run_id", "venue_id", F.col("started_at").alias("fetched_at")))
    runs = ok.join(runs_with_rows(performance_rows), "run_id", "left_semi")
    order = Window.partitionBy("venue_id").orderBy("fetched_at", "run_id")
    return runs.select(
        "venue_id",
        F.row_number().over(order).cast("long").alias("snapshot_seq"),
        "run_id", "fetched_at",
    )


def accepted_snapshots(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Accepted runs with ``cards``, the number of distinct rows of the run.

    Columns: venue_id, snapshot_seq, run_id, fetched_at, cards.
    """
    acc = accepted_runs(fetch_runs, performance_rows)
    cards = snapshot_rows(acc, performance_rows, typed=False).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("cards"))
    return acc.join(cards, "run_id").select("venue_id", "snapshot_seq", "run_id", "fetched_at", "cards")


def with_newest(accepted: DataFrame) -> DataFrame:
    """Add ``newest_seq``, the venue's largest ``snapshot_seq``."""
    return accepted.withColumn("newest_seq", F.max("snapshot_seq").over(Window.partitionBy("venue_id")))


# Clustering of snapshot rows that every per-show step can reuse: the
# deduplication, per-snapshot key aggregates and per-show windows all group
# by a superset of these columns, so one shuffle serves them all.  One show
# of one venue holds at most one row per card and snapshot, so no cluster
# grows with the number of venues or titles.
SHOW_CLUSTER = ["venue_id", "date", "time", "name"]
#: A task gets about so many clustered rows.  Spark would size it by the compressed
#: bytes, and rows that repeat from snapshot to snapshot are compressed a hundredfold.
ROWS_PER_TASK = 100_000


def history_tasks(performance_rows: DataFrame) -> int:
    """How many tasks the rows of all snapshots are dealt to; counts them."""
    return performance_rows.count() // ROWS_PER_TASK + 1


def snapshot_rows(accepted: DataFrame, performance_rows: DataFrame, typed: bool = True,
                  cluster_by: list[str] | None = None) -> DataFrame:
    """The distinct rows of the given snapshots, tagged with their number.

    Adds ``snapshot_seq`` (and ``newest_seq`` when present in ``accepted``);
    with ``typed`` also the integer ticket count and prices.  With
    ``cluster_by`` the rows are hash-partitioned by those columns before the
    deduplication, so later steps grouped by a superset of them need no
    further shuffle; the raw rows are counted at once to choose the number of tasks.
    """
    tags = [c for c in ("run_id", "snapshot_seq", "newest_seq") if c in accepted.columns]
    # Select the runs first, then drop repeated rows of those runs only.  The runs,
    # a few numbers per fetch, are what is broadcast: the files of the raw rows are
    # compressed so well that Spark could take the rows for the smaller side.
    selected = performance_rows.join(F.broadcast(accepted.select(*tags)), "run_id")
    if cluster_by:
        selected = selected.repartition(history_tasks(performance_rows), *cluster_by)
    rows = distinct_rows(selected)
    return with_typed_labels(rows) if typed else rows


def newest_snapshot_rows(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Distinct typed rows of each venue's newest accepted snapshot."""
    acc = with_newest(accepted_runs(fetch_runs, performance_rows))
    current = acc.where(F.col("snapshot_seq") == F.col("newest_seq"))
    return snapshot_rows(current, performance_rows)


def snapshots_as_of(fetch_runs: DataFrame, performance_rows: DataFrame, moment) -> DataFrame:
    """Distinct typed rows of each venue's newest accepted snapshot fetched
    at or before ``moment`` (a timestamp literal or column)."""
    acc = accepted_runs(fetch_runs, performance_rows).where(F.col("fetched_at") <= F.lit(moment))
    acc = acc.withColumn("_last", F.max("snapshot_seq").over(Window.partitionBy("venue_id")))
    current = acc.where(F.col("snapshot_seq") == F.col("_last")).drop("_last")
    return snapshot_rows(current, performance_rows)


def show_states(snap_rows: DataFrame, key: list[str], sold_out_label: str) -> DataFrame:
    """Per venue, snapshot and key (all non-NULL): whether the show is sold
    out there, whether it is on sale, and its largest ticket count.

    A row is sold out when its count is 0 or its label is exactly the
    sold-out label; a key is sold out when all its rows are.
    """
    complete = snap_rows.where(all_present(key))
    row_sold = F.coalesce(F.col("tickets_num") == 0, F.lit(False)) | \
        F.coalesce(F.col("tickets") == F.lit(sold_out_label), F.lit(False))
    return complete.groupBy("venue_id", "snapshot_seq", *key).agg(
        F.min(row_sold).alias("sold_out"),
        F.max(F.coalesce(F.col("tickets_num") > 0, F.lit(False))).alias("on_sale"),
        F.max("tickets_num").alias("max_tickets"),
    )
