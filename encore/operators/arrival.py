"""Snapshots in arrival order: which runs a continuous comparison would use.

Rows land in ``loaded_at`` order and some runs land days late.  A job that
compares each arriving snapshot with the last committed one must set aside
a run whose fetch time is not later than the venue's newest snapshot so
far; otherwise an old timetable would replace a newer baseline.  This
module states that selection as a batch query (windows over one row per
run), so the continuous job and its batch equivalent agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.snapshots import SUCCESS


def arrivals(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Candidate runs (status 'success' with rows) with arrival order facts.

    A run is complete when its last row has landed, so runs are taken in
    order of their largest ``loaded_at``.  Columns: venue_id, run_id,
    fetched_at, landed (the run's first ``loaded_at``), set_aside (fetched
    no later than an earlier-completed candidate of the venue).  Only
    ``run_id`` and ``loaded_at`` are read, combined map-side per run.
    """
    per_run = performance_rows.groupBy("run_id").agg(
        F.min("loaded_at").alias("landed"), F.max("loaded_at").alias("_complete"))
    ok = (fetch_runs.where(F.col("status") == SUCCESS)
          .select("run_id", "venue_id", F.col("started_at").alias("fetched_at")))
    runs = ok.join(per_run, "run_id")
    earlier = (Window.partitionBy("venue_id").orderBy("_complete", "fetched_at", "run_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    newest_before = F.max("fetched_at").over(earlier)
    return (runs.withColumn("set_aside", F.coalesce(F.col("fetched_at") <= newest_before, F.lit(False)))
            .drop("_complete"))


def committed_snapshots(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Runs that are compared and committed in arrival order, numbered per
    venue like accepted snapshots (venue_id, snapshot_seq, run_id,
    fetched_at, landed)."""
    kept = arrivals(fetch_runs, performance_rows).where(~F.col("set_aside"))
    order = Window.partitionBy("venue_id").orderBy("fetched_at", "run_id")
    return kept.select("venue_id", F.row_number().over(order).cast("long").alias("snapshot_seq"),
                       "run_id", "fetched_at", "landed")
