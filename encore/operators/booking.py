"""How tickets go over time: booking curves, and how early a 'few tickets' warning comes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.validation import show_day
from encore.operators.changes import unique_shows
from encore.operators.history import SOLD_OUT_LABEL
from encore.schemas import ALERT_KEY, SHOW_KEY

#: Warning thresholds that are compared.
THRESHOLDS = 100


def booking_curve(accepted: DataFrame, snap_rows: DataFrame) -> DataFrame:
    """Per title and number of days before the show: the share of tickets that is left.

    A show counts with its last count of a day; its largest count ever stands for a full
    house. Shows that never had tickets, and snapshots without a count, are left out.
    """
    times = F.broadcast(accepted.select("venue_id", "snapshot_seq", "fetched_at"))
    left = F.coalesce("tickets_num", F.when(F.col("tickets") == SOLD_OUT_LABEL, 0))
    counts = (unique_shows(snap_rows, ["tickets", "tickets_num"]).join(times, ["venue_id", "snapshot_seq"])
              .select("venue_id", *SHOW_KEY, "snapshot_seq", F.col("fetched_at").cast("date").alias("_seen"),
                      show_day(F.col("date"), F.col("fetched_at")).alias("_day"), left.alias("_left"))
              .where("_day is not null and _left is not null"))
    show = ["venue_id", *SHOW_KEY, "_day"]
    daily = counts.groupBy(*show, "_seen").agg(F.max_by("_left", "snapshot_seq").alias("_left"), F.max("_left").alias("_most"))
    full = daily.withColumn("_full", F.max("_most").over(Window.partitionBy(*show))).where("_full > 0")
    tickets = F.sum(F.col("_left").cast("long"))
    return full.groupBy("name", F.date_diff("_day", "_seen").alias("days_before")).agg(
        F.count("*").alias("shows"), tickets.alias("tickets_left"), (tickets / F.sum(F.col("_full").cast("long"))).alias("share_left"))


def _next_sellout(accepted: DataFrame, states: DataFrame) -> DataFrame:
    """For each show and snapshot, the microseconds until it next sells out (NULL: never does)."""
    timed = states.join(F.broadcast(accepted.select("venue_id", "snapshot_seq", "fetched_at")), ["venue_id", "snapshot_seq"])
    timed = timed.withColumn("_at", F.unix_micros(F.col("fetched_at").cast("timestamp")))
    order = Window.partitionBy("venue_id", *ALERT_KEY).orderBy("snapshot_seq")
    sells_out = (F.col("sold_out") & (F.lag("snapshot_seq").over(order) == F.col("snapshot_seq") - 1)
                 & ~F.lag("sold_out").over(order))
    later = order.rowsBetween(1, Window.unboundedFollowing)
    return (timed.withColumn("_out", F.when(sells_out, F.col("_at")))
            .select("venue_id", "snapshot_seq", *ALERT_KEY, (F.min("_out").over(later) - F.col("_at")).alias("_wait")))


def backtest_low_stock(accepted: DataFrame, pairs: DataFrame, states: DataFrame, thresholds: int = THRESHOLDS) -> DataFrame:
    """What the 'few tickets left' rule would have done with each threshold from 1 on.

    ``pairs`` holds each show's ticket counts in consecutive snapshots. Alerts come too late (``gone``),
    ``in_time`` before a sell-out, or without one.

    A pair fires at every threshold from its new count up to just below the old one. It is therefore counted
    at two places only, where it starts and where it stops to fire, and running sums give the rest.
    """
    before, after = F.col("tickets_num_before"), F.col("tickets_num_after")
    start = F.greatest(after, F.lit(1))
    fired = pairs.where(after.isNotNull() & (before > start) & (start <= thresholds)).join(
        _next_sellout(accepted, states), ["venue_id", "snapshot_seq", *ALERT_KEY])
    gone, wait = after == 0, F.col("_wait")
    measures = {"alerts": F.lit(1), "gone": gone.cast("int"), "in_time": (~gone & wait.isNotNull()).cast("int"),
                "_waits": F.when(~gone, wait)}
    edges = F.array(F.struct(start.alias("threshold"), F.lit(1).alias("_sign")), F.struct(before.alias("threshold"), F.lit(-1).alias("_sign")))
    steps = fired.select(*[c.alias(name) for name, c in measures.items()], F.inline(edges)).groupBy("threshold").agg(
        *[F.sum((F.coalesce(F.col(name), F.lit(0)) * F.col("_sign")).cast("decimal(28,0)")).alias(name) for name in measures])
    every = accepted.sparkSession.range(1, thresholds + 1).select(F.col("id").cast("int").alias("threshold"))
    up_to = Window.orderBy("threshold").rowsBetween(Window.unboundedPreceding, 0)
    totals = every.join(steps, "threshold", "left").select(
        "threshold", *[F.coalesce(F.sum(name).over(up_to), F.lit(0)).alias(name) for name in measures])
    counts = [F.col(name).cast("long").alias(name) for name in ("alerts", "gone", "in_time")]
    others = (F.col("alerts") - F.col("gone") - F.col("in_time")).cast("long").alias("no_sellout")
    hours = F.when(F.col("in_time") > 0, F.col("_waits").cast("double") / F.col("in_time").cast("double") / 3.6e9)
    return totals.select("threshold", *counts, others, hours.alias("mean_hours"))


#: What the dashboard can be broken down by.
DIMENSIONS = ["venue_id", "weekday", "type", "age"]


def dashboard_cube(shows: DataFrame, changes: DataFrame) -> DataFrame:
    """Shows, tickets left and tickets sold for every combination of venue, weekday, type and age rating.

    ``shows`` holds one current row per show, ``changes`` all changes between snapshots; a drop in a show's
    count is a sale. ``grouped_by`` names the dimensions that a row is broken down by; the others are NULL there.

    The shows are summed up by all four dimensions first; only these few sums go through the cube.
    """
    before, after = F.col("tickets_before"), F.col("tickets_after")
    key = ["venue_id", *SHOW_KEY]
    sold = changes.where((F.col("change") == "tickets_changed") & (after < before)).groupBy(*key).agg(
        F.sum((before - after).cast("long")).alias("_sold")).withColumnsRenamed({c: f"_{c}" for c in key})
    # A show may have no scene.
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "scene" else F.col(c) == F.col(f"_{c}") for c in key]
    out = F.coalesce(F.col("tickets_num") == 0, F.lit(False)) | F.coalesce(F.col("tickets") == SOLD_OUT_LABEL, F.lit(False))
    measures = {"shows": F.lit(1), "listed": F.col("listed").cast("int"), "sold_out": out.cast("int"),
                "tickets_left": F.when(F.col("listed"), F.col("tickets_num")), "tickets_sold": F.col("_sold")}
    sums = shows.join(sold, same, "left").withColumn("weekday", F.lower("day_of_week")).groupBy(*DIMENSIONS).agg(
        *[F.coalesce(F.sum(c.cast("long")), F.lit(0)).alias(name) for name, c in measures.items()])
    used = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    return sums.cube(*DIMENSIONS).agg(used.alias("grouped_by"), *[F.sum(name).alias(name) for name in measures]).select(
        "grouped_by", *DIMENSIONS, *measures)
