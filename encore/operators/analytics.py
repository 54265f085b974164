"""Dashboard and report aggregates over snapshots, alerts and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import AVAILABLE_MESSAGE
from encore.operators.history import key_states
from encore.schemas import ALERT_KEY


def alert_kind(message):
    """'available' for the tickets-appeared message, else 'low'."""
    return F.when(message == F.lit(AVAILABLE_MESSAGE), F.lit("available")).otherwise(F.lit("low"))


def venue_daily_availability(accepted: DataFrame, snap_rows_of) -> DataFrame:
    """Per venue and fetch day, the last snapshot's listed, on-sale and
    sold-out shows and the tickets left.

    ``snap_rows_of(accepted_subset)`` returns the typed distinct rows of the
    given snapshots, so only the chosen daily snapshots are read and joined.
    """
    day = F.to_date("fetched_at")
    order = Window.partitionBy("venue_id", "_day").orderBy(F.col("fetched_at").desc(), F.col("run_id").desc())
    daily = (accepted.withColumn("_day", day).withColumn("_r", F.row_number().over(order))
             .where(F.col("_r") == 1).drop("_r"))
    rows = snap_rows_of(daily)
    states = key_states(rows)
    per_snapshot = states.groupBy("venue_id", "snapshot_seq").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("on_sale"), 1)).alias("on_sale"),
        F.count(F.when(F.col("sold_out"), 1)).alias("sold_out"))
    left = rows.groupBy("venue_id", "snapshot_seq").agg(
        F.sum(F.coalesce("tickets_num", F.lit(0)).cast("long")).alias("tickets_left"))
    out = (daily.select("venue_id", "snapshot_seq", F.col("_day").alias("day"), "run_id")
           .join(left, ["venue_id", "snapshot_seq"], "left")
           .join(per_snapshot, ["venue_id", "snapshot_seq"], "left"))
    return out.select(
        "venue_id", "day", "run_id",
        F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
        F.coalesce("on_sale", F.lit(0)).cast("long").alias("on_sale"),
        F.coalesce("sold_out", F.lit(0)).cast("long").alias("sold_out"),
        F.coalesce("tickets_left", F.lit(0)).cast("long").alias("tickets_left"))


def top_selling_titles(velocity: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` titles by estimated tickets sold across venues.

    The limit is the report itself; Spark keeps a per-partition top list and
    merges those, so nothing but ``top`` rows per partition moves.
    """
    totals = velocity.groupBy("name").agg(
        F.sum("tickets_sold").alias("tickets_sold"), F.count(F.lit(1)).alias("venues"))
    best = totals.orderBy(F.col("tickets_sold").desc(), F.col("name").asc()).limit(top)
    order = Window.orderBy(F.col("tickets_sold").desc(), F.col("name").asc())
    return best.select(F.row_number().over(order).alias("rank"), "name", "tickets_sold", "venues")


def alert_volume_by_title(alerts: DataFrame) -> DataFrame:
    """Alerts per exact title and kind over the whole history."""
    return alerts.groupBy("name", alert_kind(F.col("message")).alias("kind")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("venue_id").alias("venues"))


def price_range_by_title(current_rows: DataFrame) -> DataFrame:
    """Cheapest and dearest current price per exact title."""
    return current_rows.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("min_price").alias("lowest"), F.max("max_price").alias("highest"),
        F.count(F.lit(1)).alias("shows"), F.count_distinct("venue_id").alias("venues"))


def weekday_demand(current_rows: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per weekday: current shows, sold-out shows and following chats."""
    states = key_states(current_rows).select("venue_id", *ALERT_KEY, "sold_out")
    days = (current_rows.where(F.col("day_of_week").isNotNull() & F.col("date").isNotNull()
                               & F.col("time").isNotNull() & F.col("name").isNotNull())
            .select(F.lower("day_of_week").alias("weekday"), "venue_id", *ALERT_KEY).distinct())
    shows = days.join(states, ["venue_id", *ALERT_KEY]).groupBy("weekday").agg(
        F.count(F.lit(1)).alias("shows"), F.count(F.when(F.col("sold_out"), 1)).alias("sold_out"))
    followers = (subscriptions.where(F.col("day_of_week").isNotNull())
                 .select(F.lower("day_of_week").alias("weekday"), "chat_id").distinct()
                 .groupBy("weekday").agg(F.count(F.lit(1)).alias("subscribers")))
    return (shows.join(followers, "weekday", "left")
            .select("weekday", "shows", "sold_out",
                    F.coalesce("subscribers", F.lit(0)).cast("long").alias("subscribers")))


def venue_fetch_health(fetch_runs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per venue: fetch counts by status, accepted snapshots, the longest gap
    between consecutive accepted snapshots and the newest accepted one."""
    runs = fetch_runs.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "success", 1)).alias("succeeded"),
        F.count(F.when(F.col("status") == "partial", 1)).alias("partial"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"))
    order = Window.partitionBy("venue_id").orderBy("snapshot_seq")
    gap_hours = (F.unix_micros(F.col("fetched_at").cast("timestamp"))
                 - F.unix_micros(F.lag("fetched_at").over(order).cast("timestamp"))) / F.lit(3.6e9)
    gaps = accepted.withColumn("_gap", gap_hours).groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.max("_gap").alias("longest_gap_hours"),
        F.max("fetched_at").alias("last_accepted"))
    return (runs.join(gaps, "venue_id", "left")
            .select("venue_id", "runs", "succeeded", "partial", "failed",
                    F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
                    "longest_gap_hours", "last_accepted"))


def alert_latency(alerts: DataFrame, accepted: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Per venue and week of fetch: how long after the fetch the alerting
    runs' rows had all landed, i.e. how stale alerts are when they can first
    be sent.

    ``alerts`` carry ``run_id``; ``accepted`` gives each run's ``fetched_at``.
    A run has landed when its last row has (largest ``loaded_at``), read per
    run with a map-side combined aggregate.  Columns: venue_id, week_start
    (Monday), runs (alerting runs), alerts, avg_hours (per alert), max_hours.
    """
    landed = performance_rows.groupBy("run_id").agg(F.max("loaded_at").alias("_landed"))
    per_run = (alerts.groupBy("venue_id", "run_id").agg(F.count(F.lit(1)).alias("_alerts"))
               .join(accepted.select("run_id", "fetched_at"), "run_id")
               .join(landed, "run_id"))
    hours = (F.unix_micros(F.col("_landed").cast("timestamp"))
             - F.unix_micros(F.col("fetched_at").cast("timestamp"))) / F.lit(3.6e9)
    week = F.to_date(F.date_trunc("week", F.col("fetched_at").cast("timestamp")))
    return (per_run.withColumn("_h", hours).groupBy("venue_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("_alerts").cast("long").alias("alerts"),
        (F.sum(F.col("_h") * F.col("_alerts")) / F.sum("_alerts")).alias("avg_hours"),
        F.max("_h").alias("max_hours")))


def scene_capacity_profile(snap_rows: DataFrame, sold_out_label: str = "Билетов нет") -> DataFrame:
    """Per venue and scene: how many tickets its shows start with and how many sell out.

    A show is (date, time, name) on one scene of one venue, all non-NULL.
    Per snapshot a show's count is the largest ticket count of its rows and
    it is sold out when all its rows are (count 0 or the sold-out label).
    Its first count is the count of the earliest snapshot that has one.
    Columns: venue_id, scene, shows, avg_first_count, max_first_count,
    sold_out_shows.  The per-show steps group by supersets of the rows'
    clustering, so only the final per-scene aggregate shuffles again.
    """
    key = ["venue_id", "date", "time", "name", "scene"]
    row_sold = F.coalesce(F.col("tickets_num") == 0, F.lit(False)) | \
        F.coalesce(F.col("tickets") == F.lit(sold_out_label), F.lit(False))
    per_snapshot = (snap_rows.where(F.col("date").isNotNull() & F.col("time").isNotNull()
                                    & F.col("name").isNotNull() & F.col("scene").isNotNull())
                    .groupBy(*key, "snapshot_seq")
                    .agg(F.max("tickets_num").alias("_count"), F.min(row_sold).alias("_sold_out")))
    counted_seq = F.when(F.col("_count").isNotNull(), F.col("snapshot_seq"))
    shows = per_snapshot.groupBy(*key).agg(
        F.min_by("_count", counted_seq).alias("_first"), F.max("_sold_out").alias("_ever_sold_out"))
    return shows.groupBy("venue_id", "scene").agg(
        F.count(F.lit(1)).alias("shows"), F.avg("_first").alias("avg_first_count"),
        F.max("_first").alias("max_first_count"),
        F.count(F.when(F.col("_ever_sold_out"), 1)).alias("sold_out_shows"))


def subscription_churn(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per week of request (Monday start): subscriptions added and removed by
    kind, and how many chats changed their lists.

    ``outcomes`` are the replayed outcomes of both request tables
    (request_seq, chat_id, command, status); ``requests`` give each
    request's ``sent_at``.  Columns: week_start, titles_added,
    titles_removed, weekdays_added, weekdays_removed, chats.
    """
    changed = outcomes.where(F.col("status").isin("added", "removed")
                             & F.col("command").isin("subscribe_perf", "subscribe_day", "delete_perf",
                                                     "delete_day"))
    sent = requests.dropDuplicates(["request_seq"]).select("request_seq", "sent_at")
    timed = changed.join(sent, "request_seq")
    week = F.to_date(F.date_trunc("week", F.col("sent_at").cast("timestamp")))

    def n(command):
        return F.count(F.when(F.col("command") == command, 1))

    return timed.groupBy(week.alias("week_start")).agg(
        n("subscribe_perf").alias("titles_added"), n("delete_perf").alias("titles_removed"),
        n("subscribe_day").alias("weekdays_added"), n("delete_day").alias("weekdays_removed"),
        F.count_distinct("chat_id").alias("chats"))


def title_follow_growth(outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per exact title and week of request (Monday start): chats that started
    following it, chats that stopped, and the net change.

    ``outcomes`` are replayed request outcomes (request_seq, command, status,
    target); ``requests`` give each request's ``sent_at``.  Columns: title,
    week_start, started, stopped, net.
    """
    moves = outcomes.where(
        ((F.col("command") == "subscribe_perf") & (F.col("status") == "added"))
        | ((F.col("command") == "delete_perf") & (F.col("status") == "removed")))
    sent = requests.dropDuplicates(["request_seq"]).select("request_seq", "sent_at")
    week = F.to_date(F.date_trunc("week", F.col("sent_at").cast("timestamp")))
    counted = moves.join(sent, "request_seq").groupBy(F.col("target").alias("title"), week.alias("week_start")).agg(
        F.count(F.when(F.col("command") == "subscribe_perf", 1)).alias("started"),
        F.count(F.when(F.col("command") == "delete_perf", 1)).alias("stopped"))
    return counted.withColumn("net", F.col("started") - F.col("stopped"))
