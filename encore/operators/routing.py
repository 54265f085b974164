"""Routing alerts to subscribers and rendering one message per delivery.

Every alert is joined back to the rows of its own snapshot with equal
``(date, time, name)`` (the detail rows), then fanned out to the chats that
follow the row's title or its weekday, both compared ignoring case.  The
message text depends only on the detail row and the route, so it is
rendered before the fan-out.  Saved messages are kept apart from their followers (see
:mod:`encore.operators.addressing`).  Jobs that work on deliveries pair finished
messages with lists of followers, not with single ones.

Each detail row stands for two keys, its title and its weekday, and so does each
subscription; one join serves both routes.  Some keys are very common: there are only
seven weekdays, and a large share of all chats may follow one title.  The join
spreads them over tasks (see :func:`encore.operators.joins.grid_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import ROUTE_LABELS, delivery_text
from encore.operators.addressing import FOLLOWERS_IN_LIST, follower_lists
from encore.operators.joins import LEAST_WORK, grid_join
from encore.schemas import ALERT_KEY, RAW_FIELDS
from encore.session import checkpoint_root
from encore.sources.stages import one_per_chat


def alert_details(alerts: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Each alert with every row of its snapshot that has the same key.

    ``alerts``: venue_id, run_id, date, time, name, message.
    ``snapshot_rows``: venue_id, run_id and the nine raw fields, one row per
    distinct snapshot row.  NULL keys never match.
    """
    rows = snapshot_rows.select("venue_id", "run_id", *RAW_FIELDS)
    return alerts.join(rows, ["venue_id", "run_id", *ALERT_KEY], "inner")


def messages(details: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The two messages about each detail row: to the followers of its title and of its weekday.

    Returns venue_id, run_id, the alert's date, time, name and message, the columns
    of ``details`` that ``carry`` names, route, matched and text.
    """
    def way(route: str, matched: str) -> F.Column:
        text = delivery_text(F.lit(ROUTE_LABELS[route]), F.col(matched), F.col("message"))
        return F.struct(F.lit(route).alias("route"), F.col(matched).alias("matched"), text.alias("text"))

    keep = ["venue_id", "run_id", *ALERT_KEY, "message", *(carry or [])]
    ways = F.inline(F.array(way("title", "name"), way("weekday", "day_of_week")))
    return details.select(*keep, ways).where(F.col("matched").isNotNull())


def route_messages(details: DataFrame, subscriptions: DataFrame, carry: list[str] | None = None,
                   least: int = LEAST_WORK) -> DataFrame:
    """Pair each message about a detail row with the lists of its title and weekday subscribers.

    Returns venue_id, run_id, chat_ids, route, matched, text, plus the alert's
    date, time, name and message (callers project them away), ``followers`` (the
    subscriptions behind ``chat_ids``) and the columns of ``details`` that ``carry`` names.
    Keys with ``least`` rows and pairs may be split.

    The detail rows are counted before they are joined, so they are checkpointed
    first: the snapshots behind them are read once.
    """
    checkpoint_root(details.sparkSession)
    keyed = messages(details, carry).withColumn("_key", F.lower("matched")).checkpoint()
    joined = grid_join(keyed, follower_lists(subscriptions), ["route", "_key"], max(1, least // FOLLOWERS_IN_LIST))
    return joined.select("venue_id", "run_id", F.col("followers.chat_id").alias("chat_ids"), "route", "matched", "text",
                         *ALERT_KEY, "message", "followers", *(carry or []))


def route_deliveries(details: DataFrame, subscriptions: DataFrame, least: int = LEAST_WORK) -> DataFrame:
    """One row per message and chat, as :func:`route_messages` pairs them.

    A chat that follows both the title and the weekday gets both deliveries.
    """
    return one_per_chat(route_messages(details, subscriptions, least=least).drop("followers"))


def outbox(found: DataFrame) -> DataFrame:
    """The ready-to-send columns of deliveries, or of messages with or without their ``chat_ids``."""
    chats = [c for c in ("chat_ids", "chat_id") if c in found.columns][:1]
    return found.select("venue_id", "run_id", *chats, "route", "matched", "text")


def double_deliveries(deliveries: DataFrame) -> DataFrame:
    """Alert and chat pairs reached by both a title and a weekday route."""
    group = ["venue_id", "run_id", "chat_id", *ALERT_KEY, "message"]
    counted = deliveries.groupBy(*group).agg(
        F.count(F.when(F.col("route") == "title", 1)).alias("title_count"),
        F.count(F.when(F.col("route") == "weekday", 1)).alias("weekday_count"))
    return counted.where((F.col("title_count") > 0) & (F.col("weekday_count") > 0))


def delivery_fanout(alerts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per venue and run with alerts: alerts, deliveries, chats reached and the
    largest number of deliveries made from one alert's (date, time, name,
    message)."""
    per_alert = deliveries.groupBy("venue_id", "run_id", *ALERT_KEY, "message").agg(
        F.count(F.lit(1)).alias("_d"))
    per_run_alerts = alerts.groupBy("venue_id", "run_id").agg(F.count(F.lit(1)).alias("alerts"))
    per_run_deliveries = deliveries.groupBy("venue_id", "run_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("chat_id").alias("chats"))
    per_run_max = per_alert.groupBy("venue_id", "run_id").agg(F.max("_d").alias("max_per_alert"))
    out = (per_run_alerts.join(per_run_deliveries, ["venue_id", "run_id"], "left")
           .join(per_run_max, ["venue_id", "run_id"], "left"))
    return out.select(
        "venue_id", "run_id", "alerts",
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        F.coalesce("chats", F.lit(0)).cast("long").alias("chats"),
        F.coalesce("max_per_alert", F.lit(0)).cast("long").alias("max_per_alert"))
