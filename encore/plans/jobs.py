"""Named jobs over a folder of the project's tables.

Each job takes ``(spark, base)``, where ``base`` is a folder holding the
tables as ``<name>.parquet``, and returns a DataFrame.

Jobs that land, raise, send or set aside something save it by run, under ``root``; a
run that is repeated replaces what is saved of it, never adds to it.
Without ``root`` they use a new folder in the shared checkpoint folder.  Jobs
that change the bot's tables commit them to a serving store.  All others are
lazy and write nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.labels import with_typed_labels
from encore.operators import (analytics, approx, arrival, booking, catalog, changes, extract, forecast, history, prices, quality,
                              requests, routing, sampling, sending, snapshots, spelling)
from encore.operators.addressing import SENT_AT
from encore.plans.bot import apply_bot_requests, save_outcomes, subscription_history
from encore.schemas import ALERT_KEY, RAW_FIELDS, SHOW_KEY
from encore.session import checkpoint_root, scratch_path
from encore.sources.pages import scan_saved_pages
from encore.sources.stages import RunStages
from encore.sources.tables import Tables


def save_runs(spark: SparkSession, job: str, root: str | None, runs: DataFrame, **tables: DataFrame) -> list[DataFrame]:
    """Make ``tables`` all that is saved of ``runs``; returns them as stored."""
    stages = RunStages(spark, root or scratch_path(spark, os.path.join(job, uuid.uuid4().hex)))
    return [stages.replace(name, rows, runs) for name, rows in tables.items()]


def save_messages(spark: SparkSession, job: str, root: str | None, runs: DataFrame, messages: DataFrame,
                  subscriptions: DataFrame) -> DataFrame:
    """Make ``messages`` to the followers in ``subscriptions`` the whole outbox of ``runs``; returns one row per chat."""
    stages = RunStages(spark, root or scratch_path(spark, os.path.join(job, uuid.uuid4().hex)))
    return stages.replace_messages("outbox", messages, subscriptions, runs)


def newest_runs(t: Tables) -> DataFrame:
    """The run of each venue's newest accepted snapshot."""
    acc = snapshots.with_newest(snapshots.accepted_runs(t.fetch_runs, t.performance_rows))
    return acc.where(F.col("snapshot_seq") == F.col("newest_seq")).select("run_id")


def accepted_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Each venue's usable fetches numbered in time order."""
    t = Tables(spark, base)
    return snapshots.accepted_snapshots(t.fetch_runs, t.performance_rows)


def normalize_snapshot(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every raw row with integer ticket count and min/max price appended."""
    raw = Tables(spark, base).performance_rows
    return save_runs(spark, "normalize_snapshot", root, raw.select("run_id").distinct(), normalized=with_typed_labels(raw))[0]


def detect_alerts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Alerts of each venue's newest snapshot against the previous one, sorted by show and message."""
    t = Tables(spark, base)
    alerts = changes.detect_alerts(t.fetch_runs, t.performance_rows, sort=False)
    saved = save_runs(spark, "detect_alerts", root, newest_runs(t), alerts=alerts)[0]
    return saved.orderBy(*ALERT_KEY, "message", "venue_id", "run_id")


def replay_alerts(spark: SparkSession, base: str) -> DataFrame:
    """All alerts that consecutive refreshes would have raised."""
    t = Tables(spark, base)
    return changes.replay_alerts(t.fetch_runs, t.performance_rows)


def snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """Shows added, removed, re-counted and re-priced between snapshots."""
    t = Tables(spark, base)
    return changes.snapshot_changes(t.fetch_runs, t.performance_rows)


def restock_events(spark: SparkSession, base: str) -> DataFrame:
    """Count rises from a positive number, which the ticket alerts ignore."""
    t = Tables(spark, base)
    return changes.restock_events(t.fetch_runs, t.performance_rows)


def price_change_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Shows whose price range changed between consecutive snapshots."""
    t = Tables(spark, base)
    return changes.price_change_alerts(t.fetch_runs, t.performance_rows)


def title_sales_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Estimated tickets sold per venue and title."""
    return changes.title_sales_velocity(snapshot_changes(spark, base))


# --- history -------------------------------------------------------------

def snapshot_history(spark: SparkSession, base: str) -> tuple[Tables, DataFrame, DataFrame]:
    """The tables, the accepted runs and the rows of all snapshots."""
    t = Tables(spark, base)
    acc = snapshots.accepted_runs(t.fetch_runs, t.performance_rows)
    return t, acc, snapshots.snapshot_rows(acc, t.performance_rows, cluster_by=snapshots.SHOW_CLUSTER)


def sellout_events(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot at which each show sold out."""
    _, acc, rows = snapshot_history(spark, base)
    return history.sellout_events(acc, history.key_states(rows))


def performance_lifetime(spark: SparkSession, base: str) -> DataFrame:
    """When each show was first listed, went on sale, sold out, was last seen."""
    _, acc, rows = snapshot_history(spark, base)
    return history.performance_lifetime(acc, history.key_states(rows))


def cancelled_performances(spark: SparkSession, base: str) -> DataFrame:
    """Shows that vanished while their day was still on the timetable."""
    _, acc, rows = snapshot_history(spark, base)
    return history.cancelled_performances(acc, rows, history.key_states(rows))


TIMETABLE_MOMENT = "2026-11-15 00:00:00"


def timetable_as_of(spark: SparkSession, base: str, moment: str = TIMETABLE_MOMENT) -> DataFrame:
    """Every venue's timetable as published at ``moment``."""
    t = Tables(spark, base)
    rows = snapshots.snapshots_as_of(t.fetch_runs, t.performance_rows,
                                     F.lit(moment).cast("timestamp_ntz"))
    return rows.select("venue_id", "snapshot_seq", "run_id", *RAW_FIELDS, "tickets_num", "min_price", "max_price")


# --- current timetable, catalog and subscriptions --------------------------

def _current(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t, snapshots.newest_snapshot_rows(t.fetch_runs, t.performance_rows)


def title_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Numbered list of the titles currently on any timetable."""
    _, current = _current(spark, base)
    return catalog.title_catalog(current)


def user_subscription_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each chat's numbered title and weekday lists."""
    return catalog.user_subscription_lists(Tables(spark, base).subscriptions)


def subscription_digest(spark: SparkSession, base: str) -> DataFrame:
    """The 'my subscriptions' text of every registered user."""
    t = Tables(spark, base)
    return catalog.subscription_digest(t.bot_users, catalog.user_subscription_lists(t.subscriptions))


def subscriber_counts_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Distinct chats following each title of the current catalog."""
    t, current = _current(spark, base)
    return catalog.subscriber_counts_by_title(catalog.title_catalog(current), t.subscriptions)


def stale_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Title subscriptions no current timetable lists."""
    t, current = _current(spark, base)
    return catalog.stale_subscriptions(current, t.subscriptions)


def orphan_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Subscriptions of chats that are not registered users."""
    t = Tables(spark, base)
    return catalog.orphan_subscriptions(t.bot_users, t.subscriptions)


def users_without_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Registered users who follow nothing."""
    t = Tables(spark, base)
    return catalog.users_without_subscriptions(t.bot_users, t.subscriptions)


def price_range_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Current cheapest and dearest price per title."""
    _, current = _current(spark, base)
    return analytics.price_range_by_title(current)


def weekday_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per weekday: current shows, sold-out shows, following chats."""
    t, current = _current(spark, base)
    return analytics.weekday_demand(current, t.subscriptions)


# --- routing ---------------------------------------------------------------

def newest_details(spark: SparkSession, base: str) -> tuple[Tables, DataFrame, DataFrame]:
    """The tables, the alerts of each venue's newest snapshot, and their detail rows."""
    t = Tables(spark, base)
    alerts = changes.detect_alerts(t.fetch_runs, t.performance_rows, sort=False)
    rows = changes.latest_pair_rows(t.fetch_runs, t.performance_rows)
    return t, alerts, routing.alert_details(alerts, rows.where(F.col("snapshot_seq") == F.col("newest_seq")))


def newest_deliveries(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The alerts of each venue's newest snapshot, and their deliveries."""
    t, alerts, details = newest_details(spark, base)
    return alerts, routing.route_deliveries(details, t.subscriptions)


def send_alerts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One ready-to-send message per alert and subscriber."""
    t, _, details = newest_details(spark, base)
    messages = routing.outbox(routing.messages(details))
    return routing.outbox(save_messages(spark, "send_alerts", root, newest_runs(t), messages, t.subscriptions))


def replay_deliveries(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every message that all refreshes would have sent, each to the chats subscribed at that time."""
    t = Tables(spark, base)
    acc = snapshots.accepted_runs(t.fetch_runs, t.performance_rows)
    rows = snapshots.snapshot_rows(acc, t.performance_rows, typed=False)
    details = routing.alert_details(changes.replay_over(acc, t.performance_rows).drop("snapshot_seq"), rows.drop("snapshot_seq", "fetched_at"))
    details = details.join(F.broadcast(acc.select("run_id", "snapshot_seq", F.col("fetched_at").alias(SENT_AT))), "run_id")
    messages = routing.messages(details, carry=["snapshot_seq", SENT_AT]).select(
        "venue_id", "snapshot_seq", "run_id", "route", "matched", "text", SENT_AT)
    sent = save_messages(spark, "replay_deliveries", root, acc.select("run_id"), messages, subscription_history(spark, base))
    return sent.select("venue_id", "snapshot_seq", "run_id", "chat_id", "route", "matched", "text")


def double_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Alert and chat pairs reached by both routes."""
    _, deliveries = newest_deliveries(spark, base)
    return routing.double_deliveries(deliveries)


def delivery_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Per refresh run: alerts, messages and chats reached."""
    alerts, deliveries = newest_deliveries(spark, base)
    return routing.delivery_fanout(alerts, deliveries)


def send_price_alerts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One ready-to-send message per changed price range and subscriber."""
    t, acc, rows = snapshot_history(spark, base)
    columns = ["route", "matched", *SHOW_KEY, *prices.PRICE_CHANGE, "text"]
    messages = routing.messages(prices.price_alerts(rows), carry=["snapshot_seq", "scene", *prices.PRICE_CHANGE]).select(
        "venue_id", "snapshot_seq", "run_id", *columns)
    sent = save_messages(spark, "send_price_alerts", root, acc.select("run_id"), messages, t.subscriptions)
    return sent.select("venue_id", "snapshot_seq", "run_id", "chat_id", *columns)


# --- sending -----------------------------------------------------------------

def resend_undelivered(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The messages that must still go out after failed or interrupted sending.

    Messages that are given up are saved beside them, with their last error.
    """
    log = Tables(spark, base).delivery_log
    states = sending.message_states(log)
    return save_runs(spark, "resend_undelivered", root, log.select("run_id").distinct(),
                  resend=sending.resend_undelivered(states), given_up=sending.given_up(states))[0]


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per refresh run: messages delivered, waiting and given up, and the wait."""
    t = Tables(spark, base)
    return sending.delivery_report(sending.message_states(t.delivery_log), t.fetch_runs)


# --- reports ---------------------------------------------------------------

def venue_daily_availability(spark: SparkSession, base: str) -> DataFrame:
    """Per venue and day: listed, on-sale and sold-out shows, tickets left."""
    t = Tables(spark, base)
    acc = snapshots.accepted_runs(t.fetch_runs, t.performance_rows)
    return analytics.venue_daily_availability(
        acc, lambda subset: snapshots.snapshot_rows(subset, t.performance_rows, cluster_by=snapshots.SHOW_CLUSTER))


def top_selling_titles(spark: SparkSession, base: str) -> DataFrame:
    """The twenty titles with the most estimated tickets sold."""
    return analytics.top_selling_titles(title_sales_velocity(spark, base))


def alert_volume_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per title and kind over the whole history."""
    return analytics.alert_volume_by_title(replay_alerts(spark, base))


def alert_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per venue and week: hours from fetch to the landing of alerting runs."""
    t = Tables(spark, base)
    acc = snapshots.accepted_runs(t.fetch_runs, t.performance_rows)
    alerts = changes.replay_over(acc, t.performance_rows)
    return analytics.alert_latency(alerts, acc, t.performance_rows)


def scene_capacity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per venue and scene: first ticket counts of its shows and sell-outs."""
    _, _, rows = snapshot_history(spark, base)
    return analytics.scene_capacity_profile(rows)


def venue_fetch_health(spark: SparkSession, base: str) -> DataFrame:
    """Per venue: fetch reliability and the longest gap between snapshots."""
    t = Tables(spark, base)
    acc = snapshots.accepted_runs(t.fetch_runs, t.performance_rows)
    return analytics.venue_fetch_health(t.fetch_runs, acc)


def venue_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per venue and month: how often and how far price ranges moved."""
    _, acc, rows = snapshot_history(spark, base)
    return prices.venue_price_drift(acc, rows)


def sale_openings(spark: SparkSession, base: str) -> DataFrame:
    """Per venue, weekday and hour: shows that went on sale then."""
    _, acc, rows = snapshot_history(spark, base)
    return history.sale_openings(acc, history.key_states(rows))


def false_sale_alerts(spark: SparkSession, base: str) -> DataFrame:
    """'Tickets appeared' alerts for shows that had been on sale all along."""
    t, acc, rows = snapshot_history(spark, base)
    alerts = changes.replay_over(acc, t.performance_rows, [changes.became_available()])
    return history.false_sale_alerts(alerts, history.key_states(rows))


def booking_curve(spark: SparkSession, base: str) -> DataFrame:
    """Per title: the share of tickets left so many days before the show."""
    _, acc, rows = snapshot_history(spark, base)
    return booking.booking_curve(acc, rows)


def backtest_low_stock(spark: SparkSession, base: str) -> DataFrame:
    """What the 'few tickets left' rule would have done with each threshold."""
    t, acc, rows = snapshot_history(spark, base)
    pairs = changes.paired_counts(t.fetch_runs, t.performance_rows, ["tickets_num"])
    return booking.backtest_low_stock(acc, pairs, history.key_states(rows))


# --- data quality ----------------------------------------------------------

def quarantine_bad_runs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Fetch runs that must not serve as snapshots, with the reason."""
    t = Tables(spark, base)
    bad = quality.quarantine_bad_runs(t.fetch_runs, t.performance_rows, t.timetable_pages)
    return save_runs(spark, "quarantine_bad_runs", root, t.fetch_runs.select("run_id"), quarantine=bad)[0]


def dedupe_raw_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw rows with their copy counts."""
    return quality.dedupe_raw_rows(Tables(spark, base).performance_rows)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Runs that landed after a later fetch of the same venue."""
    return quality.late_arrivals(Tables(spark, base).performance_rows)


def label_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Shapes of ticket and price labels."""
    return quality.label_patterns(Tables(spark, base).performance_rows)


def validate_raw_rows(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Raw rows with unusable key or calendar fields."""
    raw = Tables(spark, base).performance_rows
    return save_runs(spark, "validate_raw_rows", root, raw.select("run_id").distinct(), quarantine=quality.validate_raw_rows(raw))[0]


def duplicate_cards(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot keys held by several cards of one run."""
    return quality.duplicate_cards(Tables(spark, base).performance_rows)


# --- bot requests ------------------------------------------------------------

def register_users(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every registration request; saves the new users."""
    t = Tables(spark, base)
    users, outcomes = requests.register_users(t.bot_users, t.registration_requests)
    saved = save_outcomes(spark, "register_users", outcomes.withColumn("target", F.col("birthday").cast("string")), users=users)
    return saved.select("request_seq", "chat_id", "status", F.col("target").cast("date").alias("birthday"))


def subscribe_title(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every title-subscription request; saves the new subscriptions."""
    t, current = _current(spark, base)
    subscriptions, outcomes = requests.subscribe_title(t.bot_users, t.subscriptions, t.subscription_requests,
                                                       catalog.title_catalog(current))
    return save_outcomes(spark, "subscribe_title", outcomes, subscriptions=subscriptions)


def subscribe_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every weekday-subscription request; saves the new subscriptions."""
    t = Tables(spark, base)
    subscriptions, outcomes = requests.subscribe_weekday(t.bot_users, t.subscriptions, t.subscription_requests)
    return save_outcomes(spark, "subscribe_weekday", outcomes, subscriptions=subscriptions)


def unsubscribe_title(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every title-removal request; saves the new subscriptions."""
    t = Tables(spark, base)
    subscriptions, outcomes = requests.unsubscribe_title(t.subscriptions, t.subscription_requests)
    return save_outcomes(spark, "unsubscribe_title", outcomes, subscriptions=subscriptions)


def unsubscribe_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every weekday-removal request; saves the new subscriptions."""
    t = Tables(spark, base)
    subscriptions, outcomes = requests.unsubscribe_weekday(t.subscriptions, t.subscription_requests)
    return save_outcomes(spark, "unsubscribe_weekday", outcomes, subscriptions=subscriptions)


def subscription_churn(spark: SparkSession, base: str) -> DataFrame:
    """Per week: subscriptions added and removed by kind, chats changing."""
    t = Tables(spark, base)
    return analytics.subscription_churn(apply_bot_requests(spark, base), t.subscription_requests)


def title_follow_growth(spark: SparkSession, base: str) -> DataFrame:
    """Per title and week: chats that started and stopped following it."""
    t = Tables(spark, base)
    return analytics.title_follow_growth(apply_bot_requests(spark, base), t.subscription_requests)


def repeat_registrations(spark: SparkSession, base: str) -> DataFrame:
    """Chats that tried to register more than once."""
    t = Tables(spark, base)
    return requests.repeat_registrations(t.bot_users, t.registration_requests)


# --- page extraction -----------------------------------------------------------

def load_timetable(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One raw row per performance card of every distinct stored page.

    Pages that can't be parsed or have no cards are saved beside them, with the reason.
    """
    pages = Tables(spark, base).timetable_pages
    checkpoint_root(spark)
    parsed = extract.parse_pages(pages).checkpoint()
    return save_runs(spark, "load_timetable", root, pages.select("run_id").distinct(),
                  raw=extract.page_cards(parsed), problems=extract.page_problems(parsed))[0]


def load_saved_pages(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One raw row per performance card of every page saved under ``folder``.

    Pages that can't be parsed or have no cards are saved beside them, with the reason.
    """
    checkpoint_root(spark)
    parsed = extract.parse_each(scan_saved_pages(spark, folder)).drop("fetched_at").checkpoint()
    cards = parsed.select("page_id", "run_id", "venue_id", F.inline("cards"))
    return save_runs(spark, "load_saved_pages", root, parsed.select("run_id").distinct(),
                     raw=cards, problems=extract.page_problems(parsed))[0]


def page_extraction_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per page: day blocks, cards found, cards lacking name or tickets."""
    return extract.page_audit(extract.parse_pages(Tables(spark, base).timetable_pages))


def extract_custom_layout(spark: SparkSession, base: str) -> DataFrame:
    """Extraction with caller-given tags: nav blocks, li cards, first a."""
    layout = extract.custom_layout("nav", "li", "a")
    parsed = extract.parse_pages(Tables(spark, base).timetable_pages, layout)
    return extract.page_cards(parsed, layout).select("page_id", "run_id", "field")


# --- approximate reports, sampling and spelling groups --------------------------

def committed_deliveries(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Alerts and deliveries of every snapshot committed in arrival order
    (the final result of the continuous alert and delivery jobs)."""
    t = Tables(spark, base)
    committed = arrival.committed_snapshots(t.fetch_runs, t.performance_rows)
    alerts = changes.replay_over(committed, t.performance_rows)
    rows = snapshots.snapshot_rows(committed, t.performance_rows, typed=False)
    details = routing.alert_details(alerts.drop("snapshot_seq"), rows)
    return alerts, routing.route_deliveries(details, t.subscriptions)


def approx_reach_per_title(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct chats reached per title over the whole history
    (deliveries of every committed snapshot), from mergeable sketches of the
    followers rather than from the deliveries themselves."""
    t = Tables(spark, base)
    committed = arrival.committed_snapshots(t.fetch_runs, t.performance_rows)
    alerts = changes.replay_over(committed, t.performance_rows)
    rows = snapshots.snapshot_rows(committed, t.performance_rows, typed=False)
    details = routing.alert_details(alerts.drop("snapshot_seq"), rows)
    return approx.reach_per_title_from_sketches(details, t.subscriptions)


def approx_sellout_hours(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of hours from on sale to sold out, per title."""
    return approx.approx_sellout_hours(performance_lifetime(spark, base))


def approx_top_alert_titles(spark: SparkSession, base: str) -> DataFrame:
    """Titles with at least one percent of all alerts ever raised."""
    return approx.heavy_hitter_titles(replay_alerts(spark, base))


def approx_distinct_shows(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct shows each venue ever listed."""
    return approx.approx_distinct_shows(Tables(spark, base).performance_rows)


def sample_pages_for_review(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible five-percent sample of stored pages, every venue present."""
    return sampling.sample_pages(Tables(spark, base).timetable_pages)


def title_spelling_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of spellings under which one title appears."""
    checkpoint_root(spark)
    return spelling.title_spelling_groups(Tables(spark, base).performance_rows)


# --- forecasts -------------------------------------------------------------------

def sellout_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each show on sale sells out before it starts."""
    checkpoint_root(spark)
    t, acc, rows = snapshot_history(spark, base)
    return forecast.sellout_forecast(acc, rows, snapshots.history_tasks(t.performance_rows))


def ticket_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Tickets left per show on sale one, three and seven days ahead."""
    t, acc, rows = snapshot_history(spark, base)
    return forecast.ticket_demand_forecast(acc, rows, tasks=snapshots.history_tasks(t.performance_rows))
