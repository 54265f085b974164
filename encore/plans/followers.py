"""Jobs that answer and advise followers: bundled messages, welcomes, other dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import history, messages, offers, snapshots
from encore.plans import bot, jobs
from encore.plans.refresh import fresh_store
from encore.sources.serving import ServingStore
from encore.sources.tables import Tables


def bundle_messages(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each chat's messages of a refresh, joined into as few as the messaging service accepts.

    A text that reaches a chat by several ways is sent once.
    """
    bundle = ["venue_id", "run_id", "chat_id"]
    # Clustered by bundle, so finding repeats and joining texts share one shuffle.
    texts = jobs.newest_deliveries(spark, base)[1].select(*bundle, "date", "time", "text").repartition(*bundle)
    firsts = texts.groupBy(*bundle, "text").agg(F.min(F.struct("date", "time")).alias("_at")).select(*bundle, "_at.*", "text")
    runs = jobs.newest_runs(Tables(spark, base))
    return jobs.save_runs(spark, "bundle_messages", root, runs, outbox=messages.join_texts(firsts, bundle, ["date", "time"]))[0]


def welcome_messages(spark: SparkSession, base: str, store: ServingStore | None = None) -> DataFrame:
    """The shows that already had tickets when a chat subscribed to their title or weekday.

    Saves the messages that tell the chats; a repeated run replaces them.
    """
    t, store = Tables(spark, base), store or fresh_store(spark, "welcome_messages")
    acc = snapshots.accepted_runs(t.fetch_runs, t.performance_rows)
    rows = snapshots.snapshot_rows(acc, t.performance_rows)
    outcomes = bot.applied(spark, base, "welcome_requests")[1].read("outcomes")
    shows = offers.shows_for_new_subscriptions(acc, rows, outcomes, t.subscription_requests).checkpoint()
    lines = offers.welcome_lines(shows)
    store.commit({"welcome_messages": messages.join_texts(lines, ["request_seq", "chat_id"], ["place"], gap="\n")})
    return shows


def sellout_alternatives(spark: SparkSession, base: str) -> DataFrame:
    """For each show that sold out, the nearest other date of its title with tickets."""
    _, acc, rows = jobs.snapshot_history(spark, base)
    states = history.key_states(rows)
    return offers.sellout_alternatives(acc, history.sellout_events(acc, states), states)
