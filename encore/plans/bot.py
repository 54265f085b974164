"""The chat bot's tables: users, subscriptions, outcomes and their history.

Requests are applied in batches.  Each batch changes all tables in one commit of the
serving store, and the outcomes tell how far the requests are applied.  So a
job that was stopped goes on behind the last applied request and ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalog, requests, snapshots
from encore.plans.refresh import fresh_store
from encore.session import checkpoint_root
from encore.sources.serving import ServingStore
from encore.sources.tables import Tables


def apply_new_requests(store: ServingStore, registrations: DataFrame, commands: DataFrame, titles: DataFrame) -> None:
    """Apply every request behind the last applied one and save what it changes.

    ``registrations`` and ``commands`` are the bot's two request tables, ``titles`` its catalog.
    """
    done = store.read("outcomes").agg(F.max("request_seq")).first()[0]
    if done is not None:
        registrations, commands = (r.where(F.col("request_seq") > done) for r in (registrations, commands))
    checkpoint_root(store.spark)
    standing = store.read("subscriptions")
    users, _, outcomes = requests.apply_bot_requests(store.read("users"), standing, registrations, commands, titles)
    # Replayed once; the tables follow from the outcomes.
    outcomes = outcomes.checkpoint()
    history = requests.subscription_history(standing, commands, outcomes)
    ended = F.col("removed_by").isNotNull()
    store.commit({"users": users, "subscriptions": history.where(~ended), "ended_subscriptions": history.where(ended),
                  "outcomes": outcomes})


def subscription_rows(store: ServingStore) -> DataFrame:
    """Every row the stored subscription table ever held, with the time it stood."""
    return store.read("ended_subscriptions").unionByName(store.read("subscriptions"), allowMissingColumns=True)


def applied(spark: SparkSession, base: str, job: str) -> tuple[Tables, ServingStore]:
    """The tables, and a store that holds their users and subscriptions after all requests."""
    t, store = Tables(spark, base), fresh_store(spark, job)
    store.commit({"users": t.bot_users, "subscriptions": t.subscriptions})
    titles = catalog.title_catalog(snapshots.newest_snapshot_rows(t.fetch_runs, t.performance_rows))
    apply_new_requests(store, t.registration_requests, t.subscription_requests, titles)
    return t, store


def save_outcomes(spark: SparkSession, job: str, outcomes: DataFrame, **tables: DataFrame) -> DataFrame:
    """Commit changed tables together with the outcomes of their requests; returns the outcomes as stored."""
    store = fresh_store(spark, job)
    store.commit({**tables, "outcomes": outcomes})
    return store.read("outcomes").drop("command")


def apply_bot_requests(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every request of both tables, replayed in order."""
    return applied(spark, base, "apply_bot_requests")[1].read("outcomes")


def subscription_history(spark: SparkSession, base: str) -> DataFrame:
    """Who followed what from when until when, as the bot's requests changed it."""
    return subscription_rows(applied(spark, base, "subscription_history")[1])
