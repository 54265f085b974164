"""Continuous application of bot requests from both request tables.

Both tables are read as one stream, whose requests may arrive in any order.
The result is that of :func:`encore.operators.requests.apply_bot_requests`
over all requests in ``request_seq`` order.  All state belongs to one chat, so
a micro-batch treats each of its chats by itself:

* if the chat's requests are all newer than those applied before, they are
  applied on top of the chat's stored state;
* if one is older, the chat is replayed from its start with all its requests,
  and what the replay finds replaces the chat's stored state and outcomes;
* a request that was applied before is ignored.

State is stored as changes, so a micro-batch costs in proportion to its own
requests, not to the size of the tables:

* a batch stores the users it added, and the newest row of a chat counts;
* a batch stores the new subscription list of every chat it touched, plus
  those chats with their newest request (a chat whose list became empty has no
  rows); a chat's current list is the one stored by the newest batch that
  touched it, or its row in the initial table;
* a batch stores its requests, which are read again only for a late one;
* every ``COMPACT_AFTER_BATCHES`` batches the current tables are written as
  a new base, and reads take the newest base plus only later changes.

Every output is a partition of the batch id, so a replayed batch rewrites the
same partitions and a restart resumes with nothing lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.operators import requests as bulk
from encore.streaming.state import BATCH, BatchLog, BatchTable

OUTCOME_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("request_seq", T.LongType()), ("chat_id", T.LongType()), ("command", T.StringType()),
    ("status", T.StringType()), ("target", T.StringType())]])
TOUCHED_SCHEMA = T.StructType([T.StructField("chat_id", T.LongType()), T.StructField("last_seq", T.LongType())])

REGISTRATION = ["request_seq", "chat_id", "first_name", "nickname", "birthday_text", "sent_at"]
SUBSCRIPTION = ["request_seq", "chat_id", "command", "choice", "sent_at"]


def unify(registrations: DataFrame, subscriptions_requests: DataFrame) -> DataFrame:
    """Both request tables as one table with a ``_source`` column."""
    none = F.lit(None).cast("string")
    regs = registrations.select("request_seq", "chat_id", "first_name", "nickname", "birthday_text",
                                none.alias("command"), none.alias("choice"), "sent_at",
                                F.lit("registration").alias("_source"))
    subs = subscriptions_requests.select("request_seq", "chat_id", none.alias("first_name"),
                                         none.alias("nickname"), none.alias("birthday_text"), "command", "choice",
                                         "sent_at", F.lit("subscription").alias("_source"))
    return regs.unionByName(subs)


class RequestTables:
    def __init__(self, spark: SparkSession, root: str):
        empty = [spark.createDataFrame([], schemas.TABLES[name])
                 for name in ("registration_requests", "subscription_requests")]
        self.root = root
        self.outcomes = BatchTable(spark, os.path.join(root, "outcomes"), OUTCOME_SCHEMA)
        self.requests = BatchTable(spark, os.path.join(root, "requests"), unify(*empty).schema)
        self.added_users = BatchTable(spark, os.path.join(root, "added_users"), schemas.BOT_USERS)
        self.lists = BatchTable(spark, os.path.join(root, "lists"), schemas.SUBSCRIPTIONS)
        self.touched = BatchTable(spark, os.path.join(root, "touched"), TOUCHED_SCHEMA)
        self.batches = BatchLog(spark, os.path.join(root, "batches"))
        self.base_users = BatchTable(spark, os.path.join(root, "base_users"), schemas.BOT_USERS)
        self.base_subscriptions = BatchTable(spark, os.path.join(root, "base_subscriptions"),
                                             schemas.SUBSCRIPTIONS)
        self.base_touched = BatchTable(spark, os.path.join(root, "base_touched"), TOUCHED_SCHEMA)


# A new base of the user and subscription tables is written once this many
# batches have added changes since the last one, so reads never scan an
# ever-growing change log.
COMPACT_AFTER_BATCHES = 50


def _base_at(tables: RequestTables, upto: int | None) -> int | None:
    """The newest base written at or before batch ``upto``."""
    if upto is None:
        return None
    return tables.base_users.last_id_before(upto + 1)


def _changes(table: BatchTable, after: int | None, upto: int | None) -> DataFrame:
    rows = table.with_batch_ids()
    if upto is None:
        return rows.where(F.lit(False))
    rows = rows.where(F.col(BATCH) <= upto)
    return rows if after is None else rows.where(F.col(BATCH) > after)


def _of(rows: DataFrame, chats: DataFrame | None) -> DataFrame:
    return rows if chats is None else rows.join(chats, "chat_id", "left_semi")


def current_users(tables: RequestTables, users0: DataFrame, upto: int | None,
                  chats: DataFrame | None = None, base_upto: int | None = None) -> DataFrame:
    """Users after batch ``upto``, restricted to ``chats`` when given.

    The newest base (or the initial users), with the row of each chat that a
    later batch added or, after a late registration, replaced.  Bases are taken
    from batches up to ``base_upto`` (default ``upto``)."""
    cols = ["chat_id", "first_name", "nickname", "birthday"]
    base_id = _base_at(tables, upto if base_upto is None else base_upto)
    initial = _of((users0 if base_id is None else tables.base_users.at(base_id)).select(*cols), chats)
    later = (_of(_changes(tables.added_users, base_id, upto), chats)
             .groupBy("chat_id").agg(F.max_by(F.struct(*cols[1:]), BATCH).alias("_user"))
             .select("chat_id", "_user.*"))
    return initial.join(later, "chat_id", "left_anti").unionByName(later)


def current_subscriptions(tables: RequestTables, subs0: DataFrame, upto: int | None,
                          chats: DataFrame | None = None, base_upto: int | None = None) -> DataFrame:
    """Subscription rows after batch ``upto``, restricted to ``chats`` when given.

    Per chat, the list stored by the newest batch that touched it after the
    newest base, else the chat's rows of that base (or of the initial table).
    """
    cols = ["chat_id", "perf_name", "day_of_week"]
    base_id = _base_at(tables, upto if base_upto is None else base_upto)
    touched = _of(_changes(tables.touched, base_id, upto), chats)
    newest = touched.groupBy("chat_id").agg(F.max(BATCH).alias(BATCH))
    stored = tables.lists.with_batch_ids().join(newest, ["chat_id", BATCH], "left_semi").select(*cols)
    initial = _of((subs0 if base_id is None else tables.base_subscriptions.at(base_id)).select(*cols), chats)
    return initial.join(newest, "chat_id", "left_anti").unionByName(stored)


def newest_requests(tables: RequestTables, upto: int | None, chats: DataFrame | None = None,
                    base_upto: int | None = None) -> DataFrame:
    """The largest ``request_seq`` applied to each chat up to batch ``upto``, as ``last_seq``."""
    base_id = _base_at(tables, upto if base_upto is None else base_upto)
    rows = tables.base_touched.at(base_id).unionByName(_changes(tables.touched, base_id, upto).drop(BATCH))
    return _of(rows, chats).groupBy("chat_id").agg(F.max("last_seq").alias("last_seq"))


def compact(tables: RequestTables, users0: DataFrame, subs0: DataFrame, batch_id: int) -> None:
    """Write the tables as of ``batch_id`` as a new base.

    Built from bases of earlier batches only, so a retried batch never reads
    the base partition it is rewriting; users are written last, as their base
    marks all three as complete."""
    before = batch_id - 1
    tables.base_subscriptions.write(current_subscriptions(tables, subs0, batch_id, base_upto=before), batch_id)
    tables.base_touched.write(newest_requests(tables, batch_id, base_upto=before), batch_id)
    tables.base_users.write(current_users(tables, users0, batch_id, base_upto=before), batch_id)


def process_batch(batch: DataFrame, batch_id: int, users0: DataFrame, subs0: DataFrame,
                  catalog: DataFrame, tables: RequestTables,
                  compact_after: int = COMPACT_AFTER_BATCHES) -> None:
    prev = tables.batches.previous(batch_id)
    arrived = batch.dropDuplicates(["request_seq"]).persist()
    chats = arrived.select("chat_id").distinct()
    behind = (arrived.join(newest_requests(tables, prev, chats), "chat_id")
              .where(F.col("request_seq") <= F.col("last_seq")).select("chat_id", "request_seq").persist())
    held = [arrived, behind]
    try:
        fresh = todo = arrived
        users = current_users(tables, users0, prev, chats)
        subs = current_subscriptions(tables, subs0, prev, chats)
        if not behind.isEmpty():
            # Requests behind their chat's newest are repeats of applied ones, or late.
            applied = _of(_changes(tables.requests, None, prev).drop(BATCH), behind.select("chat_id").distinct()).persist()
            late = behind.join(applied, "request_seq", "left_anti").select("chat_id").distinct().persist()
            held += [applied, late]
            fresh = arrived.join(applied, "request_seq", "left_anti")
            todo = fresh.unionByName(_of(applied, late))
            users = users.join(late, "chat_id", "left_anti").unionByName(_of(users0.select(*users.columns), late))
            subs = subs.join(late, "chat_id", "left_anti").unionByName(_of(subs0.select(*subs.columns), late))
        todo, subs = todo.persist(), subs.persist()
        held += [todo, subs]
        regs = todo.where(F.col("_source") == "registration").select(*REGISTRATION)
        reqs = todo.where(F.col("_source") == "subscription").select(*SUBSCRIPTION)
        new_users, new_subs, outcomes = bulk.apply_bot_requests(users, subs, regs, reqs, catalog)
        touched = todo.groupBy("chat_id").agg(F.max("request_seq").alias("last_seq"))
        tables.requests.write(fresh, batch_id)
        tables.outcomes.write(outcomes, batch_id)
        tables.added_users.write(new_users.join(users.select("chat_id"), "chat_id", "left_anti"), batch_id)
        tables.lists.write(new_subs.join(touched, "chat_id", "left_semi"), batch_id)
        tables.touched.write(touched, batch_id)
        base_id = _base_at(tables, prev)
        since = batch_id if base_id is None else batch_id - base_id
        if since >= compact_after:
            # The base is read only by later batches, which find it through
            # the batch log once this batch has finished.
            compact(tables, users0, subs0, batch_id)
        tables.batches.finish(batch_id)
    finally:
        for rows in held:
            rows.unpersist()


def start_request_stream(registrations: DataFrame, subscription_requests: DataFrame, users: DataFrame,
                         subscriptions: DataFrame, catalog: DataFrame, root: str,
                         trigger: dict | None = None,
                         compact_after: int = COMPACT_AFTER_BATCHES) -> StreamingQuery:
    """Start applying both request streams on top of the given tables."""
    spark = registrations.sparkSession
    tables = RequestTables(spark, root)
    stream = unify(registrations, subscription_requests)
    return (stream.writeStream
            .foreachBatch(lambda df, bid: process_batch(df, bid, users, subscriptions, catalog, tables,
                                                        compact_after))
            .option("checkpointLocation", os.path.join(root, "_checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).start())


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per request: its outcome in the newest finished batch that applied it."""
    tables = RequestTables(spark, root)
    found = F.struct(*OUTCOME_SCHEMA.names[1:])
    return (_changes(tables.outcomes, None, tables.batches.previous(None))
            .groupBy("request_seq").agg(F.max_by(found, BATCH).alias("_outcome")).select("request_seq", "_outcome.*"))


def final_tables(spark: SparkSession, root: str, users0: DataFrame,
                 subs0: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users, subscriptions) after the newest finished batch, over the
    initial tables the stream started from."""
    t = RequestTables(spark, root)
    last = t.batches.previous(None)
    return current_users(t, users0, last), current_subscriptions(t, subs0, last)
