"""Bulk application of the bot's registration and subscription requests.

The bot applies one request at a time.  Here a whole table of requests is
applied at once and every request gets exactly one outcome:

* the bulk operators (``register_users``, ``subscribe_*``, ``unsubscribe_*``)
  resolve positions against the input state and settle repeats in
  ``request_seq`` order with aggregates, so they need no per-chat buffering;
* ``apply_bot_requests`` replays both request tables in one order, each
  request seeing all earlier ones.  Only removals by list position depend on
  the state left by earlier requests; those are replayed per chat and list
  kind over data sorted by ``request_seq``, streaming through each task
  with one chat's list in memory at a time.
"""

from __future__ import annotations

import datetime as dt
from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import WEEKDAYS, weekday_name
from encore.functions.validation import parse_birthday, parse_choice
from encore.operators.catalog import user_subscription_lists
from encore.session import ship_package

AS_OF = dt.date(2026, 12, 31)

SUBSCRIBE_TITLE = "subscribe_perf"
SUBSCRIBE_WEEKDAY = "subscribe_day"
REMOVE_TITLE = "delete_perf"
REMOVE_WEEKDAY = "delete_day"
REGISTER = "register"

MAX_INT = 2147483647


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests once each: rows with equal ``request_seq`` are copies."""
    return requests.dropDuplicates(["request_seq"])


def _known(users: DataFrame) -> DataFrame:
    return users.select("chat_id").distinct().withColumn("_known", F.lit(True))


def _position(choice) -> F.Column:
    n = parse_choice(choice)
    return F.when(n <= F.lit(MAX_INT), n.cast("int"))


# --- registration -----------------------------------------------------------

def registration_outcomes(users: DataFrame, requests: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Status of every distinct registration request.

    'invalid' when the birthday is not valid; 'duplicate' when the chat is a
    user already or registered by an earlier valid request; else 'added'.
    Columns: request_seq, chat_id, status, birthday, first_name, nickname.
    """
    reqs = distinct_requests(requests).withColumn("_birthday", parse_birthday(F.col("birthday_text"), as_of))
    first_valid = (reqs.where(F.col("_birthday").isNotNull())
                   .groupBy("chat_id").agg(F.min("request_seq").alias("_first")))
    flagged = reqs.join(first_valid, "chat_id", "left").join(_known(users), "chat_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    status = (F.when(F.col("_birthday").isNull(), F.lit("invalid"))
              .when(known | (F.col("request_seq") != F.col("_first")), F.lit("duplicate"))
              .otherwise(F.lit("added")))
    return flagged.select(
        "request_seq", "chat_id", status.alias("status"),
        F.when(status == "added", F.col("_birthday")).alias("birthday"), "first_name", "nickname")


def register_users(users: DataFrame, requests: DataFrame, as_of: dt.date = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Apply registrations; returns (new users, outcomes).

    Existing users never change; each chat's first valid request adds it.
    """
    outcomes = registration_outcomes(users, requests, as_of)
    added = outcomes.where(F.col("status") == "added").select("chat_id", "first_name", "nickname", "birthday")
    new_users = users.select("chat_id", "first_name", "nickname", "birthday").unionByName(added)
    return new_users, outcomes.select("request_seq", "chat_id", "status", "birthday")


# --- bulk subscribe -----------------------------------------------------------

def _subscribe(users: DataFrame, subscriptions: DataFrame, requests: DataFrame, command: str,
               resolve, column: str) -> tuple[DataFrame, DataFrame]:
    reqs = distinct_requests(requests.where(F.col("command") == command))
    reqs = resolve(reqs)
    reqs = reqs.join(_known(users), "chat_id", "left")
    registered = F.coalesce(F.col("_known"), F.lit(False))
    ok = reqs.where(registered & F.col("_target").isNotNull()).withColumn("_k", F.lower("_target"))
    first_add = ok.groupBy("chat_id", "_k").agg(F.min("request_seq").alias("_first"))
    held = (subscriptions.where(F.col(column).isNotNull())
            .select("chat_id", F.lower(column).alias("_k")).distinct().withColumn("_held", F.lit(True)))
    settled = (reqs.withColumn("_k", F.lower("_target"))
               .join(first_add, ["chat_id", "_k"], "left").join(held, ["chat_id", "_k"], "left"))
    status = (F.when(~registered, F.lit("unregistered"))
              .when(F.col("_target").isNull(), F.lit("invalid"))
              .when(F.coalesce(F.col("_held"), F.lit(False)) | (F.col("request_seq") != F.col("_first")),
                    F.lit("duplicate"))
              .otherwise(F.lit("added")))
    outcomes = settled.select(
        "request_seq", "chat_id", status.alias("status"),
        F.when(registered & F.col("_target").isNotNull(), F.col("_target")).alias("target"))
    added = outcomes.where(F.col("status") == "added")
    other = "day_of_week" if column == "perf_name" else "perf_name"
    new_rows = added.select("chat_id", F.col("target").alias(column), F.lit(None).cast("string").alias(other))
    new_subs = subscriptions.select("chat_id", "perf_name", "day_of_week").unionByName(new_rows)
    return new_subs, outcomes


def subscribe_title(users: DataFrame, subscriptions: DataFrame, requests: DataFrame,
                    catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply title subscriptions picked by catalog position.

    Returns (new subscriptions, outcomes) with statuses 'unregistered',
    'invalid', 'duplicate' (held already, ignoring case, or added by an
    earlier request) and 'added'.
    """
    def resolve(reqs):
        picks = catalog.select(F.col("position").alias("_pos"), F.col("title").alias("_target"))
        return reqs.withColumn("_pos", _position(F.col("choice"))).join(picks, "_pos", "left")
    return _subscribe(users, subscriptions, requests, SUBSCRIBE_TITLE, resolve, "perf_name")


def subscribe_weekday(users: DataFrame, subscriptions: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply weekday subscriptions; choice 1..7 picks Monday..Sunday."""
    def resolve(reqs):
        return reqs.withColumn("_target", weekday_name(F.when(_position(F.col("choice")).between(1, 7),
                                                               _position(F.col("choice")))))
    return _subscribe(users, subscriptions, requests, SUBSCRIBE_WEEKDAY, resolve, "day_of_week")


# --- bulk unsubscribe -----------------------------------------------------------

def _unsubscribe(subscriptions: DataFrame, requests: DataFrame, command: str, kind: str,
                 column: str) -> tuple[DataFrame, DataFrame]:
    reqs = distinct_requests(requests.where(F.col("command") == command))
    lists = (user_subscription_lists(subscriptions).where(F.col("kind") == kind)
             .select("chat_id", F.col("position").alias("_pos"), F.col("value").alias("target")))
    resolved = reqs.withColumn("_pos", _position(F.col("choice"))).join(lists, ["chat_id", "_pos"], "left")
    first = (resolved.where(F.col("target").isNotNull()).withColumn("_k", F.lower("target"))
             .groupBy("chat_id", "_k").agg(F.min("request_seq").alias("_first")))
    settled = resolved.withColumn("_k", F.lower("target")).join(first, ["chat_id", "_k"], "left")
    status = (F.when(F.col("target").isNull(), F.lit("invalid"))
              .when(F.col("request_seq") != F.col("_first"), F.lit("absent"))
              .otherwise(F.lit("removed")))
    outcomes = settled.select("request_seq", "chat_id", status.alias("status"), "target")
    removed = outcomes.where(F.col("status") == "removed").select("chat_id", F.lower("target").alias("_k"))
    new_subs = (subscriptions.withColumn("_k", F.lower(column))
                .join(removed, ["chat_id", "_k"], "left_anti").drop("_k"))
    return new_subs, outcomes


def unsubscribe_title(subscriptions: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove title subscriptions by position in the chat's input title list.

    Returns (new subscriptions, outcomes): 'invalid', 'absent' (an earlier
    request of the batch removed that value) or 'removed'.
    """
    return _unsubscribe(subscriptions, requests, REMOVE_TITLE, "title", "perf_name")


def unsubscribe_weekday(subscriptions: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove weekday subscriptions by position in the chat's weekday list."""
    return _unsubscribe(subscriptions, requests, REMOVE_WEEKDAY, "weekday", "day_of_week")


def repeat_registrations(users: DataFrame, requests: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Chats with two or more registration requests and how many were valid."""
    reqs = distinct_requests(requests)
    per_chat = reqs.groupBy("chat_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(parse_birthday(F.col("birthday_text"), as_of)).alias("valid"),
        F.min("sent_at").alias("first_at"), F.max("sent_at").alias("last_at"))
    repeated = per_chat.where(F.col("attempts") >= 2).join(_known(users), "chat_id", "left")
    return repeated.select("chat_id", "attempts", "valid",
                           F.coalesce(F.col("_known"), F.lit(False)).alias("already_user"),
                           "first_at", "last_at")


# --- sequential replay of both request tables -------------------------------------

EVENT_SCHEMA = T.StructType([
    T.StructField("chat_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("request_seq", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("pos", T.IntegerType()),
])

REPLAY_SCHEMA = T.StructType([
    T.StructField("chat_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("request_seq", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("target", T.StringType()), T.StructField("final", T.BooleanType()),
    T.StructField("origin", T.StringType()),
])


def _replay_lists(batches):
    """Replay list events of (chat, kind) groups that arrive sorted by
    (chat_id, kind, request_seq); one group's list is held at a time.

    Ops: 'init' (a stored entry), 'add' (a valid subscription) and 'remove'
    (a position).  Emits one outcome per add/remove and, when a group ends,
    its final entries (``final`` true, ``origin`` 'init' or 'added').
    """
    current = None
    #: The group's entries in list order, and their values in lower case.
    entries: list[tuple[str, str]] = []
    held: set[str] = set()
    out: list[tuple] = []

    def close(group):
        for value, origin in entries:
            out.append((group[0], group[1], None, None, value, True, origin))

    for pdf in batches:
        for chat, kind, seq, op, value, pos in zip(pdf["chat_id"], pdf["kind"], pdf["request_seq"],
                                                   pdf["op"], pdf["value"], pdf["pos"]):
            group = (int(chat), kind)
            if group != current:
                if current is not None:
                    close(current)
                current, entries, held = group, [], set()
            if op == "init":
                insort(entries, (value, "init"))
                held.add(value.lower())
            elif op == "add":
                if value.lower() in held:
                    out.append((group[0], kind, int(seq), "duplicate", value, False, None))
                else:
                    insort(entries, (value, "added"))
                    held.add(value.lower())
                    out.append((group[0], kind, int(seq), "added", value, False, None))
            else:
                if pos is not None and not pd.isna(pos) and 1 <= int(pos) <= len(entries):
                    gone = entries[int(pos) - 1][0]
                    entries = [e for e in entries if e[0].lower() != gone.lower()]
                    held.remove(gone.lower())
                    out.append((group[0], kind, int(seq), "removed", gone, False, None))
                else:
                    out.append((group[0], kind, int(seq), "invalid", None, False, None))
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=[f.name for f in REPLAY_SCHEMA.fields])
            out = []
    if current is not None:
        close(current)
    if out:
        yield pd.DataFrame(out, columns=[f.name for f in REPLAY_SCHEMA.fields])


def apply_bot_requests(users: DataFrame, subscriptions: DataFrame, registrations: DataFrame,
                       requests: DataFrame, catalog: DataFrame, as_of: dt.date = AS_OF,
                       partitions: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay both request tables in ``request_seq`` order.

    Returns (final users, final subscriptions, outcomes).  Outcomes have
    columns request_seq, chat_id, command, status, target.  Registrations
    follow :func:`register_users` (target: the birthday as yyyy-mm-dd when
    added).  Subscriptions need a registration earlier in the sequence or a
    stored user ('unregistered' otherwise); removals resolve positions
    against the chat's list at that moment.  Other commands are 'ignored'.
    """
    new_users, reg = register_users(users, registrations, as_of)
    reg_out = reg.select("request_seq", "chat_id", F.lit(REGISTER).alias("command"), "status",
                         F.date_format("birthday", "yyyy-MM-dd").alias("target"))
    since = (reg.where(F.col("status") == "added").groupBy("chat_id").agg(F.min("request_seq").alias("_since"))
             .unionByName(users.select("chat_id", F.lit(-1).cast("long").alias("_since")))
             .groupBy("chat_id").agg(F.min("_since").alias("_since")))

    reqs = distinct_requests(requests).join(since, "chat_id", "left")
    registered = F.coalesce(F.col("_since") < F.col("request_seq"), F.lit(False))
    pos = _position(F.col("choice"))
    picks = catalog.select(F.col("position").alias("_pos"), F.col("title").alias("_title"))
    reqs = reqs.withColumn("_pos", pos).join(picks, "_pos", "left")
    cmd = F.col("command")
    is_sub = cmd.isin(SUBSCRIBE_TITLE, SUBSCRIBE_WEEKDAY)
    is_del = cmd.isin(REMOVE_TITLE, REMOVE_WEEKDAY)
    kind = F.when(cmd.isin(SUBSCRIBE_TITLE, REMOVE_TITLE), F.lit("title")).otherwise(F.lit("weekday"))
    sub_value = F.when(cmd == SUBSCRIBE_TITLE, F.col("_title")).otherwise(
        weekday_name(F.when(F.col("_pos").between(1, 7), F.col("_pos"))))
    direct_status = (F.when(~(is_sub | is_del), F.lit("ignored"))
                     .when(is_sub & ~registered, F.lit("unregistered"))
                     .when(is_sub & sub_value.isNull(), F.lit("invalid")))
    classified = reqs.withColumn("_direct", direct_status).withColumn("_kind", kind) \
        .withColumn("_value", sub_value)
    decided = classified.where(F.col("_direct").isNotNull()).select(
        "request_seq", "chat_id", "command", F.col("_direct").alias("status"), F.lit(None).cast("string").alias("target"))

    events_req = classified.where(F.col("_direct").isNull()).select(
        "chat_id", F.col("_kind").alias("kind"), "request_seq",
        F.when(is_sub, F.lit("add")).otherwise(F.lit("remove")).alias("op"),
        F.col("_value").alias("value"), F.col("_pos").alias("pos"))
    init = (subscriptions.where(F.col("perf_name").isNotNull())
            .select("chat_id", F.lit("title").alias("kind"), F.lit(-1).cast("long").alias("request_seq"),
                    F.lit("init").alias("op"), F.col("perf_name").alias("value"), F.lit(None).cast("int").alias("pos"))
            .unionByName(subscriptions.where(F.col("day_of_week").isNotNull()).select(
                "chat_id", F.lit("weekday").alias("kind"), F.lit(-1).cast("long").alias("request_seq"),
                F.lit("init").alias("op"), F.col("day_of_week").alias("value"),
                F.lit(None).cast("int").alias("pos"))))
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = (init.unionByName(events_req).repartition(n, "chat_id", "kind")
              .sortWithinPartitions("chat_id", "kind", "request_seq"))
    ship_package(requests.sparkSession)
    replayed = events.mapInPandas(_replay_lists, REPLAY_SCHEMA)

    # An outcome and its list tell the command.
    title = F.col("kind") == "title"
    command = (F.when(F.col("status").isin("added", "duplicate"),
                      F.when(title, F.lit(SUBSCRIBE_TITLE)).otherwise(F.lit(SUBSCRIBE_WEEKDAY)))
               .otherwise(F.when(title, F.lit(REMOVE_TITLE)).otherwise(F.lit(REMOVE_WEEKDAY))))
    stateful = replayed.where(~F.col("final")).select(
        "request_seq", "chat_id", command.alias("command"), "status", "target")
    outcomes = reg_out.unionByName(decided).unionByName(stateful)

    finals = replayed.where(F.col("final"))
    kept_init = finals.where(F.col("origin") == "init").select("chat_id", "kind", F.col("target").alias("_v"))
    stored = subscriptions.select(
        "chat_id", "perf_name", "day_of_week",
        F.when(F.col("perf_name").isNotNull(), F.lit("title")).otherwise(F.lit("weekday")).alias("kind"),
        F.coalesce("perf_name", "day_of_week").alias("_v"))
    # Rows without any target are not on a list, so no request touches them.
    untargeted = subscriptions.where(F.col("perf_name").isNull() & F.col("day_of_week").isNull()).select(
        "chat_id", "perf_name", "day_of_week")
    survivors = stored.join(kept_init, ["chat_id", "kind", "_v"], "left_semi").select(
        "chat_id", "perf_name", "day_of_week").unionByName(untargeted)
    added = finals.where(F.col("origin") == "added").select(
        "chat_id",
        F.when(F.col("kind") == "title", F.col("target")).alias("perf_name"),
        F.when(F.col("kind") == "weekday", F.col("target")).alias("day_of_week"))
    return new_users, survivors.unionByName(added), outcomes


def subscription_history(standing: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every row the subscription table held while ``requests`` were applied.

    ``standing``: the subscriptions before, with ``added_by`` and ``valid_from``.
    ``outcomes``: what :func:`apply_bot_requests` reports.  Columns: chat_id,
    perf_name, day_of_week, added_by, removed_by, valid_from, valid_to.

    A removal ends every row of the chat with that value, ignoring case, that was
    added before it, so a row ends with the first later removal of its value.  Looked at
    from the newest event back, that is the last removal seen, which one pass finds
    also where a chat takes up and drops the same title many times.  Rows
    without title and weekday never end.
    """
    title = F.col("command").isin(SUBSCRIBE_TITLE, REMOVE_TITLE)
    changed = (outcomes.where(F.col("status").isin("added", "removed") & (F.col("command") != REGISTER))
               .join(distinct_requests(requests).select("request_seq", "sent_at"), "request_seq")
               .select("chat_id", F.when(title, F.col("target")).alias("perf_name"),
                       F.when(~title, F.col("target")).alias("day_of_week"), "status", "request_seq", "sent_at"))
    columns = ["chat_id", "perf_name", "day_of_week", "added_by", "valid_from", "_removal"]
    removal = F.struct(F.col("request_seq").alias("removed_by"), F.col("sent_at").alias("valid_to"))
    events = changed.select(
        "chat_id", "perf_name", "day_of_week", F.col("request_seq").alias("added_by"), F.col("sent_at").alias("valid_from"),
        F.when(F.col("status") == "removed", removal).alias("_removal"))
    every = standing.withColumn("_removal", F.lit(None).cast(events.schema["_removal"].dataType)).select(*columns).unionByName(events)
    # Stored rows have no request and come first, so last from the newest back.
    newest_first = (Window.partitionBy("chat_id", F.col("perf_name").isNotNull(), F.lower(F.coalesce("perf_name", "day_of_week")))
                    .orderBy(F.desc_nulls_last("added_by")))
    ended = every.withColumn("_end", F.last("_removal", ignorenulls=True).over(newest_first.rowsBetween(Window.unboundedPreceding, 0)))
    return ended.where(F.col("_removal").isNull()).select(
        "chat_id", "perf_name", "day_of_week", "added_by", "_end.removed_by", "valid_from", "_end.valid_to")


__all__ = [
    "WEEKDAYS", "apply_bot_requests", "register_users", "registration_outcomes", "repeat_registrations",
    "subscribe_title", "subscribe_weekday", "subscription_history", "unsubscribe_title", "unsubscribe_weekday",
]
