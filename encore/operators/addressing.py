"""Messages to all followers of a title or weekday, kept apart from the followers.

A message is stored once, however many chats get it, and the followers of each title and
weekday are stored once, however many messages they get. Both are paired only where
deliveries are read, so what is shuffled and written grows with the alerts and the
subscriptions, not with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import LEAST_WORK, WORK_SHARE, grid_join

#: The followers of a title or weekday are kept in lists of about this length.
FOLLOWERS_IN_LIST = 1000
#: When a message was sent; only for messages to the followers of that time.
SENT_AT = "_sent_at"


def keyed_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions by ``route`` and ``_key``: the title or weekday in lower case."""
    ways = F.array(F.struct(F.lit("title").alias("route"), F.lower("perf_name").alias("_key")),
                   F.struct(F.lit("weekday").alias("route"), F.lower("day_of_week").alias("_key")))
    others = [c for c in subscriptions.columns if c not in ("perf_name", "day_of_week")]
    return subscriptions.select(*others, F.inline(ways)).where(F.col("_key").isNotNull())


def follower_lists(subscriptions: DataFrame) -> DataFrame:
    """The subscriptions of each ``route`` and ``_key`` in lists, column ``followers``.

    Only keys with more than a thousandth of all subscriptions have several lists, so
    the table that tells how many can be broadcast.  Repeated subscriptions are kept.
    """
    key, keyed = ["route", "_key"], keyed_subscriptions(subscriptions)
    others = [c for c in keyed.columns if c not in key]
    counts = keyed.groupBy(*key).agg(F.count("*").alias("_n"))
    share = F.greatest(F.lit(float(FOLLOWERS_IN_LIST)), counts.agg(F.sum("_n") * WORK_SHARE).scalar())
    large = counts.where(F.col("_n") > share).select(*key, F.ceil(F.col("_n") / FOLLOWERS_IN_LIST).alias("_lists"))
    place = F.pmod(F.xxhash64(*others), F.coalesce("_lists", F.lit(1))).alias("_list")
    return keyed.join(F.broadcast(large), key, "left").groupBy(*key, place).agg(
        F.collect_list(F.struct(*others)).alias("followers")).drop("_list")


def timed_followers(subscriptions: DataFrame) -> DataFrame:
    """:func:`follower_lists` with the time that each subscription stood.

    ``valid_from`` and ``valid_to`` are NULL where it stood from the start or still stands,
    and so for all ``subscriptions`` without these columns.
    """
    times = [F.col(c) if c in subscriptions.columns else F.lit(None).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to")]
    return follower_lists(subscriptions.select("chat_id", "perf_name", "day_of_week", *times))


def to_followers(messages: DataFrame, followers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per message and follower, with the follower's ``chat_id``.

    ``followers`` are those of :func:`timed_followers`; columns in ``by`` must be equal too.
    A message with a time goes to the subscriptions that stood then: from their first
    moment up to, but without, their last.
    """
    keyed = messages.withColumn("_key", F.lower("matched"))
    pairs = grid_join(keyed, followers, [*by, "route", "_key"], LEAST_WORK // FOLLOWERS_IN_LIST)
    found = pairs.select(*messages.columns, F.inline("followers"))
    stood = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(SENT_AT)))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(SENT_AT))))
    return found.where(stood).drop("valid_from", "valid_to", SENT_AT)
