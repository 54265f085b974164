"""The title catalog, each chat's numbered lists and the subscription digest.

Users pick titles and list entries by position, so every list is numbered
by a total order of its values (ascending code point), never by the order
in which a query happened to return rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import DIGEST_TITLES_HEADING, DIGEST_WEEKDAYS_HEADING, numbered_lines
from encore.operators.ordering import number_rows


def title_catalog(current_rows: DataFrame) -> DataFrame:
    """Numbered titles of the current timetables.

    Names equal ignoring case are one title, spelled as the smallest spelling
    by code point; white space is kept.  Columns: position, title.
    """
    titles = (current_rows.where(F.col("name").isNotNull())
              .groupBy(F.lower("name").alias("_k")).agg(F.min("name").alias("title"))
              .select("title"))
    return number_rows(titles, ["title"]).select("position", "title")


def user_subscription_lists(subscriptions: DataFrame) -> DataFrame:
    """Each chat's numbered title list and weekday list.

    One row per subscription row with a non-NULL target; a row with both
    targets gives one row of each kind.  Columns: chat_id, kind, position,
    value.
    """
    titles = subscriptions.where(F.col("perf_name").isNotNull()).select(
        "chat_id", F.lit("title").alias("kind"), F.col("perf_name").alias("value"))
    weekdays = subscriptions.where(F.col("day_of_week").isNotNull()).select(
        "chat_id", F.lit("weekday").alias("kind"), F.col("day_of_week").alias("value"))
    entries = titles.unionByName(weekdays)
    order = Window.partitionBy("chat_id", "kind").orderBy("value")
    return entries.select("chat_id", "kind", F.row_number().over(order).alias("position"), "value")


def subscription_digest(users: DataFrame, lists: DataFrame) -> DataFrame:
    """The 'my subscriptions' text of every registered user.

    Headings stay when a list is empty; values are written as stored.
    """
    entry = F.struct(F.col("position"), F.col("value"))
    per_chat = lists.groupBy("chat_id").agg(
        F.collect_list(F.when(F.col("kind") == "title", entry)).alias("_titles"),
        F.collect_list(F.when(F.col("kind") == "weekday", entry)).alias("_weekdays"))
    joined = users.select("chat_id").join(per_chat, "chat_id", "left")
    empty = F.array().cast("array<struct<position:int,value:string>>")
    digest = F.concat(
        F.lit(DIGEST_TITLES_HEADING + "\n"), numbered_lines(F.coalesce("_titles", empty)),
        F.lit("\n" + DIGEST_WEEKDAYS_HEADING + "\n"), numbered_lines(F.coalesce("_weekdays", empty)))
    return joined.select("chat_id", digest.alias("digest"))


def subscriber_counts_by_title(catalog: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct chats following each catalog title, ignoring case; zero allowed."""
    followers = (subscriptions.where(F.col("perf_name").isNotNull())
                 .select(F.lower("perf_name").alias("_k"), "chat_id").distinct()
                 .groupBy("_k").agg(F.count(F.lit(1)).alias("subscribers")))
    keyed = catalog.withColumn("_k", F.lower("title"))
    return (keyed.join(followers, "_k", "left")
            .select("position", "title", F.coalesce("subscribers", F.lit(0)).cast("long").alias("subscribers")))


def stale_subscriptions(current_rows: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Title subscriptions matching, ignoring case, no current timetable name."""
    listed = current_rows.where(F.col("name").isNotNull()).select(F.lower("name").alias("_k")).distinct()
    subs = subscriptions.where(F.col("perf_name").isNotNull()).withColumn("_k", F.lower("perf_name"))
    return subs.join(listed, "_k", "left_anti").select("chat_id", "perf_name")


def orphan_subscriptions(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscription rows whose chat is not a registered user."""
    return subscriptions.join(users.select("chat_id"), "chat_id", "left_anti") \
        .select("chat_id", "perf_name", "day_of_week")


def users_without_subscriptions(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Registered users with no subscription that has a target."""
    active = subscriptions.where(F.col("perf_name").isNotNull() | F.col("day_of_week").isNotNull()) \
        .select("chat_id")
    return users.join(active, "chat_id", "left_anti").select("chat_id", "first_name", "nickname")
