"""What was on sale at a given moment, at any venue.

A snapshot is a venue's timetable from its fetch until the venue's next one. To find
what many moments have to do with the timetables of their time, both sides are cut into
days: a card stands in every day its snapshot does, a moment in one. They then join on
equal keys, so no moment meets cards of other days or other titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import ROUTE_LABELS, weekday_label
from encore.functions.validation import show_day
from encore.operators.joins import grid_join
from encore.operators.spelling import folded_name
from encore.schemas import ALERT_KEY, RAW_FIELDS
from encore.session import checkpoint_root


def snapshot_spans(accepted: DataFrame) -> DataFrame:
    """From when until when each snapshot was its venue's newest (NULL: still is)."""
    order = Window.partitionBy("venue_id").orderBy("snapshot_seq")
    return accepted.select("venue_id", "snapshot_seq", F.col("fetched_at").alias("listed_from"),
                           F.lead("fetched_at").over(order).alias("listed_to"))


def listed_at(cards: DataFrame, moments: DataFrame, keys: list[str], moment: str) -> DataFrame:
    """Pair each row of ``moments`` with the cards of equal ``keys`` that stood at its time, column ``moment``.

    ``cards`` have listed_from and listed_to. Both sides are read several times, so they are checkpointed.
    """
    checkpoint_root(cards.sparkSession)
    moments = moments.checkpoint()
    last = moments.agg(F.max(moment)).scalar()
    asked = cards.join(moments.select(*keys).distinct(), keys, "left_semi").where(F.col("listed_from") <= last).checkpoint()
    days = F.sequence(F.col("listed_from").cast("date"), F.least("listed_to", last).cast("date"))
    found = grid_join(asked.withColumn("_day", F.explode(days)), moments.withColumn("_day", F.col(moment).cast("date")), [*keys, "_day"])
    stood = (F.col("listed_from") <= F.col(moment)) & (F.col("listed_to").isNull() | (F.col("listed_to") > F.col(moment)))
    return found.where(stood).drop("_day", "listed_from", "listed_to")


def sellout_alternatives(accepted: DataFrame, sellouts: DataFrame, states: DataFrame) -> DataFrame:
    """For each sold-out show, the nearest other date of its title that had tickets then, at any venue.

    ``sellouts`` and ``states`` are the sell-out events and the states of all shows. Titles are the same when
    equal after trimming, ignoring case. Of equally near shows the earlier stands, then the
    smallest time, venue and name. Without one, its columns are NULL. Shows whose date isn't valid are left out.
    """
    event = ["venue_id", "snapshot_seq", *ALERT_KEY]
    title = folded_name(F.col("name")).alias("_title")
    sold = sellouts.select(*event, "fetched_at", title, show_day(F.col("date"), F.col("fetched_at")).alias("_day_sold")).where(
        "_day_sold is not null")
    checkpoint_root(accepted.sparkSession)
    sold = sold.checkpoint()
    offers = states.where("on_sale").join(snapshot_spans(accepted), ["venue_id", "snapshot_seq"]).select(
        title, "listed_from", "listed_to", F.col("venue_id").alias("other_venue_id"),
        *[F.col(c).alias(f"other_{c}") for c in ALERT_KEY], F.col("max_tickets").alias("tickets_left"),
        show_day(F.col("date"), F.col("listed_from")).alias("_day_left")).where("_day_left is not null")
    apart = F.date_diff("_day_left", "_day_sold")
    best = F.min(F.struct(F.abs(apart).alias("_distance"), "_day_left", "other_time", "other_venue_id", "other_name",
                          "other_date", "tickets_left", apart.alias("days_apart"))).alias("_best")
    found = listed_at(offers, sold, ["_title"], "fetched_at").where(F.col("_day_left") >= F.col("fetched_at").cast("date"))
    return sold.select(*event).join(found.groupBy(*event).agg(best), event, "left").select(
        *event, *[f"_best.{c}" for c in ("other_venue_id", "other_date", "other_time", "other_name", "tickets_left", "days_apart")])


#: The route that each subscription command opens.
COMMAND_ROUTES = {"subscribe_perf": "title", "subscribe_day": "weekday"}


def shows_for_new_subscriptions(accepted: DataFrame, snap_rows: DataFrame, outcomes: DataFrame, requests: DataFrame) -> DataFrame:
    """Every card with tickets that matched a new subscription when it was requested.

    ``outcomes`` tell which of the ``requests`` added a subscription, and to what. One row per request and card.
    """
    route = F.element_at(F.create_map(*[F.lit(x) for pair in COMMAND_ROUTES.items() for x in pair]), F.col("command"))
    added = outcomes.where((F.col("status") == "added") & F.col("command").isin(*COMMAND_ROUTES)).select(
        "request_seq", "chat_id", route.alias("route"), F.col("target").alias("matched"), F.lower("target").alias("_key"))
    added = added.join(requests.select("request_seq", "sent_at").dropDuplicates(["request_seq"]), "request_seq")
    keys = F.array(F.struct(F.lit("title").alias("route"), F.lower("name").alias("_key")),
                   F.struct(F.lit("weekday").alias("route"), F.lower("day_of_week").alias("_key")))
    card = ["venue_id", "run_id", *RAW_FIELDS, "tickets_num"]
    cards = snap_rows.where("tickets_num > 0").join(snapshot_spans(accepted), ["venue_id", "snapshot_seq"]).select(
        *card, "listed_from", "listed_to", F.inline(keys))
    return listed_at(cards, added, ["route", "_key"], "sent_at").select(
        "request_seq", "chat_id", "route", "matched", "venue_id", "run_id", "date", "day_of_week", "time", "name", "scene",
        "tickets", "price", "tickets_num")


def welcome_lines(shows: DataFrame) -> DataFrame:
    """The lines of the message that answers each request: a heading, then one line per show.

    Columns: request_seq, chat_id, place (orders the lines) and text. Missing fields are left out.
    """
    title = F.concat(F.lit(f"*{ROUTE_LABELS['title']}: "), "matched", F.lit("*"))
    weekday = F.concat(F.lit(f"*{ROUTE_LABELS['weekday']}: "), weekday_label(F.col("matched")), F.lit("*"))
    heading = F.when(F.col("route") == "title", title).otherwise(weekday)
    line = F.concat_ws(", ", "date", "day_of_week", "time", "name", "scene", "tickets", "price")
    request = ["request_seq", "chat_id"]
    return shows.select(*request, F.lit(0).alias("place"), heading.alias("text")).distinct().unionByName(
        shows.select(*request, F.lit(1).alias("place"), line.alias("text")))
