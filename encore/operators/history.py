"""Per-show histories over the numbered snapshots.

Shows are keyed per venue; every history is a window or an aggregate per
key ordered by ``snapshot_seq``.  A key's rows are bounded by the number of
snapshots that list it, so no window partition grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.changes import unique_shows
from encore.operators.snapshots import show_states
from encore.schemas import ALERT_KEY, SHOW_KEY

# Ticket label that marks a sold-out show even without a count ("no tickets").
SOLD_OUT_LABEL = "Билетов нет"


def _seq_times(accepted: DataFrame) -> DataFrame:
    """When each snapshot was fetched; broadcast, so that shows stay clustered as they are."""
    return F.broadcast(accepted.select("venue_id", "snapshot_seq", "fetched_at"))


def key_states(snap_rows: DataFrame) -> DataFrame:
    """Per venue, snapshot and (date, time, name): sold_out, on_sale, max_tickets."""
    return show_states(snap_rows, ALERT_KEY, SOLD_OUT_LABEL)


def sellout_events(accepted: DataFrame, states: DataFrame) -> DataFrame:
    """The snapshot at which each show sold out, with the count just before."""
    order = Window.partitionBy("venue_id", *ALERT_KEY).orderBy("snapshot_seq")
    before = F.lag(F.struct("snapshot_seq", "sold_out", "max_tickets")).over(order)
    events = states.withColumn("_before", before).where(
        F.col("sold_out") & ~F.col("_before.sold_out") & (F.col("_before.snapshot_seq") == F.col("snapshot_seq") - 1))
    return (events.withColumn("last_count", F.col("_before.max_tickets")).join(_seq_times(accepted), ["venue_id", "snapshot_seq"])
            .select("venue_id", "snapshot_seq", "fetched_at", *ALERT_KEY, "last_count"))


def performance_lifetime(accepted: DataFrame, states: DataFrame) -> DataFrame:
    """Per show: first and last seen, snapshots, on sale, sold out, max count."""
    timed = states.join(_seq_times(accepted), ["venue_id", "snapshot_seq"])
    return timed.groupBy("venue_id", *ALERT_KEY).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min(F.when(F.col("on_sale"), F.col("fetched_at"))).alias("on_sale_at"),
        F.min(F.when(F.col("sold_out"), F.col("fetched_at"))).alias("sold_out_at"),
        F.max("max_tickets").alias("max_tickets"),
    )


def sale_openings(accepted: DataFrame, states: DataFrame) -> DataFrame:
    """Per venue, weekday (1 is Monday) and hour: shows that went on sale then,
    their titles, and how many sold out later and after how many days.

    Shows on sale in a venue's first snapshot are left out: when they opened
    wasn't seen.
    """
    shows = states.groupBy("venue_id", *ALERT_KEY).agg(
        F.min(F.when(F.col("on_sale"), F.col("snapshot_seq"))).alias("_opened"),
        F.min(F.when(F.col("sold_out"), F.col("snapshot_seq"))).alias("_sold")).where(F.col("_opened") > 1)
    times = _seq_times(accepted)
    timed = (shows.join(times.toDF("venue_id", "_opened", "on_sale_at"), ["venue_id", "_opened"])
             .join(times.toDF("venue_id", "_sold", "sold_out_at"), ["venue_id", "_sold"], "left"))
    days = (F.unix_micros(F.col("sold_out_at").cast("timestamp"))
            - F.unix_micros(F.col("on_sale_at").cast("timestamp"))) / F.lit(8.64e10)
    later = F.col("sold_out_at") > F.col("on_sale_at")
    return timed.groupBy("venue_id", (F.weekday("on_sale_at") + 1).alias("weekday"), F.hour("on_sale_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("openings"), F.count_distinct("name").alias("titles"),
        F.count_if(later).alias("sold_out"), F.avg(F.when(later, days)).alias("mean_days_to_sellout"))


def false_sale_alerts(alerts: DataFrame, states: DataFrame) -> DataFrame:
    """'Tickets appeared' alerts for shows on sale before and never sold out since.

    ``alerts`` holds those alerts of all snapshots.  ``cause`` tells what the
    snapshot before showed: 'unlisted', no ticket count at all ('no_count'), or
    'several_cards' with equal date, time and name.
    """
    seq = F.col("snapshot_seq")
    order = Window.partitionBy("venue_id", *ALERT_KEY).orderBy("snapshot_seq")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    cause = (F.when(F.coalesce(F.lag("snapshot_seq").over(order), F.lit(0)) < seq - 1, F.lit("unlisted"))
             .when(F.lag("max_tickets").over(order).isNull(), F.lit("no_count")).otherwise(F.lit("several_cards")))
    seen = states.select("venue_id", "snapshot_seq", *ALERT_KEY,
                         F.max(F.when(F.col("on_sale"), seq)).over(earlier).alias("last_on_sale"),
                         F.max(F.when(F.col("sold_out"), seq)).over(earlier).alias("_sold"), cause.alias("cause"))
    misleading = seen.where(F.col("last_on_sale") > F.coalesce("_sold", F.lit(0)))
    key = ["venue_id", "snapshot_seq", *ALERT_KEY]
    counted = alerts.groupBy(*key, "run_id").agg(F.count(F.lit(1)).alias("alerts"))
    return counted.join(misleading, key).select("venue_id", "snapshot_seq", "run_id", *ALERT_KEY, "alerts",
                                                "last_on_sale", "cause")


def cancelled_performances(accepted: DataFrame, snap_rows: DataFrame, states: DataFrame) -> DataFrame:
    """Shows that vanished while a later snapshot still listed their date.

    After the key's last snapshot L, a later snapshot never holds the key,
    so the key is cancelled when the venue's last snapshot listing the same
    date text comes after L.
    """
    last = states.groupBy("venue_id", *ALERT_KEY).agg(F.max("snapshot_seq").alias("last_seq"))
    date_seen = (snap_rows.where(F.col("date").isNotNull())
                 .groupBy("venue_id", "date").agg(F.max("snapshot_seq").alias("_date_seq")))
    cancelled = last.join(date_seen, ["venue_id", "date"]).where(F.col("_date_seq") > F.col("last_seq"))
    times = _seq_times(accepted).withColumnRenamed("snapshot_seq", "last_seq") \
        .withColumnRenamed("fetched_at", "last_seen")
    return cancelled.join(times, ["venue_id", "last_seq"]).select(
        "venue_id", *ALERT_KEY, "last_seq", "last_seen")


#: Show columns of the current table.
SHOW_VALUES = ["day_of_week", "type", "age", "tickets", "price", "tickets_num"]


def fold_versions(shows: DataFrame, times: DataFrame) -> DataFrame:
    """Versions of each show's ticket label and price (type-2 history).

    A version is a maximal run of consecutive snapshots holding the key with
    the same tickets and price text (NULL equals NULL); a key that vanishes
    and returns starts a new version.  ``valid_to`` is the fetch time of the
    snapshot after the version's last one, NULL when that is the newest.

    ``shows``: one row per show and snapshot.  Rows of a snapshot that was merged
    before carry ``from_seq`` and ``valid_from`` of their version, which may go on.
    ``times``: venue_id, snapshot_seq and fetched_at of all these snapshots.
    """
    key = ["venue_id", *SHOW_KEY]
    order = Window.partitionBy(*key).orderBy("snapshot_seq")
    prev_seq = F.lag("snapshot_seq").over(order)
    prev_tickets = F.lag("tickets").over(order)
    prev_price = F.lag("price").over(order)
    starts = (prev_seq.isNull() | (prev_seq != F.col("snapshot_seq") - 1)
              | ~prev_tickets.eqNullSafe(F.col("tickets")) | ~prev_price.eqNullSafe(F.col("price")))
    flagged = shows.withColumn("_start", starts.cast("int"))
    versioned = flagged.withColumn("_version", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = versioned.groupBy(*key, "_version").agg(
        F.min("snapshot_seq").alias("_first"), F.min("from_seq").alias("_since"), F.min("valid_from").alias("_since_at"),
        F.max("snapshot_seq").alias("to_seq"), F.first("tickets").alias("tickets"), F.first("price").alias("price"),
        F.first("tickets_num").alias("tickets_num"))
    start_times = times.toDF("venue_id", "_first", "_first_at")
    end_times = times.select("venue_id", (F.col("snapshot_seq") - 1).alias("to_seq"),
                             F.col("fetched_at").alias("valid_to"))
    return (versions.join(start_times, ["venue_id", "_first"]).join(end_times, ["venue_id", "to_seq"], "left")
            .select(*key, F.coalesce("_since", "_first").alias("from_seq"), "to_seq", "tickets", "price", "tickets_num",
                    F.coalesce("_since_at", "_first_at").alias("valid_from"), "valid_to"))


def fold_current(shows: DataFrame, times: DataFrame) -> DataFrame:
    """One row per show, as merging each snapshot in turn.

    Values come from the newest snapshot holding the key; ``listed`` tells
    whether the venue's newest snapshot holds it.  Rows of a snapshot that was
    merged before carry the ``first_seen`` of their show.
    """
    key = ["venue_id", *SHOW_KEY]
    latest = F.max_by(F.struct(*SHOW_VALUES), F.col("snapshot_seq"))
    merged = shows.groupBy(*key).agg(F.min("snapshot_seq").alias("_first"), F.max("snapshot_seq").alias("_last"),
                                     F.min("first_seen").alias("_since"), latest.alias("_v"))
    newest = times.groupBy("venue_id").agg(F.max("snapshot_seq").alias("_newest"))
    out = (merged.join(newest, "venue_id").join(times.toDF("venue_id", "_first", "_first_at"), ["venue_id", "_first"])
           .join(times.toDF("venue_id", "_last", "last_seen"), ["venue_id", "_last"]))
    return out.select(*key, *[F.col("_v")[v].alias(v) for v in SHOW_VALUES], (F.col("_last") == F.col("_newest")).alias("listed"),
                      F.coalesce("_since", "_first_at").alias("first_seen"), "last_seen")


def latest_of_each_show(rows: DataFrame) -> DataFrame:
    """One row per show from the rows that :func:`fold_current` gave at different times."""
    latest = F.max_by(F.struct(*SHOW_VALUES), F.col("last_seen")).alias("_v")
    return rows.groupBy("venue_id", *SHOW_KEY).agg(
        latest, F.max("listed").alias("listed"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).select(
        "venue_id", *SHOW_KEY, "_v.*", "listed", "first_seen", "last_seen")
