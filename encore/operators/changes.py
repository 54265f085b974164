"""Comparing consecutive snapshots: ticket alerts, change sets, restocks.

Pairing follows bag semantics on the key ``(date, time, name)``: every new
row pairs with every old row of equal key, or with none.  Rather than
materialising the m x n pairs, the old side is first reduced to one row per
key holding, per rule, how many old rows satisfy the rule's "before"
condition.  The join is then many-to-one and skew-free however many rows
share a key, and the bag of alerts is regenerated with ``array_repeat``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import AVAILABLE_MESSAGE, low_stock_message
from encore.operators.snapshots import SHOW_CLUSTER, accepted_runs, all_present, snapshot_rows, with_newest
from encore.schemas import ALERT_KEY, SHOW_KEY

DEFAULT_THRESHOLD = 10


@dataclass(frozen=True)
class TicketRule:
    """An alert rule on the old count ``b`` and the new count ``a``.

    ``before(b)`` must be a NULL-safe boolean (an unmatched new row is tested
    with ``b`` NULL); ``after(a)`` likewise; ``message(a)`` gives the text.
    """

    name: str
    before: Callable[[Column], Column]
    after: Callable[[Column], Column]
    message: Callable[[Column], Column]


def became_available() -> TicketRule:
    """Tickets appeared: the old count was missing or 0 and the new one is positive."""
    return TicketRule(
        "available",
        lambda b: b.isNull() | F.coalesce(b == 0, F.lit(False)),
        lambda a: F.coalesce(a > 0, F.lit(False)),
        lambda a: F.lit(AVAILABLE_MESSAGE),
    )


def low_stock(threshold: int = DEFAULT_THRESHOLD) -> TicketRule:
    """Few tickets left: the count crossed down to ``threshold`` or below."""
    t = F.lit(threshold)
    return TicketRule(
        "low",
        lambda b: F.coalesce(b > t, F.lit(False)),
        lambda a: F.coalesce(a <= t, F.lit(False)),
        low_stock_message,
    )


def default_rules(threshold: int = DEFAULT_THRESHOLD) -> list[TicketRule]:
    return [became_available(), low_stock(threshold)]


def evaluate_rules(new: DataFrame, old: DataFrame, pair_keys: list[str],
                   rules: list[TicketRule], key: list[str] = ALERT_KEY,
                   count: str = "tickets_num") -> DataFrame:
    """Alerts from pairing ``new`` rows with ``old`` rows of equal key.

    ``pair_keys`` name the columns that must also match (for example venue and
    snapshot number, with the old side already shifted to the new number).
    Returns the ``new`` columns plus ``message``: one row per firing
    (new row, old row) pair, and one per firing unmatched new row.  NULL keys
    never match.
    """
    join_keys = pair_keys + key
    b = F.col(count)
    reduced = old.where(F.col(key[0]).isNotNull()).groupBy(*join_keys).agg(
        F.count(F.lit(1)).alias("_matched"),
        *[F.sum(F.when(r.before(b), 1).otherwise(0)).alias(f"_n_{r.name}") for r in rules],
    )
    paired = new.join(reduced, join_keys, "left")
    a = F.col(count)
    null_b = F.lit(None).cast("int")
    repeats = []
    for r in rules:
        olds = F.when(F.col("_matched").isNull(), F.when(r.before(null_b), 1).otherwise(0)) \
            .otherwise(F.col(f"_n_{r.name}"))
        times = F.when(r.after(a), olds).otherwise(0)
        repeats.append(F.array_repeat(r.message(a), times.cast("int")))
    messages = F.flatten(F.array(*repeats))
    helper = ["_matched"] + [f"_n_{r.name}" for r in rules]
    return (paired.withColumn("_messages", messages)
            .where(F.size("_messages") > 0)
            .select(*new.columns, F.explode("_messages").alias("message"))
            .drop(*[h for h in helper if h in new.columns]))


def evaluate_consecutive(rows: DataFrame, rules: list[TicketRule], key: list[str] = ALERT_KEY,
                         count: str = "tickets_num") -> DataFrame:
    """Alerts of every snapshot against the one just before it, in one window.

    ``rows``: distinct rows of densely numbered snapshots with venue_id,
    snapshot_seq, the key and ``count``.  Per venue and key, the frame
    ``rangeBetween(-1, -1)`` over ``snapshot_seq`` holds exactly the rows of
    the previous snapshot, so each new row sees how many old rows of its key
    satisfy each rule's "before" condition without any join; that many
    copies of the alert are emitted (bag semantics).  A row whose key has a
    NULL part never matches.  Returns the input columns plus ``message`` for
    rows of ``snapshot_seq >= 2``.
    """
    b = F.col(count)
    prev = Window.partitionBy("venue_id", *key).orderBy("snapshot_seq").rangeBetween(-1, -1)
    complete = all_present(key)
    matched = F.when(complete, F.count(F.lit(1)).over(prev)).otherwise(F.lit(0))
    null_b = F.lit(None).cast("int")
    a = F.col(count)
    repeats = []
    for r in rules:
        satisfied = F.coalesce(F.sum(F.when(r.before(b), 1).otherwise(0)).over(prev), F.lit(0))
        olds = F.when(matched == 0, F.when(r.before(null_b), 1).otherwise(0)).otherwise(satisfied)
        times = F.when(r.after(a), olds).otherwise(0)
        repeats.append(F.array_repeat(r.message(a), times.cast("int")))
    flagged = rows.withColumn("_messages", F.flatten(F.array(*repeats)))
    return (flagged.where((F.col("snapshot_seq") >= 2) & (F.size("_messages") > 0))
            .select(*rows.columns, F.explode("_messages").alias("message")))


def replay_alerts(fetch_runs: DataFrame, performance_rows: DataFrame,
                  rules: list[TicketRule] | None = None) -> DataFrame:
    """Every alert consecutive refreshes would raise, over every snapshot.

    Snapshot ``n`` is compared with ``n - 1`` of the same venue only, so a
    show absent from ``n - 1`` counts as new even if it was listed before.
    Columns: venue_id, snapshot_seq, run_id, date, time, name, message.
    """
    return replay_over(accepted_runs(fetch_runs, performance_rows), performance_rows, rules)


def replay_over(accepted: DataFrame, performance_rows: DataFrame,
                rules: list[TicketRule] | None = None) -> DataFrame:
    """Replay the ticket rules over any densely numbered set of snapshots
    (``accepted``: venue_id, snapshot_seq, run_id).  The rows are clustered
    by venue and key once; deduplication and the comparison window reuse it."""
    rules = rules or default_rules()
    rows = snapshot_rows(accepted, performance_rows, cluster_by=SHOW_CLUSTER)
    cols = ["venue_id", "snapshot_seq", "run_id", *ALERT_KEY, "tickets_num"]
    out = evaluate_consecutive(rows.select(*cols), rules)
    return out.select("venue_id", "snapshot_seq", "run_id", *ALERT_KEY, "message")


def latest_pair_rows(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Typed rows of each venue's newest and previous accepted snapshots,
    for venues with at least two; adds ``newest_seq``.  Clustered like the
    rows :func:`detect_alerts` compares, so a plan using both shuffles once."""
    acc = with_newest(accepted_runs(fetch_runs, performance_rows))
    acc = acc.where((F.col("newest_seq") >= 2) & (F.col("snapshot_seq") >= F.col("newest_seq") - 1))
    return snapshot_rows(acc, performance_rows, cluster_by=SHOW_CLUSTER)


def detect_alerts(fetch_runs: DataFrame, performance_rows: DataFrame,
                  rules: list[TicketRule] | None = None, sort: bool = True) -> DataFrame:
    """Alerts of each venue's newest snapshot against its previous one.

    A venue with a single accepted snapshot yields nothing (first load).
    Columns: venue_id, run_id, date, time, name, message; sorted by date,
    time, name and message as text.
    """
    rules = rules or default_rules()
    acc = with_newest(accepted_runs(fetch_runs, performance_rows))
    acc = acc.where((F.col("newest_seq") >= 2) & (F.col("snapshot_seq") >= F.col("newest_seq") - 1))
    rows = snapshot_rows(acc, performance_rows, cluster_by=SHOW_CLUSTER)
    cols = ["venue_id", "snapshot_seq", "newest_seq", "run_id", *ALERT_KEY, "tickets_num"]
    out = evaluate_consecutive(rows.select(*cols), rules)
    out = out.where(F.col("snapshot_seq") == F.col("newest_seq")).select(
        "venue_id", "run_id", *ALERT_KEY, "message")
    return out.orderBy(*ALERT_KEY, "message", "venue_id", "run_id") if sort else out


def unique_shows(snap_rows: DataFrame, values: list[str]) -> DataFrame:
    """One row per venue, snapshot and show key ``(date, time, name, scene)``
    held by exactly one row, with that row's ``values``.

    Rows with a NULL date, time or name are left out; a NULL scene is a
    value like any other.  The count and the values come from one aggregate,
    combined map-side, so a key with very many rows costs no more than one
    with few.
    """
    complete = snap_rows.where(F.col("date").isNotNull() & F.col("time").isNotNull()
                               & F.col("name").isNotNull())
    grouped = complete.groupBy("venue_id", "snapshot_seq", *SHOW_KEY).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(v).alias(v) for v in values])
    return grouped.where(F.col("_n") == 1).drop("_n")


def snapshot_changes(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Shows added, removed, re-counted or re-priced between consecutive snapshots.

    Key ``(date, time, name, scene)``; rows with a NULL date, time or name and
    keys held by several rows of a snapshot are left out.  A key can yield
    both a tickets and a price row.  Each show's unique rows are ordered by
    snapshot in one window (the rows are already clustered by venue and
    show): the previous row tells whether the show is new or changed, the
    next one whether it disappears.
    """
    acc = with_newest(accepted_runs(fetch_runs, performance_rows))
    rows = snapshot_rows(acc, performance_rows, cluster_by=SHOW_CLUSTER)
    single = unique_shows(rows, ["tickets_num", "price", "newest_seq"])
    order = Window.partitionBy("venue_id", *SHOW_KEY).orderBy("snapshot_seq")
    seq = F.col("snapshot_seq")
    prev_seq, next_seq = F.lag("snapshot_seq").over(order), F.lead("snapshot_seq").over(order)
    prev_tickets, prev_price = F.lag("tickets_num").over(order), F.lag("price").over(order)
    tickets, price = F.col("tickets_num"), F.col("price")
    continued = F.coalesce(prev_seq == seq - 1, F.lit(False))
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")

    def change(kind, at, t_before, t_after, p_before, p_after):
        return F.struct(at.alias("snapshot_seq"), F.lit(kind).alias("change"),
                        t_before.alias("tickets_before"), t_after.alias("tickets_after"),
                        p_before.alias("price_before"), p_after.alias("price_after"))

    changes = F.array(
        F.when((seq >= 2) & ~continued, change("added", seq, null_int, tickets, null_str, price)),
        F.when((seq < F.col("newest_seq")) & ~F.coalesce(next_seq == seq + 1, F.lit(False)),
               change("removed", seq + 1, tickets, null_int, price, null_str)),
        F.when(continued & ~prev_tickets.eqNullSafe(tickets),
               change("tickets_changed", seq, prev_tickets, tickets, prev_price, price)),
        F.when(continued & ~prev_price.eqNullSafe(price),
               change("price_changed", seq, prev_tickets, tickets, prev_price, price)),
    )
    found = single.select("venue_id", *SHOW_KEY, F.filter(changes, lambda c: c.isNotNull()).alias("_c"))
    return (found.select("venue_id", *SHOW_KEY, F.inline("_c"))
            .select("venue_id", "snapshot_seq", *SHOW_KEY, "change",
                    "tickets_before", "tickets_after", "price_before", "price_after"))


def paired_counts(fetch_runs: DataFrame, performance_rows: DataFrame, value_cols: list[str]) -> DataFrame:
    """Every (new row, old row) pair of equal ``(date, time, name)`` between
    consecutive snapshots, carrying ``value_cols`` of both sides with suffixes
    ``_before`` and ``_after``.  Unmatched rows are not returned.

    The rows are clustered by venue and key once; each new row gathers the
    values of its key's rows in the previous snapshot (frame
    ``rangeBetween(-1, -1)``, a handful of cards) and is paired with each.
    """
    acc = accepted_runs(fetch_runs, performance_rows)
    rows = snapshot_rows(acc, performance_rows, cluster_by=SHOW_CLUSTER).where(all_present(ALERT_KEY))
    prev = Window.partitionBy("venue_id", *ALERT_KEY).orderBy("snapshot_seq").rangeBetween(-1, -1)
    olds = F.collect_list(F.struct(*[F.col(c).alias(f"{c}_before") for c in value_cols])).over(prev)
    cols = ["venue_id", "snapshot_seq", *ALERT_KEY]
    gathered = rows.select(*cols, *[F.col(c).alias(f"{c}_after") for c in value_cols], olds.alias("_olds"))
    return (gathered.where(F.col("snapshot_seq") >= 2)
            .select(*cols, *[f"{c}_after" for c in value_cols], F.inline("_olds")))


def restock_events(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Pairs whose count rose from a positive number (returned tickets)."""
    pairs = paired_counts(fetch_runs, performance_rows, ["tickets_num"])
    b, a = F.col("tickets_num_before"), F.col("tickets_num_after")
    return (pairs.where((b > 0) & (a > b))
            .select("venue_id", "snapshot_seq", *ALERT_KEY, b.alias("before"), a.alias("after"),
                    (a - b).alias("added")))


def price_change_alerts(fetch_runs: DataFrame, performance_rows: DataFrame) -> DataFrame:
    """Pairs whose (min, max) price differs, each side having some price."""
    pairs = paired_counts(fetch_runs, performance_rows, ["min_price", "max_price"])
    mb, xb, ma, xa = (F.col("min_price_before"), F.col("max_price_before"),
                      F.col("min_price_after"), F.col("max_price_after"))
    changed = ~(mb.eqNullSafe(ma) & xb.eqNullSafe(xa))
    priced = (mb.isNotNull() | xb.isNotNull()) & (ma.isNotNull() | xa.isNotNull())
    return (pairs.where(changed & priced)
            .select("venue_id", "snapshot_seq", *ALERT_KEY, mb.alias("min_before"), xb.alias("max_before"),
                    ma.alias("min_after"), xa.alias("max_after")))


def title_sales_velocity(changes: DataFrame) -> DataFrame:
    """Tickets sold per venue and exact title, from count drops.

    ``shows`` counts the title's (date, time, scene) keys with a drop.
    """
    b, a = F.col("tickets_before"), F.col("tickets_after")
    drops = changes.where((F.col("change") == "tickets_changed") & b.isNotNull() & a.isNotNull() & (a < b))
    return drops.groupBy("venue_id", "name").agg(
        F.sum((b - a).cast("long")).alias("tickets_sold"),
        # A struct is counted even when a field is NULL: a show without a scene is a show.
        F.count_distinct(F.struct("date", "time", "scene")).alias("shows"),
    )
