"""Price ranges of shows and how they change between snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.changes import unique_shows
from encore.schemas import RAW_FIELDS, SHOW_KEY

#: Up to three digits and groups of three after a space or no-break space, else plain digits.
AMOUNT = r"[0-9]{1,3}(?:[ \u00a0][0-9]{3}(?![0-9]))+|[0-9]+"
PRICE_CHANGE = ["low_before", "high_before", "low_after", "high_after"]


def price_bounds(price: Column) -> tuple[Column, Column]:
    """The smallest and largest amount in a price label; NULL without any.

    Thousands may be set apart: ``'от 1 500 до 3 000 ₽'`` gives 1500 and 3000.
    Amounts that do not fit an integer are ignored.
    """
    found = F.regexp_extract_all(price, F.lit(AMOUNT), F.lit(0))
    amounts = F.transform(found, lambda a: F.regexp_replace(a, "[^0-9]", "").try_cast("int"))
    return F.array_min(amounts), F.array_max(amounts)


def consecutive_prices(snap_rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Shows priced in a snapshot and in the one before it, with both ranges.

    Adds ``tickets_before``, ``tickets_num``, ``changed`` (either bound differs)
    and the columns in ``carry`` of the later row.
    """
    low, high = price_bounds(F.col("price"))
    shows = (unique_shows(snap_rows, list(dict.fromkeys(["price", "tickets_num", *(carry or [])])))
             .withColumns({"low_after": low, "high_after": high}))
    order = Window.partitionBy("venue_id", *SHOW_KEY).orderBy("snapshot_seq")
    before = {"_seq": "snapshot_seq", "low_before": "low_after", "high_before": "high_after",
              "tickets_before": "tickets_num"}
    pairs = shows.withColumns({new: F.lag(old).over(order) for new, old in before.items()})
    changed = (F.col("low_before") != F.col("low_after")) | (F.col("high_before") != F.col("high_after"))
    return (pairs.where((F.col("_seq") == F.col("snapshot_seq") - 1) & F.col("low_before").isNotNull()
                        & F.col("low_after").isNotNull()).withColumn("changed", changed).drop("_seq"))


def venue_price_drift(accepted: DataFrame, snap_rows: DataFrame) -> DataFrame:
    """Per venue and month of the later snapshot: price ranges compared and
    changed, changed while on sale, and by how much on average."""
    changed = F.col("changed")
    on_sale = changed & (F.col("tickets_before") > 0) & (F.col("tickets_num") > 0)
    per_snapshot = consecutive_prices(snap_rows).groupBy("venue_id", "snapshot_seq").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(changed).alias("changed"),
        F.count_if(on_sale).alias("changed_on_sale"),
        *[F.sum(F.when(changed, (F.col(f"{bound}_after").cast("long") - F.col(f"{bound}_before")))).alias(f"_{bound}")
          for bound in ("low", "high")])
    month = F.trunc(F.col("fetched_at").cast("date"), "month")
    return (per_snapshot.join(F.broadcast(accepted.select("venue_id", "snapshot_seq", "fetched_at")), ["venue_id", "snapshot_seq"])
            .groupBy("venue_id", month.alias("month")).agg(
                *[F.sum(c).alias(c) for c in ("compared", "changed", "changed_on_sale")],
                *[F.try_divide(F.sum(f"_{bound}"), F.sum("changed")).alias(f"mean_{bound}_change")
                  for bound in ("low", "high")]))


def price_message(low: Column, high: Column) -> Column:
    """What subscribers read about a new price range."""
    span = F.when(low == high, low.cast("string")).otherwise(F.concat(F.lit("от "), low, F.lit(" до "), high))
    return F.concat(F.lit("Новая цена: "), span, F.lit(" ₽"))


def price_alerts(snap_rows: DataFrame) -> DataFrame:
    """One row per show and snapshot whose price range changed, ready for routing:
    the show's text fields, both ranges and the message."""
    changes = consecutive_prices(snap_rows, ["run_id", *[f for f in RAW_FIELDS if f not in SHOW_KEY]]).where("changed")
    return changes.select("venue_id", "snapshot_seq", "run_id", *RAW_FIELDS, *PRICE_CHANGE,
                          price_message(F.col("low_after"), F.col("high_after")).alias("message"))
