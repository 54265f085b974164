"""Approximate aggregates with stated error bounds.

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which are
  mergeable across partitions and across micro-batches;
* quantiles use ``percentile_approx``, whose rank error is at most
  ``n / accuracy`` and which returns values of the input;
* heavy hitters are exact counts combined map-side: the error is zero,
  within any stated bound, and the shuffle carries one row per title and
  partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.schemas import ALERT_KEY

# log2 of the HLL register count: relative standard error about 0.4%, so a
# 2% bound is five standard errors away.  Small groups stay in the sketch's
# exact list mode, which is what keeps counts below a few hundred exact.
HLL_LG_K = 16
PERCENTILE_ACCURACY = 10_000


def approx_distinct(col, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("long")


def reach_per_title_from_sketches(details: DataFrame, subscriptions: DataFrame,
                                  lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct chats that alerts about each exact title reached,
    without building the deliveries.

    A chat receives an alert's detail row when it follows the row's title or
    its weekday (both ignoring case), so the chats reached by title ``x`` are
    the followers of ``x`` plus the followers of every weekday on which ``x``
    had an alerted row.  One HLL sketch is built per followed title and per
    weekday, and each title unions its own sketch with those of its
    weekdays; the work grows with the subscriptions and the distinct
    (title, weekday) pairs, never with alerts times subscribers.
    ``details``: alert detail rows with ``name`` and ``day_of_week``.
    """
    named = details.where(F.col("name").isNotNull()).select(
        "name", F.lower("name").alias("_t"), F.lower("day_of_week").alias("_d"))
    by_title = (subscriptions.where(F.col("perf_name").isNotNull())
                .groupBy(F.lower("perf_name").alias("_t"))
                .agg(F.hll_sketch_agg("chat_id", lg_k).alias("_sketch")))
    by_day = (subscriptions.where(F.col("day_of_week").isNotNull())
              .groupBy(F.lower("day_of_week").alias("_d"))
              .agg(F.hll_sketch_agg("chat_id", lg_k).alias("_sketch")))
    title_parts = named.select("name", "_t").distinct().join(by_title, "_t").select("name", "_sketch")
    day_parts = (named.where(F.col("_d").isNotNull()).select("name", "_d").distinct()
                 .join(by_day, "_d").select("name", "_sketch"))
    merged = title_parts.unionByName(day_parts).groupBy("name").agg(
        F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select("name", F.round(F.hll_sketch_estimate("_sketch")).cast("long").alias("chats"))


def approx_sellout_hours(lifetime: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per title, approximate quantiles of hours from on sale to sold out."""
    hours = (F.unix_micros(F.col("sold_out_at").cast("timestamp"))
             - F.unix_micros(F.col("on_sale_at").cast("timestamp"))) / F.lit(3.6e9)
    spans = lifetime.where(F.col("on_sale_at").isNotNull() & F.col("sold_out_at").isNotNull()) \
        .select("name", hours.alias("hours"))
    q = F.percentile_approx("hours", list(quantiles), PERCENTILE_ACCURACY)
    agg = spans.groupBy("name").agg(F.count(F.lit(1)).alias("shows"), q.alias("_q"))
    return agg.select("name", "shows", *[F.col("_q")[i].alias(f"p{int(round(v * 100))}")
                                          for i, v in enumerate(quantiles)])


def heavy_hitter_titles(alerts: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all alerts, with their counts."""
    counts = alerts.groupBy("name").agg(F.count(F.lit(1)).alias("alerts"))
    total = counts.agg(F.sum("alerts").alias("_total")).withColumn("_one", F.lit(1))
    keyed = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return (keyed.where(F.col("name").isNotNull() & (F.col("alerts") >= F.lit(share) * F.col("_total")))
            .select("name", "alerts"))


def approx_distinct_shows(performance_rows: DataFrame) -> DataFrame:
    """Estimated distinct (date, time, name) keys, all non-NULL, per venue."""
    complete = F.col("date").isNotNull() & F.col("time").isNotNull() & F.col("name").isNotNull()
    key = F.when(complete, F.xxhash64(*[F.col(c) for c in ALERT_KEY]))
    return performance_rows.groupBy("venue_id").agg(
        F.coalesce(approx_distinct(key), F.lit(0)).cast("long").alias("shows"))
