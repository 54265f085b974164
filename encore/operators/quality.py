"""Checks on fetches and raw rows: what to skip, quarantine or look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.labels import label_shape
from encore.functions.validation import valid_clock_time, valid_day_month, valid_weekday
from encore.schemas import ALERT_KEY, PERFORMANCE_ROWS

RAW_COLUMNS = [f.name for f in PERFORMANCE_ROWS.fields]


def quarantine_bad_runs(fetch_runs: DataFrame, performance_rows: DataFrame,
                        timetable_pages: DataFrame) -> DataFrame:
    """Every fetch that must not serve as a snapshot, with the reason."""
    with_rows = performance_rows.select("run_id").distinct().withColumn("_rows", F.lit(True))
    with_pages = timetable_pages.select("run_id").distinct().withColumn("_pages", F.lit(True))
    runs = fetch_runs.join(with_rows, "run_id", "left").join(with_pages, "run_id", "left")
    has_data = F.coalesce(F.col("_rows"), F.lit(False)) | F.coalesce(F.col("_pages"), F.lit(False))
    status = F.col("status")
    reason = (F.when(status == "failed", F.lit("failed"))
              .when(status == "partial", F.lit("partial"))
              .when(status == "success", F.when(~has_data, F.lit("no_rows")))
              .otherwise(F.lit("unknown_status")))
    return (runs.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("run_id", "venue_id", "started_at", "reason", "http_status", "error"))


def dedupe_raw_rows(performance_rows: DataFrame) -> DataFrame:
    """One row per distinct raw row (NULL equal to NULL) with its copy count."""
    return performance_rows.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


LATE_BUCKET_HOURS = 24


def late_arrivals(performance_rows: DataFrame, bucket_hours: int = LATE_BUCKET_HOURS) -> DataFrame:
    """Runs whose rows landed after a later fetch of the venue had landed.

    A run is late when a run fetched later (ties: larger run_id) landed
    earlier.  Lateness is found with a suffix minimum over the venue's runs
    in fetch order.  ``overtaken_by`` is then counted only for late runs, as
    a range join on fetch time: a run that overtook run r was fetched at or
    after r and landed before r, so it was fetched in [fetched_at, landed).
    Runs are bucketed by fetch time and each late run visits only the
    buckets of its own delay window, so no venue's runs are paired with all
    others.
    """
    # One fetch time per run (its earliest), even if a stray row carries another.
    runs = performance_rows.groupBy("run_id", "venue_id").agg(
        F.min("fetched_at").alias("fetched_at"), F.min("loaded_at").alias("landed"))
    later = Window.partitionBy("venue_id").orderBy("fetched_at", "run_id") \
        .rowsBetween(1, Window.unboundedFollowing)
    flagged = runs.withColumn("_min_later", F.min("landed").over(later))
    late = flagged.where(F.col("_min_later") < F.col("landed")).drop("_min_later")

    micros = F.lit(bucket_hours * 3_600_000_000)

    def bucket_of(c: str):
        return F.floor(F.unix_micros(F.col(c).cast("timestamp")) / micros)

    probes = late.select(
        F.col("run_id").alias("_late_run"), "venue_id", F.col("fetched_at").alias("_late_fetched"),
        F.col("landed").alias("_late_landed"),
        F.explode(F.sequence(bucket_of("fetched_at"), bucket_of("landed"))).alias("_bucket"))
    candidates = runs.select("venue_id", "run_id", "fetched_at", "landed", bucket_of("fetched_at").alias("_bucket"))
    hits = probes.join(candidates, ["venue_id", "_bucket"]).where(
        ((F.col("fetched_at") > F.col("_late_fetched"))
         | ((F.col("fetched_at") == F.col("_late_fetched")) & (F.col("run_id") > F.col("_late_run"))))
        & (F.col("landed") < F.col("_late_landed")))
    counts = hits.groupBy("_late_run").agg(F.count(F.lit(1)).alias("overtaken_by"))
    delay = (F.unix_micros(F.col("landed").cast("timestamp"))
             - F.unix_micros(F.col("fetched_at").cast("timestamp"))) / F.lit(3.6e9)
    return (late.join(counts, late["run_id"] == counts["_late_run"])
            .select("run_id", "venue_id", "fetched_at", "landed", "overtaken_by", delay.alias("delay_hours")))


def label_patterns(performance_rows: DataFrame) -> DataFrame:
    """Shapes of ticket and price labels: digit runs replaced by '#'."""
    fields = F.array(
        F.struct(F.lit("tickets").alias("field"), label_shape(F.col("tickets")).alias("shape")),
        F.struct(F.lit("price").alias("field"), label_shape(F.col("price")).alias("shape")))
    shapes = performance_rows.select("venue_id", "fetched_at", F.inline(fields))
    return shapes.groupBy("field", "shape").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("venue_id").alias("venues"),
        F.min("fetched_at").alias("first_seen"))


def validate_raw_rows(performance_rows: DataFrame) -> DataFrame:
    """Raw rows whose key or calendar fields cannot be used, with the rules
    they fail, in the order null_key, bad_time, bad_date, bad_weekday."""
    date, time, name, dow = F.col("date"), F.col("time"), F.col("name"), F.col("day_of_week")
    checks = F.array(
        F.when(date.isNull() | time.isNull() | name.isNull(), F.lit("null_key")),
        F.when(time.isNotNull() & ~valid_clock_time(time), F.lit("bad_time")),
        F.when(date.isNotNull() & ~valid_day_month(date), F.lit("bad_date")),
        F.when(~valid_weekday(dow), F.lit("bad_weekday")))
    failed = F.filter(checks, lambda c: c.isNotNull())
    return (performance_rows.select("run_id", "venue_id", "date", "day_of_week", "time", "name",
                                    failed.alias("failed"))
            .where(F.size("failed") > 0))


def duplicate_cards(performance_rows: DataFrame) -> DataFrame:
    """Snapshot keys held by several distinct rows of one run."""
    distinct = performance_rows.dropDuplicates()
    keyed = distinct.where(F.col("date").isNotNull() & F.col("time").isNotNull() & F.col("name").isNotNull())
    grouped = keyed.groupBy("run_id", "venue_id", *ALERT_KEY).agg(
        F.count(F.lit(1)).alias("cards"), F.count_distinct("scene").alias("scenes"))
    return grouped.where(F.col("cards") >= 2)
