"""Forecasts over show histories: sell-out classification and tickets left.

Both models are trained on every (show, snapshot) observation of the
history, a table that Spark builds with joins and windows; training uses
Spark ML, so neither the data nor the model fitting passes through the
driver.

Timetable dates carry no year ("3 января").  A show's date is the first
date with that day and month that is not more than 60 days before the
fetch that listed it, which places January shows listed in December in the
next year.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.validation import DAY_MONTH, MONTHS
from encore.operators.history import key_states
from encore.schemas import ALERT_KEY

LOOKBACK_DAYS = 60
MICROS_PER_HOUR = 3.6e9


def _micros(c):
    return F.unix_micros(c.cast("timestamp"))


def show_start(date, time, fetched_at):
    """The show's start as a timestamp, or NULL when date or time is unusable."""
    day = F.regexp_extract(date, DAY_MONTH, 1).try_cast("int")
    month_name = F.regexp_extract(date, DAY_MONTH, 2)
    months = F.create_map(*[x for i, m in enumerate(MONTHS, start=1) for x in (F.lit(m), F.lit(i))])
    month = F.element_at(months, month_name)
    year = F.year(fetched_at)

    def on(y):
        return F.try_to_date(F.format_string("%d-%d-%d", y, month, day), "yyyy-M-d")

    fetched_day = F.to_date(fetched_at)
    this_year = on(year)
    chosen = F.when(this_year >= F.date_sub(fetched_day, LOOKBACK_DAYS), this_year).otherwise(on(year + 1))
    clock = F.when(time.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"), time)
    return F.try_to_timestamp(F.concat_ws(" ", F.date_format(chosen, "yyyy-MM-dd"), clock),
                              F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz")


def observations(accepted: DataFrame, snap_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per show (venue and (date, time, name)) and snapshot holding it.

    Columns: the key, snapshot_seq, fetched_at, starts_at, tickets (largest
    count of the key's rows), sold_out, hours_left (to the start), sold_rate
    (tickets sold per hour since the show's first count), observed_hours,
    title_rate (the title's mean rate over all its shows at earlier fetches;
    NULL at its first), sells_out (the show sold out before its start; NULL
    until it has started, also if it is sold out already, as the shows known
    so far would otherwise be mostly sold-out ones).

    The titles' rates are worked out in ``tasks`` tasks.  Without it Spark chooses their number by
    the compressed bytes, which are few for rows that repeat from snapshot to snapshot.
    """
    states = key_states(snap_rows).join(F.broadcast(accepted.select("venue_id", "snapshot_seq", "fetched_at")),
                                        ["venue_id", "snapshot_seq"])
    states = states.withColumn("starts_at", show_start(F.col("date"), F.col("time"), F.col("fetched_at")))
    key = ["venue_id", *ALERT_KEY]
    whole = Window.partitionBy(*key)
    ordered = whole.orderBy("snapshot_seq").rowsBetween(Window.unboundedPreceding, 0)
    first_count = F.first(F.col("max_tickets"), ignorenulls=True).over(ordered)
    first_at = F.first(F.when(F.col("max_tickets").isNotNull(), F.col("fetched_at")), ignorenulls=True).over(ordered)
    hours_seen = (_micros(F.col("fetched_at")) - _micros(first_at)) / F.lit(MICROS_PER_HOUR)
    sold = F.greatest(first_count - F.coalesce(F.col("max_tickets"), F.lit(0)), F.lit(0))
    obs = states.select(
        *key, "snapshot_seq", "fetched_at", "starts_at", F.col("max_tickets").alias("tickets"), "sold_out",
        ((_micros(F.col("starts_at")) - _micros(F.col("fetched_at"))) / F.lit(MICROS_PER_HOUR)).alias("hours_left"),
        F.when(hours_seen > 0, sold / hours_seen).otherwise(F.lit(0.0)).alias("sold_rate"),
        hours_seen.alias("observed_hours"),
        F.max("sold_out").over(whole).alias("_ever_sold_out"),
        F.max("fetched_at").over(whole).alias("_last_seen"),
        F.max("starts_at").over(whole).alias("_start"))
    newest = accepted.groupBy("venue_id").agg(F.max("fetched_at").alias("_venue_newest"))
    obs = obs.join(F.broadcast(newest), "venue_id")
    if tasks:
        obs = obs.repartition(tasks, "name", "fetched_at")
    known = F.when(F.col("_start") < F.col("_venue_newest"), F.col("_ever_sold_out").cast("double"))
    # One row per title and fetch time, however many shows a title has.
    fetches = obs.groupBy("name", "fetched_at").agg(F.sum("sold_rate").alias("_sum"), F.count("sold_rate").alias("_n"))
    earlier = Window.partitionBy("name").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    title_rates = fetches.select("name", "fetched_at",
                                 (F.sum("_sum").over(earlier) / F.sum("_n").over(earlier)).alias("title_rate"))
    return (obs.withColumn("sells_out", known).join(title_rates, ["name", "fetched_at"])
            .drop("_ever_sold_out", "_last_seen", "_start", "_venue_newest"))


FEATURES = ["tickets", "hours_left", "sold_rate", "observed_hours", "title_rate"]


def _features(obs: DataFrame) -> DataFrame:
    return obs.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f_{c}") for c in FEATURES])


def sellout_model(training: DataFrame):
    """Fit a logistic regression of ``sells_out`` on the show features."""
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_x", labelCol="sells_out", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(_features(training))


def on_sale_now(obs: DataFrame) -> DataFrame:
    """Each show's observation in its venue's newest snapshot, if on sale."""
    newest = obs.groupBy("venue_id").agg(F.max("snapshot_seq").alias("_newest"))
    return (obs.join(F.broadcast(newest), "venue_id").where((F.col("snapshot_seq") == F.col("_newest"))
                                                & (F.col("tickets") > 0) & ~F.col("sold_out")
                                                & (F.col("hours_left") > 0))
            .drop("_newest"))


def sellout_forecast(accepted: DataFrame, snap_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Probability that each show now on sale sells out before it starts.

    Trained on all snapshots of shows that have started, taken while they
    were on sale.  The observation
    table is checkpointed once, since fitting reads it several times.  Columns: venue_id,
    date, time, name, tickets, hours_left, probability, sells_out.
    """
    obs = observations(accepted, snap_rows, tasks).checkpoint()
    training = obs.where(F.col("sells_out").isNotNull() & (F.col("tickets") > 0) & ~F.col("sold_out"))
    model = sellout_model(training)
    scored = model.transform(_features(on_sale_now(obs)))
    p = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select("venue_id", *ALERT_KEY, "tickets", "hours_left", p.alias("probability"),
                         (p >= 0.5).alias("sells_out"))


def ticket_demand_forecast(accepted: DataFrame, snap_rows: DataFrame,
                           horizons=(24, 72, 168), prior_hours: float = 48.0, tasks: int | None = None) -> DataFrame:
    """Tickets left per show now on sale at future times.

    The show's own sales rate is blended with its title's mean rate, the
    show's weight growing with the hours it has been observed
    (``observed / (observed + prior_hours)``).  A forecast never goes below
    zero and stops at the show's start.  Columns: venue_id, date, time, name,
    tickets, horizon_hours, forecast_at, tickets_forecast.
    """
    obs = observations(accepted, snap_rows, tasks)
    now = on_sale_now(obs)
    weight = F.col("observed_hours") / (F.col("observed_hours") + F.lit(prior_hours))
    rate = weight * F.col("sold_rate") + (1 - weight) * F.coalesce(F.col("title_rate"), F.lit(0.0))
    h = F.explode(F.array(*[F.lit(float(x)) for x in horizons])).alias("horizon_hours")
    ahead = now.select("*", rate.alias("_rate"), h)
    span = F.least(F.col("horizon_hours"), F.greatest(F.col("hours_left"), F.lit(0.0)))
    left = F.greatest(F.col("tickets") - F.col("_rate") * span, F.lit(0.0))
    return ahead.select(
        "venue_id", *ALERT_KEY, "tickets", "horizon_hours",
        (F.col("fetched_at") + F.make_dt_interval(hours=F.col("horizon_hours").cast("int"))).alias("forecast_at"),
        F.round(left, 1).alias("tickets_forecast"))
