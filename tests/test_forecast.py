"""Forecasts: held-out accuracy of the sell-out model and laws of the demand forecast."""

from pyspark.sql import functions as F

from encore.operators import forecast
from encore.plans import jobs
from tests.compare import data_dir


def test_sellout_model_beats_majority_on_held_out_shows(spark):
    _, acc, rows = jobs.snapshot_history(spark, data_dir("sf0.01"))
    obs = forecast.observations(acc, rows).checkpoint()
    known = obs.where(F.col("sells_out").isNotNull() & (F.col("tickets") > 0) & ~F.col("sold_out"))
    # Whole shows are held out, so no snapshot of a test show is trained on.
    fold = F.abs(F.xxhash64("venue_id", "date", "time", "name")) % 5
    model = forecast.sellout_model(known.where(fold != 0))
    scored = model.transform(forecast._features(known.where(fold == 0)))
    r = scored.select(F.avg((F.col("prediction") == F.col("sells_out")).cast("double")).alias("acc"),
                      F.avg("sells_out").alias("rate"), F.count(F.lit(1)).alias("n")).first()
    assert r["n"] > 100
    assert r["acc"] >= max(r["rate"], 1 - r["rate"]) + 0.03


def test_sellout_forecast_scores_shows_on_sale(spark):
    out = jobs.sellout_forecast(spark, data_dir("odd"))
    rows = out.collect()
    assert rows
    assert all(0.0 <= r["probability"] <= 1.0 and r["tickets"] > 0 and r["hours_left"] > 0 for r in rows)
    keys = [(r["venue_id"], r["date"], r["time"], r["name"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_demand_forecast_laws(spark):
    out = jobs.ticket_demand_forecast(spark, data_dir("sf0.01")).toPandas()
    assert len(out) > 0
    assert (out["tickets_forecast"] >= 0).all()
    assert (out["tickets_forecast"] <= out["tickets"] + 0.05).all()
    for _, g in out.groupby(["venue_id", "date", "time", "name"]):
        ordered = g.sort_values("horizon_hours")["tickets_forecast"].tolist()
        assert ordered == sorted(ordered, reverse=True)
        assert sorted(g["horizon_hours"]) == [24.0, 72.0, 168.0]


def test_title_rates_are_dealt_to_the_tasks_asked_for(spark):
    _, acc, rows = jobs.snapshot_history(spark, data_dir("odd"))
    assert forecast.observations(acc, rows, tasks=13).rdd.getNumPartitions() == 13
