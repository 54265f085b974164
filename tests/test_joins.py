"""Skew-spreading joins return exactly the plain join."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators import joins, routing
from encore.operators.addressing import SENT_AT
from encore.plans import jobs
from encore.sources.tables import Tables
from encore.operators import changes
from encore.schemas import OUTBOX, RAW_FIELDS
from encore.sources.stages import RunStages
from tests.compare import assert_same_bag, data_dir, spark_rows


def test_hot_key_join_equals_plain_join(spark):
    # One key holds most rows on both sides, as a title followed by a third of all chats would.
    left = spark.range(0, 300).select(F.when(F.col("id") < 200, F.lit("hot")).otherwise(
        F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("lk"), F.col("id").alias("lv"))
    right = spark.range(0, 5000).select(F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise(
        F.concat(F.lit("k"), (F.col("id") % 11).cast("string"))).alias("rk"), F.col("id").alias("rv"))
    right = right.unionByName(spark.createDataFrame([(None, -1)], "rk string, rv long"))
    plain = left.join(right, left["lk"] == right["rk"]).select("lk", "lv", "rv")
    spread = joins.hot_key_join(left, right, "lk", "rk", 8, ["rv"], min_rows=100).select("lk", "lv", "rv")
    assert_same_bag(spark_rows(spread), spark_rows(plain))
    salts = joins.hot_key_join(left, right, "lk", "rk", 8, ["rv"], min_rows=100)
    assert salts.where(F.col("lk") == "hot").count() == 200 * 3333


@pytest.mark.parametrize("least", [1, 500, 10 ** 9])
def test_grid_join_equals_plain_join(spark, least):
    # A third of the rows has one key on both sides, another third one that only the left has; some rows are equal.
    left = spark.range(600).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 3 == 1, F.lit("alone"))
                                   .when(F.col("id") % 50 > 0, (F.col("id") % 7).cast("string")).alias("k"), (F.col("id") % 90).alias("v"))
    right = spark.range(900).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 50 > 0, (F.col("id") % 11).cast("string")).alias("k"),
                                    (F.col("id") % 80).alias("w"))
    found = joins.grid_join(left, right, ["k"], least)
    assert found.columns == ["k", "v", "w"]
    assert_same_bag(spark_rows(found), spark_rows(left.join(right, "k")))
    if least == 1:
        # So small a join would otherwise be broadcast and its partitions merged.
        plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
        before = {name: spark.conf.get(name) for name in plain}
        for name, value in plain.items():
            spark.conf.set(name, value)
        parts = [r[0] for r in found.where("k = 'hot'").groupBy(F.spark_partition_id()).count().select("count").collect()]
        for name, value in before.items():
            spark.conf.set(name, value)
        assert len(parts) > 4 and max(parts) < 200 * 300 / 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_splitting_every_key_gives_the_same_deliveries(spark, scale):
    t = Tables(spark, data_dir(scale))
    alerts = changes.detect_alerts(t.fetch_runs, t.performance_rows, sort=False)
    rows = changes.latest_pair_rows(t.fetch_runs, t.performance_rows)
    details = routing.alert_details(alerts, rows.where(F.col("snapshot_seq") == F.col("newest_seq")))
    spread = routing.outbox(routing.route_deliveries(details, t.subscriptions, least=1))
    assert_same_bag(spark_rows(spread), spark_rows(jobs.send_alerts(spark, data_dir(scale))))


def test_a_message_is_stored_once_for_many_followers(spark, tmp_path):
    # Made up: 2,500 chats follow the weekday, one of them twice, and two follow the title in other letters.
    followers = spark.range(2500).selectExpr("id as chat_id", "cast(null as string) as perf_name", "'Monday' as day_of_week").union(
        spark.createDataFrame([(7, None, "MONDAY"), (1, "SWAN", None), (2, "swan", None), (3, "Other", "Friday")],
                              "chat_id long, perf_name string, day_of_week string"))
    card = {**dict.fromkeys(RAW_FIELDS, "x"), "name": "Swan", "day_of_week": "monday"}
    details = spark.createDataFrame([(5, run, *card.values(), "low") for run in (1, 2)],
                                    f"venue_id long, run_id long, {', '.join(c + ' string' for c in card)}, message string")
    stages, runs = RunStages(spark, str(tmp_path)), spark.createDataFrame([(1,), (2,)], "run_id long")
    sent = stages.replace("outbox", routing.outbox(routing.route_messages(details, followers)), runs)
    assert_same_bag(spark_rows(sent), spark_rows(routing.outbox(routing.route_deliveries(details, followers))))
    assert_same_bag(spark_rows(stages.read("outbox", OUTBOX)), spark_rows(sent))
    counts = {tuple(row) for row in sent.groupBy("run_id", "route").count().collect()}
    assert counts == {(run, *n) for run in (1, 2) for n in (("title", 2), ("weekday", 2501))}
    assert sent.where("chat_id = 7 and run_id = 1").count() == 2
    assert spark.read.parquet(str(tmp_path / "outbox")).where("_row").count() < 20


def test_messages_are_stored_apart_from_their_followers(spark, tmp_path):
    # Made up: 5,000 chats follow the weekday, and one stopped before the second run was fetched.
    late = dt.datetime(2026, 1, 2)
    followers = spark.range(5000).selectExpr("id as chat_id", "cast(null as string) as perf_name", "'Monday' as day_of_week",
                                             "cast(null as timestamp_ntz) as valid_from", "if(id = 7, timestamp_ntz'2026-01-02', null) as valid_to")
    messages = spark.createDataFrame([(1, run, "weekday", "MONDAY", "made up", at) for run, at in ((1, dt.datetime(2026, 1, 1)), (2, late))],
                                     f"venue_id long, run_id long, route string, matched string, text string, {SENT_AT} timestamp_ntz")
    stages, runs = RunStages(spark, str(tmp_path)), spark.range(1, 4).selectExpr("id as run_id")
    for _ in range(2):  # a repeated run replaces its messages
        sent = stages.replace_messages("outbox", messages, followers, runs)
        assert {tuple(row) for row in sent.groupBy("run_id").count().collect()} == {(1, 5000), (2, 4999)}
    # Another run names its chats itself.
    stages.replace("outbox", spark.createDataFrame([(1, 4, 9, "title", "x", "made up")], OUTBOX), spark.range(4, 5).selectExpr("id as run_id"))
    found = stages.read("outbox", OUTBOX)
    assert {tuple(row) for row in found.groupBy("run_id").count().collect()} == {(1, 5000), (2, 4999), (4, 1)}
    assert spark.read.parquet(str(tmp_path / "outbox" / "batch=2")).where("_row").count() == 2
