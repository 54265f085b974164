"""The bot's saved tables, and what follows from them."""

import os

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import catalog, requests, snapshots
from encore.plans import bot, jobs
from encore.plans.refresh import ServingStore
from encore.sources.stages import RunStages
from encore.sources.tables import Tables
from tests.compare import assert_same_bag, data_dir, duck, rows, spark_rows
from tests.test_brute_force import replay, table

DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM performance_rows),
acc AS (
  SELECT f.run_id, f.venue_id, f.started_at, row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq
  FROM fetch_runs f WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)),
r AS (SELECT a.seq, a.started_at, d.*, TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n
      FROM d JOIN acc a ON a.run_id = d.run_id),
pairs AS (
  SELECT nw.*, od.n AS b FROM r nw LEFT JOIN r od ON od.venue_id = nw.venue_id AND od.seq = nw.seq - 1
    AND od.date = nw.date AND od.time = nw.time AND od.name = nw.name
  WHERE nw.seq >= 2),
alerts AS (
  SELECT run_id, date, time, name, 'Появились билеты на спектакль' AS message FROM pairs WHERE (b IS NULL OR b = 0) AND n > 0
  UNION ALL
  SELECT run_id, date, time, name, 'Осталось мало билетов: ' || n FROM pairs WHERE b > 10 AND n <= 10),
det AS (
  SELECT r.*, al.message, concat_ws(chr(10), coalesce(r.date, 'None'), coalesce(day_of_week, 'None'), coalesce(type, 'None'),
         coalesce(r.name, 'None'), coalesce(age, 'None'), coalesce(r.time, 'None'), coalesce(scene, 'None'),
         coalesce(tickets, 'None'), coalesce(price, 'None'), '', '*' || al.message || '*') AS body
  FROM alerts al JOIN r ON r.run_id = al.run_id AND r.date = al.date AND r.time = al.time AND r.name = al.name)
SELECT venue_id, seq, run_id, chat_id, route, matched, '*' || label || matched || '*' || chr(10) || body FROM (
  SELECT det.*, h.chat_id, 'title' AS route, name AS matched, 'Подписка на спектакль: ' AS label, valid_from, valid_to
  FROM det JOIN history h ON lower(h.perf_name) = lower(det.name)
  UNION ALL
  SELECT det.*, h.chat_id, 'weekday', det.day_of_week, 'Подписка на день недели: ', valid_from, valid_to
  FROM det JOIN history h ON lower(h.day_of_week) = lower(det.day_of_week))
WHERE (valid_from IS NULL OR valid_from <= started_at) AND (valid_to IS NULL OR valid_to > started_at)
"""


def plain_history(base, titles):
    """Each subscription row with its first and last request, applied one at a time."""
    outcomes, _, _ = replay(base, titles)
    sent = {r.request_seq: r.sent_at for r in table(base, "subscription_requests").itertuples()}
    held = [[r.chat_id, r.perf_name, r.day_of_week, None, None, None, None] for r in table(base, "subscriptions").itertuples()]
    for seq, (chat, command, status, target) in sorted(outcomes.items()):
        column = 1 if command.endswith("perf") else 2
        if status == "added" and command != "register":
            held.append([chat, *((target, None) if column == 1 else (None, target)), seq, None, sent[seq], None])
        elif status == "removed":
            for row in held:
                if row[0] == chat and row[4] is None and (row[column] or "").lower() == target.lower():
                    row[4], row[6] = seq, sent[seq]
    return held


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_and_deliveries_at_the_time(spark, scale, tmp_path):
    base = data_dir(scale)
    titles = [r["title"] for r in jobs.title_catalog(spark, base).orderBy("position").collect()]
    history = bot.subscription_history(spark, base).toPandas()
    held = plain_history(base, titles)
    assert_same_bag(rows(history), rows(history.iloc[:0].reindex(range(len(held))).assign(**dict(zip(history.columns, zip(*held))))))
    assert history["removed_by"].notna().any()
    con = duck(base)
    con.register("history", history)
    expected = rows(con.sql(DELIVERIES_SQL).df())
    for _ in range(2):  # a repeated run replaces its outbox
        assert_same_bag(spark_rows(jobs.replay_deliveries(spark, base, str(tmp_path))), expected)
    assert RunStages(spark, str(tmp_path)).read("outbox", schemas.OUTBOX).count() == len(expected)


def test_stopped_requests_resume_with_the_same_tables(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    titles = catalog.title_catalog(snapshots.newest_snapshot_rows(t.fetch_runs, t.performance_rows)).checkpoint()
    whole, parts = (ServingStore(spark, os.path.join(tmp_path, name)) for name in ("whole", "parts"))
    for store in (whole, parts):
        store.commit({"users": t.bot_users, "subscriptions": t.subscriptions})
    bot.apply_new_requests(whole, t.registration_requests, t.subscription_requests, titles)
    cuts = t.subscription_requests.approxQuantile("request_seq", [0.3, 0.7], 0)
    for cut in (*cuts, 1e18):
        bot.apply_new_requests(parts, *(r.where(F.col("request_seq") <= cut) for r in (t.registration_requests, t.subscription_requests)), titles)
    for table_ in ("users", "subscriptions", "outcomes", "ended_subscriptions"):
        assert_same_bag(spark_rows(parts.read(table_)), spark_rows(whole.read(table_)))
    users, subscriptions, _ = requests.apply_bot_requests(t.bot_users, t.subscriptions, t.registration_requests, t.subscription_requests, titles)
    assert_same_bag(spark_rows(whole.read("subscriptions").select(subscriptions.columns)), spark_rows(subscriptions))
    assert_same_bag(spark_rows(whole.read("users")), spark_rows(users))


def test_a_title_taken_up_and_dropped_many_times(spark):
    stored = spark.createDataFrame([(1, "A b", None), (1, "a B", None), (1, None, None), (2, "A b", None)], schemas.SUBSCRIPTIONS)
    standing = stored.selectExpr("*", "cast(null as long) added_by", "cast(null as timestamp_ntz) valid_from")
    done = [(k, 1, ["subscribe_perf", "delete_perf"][k % 2 == 1], ["added", "removed"][k % 2 == 1], "a b") for k in range(1, 2000)]
    outcomes = spark.createDataFrame(done, schemas.OUTCOMES)
    sent = outcomes.selectExpr("request_seq", "chat_id", "command", "'1' choice", "timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, request_seq) sent_at")
    found = requests.subscription_history(standing, sent, outcomes).select("chat_id", "perf_name", "added_by", "removed_by")
    expected = [(1, "A b", None, 1), (1, "a B", None, 1), (1, None, None, None), (2, "A b", None, None)]
    expected += [(1, "a b", k, k + 1) for k in range(2, 1999, 2)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_alerts_are_sorted_and_saved(spark, tmp_path):
    base = data_dir("sf0.01")
    key = ["date", "time", "name", "message"]
    found = [tuple((r[c] is not None, r[c] or "") for c in key) for r in jobs.detect_alerts(spark, base, str(tmp_path)).collect()]
    assert len(found) > 10 and found == sorted(found)
    assert RunStages(spark, str(tmp_path)).read("alerts", schemas.ALERTS).count() == len(found)
