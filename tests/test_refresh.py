"""The refresh cycle and page ingest, checked against SQL over the extracted page rows.

Extraction itself is checked in ``test_extract``; here its output is handed
to DuckDB as a view, and the rest of the refresh is stated in SQL: each
venue's newest successful page run with cards against the newest accepted
snapshot of the raw table, ticket rules, fan-out and message text.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from encore.plans import jobs, refresh, streams
from encore.schemas import OUTBOX
from encore.sources.stages import RunStages
from encore.sources.tables import Tables
from tests.compare import PROJECT_TABLES, assert_same_bag, data_dir, duck, rows, spark_rows

REFRESH_SQL = """
WITH newrun AS (
  SELECT run_id, venue_id FROM (
    SELECT p.run_id, f.venue_id,
           row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at DESC, p.run_id DESC) AS r
    FROM (SELECT DISTINCT run_id FROM page_rows) p JOIN fetch_runs f ON f.run_id = p.run_id
    WHERE f.status = 'success') WHERE r = 1),
nw AS (SELECT DISTINCT p.run_id, p.venue_id, p.fetched_at, p.date, p.day_of_week, p.type, p.name, p.age,
                       p.time, p.scene, p.tickets, p.price
       FROM page_rows p JOIN newrun USING (run_id)),
d AS (SELECT DISTINCT * FROM performance_rows),
acc AS (
  SELECT f.run_id, f.venue_id,
         row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at DESC, f.run_id DESC) AS r
  FROM fetch_runs f WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)),
od AS (SELECT d.* FROM d JOIN acc ON acc.run_id = d.run_id WHERE acc.r = 1),
pairs AS (
  SELECT n.*, TRY_CAST(NULLIF(regexp_extract(n.tickets, '[0-9]+'), '') AS INTEGER) AS a,
         TRY_CAST(NULLIF(regexp_extract(o.tickets, '[0-9]+'), '') AS INTEGER) AS b
  FROM nw n LEFT JOIN od o ON o.venue_id = n.venue_id AND o.date = n.date AND o.time = n.time AND o.name = n.name
  WHERE n.venue_id IN (SELECT venue_id FROM od)),
alerts AS (
  SELECT venue_id, run_id, date, time, name, 'Появились билеты на спектакль' AS message
  FROM pairs WHERE (b IS NULL OR b = 0) AND a > 0
  UNION ALL
  SELECT venue_id, run_id, date, time, name, 'Осталось мало билетов: ' || CAST(a AS VARCHAR)
  FROM pairs WHERE b > 10 AND a <= 10),
det AS (
  SELECT al.venue_id, al.run_id, al.message, n.name, n.day_of_week,
         coalesce(n.date, 'None') || chr(10) || coalesce(n.day_of_week, 'None') || chr(10)
         || coalesce(n.type, 'None') || chr(10) || coalesce(n.name, 'None') || chr(10)
         || coalesce(n.age, 'None') || chr(10) || coalesce(n.time, 'None') || chr(10)
         || coalesce(n.scene, 'None') || chr(10) || coalesce(n.tickets, 'None') || chr(10)
         || coalesce(n.price, 'None') || chr(10) AS body
  FROM alerts al JOIN nw n ON n.run_id = al.run_id AND n.date = al.date AND n.time = al.time AND n.name = al.name)
SELECT det.venue_id, det.run_id, s.chat_id, 'title' AS route, det.name AS matched,
       '*Подписка на спектакль: ' || coalesce(det.name, 'None') || '*' || chr(10) || det.body || chr(10)
       || '*' || det.message || '*' AS text
FROM det JOIN subscriptions s ON lower(s.perf_name) = lower(det.name)
UNION ALL
SELECT det.venue_id, det.run_id, s.chat_id, 'weekday', det.day_of_week,
       '*Подписка на день недели: ' || coalesce(det.day_of_week, 'None') || '*' || chr(10) || det.body
       || chr(10) || '*' || det.message || '*'
FROM det JOIN subscriptions s ON lower(s.day_of_week) = lower(det.day_of_week)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_cycle_outbox(spark, scale):
    base = data_dir(scale)
    page_rows = jobs.load_timetable(spark, base).toPandas()
    con = duck(base)
    con.register("page_rows", page_rows)
    expected = rows(con.sql(REFRESH_SQL).df())
    assert expected
    actual = spark_rows(refresh.refresh_cycle(spark, base))
    assert_same_bag(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_page_ingest_equals_batch(spark, scale):
    base = data_dir(scale)
    assert_same_bag(spark_rows(streams.stream_page_ingest(spark, base)),
                    spark_rows(jobs.load_timetable(spark, base)))


def test_refresh_after_a_reset_is_silent(spark, data_root, tmp_path):
    store = refresh.ServingStore(spark, str(tmp_path / "store"))
    store.create()
    refresh.reset(store)
    outputs = refresh.run_refresh(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "stages"), store)
    assert outputs["alerts"].count() == 0 and outputs["outbox"].count() == 0
    assert store.read("performances").count() > 0


@pytest.fixture
def published(spark, data_root, tmp_path):
    """A folder of tables that a test may change, and a store with its newest accepted snapshots."""
    base = str(tmp_path / "tables")
    # Contents only: the tables may be read-only.
    os.mkdir(base)
    for table in PROJECT_TABLES:
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{table}.parquet"), os.path.join(base, f"{table}.parquet"))
    store = refresh.ServingStore(spark, str(tmp_path / "store"))
    t = Tables(spark, base)
    refresh.publish(store, refresh.current_timetable(t.fetch_runs, t.performance_rows), store.read("alerts"))
    return base, store


def test_refresh_stopped_before_publishing_runs_again(spark, tmp_path, published, monkeypatch):
    base, store = published
    stages = str(tmp_path / "stages")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.run_refresh(spark, base, stages, store)
    sent = spark_rows(RunStages(spark, stages).read("outbox", OUTBOX))
    assert sent
    again = refresh.run_refresh(spark, base, stages, store)
    assert_same_bag(spark_rows(again["outbox"]), sent)
    assert_same_bag(spark_rows(RunStages(spark, stages).read("outbox", OUTBOX)), sent)
    # Once published, the same pages hold nothing new and what was written stays.
    version = store.current_version()
    assert refresh.run_refresh(spark, base, stages, store)["outbox"].count() == 0
    assert store.current_version() == version
    assert_same_bag(spark_rows(RunStages(spark, stages).read("outbox", OUTBOX)), sent)


def test_repeated_run_without_subscribers_empties_its_outbox(spark, tmp_path, published, monkeypatch):
    base, store = published
    stages = str(tmp_path / "stages")
    monkeypatch.setattr(refresh, "publish", lambda *args: None)
    assert refresh.run_refresh(spark, base, stages, store)["outbox"].count() > 0
    path = os.path.join(base, "subscriptions.parquet")
    pq.write_table(pq.read_table(path).slice(0, 0), path)
    spark.catalog.clearCache()
    outputs = refresh.run_refresh(spark, base, stages, store)
    assert outputs["alerts"].count() > 0
    assert RunStages(spark, stages).read("outbox", OUTBOX).count() == 0


CATCH_UP_SQL = """
WITH d AS (SELECT DISTINCT * FROM performance_rows),
base AS (
  SELECT f.venue_id, f.run_id, f.started_at FROM fetch_runs f
  WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)
  QUALIFY row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at DESC, f.run_id DESC) = 1),
pending AS (
  SELECT f.venue_id, f.run_id, f.started_at FROM fetch_runs f LEFT JOIN base b ON b.venue_id = f.venue_id
  WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM page_rows)
    AND (b.run_id IS NULL OR (f.started_at, f.run_id) > (b.started_at, b.run_id))),
runs AS (
  SELECT *, lag(run_id) OVER (PARTITION BY venue_id ORDER BY started_at, run_id) AS previous
  FROM (FROM base UNION ALL FROM pending)),
cards AS (
  SELECT run_id, date, time, name, TRY_CAST(NULLIF(regexp_extract(tickets, '[0-9]+'), '') AS INTEGER) AS n
  FROM (SELECT run_id, date, day_of_week, type, name, age, time, scene, tickets, price FROM d
        UNION SELECT run_id, date, day_of_week, type, name, age, time, scene, tickets, price FROM page_rows)),
pairs AS (
  SELECT r.venue_id, r.run_id, a.date, a.time, a.name, a.n AS a, b.n AS b
  FROM runs r JOIN cards a ON a.run_id = r.run_id
  LEFT JOIN cards b ON b.run_id = r.previous AND b.date = a.date AND b.time = a.time AND b.name = a.name
  WHERE r.previous IS NOT NULL)
SELECT venue_id, run_id, date, time, name, 'Появились билеты на спектакль' AS message
FROM pairs WHERE (b IS NULL OR b = 0) AND a > 0
UNION ALL
SELECT venue_id, run_id, date, time, name, 'Осталось мало билетов: ' || a FROM pairs WHERE b > 10 AND a <= 10
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catch_up_raises_what_missed_refreshes_would_have(spark, scale):
    base = data_dir(scale)
    con = duck(base)
    con.register("page_rows", jobs.load_timetable(spark, base).toPandas())
    expected = rows(con.sql(CATCH_UP_SQL).df())
    assert len({row[1] for row in expected}) > len({row[0] for row in expected})
    assert_same_bag(spark_rows(refresh.catch_up_refreshes(spark, base)), expected)
