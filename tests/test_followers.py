"""Messages to followers, and pages loaded from files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.functions.validation import show_day
from encore.operators.messages import join_texts
from encore.plans import followers, jobs
from encore.plans.refresh import fresh_store
from encore.sources.stages import RunStages
from tests.compare import assert_same_bag, data_dir, duck, rows, spark_rows

WELCOME_SQL = """
WITH d AS (SELECT DISTINCT * FROM performance_rows),
acc AS (
  SELECT f.run_id, f.venue_id, f.started_at, row_number() OVER (PARTITION BY f.venue_id ORDER BY f.started_at, f.run_id) AS seq
  FROM fetch_runs f WHERE f.status = 'success' AND f.run_id IN (SELECT run_id FROM d)),
cards AS (SELECT a.seq, d.*, TRY_CAST(NULLIF(regexp_extract(d.tickets, '[0-9]+'), '') AS INTEGER) AS n FROM d JOIN acc a ON a.run_id = d.run_id),
added AS (
  SELECT o.request_seq, o.chat_id, CASE o.command WHEN 'subscribe_perf' THEN 'title' ELSE 'weekday' END AS route, o.target,
         (SELECT min(sent_at) FROM subscription_requests q WHERE q.request_seq = o.request_seq) AS sent_at
  FROM outcomes o WHERE o.status = 'added' AND o.command IN ('subscribe_perf', 'subscribe_day')),
newest AS (
  SELECT r.request_seq, a.venue_id, max(a.seq) AS seq FROM added r JOIN acc a ON a.started_at <= r.sent_at GROUP BY r.request_seq, a.venue_id)
SELECT r.request_seq, r.chat_id, r.route, r.target, c.venue_id, c.run_id, c.date, c.day_of_week, c.time, c.name, c.scene, c.tickets, c.price, c.n
FROM added r JOIN newest w ON w.request_seq = r.request_seq JOIN cards c ON c.venue_id = w.venue_id AND c.seq = w.seq
WHERE c.n > 0 AND lower(r.target) = lower(CASE r.route WHEN 'title' THEN c.name ELSE c.day_of_week END)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_new_subscribers_learn_of_shows_with_tickets(spark, scale):
    base, store = data_dir(scale), fresh_store(spark, "welcome")
    shows = followers.welcome_messages(spark, base, store)
    con = duck(base)
    con.register("outcomes", jobs.apply_bot_requests(spark, base).toPandas())
    assert_same_bag(spark_rows(shows), rows(con.sql(WELCOME_SQL).df()))
    sent = store.read("welcome_messages").toPandas()
    assert len(sent) and sent["text"].str.len().max() <= 4096
    assert sent["text"].str.contains(r"^\*Подписка на день недели: [А-Я][а-я]+\*\n").any()
    # One line for each show and one heading for each request; a repeated run adds nothing.
    lines = shows.count() + shows.select("request_seq").distinct().count()
    assert sent["texts"].sum() == lines
    followers.welcome_messages(spark, base, store)
    assert store.read("welcome_messages").agg(F.sum("texts")).first()[0] == lines


def plain_messages(texts, limit, gap):
    found = []
    for text in texts:
        if found and len(gap.join([*found[-1], text])) <= limit:
            found[-1].append(text)
        else:
            found.append([text])
    return [(number, len(held), gap.join(held)) for number, held in enumerate(found, 1)]


def test_texts_are_joined_up_to_the_limit(spark):
    # Made-up texts: empty, at the limit, above it, outside the basic plane, and many of one group.
    groups = {1: ["a" * 10, "b" * 8, "", "c"], 2: ["d" * 20, "e" * 21, "f" * 45], 3: ["\U0001f3ad" * 9, "\U0001f3ad" * 9], None: ["g"],
              4: [f"{n:05}" for n in range(5000)]}
    texts = spark.createDataFrame([(group, place, text) for group, held in groups.items() for place, text in enumerate(held)],
                                  "chat long, place int, text string").repartition(7)
    found = join_texts(texts, ["chat"], ["place"], limit=20)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        ((group, *message) for group, held in groups.items() for message in plain_messages(held, 20, "\n\n")), key=repr)
    assert join_texts(texts.limit(0), ["chat"], ["place"]).collect() == []


def test_day_of_a_show_without_a_year(spark):
    seen = dt.datetime(2096, 12, 30, 23, 59)
    cases = {"30 декабря": dt.date(2096, 12, 30), "29 декабря": dt.date(2097, 12, 29), "1 января": dt.date(2097, 1, 1),
             # 2100 is no leap year.
             "29 февраля": dt.date(2104, 2, 29), "31 апреля": None, "01 мая": None, "": None, None: None}
    given = spark.createDataFrame([(date, seen) for date in cases], "date string, seen timestamp_ntz")
    assert {row[0]: row[1] for row in given.select("date", show_day(F.col("date"), F.col("seen"))).collect()} == cases


def test_saved_pages_are_loaded_whatever_they_hold(spark, tmp_path):
    # Made-up pages: one good, one cut off inside a tag, an error page, an empty file, and damaged bytes.
    card = ('<div class="PosterCatalogItem"><div class="PosterCatalogItem-date">3 мая</div><div class="PosterCatalogItem-card">'
            '<div class="PosterCard-contentWrapper">%s</div></div></div>')
    files = {"7/70/1.html": (card % "Hamlet\r\n") + card % "Hamlet\r\n", "7/70/2.html": card % "Faust" + '<div class="Post',
             "7/71/3.html": "<h1>502</h1>", "8/80/4.html": "", "8/80/5.html": b"\xff" + (card % "Medea").encode(), "8/80/notes.txt": card % "no",
             "8/80/index.html": card % "no"}
    for name, content in files.items():
        path = tmp_path / "pages" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    root = str(tmp_path / "stages")
    for _ in range(2):
        found = jobs.load_saved_pages(spark, str(tmp_path / "pages"), root)
        assert sorted(map(tuple, found.select("venue_id", "run_id", "page_id", "date", "name", "price").collect())) == [
            (7, 70, 1, "3 мая", "Hamlet\r\n", None), (7, 70, 1, "3 мая", "Hamlet\r\n", None), (7, 70, 2, "3 мая", "Faust", None),
            (8, 80, 5, "3 мая", "Medea", None)]
    problems = RunStages(spark, root).read("problems", spark.createDataFrame([], "page_id long, run_id long, problem string").schema)
    assert sorted(row[0] for row in problems.collect()) == [3, 4]
