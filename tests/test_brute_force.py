"""Jobs without reference SQL, checked against plain Python over the same tables.

Each check reads the small test tables into pandas and recomputes the job's
result (or the bound it promises) one row at a time, the way the chat bot
and a reviewer would, then compares it with the Spark job.
"""

import datetime as dt
import math
import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.operators import sampling
from encore.plans import jobs
from tests.compare import data_dir, duck

WEEKDAYS = ["понедельник", "вторник", "среда", "четверг", "пятница", "суббота", "воскресенье"]
REQUEST_SCALES = ["sf0.001", "sf0.01", "odd"]


def table(base, name):
    df = duckdb.sql(f"SELECT * FROM read_parquet('{base}/{name}.parquet')").df()
    return df.astype(object).where(df.notna(), None)


def valid_birthday(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    if not 1 <= y <= 2026:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def position(choice, size):
    if choice is None:
        return None
    s = choice.strip()
    if not re.fullmatch(r"[0-9]+", s) or not 1 <= int(s) <= size:
        return None
    return int(s)


def replay(base, catalog):
    """Apply every request in request_seq order, one at a time."""
    users = set(table(base, "bot_users")["chat_id"])
    lists = {}
    for r in table(base, "subscriptions").itertuples():
        if r.perf_name is not None:
            lists.setdefault((r.chat_id, "title"), []).append(r.perf_name)
        if r.day_of_week is not None:
            lists.setdefault((r.chat_id, "weekday"), []).append(r.day_of_week)
    regs = table(base, "registration_requests").drop_duplicates("request_seq")
    subs = table(base, "subscription_requests").drop_duplicates("request_seq")
    events = [(r.request_seq, "register", r) for r in regs.itertuples()]
    events += [(r.request_seq, r.command, r) for r in subs.itertuples()]
    out = {}
    for seq, command, r in sorted(events, key=lambda e: e[0]):
        chat = r.chat_id
        if command == "register":
            born = valid_birthday(r.birthday_text)
            if born is None:
                out[seq] = (chat, command, "invalid", None)
            elif chat in users:
                out[seq] = (chat, command, "duplicate", None)
            else:
                users.add(chat)
                out[seq] = (chat, command, "added", born.isoformat())
        elif command in ("subscribe_perf", "subscribe_day"):
            kind = "title" if command == "subscribe_perf" else "weekday"
            names = catalog if kind == "title" else WEEKDAYS
            pos = position(r.choice, len(names))
            if chat not in users:
                out[seq] = (chat, command, "unregistered", None)
            elif pos is None:
                out[seq] = (chat, command, "invalid", None)
            else:
                value = names[pos - 1]
                held = lists.setdefault((chat, kind), [])
                if any(v.lower() == value.lower() for v in held):
                    out[seq] = (chat, command, "duplicate", value)
                else:
                    held.append(value)
                    out[seq] = (chat, command, "added", value)
        elif command in ("delete_perf", "delete_day"):
            kind = "title" if command == "delete_perf" else "weekday"
            held = lists.setdefault((chat, kind), [])
            pos = position(r.choice, len(held))
            if pos is None:
                out[seq] = (chat, command, "invalid", None)
            else:
                gone = sorted(held)[pos - 1]
                lists[(chat, kind)] = [v for v in held if v.lower() != gone.lower()]
                out[seq] = (chat, command, "removed", gone)
        else:
            out[seq] = (chat, command, "ignored", None)
    return out, users, lists


@pytest.mark.parametrize("scale", REQUEST_SCALES)
def test_apply_bot_requests_equals_one_at_a_time(spark, scale):
    base = data_dir(scale)
    catalog = [r["title"] for r in jobs.title_catalog(spark, base).orderBy("position").collect()]
    expected, _, _ = replay(base, catalog)
    got = {r["request_seq"]: (r["chat_id"], r["command"], r["status"], r["target"])
           for r in jobs.apply_bot_requests(spark, base).collect()}
    assert len(got) == len(expected)
    wrong = [(s, got.get(s), v) for s, v in expected.items() if got.get(s) != v]
    assert not wrong, wrong[:5]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_final_tables_of_replay(spark, scale):
    from encore.operators import requests
    from encore.sources.tables import Tables
    base = data_dir(scale)
    t = Tables(spark, base)
    titles = jobs.title_catalog(spark, base)
    catalog = [r["title"] for r in titles.orderBy("position").collect()]
    _, users, lists = replay(base, catalog)
    new_users, new_subs, _ = requests.apply_bot_requests(
        t.bot_users, t.subscriptions, t.registration_requests, t.subscription_requests, titles)
    assert sorted(r["chat_id"] for r in new_users.collect()) == sorted(users)
    got = sorted(((r["chat_id"], "title" if r["perf_name"] is not None else "weekday",
                   r["perf_name"] or r["day_of_week"]) for r in new_subs.collect()), key=repr)
    want = [(c, k, v) for (c, k), vs in lists.items() for v in vs]
    # Rows without title or weekday are on no list; no request touches them.
    subs = table(base, "subscriptions")
    want += [(r.chat_id, "weekday", None) for r in subs.itertuples()
             if r.perf_name is None and r.day_of_week is None]
    want = sorted(want, key=repr)
    assert got == want


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_title_spelling_groups_union_find(spark, scale):
    base = data_dir(scale)
    rows = table(base, "performance_rows")
    named = rows[rows["name"].notna()]
    nodes = sorted(set(named["name"]))
    edges = []
    by_norm = {}
    for n in nodes:
        by_norm.setdefault(re.sub(r"^\s+|\s+$", "", n).lower(), []).append(n)
    for group in by_norm.values():
        edges += [(group[0], other) for other in group[1:]]
    runs = rows.groupby(["venue_id", "run_id"])["fetched_at"].min().reset_index()
    runs = runs.sort_values(["venue_id", "fetched_at", "run_id"])
    runs["seq"] = runs.groupby("venue_id").cumcount()
    slots = named.dropna(subset=["date", "time", "scene"]).merge(runs[["venue_id", "run_id", "seq"]])
    nxt = slots.assign(seq=slots["seq"] - 1)[["venue_id", "seq", "date", "time", "scene", "name"]]
    pairs = slots.merge(nxt, on=["venue_id", "seq", "date", "time", "scene"], suffixes=("", "_next"))
    edges += list(zip(pairs["name"], pairs["name_next"]))
    expected = components(nodes, edges)
    got = {r["name"]: (r["group_name"], r["size"]) for r in jobs.title_spelling_groups(spark, base).collect()}
    assert got == expected


def test_approx_distinct_shows_within_two_percent(spark):
    base = data_dir("sf0.01")
    exact = dict(duck(base).sql(
        "SELECT venue_id, count(DISTINCT (date, time, name)) FROM performance_rows "
        "WHERE date IS NOT NULL AND time IS NOT NULL AND name IS NOT NULL GROUP BY venue_id").fetchall())
    got = {r["venue_id"]: r["shows"] for r in jobs.approx_distinct_shows(spark, base).collect()}
    assert set(got) == set(exact)
    for venue, n in exact.items():
        assert abs(got[venue] - n) <= 0.02 * n, (venue, got[venue], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_reach_per_title_bounds(spark, scale):
    base = data_dir(scale)
    _, deliveries = jobs.committed_deliveries(spark, base)
    exact = {r["name"]: r["n"] for r in deliveries.where(F.col("name").isNotNull()).groupBy("name")
             .agg(F.count_distinct("chat_id").alias("n")).collect()}
    got = {r["name"]: r["chats"] for r in jobs.approx_reach_per_title(spark, base).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        if n < 100:
            assert got[name] == n
        else:
            assert abs(got[name] - n) <= 0.05 * n


def test_sellout_hour_quantiles_rank_bound(spark):
    base = data_dir("sf0.01")
    life = jobs.performance_lifetime(spark, base).where(
        F.col("on_sale_at").isNotNull() & F.col("sold_out_at").isNotNull()).toPandas()
    life["hours"] = (life["sold_out_at"] - life["on_sale_at"]).dt.total_seconds() / 3600
    got = {r["name"]: r for r in jobs.approx_sellout_hours(spark, base).collect()}
    assert set(got) == set(life["name"])
    for name, g in life.groupby("name"):
        hours = sorted(g["hours"])
        n = len(hours)
        assert got[name]["shows"] == n
        slack = math.ceil(0.01 * n)
        for q in (0.5, 0.9, 0.99):
            value = got[name][f"p{int(q * 100)}"]
            ranks = [i + 1 for i, h in enumerate(hours) if abs(h - value) < 1e-6]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (name, q, value)


def test_page_sample_laws(spark):
    base = data_dir("sf0.01")
    pages = table(base, "timetable_pages").drop_duplicates("page_id")
    first = jobs.sample_pages_for_review(spark, base)
    rows = first.select("page_id", "venue_id").collect()
    ids = [r["page_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert {r["venue_id"] for r in rows} == set(pages["venue_id"])
    n, p = len(pages), sampling.DEFAULT_FRACTION
    spread = 3.3 * math.sqrt(n * p * (1 - p))
    venues = pages["venue_id"].nunique()
    assert n * p - spread <= len(ids) <= n * p + spread + venues
    again = sorted(r["page_id"] for r in jobs.sample_pages_for_review(spark, base).collect())
    assert again == sorted(ids)
    whole = first.toPandas().set_index("page_id").sort_index()
    source = pages.set_index("page_id").loc[whole.index]
    assert (whole["html"].fillna("") == source["html"].fillna("")).all()


def test_sample_keeps_lonely_venue(spark):
    rows = [(i, 1, 1, "u", dt.datetime(2026, 10, 1), "<html></html>") for i in range(200)]
    rows.append((999, 2, 2, "u", dt.datetime(2026, 10, 1), None))
    from encore import schemas
    pages = spark.createDataFrame(rows, schemas.TIMETABLE_PAGES)
    got = sampling.sample_pages(pages, fraction=0.0).collect()
    assert sorted(r["venue_id"] for r in got) == [1, 2]
    assert pd.Series([r["page_id"] for r in got]).is_unique


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_subscription_churn_from_replay(spark, scale):
    base = data_dir(scale)
    catalog = [r["title"] for r in jobs.title_catalog(spark, base).orderBy("position").collect()]
    outcomes, _, _ = replay(base, catalog)
    sent = dict(zip(*[table(base, "subscription_requests").drop_duplicates("request_seq")[c]
                      for c in ("request_seq", "sent_at")]))
    kinds = ["subscribe_perf", "delete_perf", "subscribe_day", "delete_day"]
    weeks = {}
    for seq, (chat, command, status, _) in outcomes.items():
        if command in kinds and status in ("added", "removed"):
            at = pd.Timestamp(sent[seq])
            week = (at - pd.Timedelta(days=at.weekday())).date()
            counts, chats = weeks.setdefault(week, ({k: 0 for k in kinds}, set()))
            counts[command] += 1
            chats.add(chat)
    expected = {w: (c["subscribe_perf"], c["delete_perf"], c["subscribe_day"], c["delete_day"], len(ch))
                for w, (c, ch) in weeks.items()}
    got = {r["week_start"]: (r["titles_added"], r["titles_removed"], r["weekdays_added"],
                             r["weekdays_removed"], r["chats"])
           for r in jobs.subscription_churn(spark, base).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_title_follow_growth_from_replay(spark, scale):
    base = data_dir(scale)
    catalog = [r["title"] for r in jobs.title_catalog(spark, base).orderBy("position").collect()]
    outcomes, _, _ = replay(base, catalog)
    sent = dict(zip(*[table(base, "subscription_requests").drop_duplicates("request_seq")[c]
                      for c in ("request_seq", "sent_at")]))
    expected = {}
    for seq, (_, command, status, target) in outcomes.items():
        move = {("subscribe_perf", "added"): 0, ("delete_perf", "removed"): 1}.get((command, status))
        if move is None:
            continue
        at = pd.Timestamp(sent[seq])
        key = (target, (at - pd.Timedelta(days=at.weekday())).date())
        counts = expected.setdefault(key, [0, 0])
        counts[move] += 1
    expected = {k: (a, b, a - b) for k, (a, b) in expected.items()}
    got = {(r["title"], r["week_start"]): (r["started"], r["stopped"], r["net"])
           for r in jobs.title_follow_growth(spark, base).collect()}
    assert expected and got == expected
