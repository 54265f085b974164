"""Declared schemas of every relation the jobs read or write.

Schemas are declared, never inferred: inference fails on empty inputs and
on all-NULL columns, and a job must produce the same types whatever the
data holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampNTZType()

# The nine text fields scraped from one timetable card, in page order.
RAW_FIELDS = ["date", "day_of_week", "type", "name", "age", "time", "scene", "tickets", "price"]

# Snapshot key used by the ticket alerts: plain, case-sensitive equality.
ALERT_KEY = ["date", "time", "name"]

# Finer key used by change sets and history: a show on one scene.
SHOW_KEY = ["date", "time", "name", "scene"]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FETCH_RUNS = _struct(
    ("run_id", L), ("venue_id", L), ("url", S), ("started_at", TS), ("finished_at", TS),
    ("status", S), ("http_status", I), ("error", S),
)

PERFORMANCE_ROWS = _struct(
    ("run_id", L), ("venue_id", L), ("fetched_at", TS), ("loaded_at", TS),
    *[(f, S) for f in RAW_FIELDS],
)

TIMETABLE_PAGES = _struct(
    ("page_id", L), ("run_id", L), ("venue_id", L), ("url", S), ("fetched_at", TS), ("html", S),
)

BOT_USERS = _struct(("chat_id", L), ("first_name", S), ("nickname", S), ("birthday", T.DateType()))

SUBSCRIPTIONS = _struct(("chat_id", L), ("perf_name", S), ("day_of_week", S))

REGISTRATION_REQUESTS = _struct(
    ("request_seq", L), ("chat_id", L), ("first_name", S), ("nickname", S),
    ("birthday_text", S), ("sent_at", TS),
)

SUBSCRIPTION_REQUESTS = _struct(
    ("request_seq", L), ("chat_id", L), ("command", S), ("choice", S), ("sent_at", TS),
)

DELIVERY_LOG = _struct(
    ("message_id", L), ("run_id", L), ("chat_id", L), ("logged_at", TS), ("status", S), ("error", S),
)

TABLES = {
    "fetch_runs": FETCH_RUNS,
    "performance_rows": PERFORMANCE_ROWS,
    "timetable_pages": TIMETABLE_PAGES,
    "bot_users": BOT_USERS,
    "subscriptions": SUBSCRIPTIONS,
    "registration_requests": REGISTRATION_REQUESTS,
    "subscription_requests": SUBSCRIPTION_REQUESTS,
    "delivery_log": DELIVERY_LOG,
}

# Rows extracted from a page: page identity, then the nine raw fields.
RAW_PAGE_ROWS = _struct(
    ("page_id", L), ("run_id", L), ("venue_id", L), ("fetched_at", TS),
    *[(f, S) for f in RAW_FIELDS],
)

NORMALIZED_COLUMNS = [("tickets_num", I), ("min_price", I), ("max_price", I)]

ALERTS = _struct(("venue_id", L), ("run_id", L), ("date", S), ("time", S), ("name", S), ("message", S))

OUTBOX = _struct(
    ("venue_id", L), ("run_id", L), ("chat_id", L), ("route", S), ("matched", S), ("text", S),
)
# Messages to all followers of what they matched, and these followers in lists, with the time that each subscription stood.
MESSAGES = _struct(("venue_id", L), ("run_id", L), ("route", S), ("matched", S), ("text", S))
FOLLOWERS = _struct(("route", S), ("_key", S), ("followers", T.ArrayType(_struct(("chat_id", L), ("valid_from", TS), ("valid_to", TS)))))

SERVING_PERFORMANCES = _struct(
    ("venue_id", L), ("run_id", L), *[(f, S) for f in RAW_FIELDS],
    ("tickets_num", I), ("min_price", I), ("max_price", I),
)

OUTCOMES = _struct(("request_seq", L), ("chat_id", L), ("command", S), ("status", S), ("target", S))

# Subscriptions that stand, with the request that added them; null if none did.
STANDING_SUBSCRIPTIONS = _struct(*[(f.name, f.dataType) for f in SUBSCRIPTIONS.fields], ("added_by", L), ("valid_from", TS))

SUBSCRIPTION_HISTORY = _struct(
    ("chat_id", L), ("perf_name", S), ("day_of_week", S), ("added_by", L), ("removed_by", L),
    ("valid_from", TS), ("valid_to", TS),
)

# How far each venue's snapshots are merged into a history.
MERGED_SNAPSHOTS = _struct(("venue_id", L), ("snapshot_seq", L), ("run_id", L), ("fetched_at", TS))

SHOW_VERSIONS = _struct(
    ("venue_id", L), *[(f, S) for f in SHOW_KEY], ("from_seq", L), ("to_seq", L), ("tickets", S), ("price", S),
    ("tickets_num", I), ("valid_from", TS), ("valid_to", TS),
)

CURRENT_SHOWS = _struct(
    ("venue_id", L), *[(f, S) for f in SHOW_KEY], ("day_of_week", S), ("type", S), ("age", S), ("tickets", S),
    ("price", S), ("tickets_num", I), ("listed", T.BooleanType()), ("first_seen", TS), ("last_seen", TS),
)

# Messages that answer a subscription request, in parts that the messaging service accepts.
WELCOME_MESSAGES = _struct(("request_seq", L), ("chat_id", L), ("part", I), ("texts", L), ("text", S))

DASHBOARD = _struct(
    ("grouped_by", S), ("venue_id", L), ("weekday", S), ("type", S), ("age", S), ("shows", L), ("listed", L),
    ("sold_out", L), ("tickets_left", L), ("tickets_sold", L),
)
