"""Message text, weekday names and numbered lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.schemas import RAW_FIELDS

# Russian weekday names, Monday first; a weekday choice n picks the n-th.
WEEKDAYS = ["понедельник", "вторник", "среда", "четверг", "пятница", "суббота", "воскресенье"]

# Alert messages: tickets have appeared; few tickets left (followed by the count).
AVAILABLE_MESSAGE = "Появились билеты на спектакль"
LOW_STOCK_PREFIX = "Осталось мало билетов: "

# Heading of a delivery, by route: title subscription, weekday subscription.
ROUTE_LABELS = {"title": "Подписка на спектакль", "weekday": "Подписка на день недели"}

# Headings of the 'my subscriptions' digest: titles, then weekdays.
DIGEST_TITLES_HEADING = "*Спектакли:*"
DIGEST_WEEKDAYS_HEADING = "*Дни недели:*"

# How a missing field is written in a message.
NULL_TEXT = "None"


def weekday_name(number: Column) -> Column:
    """Weekday name for 1..7, NULL otherwise (a map lookup never throws)."""
    pairs = []
    for i, name in enumerate(WEEKDAYS, start=1):
        pairs += [F.lit(i), F.lit(name)]
    return F.element_at(F.create_map(*pairs), number.cast("int"))


def weekday_label(name: Column) -> Column:
    """A weekday name with its first letter upper-cased, for confirmations."""
    return F.concat(F.upper(F.substring(name, 1, 1)), F.substring(name, 2, 1 << 20))


def low_stock_message(after: Column) -> Column:
    return F.concat(F.lit(LOW_STOCK_PREFIX), after.cast("string"))


def delivery_text(route_label: Column, matched: Column, message: Column,
                  fields: list[str] | None = None, null_text: str = NULL_TEXT) -> Column:
    """``*label: matched*``, one line per field, a blank line, ``*message*``.

    NULL fields are written as ``null_text``; nothing is escaped and there is
    no trailing newline.
    """
    fields = fields or RAW_FIELDS
    parts = [F.lit("*"), route_label, F.lit(": "), F.coalesce(matched, F.lit(null_text)), F.lit("*\n")]
    for f in fields:
        parts += [F.coalesce(F.col(f), F.lit(null_text)), F.lit("\n")]
    parts += [F.lit("\n*"), F.coalesce(message, F.lit(null_text)), F.lit("*")]
    return F.concat(*parts)


def numbered_lines(entries: Column) -> Column:
    """Fold an array of ``struct(position, value)`` into ``'1) a\\n2) b\\n'``.

    Entries are sorted by position first, so the text does not depend on the
    order in which a shuffle delivered them.  An empty array gives ``''``.
    """
    ordered = F.array_sort(entries)
    lines = F.transform(ordered, lambda e: F.concat(e["position"].cast("string"), F.lit(") "),
                                                    e["value"], F.lit("\n")))
    return F.array_join(lines, "")
