"""Validation of user input and of scraped calendar fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.text import WEEKDAYS

# Genitive Russian month names as dates are written on the timetable
# ("3 января"), January first, with the most days each month can have
# (29 February is allowed because the dates carry no year).
MONTHS = ["января", "февраля", "марта", "апреля", "мая", "июня",
          "июля", "августа", "сентября", "октября", "ноября", "декабря"]
MONTH_DAYS = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
DAY_MONTH = r"^([1-9][0-9]?) (" + "|".join(MONTHS) + r")\z"
CHOICE = r"^[0-9]+\z"
# White space at either end of a typed choice (Unicode white space).
EDGE_SPACE = r"(?U)^\s+|\s+$"


def parse_birthday(text: Column, as_of: dt.date) -> Column:
    """The date written as ``yyyy-mm-dd``, or NULL when it is not valid.

    Valid means exactly four, two and two ASCII digits joined by ``-`` with
    nothing else, forming a real calendar date whose year lies between 1 and
    the year of ``as_of``.
    """
    ok = F.coalesce(text.rlike(ISO_DATE), F.lit(False))
    y = F.regexp_extract(text, ISO_DATE, 1).try_cast("int")
    m = F.regexp_extract(text, ISO_DATE, 2).try_cast("int")
    d = F.regexp_extract(text, ISO_DATE, 3).try_cast("int")
    in_range = ok & y.between(1, as_of.year) & m.between(1, 12) & (d >= 1)
    first = F.make_date(y, m, F.lit(1))
    days = F.dayofmonth(F.last_day(first))
    return F.when(in_range, F.when(d <= days, F.make_date(y, m, d)))


def parse_choice(choice: Column) -> Column:
    """A typed list position as a number, or NULL when it is not digits.

    White space at either end is ignored; signs, decimals and non-ASCII
    digits make the choice invalid.  Values too large for 64 bits are NULL.
    """
    trimmed = F.regexp_replace(choice, EDGE_SPACE, "")
    return F.when(trimmed.rlike(CHOICE), trimmed.try_cast("decimal(38,0)"))


def valid_clock_time(time: Column) -> Column:
    """``HH:MM`` between 00:00 and 23:59, exactly."""
    return time.rlike(CLOCK_TIME)


def valid_day_month(date: Column) -> Column:
    """A day number without leading zero, a space and a genitive month name,
    with the day possible in that month."""
    day = F.regexp_extract(date, DAY_MONTH, 1).try_cast("int")
    month = F.regexp_extract(date, DAY_MONTH, 2)
    limits = F.create_map(*[x for m, n in zip(MONTHS, MONTH_DAYS) for x in (F.lit(m), F.lit(n))])
    return date.rlike(DAY_MONTH) & (day <= F.element_at(limits, month))


#: After 29 February of a leap year, the next one can be eight years ahead.
YEARS_AHEAD = 8


def show_day(date: Column, seen: Column) -> Column:
    """The calendar day of a show whose ``date`` has no year.

    That is the first day with this day and month on or after the day of ``seen``,
    when the timetable was fetched. NULL where :func:`valid_day_month` isn't true.
    """
    day = F.regexp_extract(date, DAY_MONTH, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(date, DAY_MONTH, 2)).cast("string")
    start = seen.cast("date")

    def in_year(ahead: int) -> Column:
        return F.concat_ws("-", (F.year(start) + ahead).cast("string"), month, day).try_cast("date")

    days = [F.when(in_year(ahead) >= start, in_year(ahead)) for ahead in range(YEARS_AHEAD + 1)]
    return F.when(valid_day_month(date), F.coalesce(*days))


def valid_weekday(day_of_week: Column) -> Column:
    """True when the lower-cased text is one of the seven weekday names."""
    return F.coalesce(F.lower(day_of_week).isin(WEEKDAYS), F.lit(False))
