"""Typed values from the free-text ticket and price labels.

A digit run is a maximal run of ASCII digits; every other character,
spaces and no-break spaces included, separates runs.  So ``'1 500 ₽'`` holds
two runs, ``1`` and ``500``.  A run that does not fit a 32-bit integer gives
NULL.  All builders are native expressions and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIGIT_RUN = "[0-9]+"


def _as_int(run: Column) -> Column:
    return run.try_cast(T.IntegerType())


def digit_runs(label: Column) -> Column:
    """All digit runs of ``label`` in order; NULL for a NULL label."""
    return F.regexp_extract_all(label, F.lit(DIGIT_RUN), 0)


def ticket_count(tickets: Column) -> Column:
    """The first digit run of the ticket label as an integer, else NULL."""
    return _as_int(F.regexp_substr(tickets, F.lit(DIGIT_RUN)))


def min_price(price: Column) -> Column:
    """The first digit run of the price label (position, not magnitude)."""
    return _as_int(F.regexp_substr(price, F.lit(DIGIT_RUN)))


def max_price(price: Column) -> Column:
    """The second run when the label holds exactly two runs, else the first."""
    runs = digit_runs(price)
    index = F.when(F.size(runs) == 2, F.lit(1)).otherwise(F.lit(0))
    return _as_int(F.get(runs, index))


def label_shape(label: Column) -> Column:
    """The label with every digit run replaced by one ``#``."""
    return F.regexp_replace(label, F.lit(DIGIT_RUN), F.lit("#"))


def with_typed_labels(df, tickets: str = "tickets", price: str = "price"):
    """Append ``tickets_num``, ``min_price`` and ``max_price``; drops no rows."""
    return df.withColumns({
        "tickets_num": ticket_count(F.col(tickets)),
        "min_price": min_price(F.col(price)),
        "max_price": max_price(F.col(price)),
    })
