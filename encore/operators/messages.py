"""Joining short texts into messages of limited length."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.session import ship_package

#: The most characters that the messaging service accepts in one message.
MESSAGE_LIMIT = 4096
#: Messages handed on at a time.
MESSAGES_AT_ONCE = 1000


def _messages(rows, limit: int, gap: str):
    """Fold sorted ``(group, text)`` pairs into ``(group, part, number of texts, message)``."""
    group, part, held, size = None, 0, [], 0
    for key, text in rows:
        if held and (key != group or size + len(gap) + len(text) > limit):
            yield group, part, len(held), gap.join(held)
            part, held = part + 1, []
        if key != group:
            group, part = key, 1
        size = size + len(gap) + len(text) if held else len(text)
        held.append(text)
    if held:
        yield group, part, len(held), gap.join(held)


def join_texts(texts: DataFrame, by: list[str], order: list[str], gap: str = "\n\n", limit: int = MESSAGE_LIMIT) -> DataFrame:
    """Join the texts of each group into as few messages as their order allows.

    ``by`` names the columns of a group. Its texts follow each other by ``order``, then by
    the text, with ``gap`` between them. A text that would take a message over ``limit``
    characters starts the next one; a longer text is a message of its own, never cut.
    Returns ``by``, part (from 1), texts (how many) and text.

    The sorted rows stream through a task that holds one message, so a group may have any number of texts.
    """
    schema = T.StructType([*(texts.schema[c] for c in by), T.StructField("part", T.IntegerType()),
                           T.StructField("texts", T.LongType()), T.StructField("text", T.StringType())])
    arrow, width = to_arrow_schema(schema), len(by)

    def join_batches(batches):
        rows = ((row[:width], row[width]) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for group, *message in _messages(rows, limit, gap):
            out.append((*group, *message))
            if len(out) == MESSAGES_AT_ONCE:
                yield _batch(out, arrow)
                out = []
        if out:
            yield _batch(out, arrow)

    ship_package(texts.sparkSession)
    ordered = texts.repartition(*by).sortWithinPartitions(*by, *order, "text")
    return ordered.select(*by, "text").mapInArrow(join_batches, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
