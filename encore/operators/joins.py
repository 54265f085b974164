"""Joins that spread hot keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: A key whose rows and pairs are fewer than this stays in one task.
LEAST_WORK = 5_000_000
#: At most a thousand keys can each hold this share of all work, so their list can be broadcast.
WORK_SHARE = 0.001


def grid_join(left: DataFrame, right: DataFrame, keys: list[str], least: int = LEAST_WORK) -> DataFrame:
    """Inner equi-join on ``keys`` that spreads keys with many rows or pairs over tasks.

    The rows of every key are counted on both sides. A key that makes more than a
    thousandth of all rows and pairs becomes a grid: its left rows are dealt to the
    grid's lines, its right rows to the columns, and each row is copied along its own
    line or column, so every pair meets in exactly one cell. The shape follows the two counts,
    which keeps the copies few. Both sides are read twice. Rows that are equal in
    all columns go the same way. Null keys never match.
    """
    def counted(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.count("*").cast("double").alias(name))

    left, right = left.dropna(subset=keys), right.dropna(subset=keys)
    counts = counted(left, "_left").join(counted(right, "_right"), keys, "full_outer").na.fill(0.0, ["_left", "_right"])
    counts = counts.withColumn("_work", F.col("_left") + F.col("_right") + F.col("_left") * F.col("_right"))
    share = F.greatest(F.lit(float(least)), counts.agg(F.sum("_work") * WORK_SHARE).scalar())
    cells = F.ceil(F.col("_work") / F.col("_share"))
    lines = F.ceil(F.greatest(F.lit(1.0), F.least(cells, F.sqrt(cells * F.col("_left") / F.greatest("_right", F.lit(1.0))))))
    hot = (counts.withColumn("_share", share).where(F.col("_work") > F.col("_share"))
           .select(*keys, lines.cast("int").alias("_lines"), cells.alias("_cells"))
           .select(*keys, "_lines", F.ceil(F.col("_cells") / F.col("_lines")).cast("int").alias("_columns")))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64(*side.columns), F.coalesce(f"{own}s", F.lit(1))).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.coalesce(f"{other}s", F.lit(1)) - 1))
        return (side.join(F.broadcast(hot), keys, "left").withColumn(own, place).withColumn(other, copies)
                .drop("_lines", "_columns"))

    joined = dealt(left, "_line", "_column").join(dealt(right, "_column", "_line"), [*keys, "_line", "_column"])
    return joined.drop("_line", "_column")


# A key with at least this many rows on the split side is treated as hot.
HOT_KEY_MIN_ROWS = 50_000
# A hot key also holds at least this share of all rows.  So there are at most a
# thousand hot keys, and their list can be broadcast.
HOT_KEY_SHARE = 0.001


def hot_key_join(copied: DataFrame, split: DataFrame, copied_key: str, split_key: str, buckets: int,
                 split_salt_from: list[str], min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Inner equi-join ``copied.copied_key == split.split_key`` that spreads hot keys.

    A key is hot when ``split`` holds at least ``min_rows`` rows of it and a
    thousandth of all rows (for example a title that a third of all chats
    follow).  The hot keys are found with one aggregate and broadcast.  Rows of ``split`` with a hot
    key go to one of ``buckets`` salts by a hash of ``split_salt_from``; rows
    of ``copied`` with a hot key are copied once per salt.  All other keys
    join as usual with salt 0.  The result equals the plain inner join.
    """
    counts = split.groupBy(F.col(split_key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_hot_n"))
    share = counts.agg(F.sum("_hot_n") * F.lit(HOT_KEY_SHARE)).scalar()
    hot = (counts.where((F.col("_hot_n") >= min_rows) & (F.col("_hot_n") >= share))
           .select("_hot_key", F.lit(True).alias("_hot")))
    hot = F.broadcast(hot)
    s = split.join(hot, split[split_key] == hot["_hot_key"], "left").drop("_hot_key")
    s = s.withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in split_salt_from]),
                                                           F.lit(buckets))).otherwise(F.lit(0))).drop("_hot")
    c = copied.join(hot, copied[copied_key] == hot["_hot_key"], "left").drop("_hot_key")
    c = c.withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                        .otherwise(F.array(F.lit(0))))).drop("_hot")
    joined = c.join(s, (c[copied_key] == s[split_key]) & (c["_salt"] == s["_salt"]), "inner")
    return joined.drop(c["_salt"]).drop(s["_salt"])
