"""Numbering rows in a global order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_cols: list[str], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N in ascending order of ``order_cols``.

    ``row_number()`` over an unpartitioned window would move every row into
    one task.  Instead the rows are range-partitioned and sorted, each
    partition counts its rows, and a running sum over the per-partition
    counts (one row per partition, so its size is bounded by the partition
    count) gives each partition's offset.  The range exchange is planned once
    and reused by both branches.  ``order_cols`` should be unique; ties get
    distinct consecutive numbers in an arbitrary order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.col("_off") + local + 1).cast("int").alias(name))
