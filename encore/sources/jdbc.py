"""JDBC connector: parallel scans and replace-in-place writes.

A database table is read by several tasks at once, each taking one range of
a numeric column, instead of one query through one connection.  Writes
truncate and refill the table, so its declared DDL (keys, NOT NULL) survives;
a plain overwrite would drop and recreate it from the DataFrame's schema.
The driver class and credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parallel(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                  partitions: int, properties: dict | None = None) -> DataFrame:
    """Scan ``table`` with ``partitions`` range queries on ``column``.

    ``lower`` and ``upper`` only shape the ranges; rows outside them are read
    by the first and last range, so nothing is filtered out.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def read_by_predicates(spark: SparkSession, url: str, table: str, predicates: list[str],
                       properties: dict | None = None) -> DataFrame:
    """Scan ``table`` with one task per WHERE predicate (for example one per venue)."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_size: int = 10_000) -> None:
    """Replace the rows of ``table`` keeping its definition; errors propagate."""
    (df.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table).option("truncate", "true")
     .option("batchsize", batch_size).options(**dict(properties or {})).save())
