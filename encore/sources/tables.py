"""Parquet scans of the project's tables with declared schemas.

Every scan names its schema so that Spark never infers one and so that only
the columns a query uses are read (column pruning reaches the Parquet
reader, see ``ReadSchema`` in ``explain()``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Conform any DataFrame to a declared schema.

    Columns are matched by name and cast with ``try_cast``; missing columns
    become NULL.  Floating NaN (what a pandas detour makes of a missing
    integer) becomes NULL as well, since ``NaN > 10`` is true in Spark.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        if present[field.name].typeName() in ("double", "float"):
            c = F.nanvl(c, F.lit(None).cast(present[field.name]))
        if present[field.name] != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy access to the project's tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
