"""Merkle manifests of tables: one digest for a dataset, and a proof for every row.

Rows are leaves of a hash tree for each group, and the groups' roots are leaves of
one more tree. Trees are built by window functions over rows in order: on each level
a node stands at the row of its first leaf, so its siblings are a fixed number of
rows before and after it. A window spans one block of leaves only; the roots of the
blocks are the leaves of the next round, however large a group is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root

#: Levels of a tree that one round of windows builds.
LEVELS = 8
#: For each level, what a parent hashes before and after the node itself.
PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, laid end to end."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values; each is told apart from its neighbours by its length, null from empty."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _in_order(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``place`` (from 0, by ``order``) within their tree and its ``size``.

    The sorted rows are written to ``folder`` first, so that places never change,
    also when an executor is lost.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).write.parquet(folder))
    stored = rows.sparkSession.read.parquet(folder)
    whole = Window.partitionBy("tree")
    runs = stored.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows")).select(
        "tree", "part", "first", F.sum("rows").over(whole).alias("size"),
        F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return stored.join(runs, ["tree", "part"]).withColumn("place", F.expr("row - first + earlier")).drop("part", "row", "first", "earlier")


def _climb(nodes: DataFrame, leaf: str, fanout: int) -> DataFrame:
    """``nodes`` with the ``path`` of each to the root of its block, the ``block`` and, at its first row, the ``head``."""
    span = fanout ** LEVELS
    nodes = nodes.withColumn("block", F.floor(F.col("place") / span)).withColumn("node", F.col(leaf))
    window = Window.partitionBy("tree", "block").orderBy("place")
    place, steps = F.col("place"), []
    for level in range(LEVELS):
        stride = fanout ** level
        slot = F.floor(place / stride) % fanout
        # Rows past a group's end are null, so the last run may be shorter.
        before = [F.when(slot >= k, F.lag("node", k * stride).over(window)) for k in range(fanout - 1, 0, -1)]
        after = [F.when(slot + k < fanout, F.lead("node", k * stride).over(window)) for k in range(1, fanout)]
        live = (place % stride == 0) & (F.col("size") > stride)
        step = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        nodes = nodes.withColumn(f"step{level}", F.when(live, step))
        parent = F.when(live, digest(F.col("node"), F.col(f"step{level}.after"))).otherwise(F.col("node"))
        nodes = nodes.withColumn("node", F.when(place % (stride * fanout) == 0, parent))
        # The last row that begins a node of this level is the first leaf under it.
        steps.append(F.last(f"step{level}", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0)))
    path = F.filter(F.array(*steps), lambda step: step.isNotNull()).cast(PATH)
    return nodes.withColumn("path", path).withColumnRenamed("node", "head").drop(*(f"step{level}" for level in range(LEVELS)))


def _trees(nodes: DataFrame, leaf: str, fanout: int, largest: int, crown) -> DataFrame:
    """``nodes`` with ``path``, ``subroot`` and what ``crown`` adds to the root of each tree."""
    climbed = _climb(nodes, leaf, fanout)
    span = fanout ** LEVELS
    heads = climbed.where(F.col("place") % span == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / span).alias("size"), F.col("head").alias("digest"))
    if largest > span:
        above = _trees(heads, "digest", fanout, -(-largest // span), crown)
    else:
        above = crown(heads.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot")))
    above = above.withColumnsRenamed({"place": "block", "path": "upper"}).drop("size", "digest")
    joined = climbed.drop("head", "size").join(above, ["tree", "block"])
    return joined.withColumn("path", F.concat("path", "upper")).drop("upper", "block")


def merkle_manifest(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """``rows`` with ``subroot``, the digest of their group, ``root``, that of all rows, and ``path``.

    ``leaf`` has each row's digest. Leaves stand by ``order``, groups by their name,
    null first; rows with equal ``order`` stand by their leaf, so copies don't matter.
    While a level has several nodes, each run of ``fanout`` becomes the digest of its
    nodes, also where the last run is shorter. ``path`` lists the siblings on each level up
    to the root, see :func:`fold`. An empty table gives no rows.
    """
    folder = f"{checkpoint_root(rows.sparkSession)}/manifest-{uuid.uuid4()}"
    names = {name: f"c{k}" for k, name in enumerate(rows.columns)}
    # Columns travel along under names that can't clash with those used here.
    named = rows.toDF(*names.values()).withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(names[group]).cast("string")), F.lit("")))
    placed = _in_order(named, [*(names[c] for c in order), names[leaf]], f"{folder}/leaves")

    def crown(heads: DataFrame) -> DataFrame:
        groups = _in_order(heads.select(F.col("tree").alias("name"), "subroot", F.lit(0).alias("tree")), ["name"], f"{folder}/groups")
        largest = groups.agg(F.max("size")).first()[0] or 0
        top = _trees(groups, "subroot", fanout, largest, lambda roots: roots.withColumnRenamed("subroot", "root"))
        return top.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "subroot", "root")

    largest = placed.agg(F.max("size")).first()[0] or 0
    found = _trees(placed, names[leaf], fanout, largest, crown)
    return found.select(*(F.col(new).alias(old) for old, new in names.items()), "subroot", "root", "path")


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents by language, and whether each row still verifies.

    A seventh of the rows, picked by a checksum of their id, is checked with a length
    that is off by one; these must not lead to the root.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if k == 3 else field for k, field in enumerate(fields)]
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = row_digest(*fields)
    leaves = documents.select("doc_id", "lang", leaf.alias("leaf"), F.when(picked, row_digest(*changed)).alias("changed"))
    folded = fold(F.coalesce("changed", "leaf"), F.col("path"))
    return (merkle_manifest(leaves, "lang", ["doc_id"])
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
