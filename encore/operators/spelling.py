"""Grouping the spellings of one title with connected components.

Two names are linked when they are equal after trimming white space and
ignoring case, or when a venue lists them for the same date, time and
scene in two consecutive runs.  Groups are the connected components.

Components are found by iterative minimum-label propagation with pointer
jumping (each node also takes its label's label), which needs a number of
rounds logarithmic in the component diameter.  Each round is a few
shuffles over the edge and label tables, and the label table is
checkpointed so lineage never grows with the number of rounds.  Links
inside a trimmed-and-folded spelling group are stars to the group's
smallest name, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.validation import EDGE_SPACE


def folded_name(name: Column) -> Column:
    """A title as compared with others: trimmed, in lower case."""
    return F.lower(F.regexp_replace(name, EDGE_SPACE, ""))


def spelling_edges(performance_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the spelling graph: distinct non-NULL names, and
    undirected links as (a, b) with a < b."""
    named = performance_rows.where(F.col("name").isNotNull())
    nodes = named.select("name").distinct()

    groups = nodes.groupBy(folded_name(F.col("name")).alias("_n")).agg(F.min("name").alias("_root"))
    star = (nodes.withColumn("_n", folded_name(F.col("name"))).join(groups, "_n")
            .where(F.col("name") != F.col("_root"))
            .select(F.col("_root").alias("a"), F.col("name").alias("b")))

    # One fetch time per run, even if a stray row carries another.
    runs = performance_rows.groupBy("venue_id", "run_id").agg(F.min("fetched_at").alias("fetched_at"))
    runs = runs.withColumn("_seq", F.row_number().over(
        Window.partitionBy("venue_id").orderBy("fetched_at", "run_id")))
    slots = (named.where(F.col("date").isNotNull() & F.col("time").isNotNull() & F.col("scene").isNotNull())
             .select("venue_id", "run_id", "date", "time", "scene", "name").distinct()
             .join(runs.select("venue_id", "run_id", "_seq"), ["venue_id", "run_id"]))
    later = slots.select("venue_id", (F.col("_seq") - 1).alias("_seq"), "date", "time", "scene",
                         F.col("name").alias("_next"))
    consecutive = (slots.join(later, ["venue_id", "_seq", "date", "time", "scene"])
                   .where(F.col("name") != F.col("_next"))
                   .select(F.least("name", "_next").alias("a"), F.greatest("name", "_next").alias("b")))
    edges = star.unionByName(consecutive).distinct()
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes``: one column ``name``; ``edges``: columns ``a``, ``b``.
    Returns ``name``, ``label``.  Labels only ever get smaller, so the rounds end.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.checkpoint(eager=True)
    labels = nodes.select("name", F.col("name").alias("label")).checkpoint(eager=True)
    while True:
        offered = both.join(labels.withColumnRenamed("name", "a"), "a").select(F.col("b").alias("name"), "label")
        merged = labels.unionByName(offered).groupBy("name").agg(F.min("label").alias("label"))
        parents = merged.select(F.col("name").alias("label"), F.col("label").alias("_up"))
        jumped = (merged.join(parents, "label", "left")
                  .select("name", F.least("label", F.coalesce("_up", "label")).alias("label")))
        jumped = jumped.checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "name")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def title_spelling_groups(performance_rows: DataFrame) -> DataFrame:
    """One row per distinct name: its group's smallest name and group size."""
    nodes, edges = spelling_edges(performance_rows)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("name", F.col("label").alias("group_name"), "size")
