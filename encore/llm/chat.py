"""Training text from conversations, with shared beginnings stored once.

Conversations that start with the same turns form a prefix tree: a node is a turn
after certain other turns. The tree's tokens are laid out depth-first, each shared
turn once. A node's position ids go on from its parent's, and its tokens attend to
their own node and to the intervals of its ancestors, which is what they would see
in a conversation alone.

A node belongs to the smallest conversation that passes it, so a conversation owns
the turns from some point on, a chain, and its earlier turns are runs of other chains.
These runs sort the chains depth-first: the layout is a distributed sort with a
running sum, and its size follows the turns, however long or shared they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.packing import load_tokenizer
from encore.operators.joins import grid_join
from encore.session import checkpoint_root, ship_package

#: A turn is "### role", a line feed, its text, "</turn>" and a line feed. A backslash
#: stands before each of these strings, and each backslash, that belongs to a text or role.
CONTROL = r"(\\|###|</turn>)"
CONTROL_OR_LINE = r"(\\|###|</turn>|\n)"
TURN = r"(?s)^### ([^\\\n]*+(?:\\.[^\\\n]*+)*+)\n(.*)</turn>\n$"
LEARNED_ROLE = "assistant"
#: Texts tokenized at once.
_ROWS = 500
_NO_ID = -(1 << 63)
#: Tokens of the layout that are looked up together.
STRETCH = 256
#: A turn that meets so many conversations has them spread over tasks.
HOT_TURN = 20_000


def _escape(text: Column, control: str = CONTROL) -> Column:
    return F.regexp_replace(text, control, r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL_OR_LINE, "$1")


def _visits(conversations: DataFrame) -> DataFrame:
    """One row for each turn of a conversation: its depth, its node, and the chain that the node belongs to."""
    turns = conversations.select(F.coalesce("conv_id", F.lit(_NO_ID)).alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    # Numbered as they pass by in order, so a very long conversation is never held whole.
    depth = F.row_number().over(Window.partitionBy("conv").orderBy("turn", "role", "text")) - 1
    turns = turns.select("conv", depth.alias("depth"), "role", "text", F.xxhash64("role", "text").alias("hash"))
    # A node is named by two running sums of all hashes so far, each mixed with its depth.
    upto = Window.partitionBy("conv").orderBy("depth")
    sums = [F.bit_xor(F.xxhash64(F.lit(k), "hash", "depth")).over(upto) for k in (1, 2)]
    turns = turns.withColumn("node", F.struct(*(x.alias(f"n{k}") for k, x in enumerate(sums)))).drop("hash")
    chains = turns.groupBy("node").agg(F.min("conv").alias("chain"))
    return turns.join(chains, "node").drop("node")


def format_tree(conversations: DataFrame, ranks_file: str) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of ``conversations``, laid out depth-first, and the way of each conversation through it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns with equal numbers are ordered by role and text, a null number
    comes first, and a null role or text is empty. Repeated rows are turns of their own,
    and rows with a null conv_id are one conversation.

    The tree has one row for each node: ``chain`` and ``depth`` name it, ``ids`` are its
    tokens, ``loss_from`` and ``loss_to`` the tokens among them to learn from (none but
    for an assistant's text), ``start`` and ``end`` its place in the layout, ``position``
    the position id of its first token, and ``attends`` the intervals of the layout that
    its tokens see, the last one only backwards. The way has ``conv_id``, ``depth`` and
    ``chain`` for each turn.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    visits = _visits(conversations).checkpoint()
    runs = (visits.groupBy("conv", "chain").agg(F.min("depth").alias("first"), F.max("depth").alias("last")))
    # Where chains leave another one, those that leave it deeper come first.
    ways = runs.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("first", "chain"))).alias("runs"))
    order = F.transform("runs", lambda r: F.struct((-r["first"]).alias("up"), r["chain"].alias("chain")))
    nodes = (visits.where("conv = chain").join(ways.select("conv", order.alias("order")), "conv")
             .select("order", "chain", "depth", "role", _escape(F.col("role"), CONTROL_OR_LINE).alias("name"), _escape(F.col("text")).alias("text")))

    def lay_out(batches):
        tokenizer, start = load_tokenizer(ranks_file)[0], 0
        tail = tokenizer.encode_to_numpy("</turn>\n", disallowed_special=())
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part, rows = batch.iloc[at:at + _ROWS], []
                for chain, depth, role, name, text in zip(*(part[c] for c in ("chain", "depth", "role", "name", "text"))):
                    head = tokenizer.encode_to_numpy(f"### {name}\n", disallowed_special=())
                    body = tokenizer.encode_to_numpy(text, disallowed_special=())
                    ids = np.concatenate([head, body, tail]).astype(np.int32)
                    last = len(head) + len(body) if role == LEARNED_ROLE else len(head)
                    rows.append((chain, depth, ids, len(head), last, TaskContext.get().partitionId(), start, start + len(ids)))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["chain", "depth", "ids", "loss_from", "loss_to", "part", "start", "end"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (nodes.repartitionByRange(parts, "order", "depth").sortWithinPartitions("order", "depth")
            .mapInPandas(lay_out, "chain long, depth int, ids array<int>, loss_from int, loss_to int, part int, start long, end long").checkpoint())
    # One row for each partition, so this is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = laid.groupBy("part").agg(F.max("end").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    laid = (laid.join(F.broadcast(shifts), "part").withColumn("start", F.col("start") + F.col("shift"))
            .withColumn("end", F.col("end") + F.col("shift")).drop("part", "shift"))

    starts = laid.groupBy("chain").agg(F.min("start").alias("chain_start"))
    ends = laid.select("chain", F.col("depth").alias("last"), "end")
    seen = (runs.where("conv != chain").join(ends, ["chain", "last"]).join(starts, "chain")
            .groupBy(F.col("conv").alias("chain")).agg(F.sort_array(F.collect_list(F.struct("first", F.col("chain_start").alias("start"), "end"))).alias("seen")))
    intervals = F.transform(F.coalesce("seen", F.array().cast("array<struct<first: int, start: bigint, end: bigint>>")),
                            lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")))
    earlier = F.aggregate(intervals, F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    tree = (laid.join(starts, "chain").join(seen, "chain", "left")
            .withColumn("position", earlier + F.col("start") - F.col("chain_start"))
            .withColumn("attends", F.concat(intervals, F.array(F.struct(F.col("chain_start").alias("start"), "end"))))
            .drop("chain_start", "seen").checkpoint())
    return tree, visits.select(F.when(F.col("conv") != _NO_ID, F.col("conv")).alias("conv_id"), "depth", "chain")


def _stretch(place: Column) -> Column:
    """The number of the stretch of the layout that a place is in."""
    return F.floor(place / STRETCH)


def read_conversations(tree: DataFrame, ways: DataFrame, ranks_file: str) -> DataFrame:
    """Put conversations together again from what their last turns attend to.

    The intervals that a last turn sees are looked up in the layout, and the turns
    found there follow each other by their position ids.

    Returns ``conv_id`` and ``turns``, structs of ``formatted``, ``role``, ``text`` and
    ``learned``, the text under the loss mask, in order.
    """
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        tokenizer = load_tokenizer(ranks_file)[0]
        return pd.Series([tokenizer.decode_bytes(i.tolist()).decode() for i in ids], dtype=object)

    learned = F.slice("ids", F.col("loss_from") + 1, F.col("loss_to") - F.col("loss_from"))
    turns = (tree.select("start", "position", decode("ids").alias("formatted"), decode(learned).alias("learned"))
             .select(_stretch(F.col("start")).alias("stretch"), "start", "position", F.struct("formatted", _unescape(F.regexp_extract("formatted", TURN, 1)).alias("role"),
                                                _unescape(F.regexp_extract("formatted", TURN, 2)).alias("text"), _unescape(F.col("learned")).alias("learned")).alias("turn")))
    last = ways.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by("chain", "depth").alias("chain"))
    # Many conversations may end in one turn, or begin with it.
    seen = grid_join(last, tree.select("chain", "depth", "attends"), ["chain", "depth"], HOT_TURN).select(
        "conv_id", F.inline("attends").alias("since", "until"))
    seen = seen.select("*", F.explode(F.sequence(_stretch(F.col("since")), _stretch(F.col("until") - 1))).alias("stretch"))
    return (grid_join(seen, turns, ["stretch"], HOT_TURN).where("start >= since and start < until")
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "turn"))).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: t["turn"])))


def conversation_digests(conversations: DataFrame, ranks_file: str) -> DataFrame:
    """What the formatted text holds of each conversation, to compare with the source."""
    read = read_conversations(*format_tree(conversations, ranks_file), ranks_file)
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("turns", lambda t: t["learned"]), "")
    formatted = F.array_join(F.transform("turns", lambda t: t["formatted"]), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length(formatted).cast("long").alias("formatted_chars"))
