"""Similarity join of texts on their word n-grams, and near-duplicate groups.

Every text becomes the set of its runs of five words. An LSH forest proposes
the pairs: each tree labels a text with a string of MinHash values, a path in a trie,
and texts that share a prefix of a label meet in a node of it. The join starts at the
whole labels, which only very similar texts share. Then it shortens the prefix level
by level. At each level only those texts go on that meet a neighbour they haven't met
before, and only such pairs are compared. It ends where even a pair at the threshold is found with the
target recall, so no pair depends on how similar the others are. Every link is
verified on the complete sets.

Texts with equal sets are joined once, whatever their number of copies. A large
group of similar texts is dealt out in blocks, and a task reports how many links
each text has and a spanning forest, so no list of pairs is ever built.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import SLICE_CHARS, free_name, key_runs, mix, shingle_set, word_hashes
from encore.operators.spelling import connected_components
from encore.session import checkpoint_root, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 12
#: Levels of each tree; a label packs one 10-bit value for each of them.
DEPTH = 6
LEVEL_BITS = 10
TARGET_RECALL = 0.99
#: Texts and word runs that one side of a block may hold.
BLOCK_TEXTS = 2048
BLOCK_RUNS = 4_000_000
#: Wanted texts are marked in bitmaps of 2^15 bits, 2^25 bits (4 MB) in all.
BITMAP_LEVEL, MARK_BITS = 15, 25
#: Runs that this many texts of a block share are counted by a matrix product.
DENSE = 16


def _set_key(runs: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([mix(runs).sum(), mix(runs ^ np.uint64(0xA5A5A5A5)).sum()], np.uint64).tobytes()


def _labels(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, one label per tree: its MinHash values, first level in the highest bits."""
    rng = np.random.default_rng(20)
    factors = rng.integers(1, 1 << 63, (TREES, DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)
    runs = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    labels = np.zeros((len(sets), TREES), np.int64)
    for tree in range(TREES):
        for level in range(DEPTH):
            least = np.minimum.reduceat(runs * factors[tree, level], starts)
            labels[:, tree] = labels[:, tree] << LEVEL_BITS | (mix(least) >> np.uint64(64 - LEVEL_BITS)).astype(np.int64)
    return labels


def _signatures(batches):
    for batch in batches:
        texts = batch["text"].tolist()
        sizes = np.cumsum([len(t or "") for t in texts])
        for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // SLICE_CHARS)) + 1):
            if not len(at):
                continue
            sets = [shingle_set(w, SHINGLE_WORDS) for w in word_hashes(texts[at[0]:at[-1] + 1])]
            full = [i for i, s in enumerate(sets) if len(s)]
            out = batch.iloc[at][["doc_id", "text_hash"]].astype(object).reset_index(drop=True)
            out = out.assign(text_key=None, runs=[len(s) for s in sets], labels=None)
            if full:
                labels = _labels([sets[i] for i in full])
                for i, label in zip(full, labels):
                    out.at[i, "text_key"], out.at[i, "labels"] = _set_key(sets[i]), label
            yield out


def _block_rows(batches):
    """Attach its set of word runs to each text of a block."""
    for batch in batches:
        codes, texts = pd.factorize(batch["text"])
        sets = [shingle_set(w, SHINGLE_WORDS) for w in word_hashes(list(texts))]
        keys = [_set_key(s) for s in sets]
        # Rows that repeat a doc_id with another text aren't the text that was asked for.
        batch = batch.assign(code=codes)[[keys[c] == k if c >= 0 else False for c, k in zip(codes, batch["text_key"])]]
        for start in range(0, len(batch), 500):
            part = batch.iloc[start:start + 500]
            yield part.drop(columns=["text", "code"]).assign(runs=[sets[c].tobytes() for c in part["code"]])


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sorted sets share, as a matrix."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], np.float32)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    runs = np.concatenate(sets)
    order = np.argsort(runs, kind="stable")
    runs, owner = runs[order], owner[order]
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    counts = np.diff(np.r_[starts, len(runs)])
    shared = np.zeros((n, n), np.float32)
    for k in np.unique(counts[(counts > 1) & (counts < DENSE)]):
        at = starts[counts == k]
        for part in np.array_split(at, len(at) * k * k // (1 << 22) + 1):
            own = owner[part[:, None] + np.arange(k)]
            pairs = (own[:, :, None] * n + own[:, None, :]).ravel()
            if len(pairs) * 4 > n * n:
                shared += np.bincount(pairs, minlength=n * n).reshape(n, n)
            else:
                np.add.at(shared.ravel(), pairs, 1)
    dense = np.flatnonzero(counts >= DENSE)
    for part in np.array_split(dense, len(dense) // 2048 + 1):
        holds = np.zeros((n, len(part)), np.float32)
        for column, k in enumerate(part):
            holds[owner[starts[k]:starts[k] + counts[k]], column] = 1
        shared += holds @ holds.T
    return shared


def _components(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each index is connected with."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        reached = np.array([first]) if root[first] < 0 else []
        while len(reached):
            root[reached] = first
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def _new_pairs(block: pd.DataFrame, depth: int) -> np.ndarray:
    """Which two texts of a block meet here first, as a matrix.

    A pair counts in the first tree whose prefix it shares, and not at all if it
    shares a longer one in any tree, as it has been compared then.
    """
    labels = np.stack(block["labels"].to_numpy())
    new = ~np.eye(len(block), dtype=bool)
    for upto, length in ((block["tree"].iloc[0], depth), (TREES if depth < DEPTH else 0, depth + 1)):
        for tree in range(upto):
            prefix = labels[:, tree] >> LEVEL_BITS * (DEPTH - length)
            new &= prefix[:, None] != prefix
    parts = block["part"].to_numpy()
    return new & (parts[:, None] != parts) if (parts != parts[0]).any() else new


def _with_new_neighbours(depth: int):
    """Keep the texts of each block that meet another one here first."""
    def run(batches):
        for block in key_runs(batches, "block"):
            block = block.drop_duplicates("text_key")
            kept = block[_new_pairs(block, depth).any(axis=1)]
            if len(kept):
                yield kept.drop(columns="labels")
    return run


def _links(depth: int):
    """Verify the pairs that blocks of one prefix length hold first."""
    def run(batches):
        for block in key_runs(batches, "block"):
            block = block.drop_duplicates("text_key")
            if len(block) < 2:
                continue
            sets = [np.frombuffer(b, np.uint64) for b in block["runs"]]
            sizes = np.array([len(s) for s in sets], np.float32)
            shared = shared_runs(sets)
            similar = shared / (sizes[:, None] + sizes - shared)
            linked = (similar >= SIMILARITY - 1e-6) & _new_pairs(block, depth)
            of = np.flatnonzero(linked.any(axis=1))
            if not len(of):
                continue
            linked = linked[np.ix_(of, of)]
            keys, copies = block["text_key"].to_numpy()[of], block["copies"].to_numpy()[of]
            yield pd.DataFrame({"text_key": keys, "root": keys[_components(linked)], "n_links": linked @ copies})
    return run


def _blocks(texts: DataFrame, depth: int) -> DataFrame:
    """Texts that share a label prefix with another text, once for each block they belong to."""
    prefix = F.shiftrightunsigned("label", LEVEL_BITS * (DEPTH - depth))
    entries = (texts.select("text_key", "runs", F.posexplode("labels").alias("tree", "label"))
               .select("text_key", "runs", "tree", F.xxhash64("tree", prefix).alias("bucket")))
    groups = (entries.groupBy("bucket")
              .agg(F.min("tree").alias("tree"), F.count(F.lit(1)).alias("n"), F.sum("runs").alias("runs"),
                   F.bit_xor(F.xxhash64("text_key")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "text_key")).alias("y"))
              .where("n > 1"))
    # The same texts often meet in several trees; they are compared in the first.
    once = (groups.groupBy("n", "x", "y").agg(F.min(F.struct("tree", "bucket", "runs")).alias("b"))
            .select("b.bucket", F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("b.runs") / BLOCK_RUNS)).alias("parts")))
    part = F.pmod(F.xxhash64("text_key", "bucket"), F.col("parts"))
    return (entries.select("text_key", "tree", "bucket").join(once, "bucket")
            .withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("text_key", "tree", "part", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block")))


def likely_wanted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose ``doc_id`` is one of ``wanted``, and a few others.

    Most texts have no neighbour. Bitmaps of hashed ids, broadcast, keep them out of the shuffle that finds the wanted ones.
    """
    mark = F.xxhash64(F.col("doc_id").cast("long")).bitwiseAND((1 << MARK_BITS) - 1)
    bitmap, place = F.shiftright(mark, BITMAP_LEVEL), mark.bitwiseAND((1 << BITMAP_LEVEL) - 1)
    marks = wanted.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(place).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_bitmap", bitmap).join(F.broadcast(marks), "_bitmap")
            .where(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1).select(*rows.columns))


def prefix_lengths() -> list[int]:
    """From the whole label down to the first length that finds pairs at the threshold with the target recall."""
    enough = max(d for d in range(1, DEPTH + 1) if (1 - SIMILARITY ** d) ** TREES <= 1 - TARGET_RECALL)
    return list(range(DEPTH, enough - 1, -1))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: its group of near-duplicates and its number of links.

    Two documents are linked if their sets of five-word runs have a Jaccard
    similarity of at least 0.8; groups are the connected components.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``text_key`` (equal for texts with equal sets), ``class_id`` (the group's
    smallest doc_id), ``n_links`` (linked documents), ``class_size``, ``text_hash``
    (``xxhash64`` of the text) and ``first``, true for one document of each group.
    Repeated rows are copies of each other, and all or none of them are first. A text
    of fewer than five words is one run; a null text or one without words has a null
    key, no links and a group of its own.
    """
    checkpoint_root(documents.sparkSession)
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", "text")
    signed = (rows.withColumn("text_hash", F.xxhash64("text"))
              .mapInPandas(_signatures, "doc_id long, text_hash long, text_key binary, runs long, labels array<long>").checkpoint())
    texts = (signed.where("text_key is not null").groupBy("text_key")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("one"), F.count(F.lit(1)).alias("copies"), F.first("runs").alias("runs"), F.first("labels").alias("labels"))
             .withColumn("doc_id", F.col("one.doc_id")))

    found, folder = None, f"{checkpoint_root(rows.sparkSession)}/neighbours-{uuid.uuid4()}"
    for depth in prefix_lengths():
        blocks = _blocks(texts, depth)
        if found:
            # Labels are short; whole texts are sent only where there is something new to compare.
            blocks = (blocks.join(texts.select("text_key", "labels"), "text_key").repartition("block").sortWithinPartitions("block")
                      .mapInPandas(_with_new_neighbours(depth), "text_key binary, tree int, part long, block long"))
        wanted = blocks.join(texts.select("text_key", "doc_id", "copies", "labels"), "text_key")
        # Once these are written, Spark knows their size and needn't shuffle texts to find those of a few.
        wanted.write.parquet(f"{folder}/{depth}")
        wanted = rows.sparkSession.read.parquet(f"{folder}/{depth}")
        sets = (wanted.join(likely_wanted(rows, wanted).withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
                .select("text", "text_key", "tree", "part", "block", "copies", "labels")
                .mapInPandas(_block_rows, "text_key binary, tree int, part long, block long, copies long, labels array<long>, runs binary"))
        new = (sets.repartition("block").sortWithinPartitions("block")
               .mapInPandas(_links(depth), "text_key binary, root binary, n_links long").checkpoint())
        found = found.unionByName(new) if found else new

    links = found.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
    edges = found.where("root != text_key").select(F.col("root").alias("a"), F.col("text_key").alias("b")).distinct()
    groups = connected_components(links.select(F.col("text_key").alias("name")), edges)
    labelled = (texts.select("text_key", "one", "copies").join(links, "text_key", "left")
                .join(groups.withColumnRenamed("name", "text_key"), "text_key", "left")
                .withColumn("label", F.coalesce("label", "text_key")))
    classes = labelled.groupBy("label").agg(F.min("one").alias("one"), F.min("one.doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    known = (labelled.drop("one").join(classes, "label")
             .select("text_key", "one", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "class_size"))
    alone = F.col("text_key").isNull()
    return (signed.select("doc_id", "text_hash", "text_key").join(known, "text_key", "left")
            .select("doc_id", "text_hash", "text_key", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
                    (alone | F.struct("doc_id", "text_hash").eqNullSafe(F.col("one"))).alias("first")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns; of repeated rows one stays."""
    kept = near_duplicates(documents).where("first")
    # Null ids are given a value, so that they meet in the join.
    number, text = free_name(documents, "number"), free_name(documents, "text_hash")
    number_of = F.coalesce("doc_id", F.lit(-(1 << 63)))
    kept = kept.select(number_of.alias(number), F.col("text_hash").alias(text)).distinct()
    return (documents.withColumns({number: number_of, text: F.xxhash64("text")}).join(kept, [number, text], "left_semi")
            .dropDuplicates([number, text]).drop(number, text))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "class_id", "n_links", "class_size")
