"""Phrases whose words belong together, found through full-text indexes over words.

Every task turns its documents into shards of word numbers and indexes each shard
in both directions (Burrows-Wheeler transforms). Phrases grow in it word by word:
the interval of a phrase in the one transform tells which words stand beside it and
how often, and leads to the intervals of the longer phrases in both. Shards hand on
their phrases in packed blocks, one for each bucket of phrases, as there are nearly as
many different phrases as words. Buckets are summed up one at a time, and only phrases
that are frequent as a whole are scored.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.text import mix
from encore.operators.joins import hot_key_join
from encore.session import checkpoint_root, ship_package

UNKNOWN = "und"
#: Words of a shard; only a single longer text goes beyond it.
SHARD_WORDS = 1 << 21
#: Longer texts are cut behind a mark before they are split into words.
SLICE_CHARS = 1 << 24
#: A part of a phrase with so many phrases around it has them spread over tasks.
HOT_PART = 2_000
BUCKETS = 32
_MARK = re.compile(r"[.,;:!?\x0A-\x0D]")
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\x0d\x09", b"\n" * 9 + b" ")
#: About so many characters of texts give one bucket of phrases, which is summed up at once.
BUCKET_CHARS = 1 << 23
#: The phrases of a bucket, each with a line end, and their counts as 64-bit numbers.
BLOCKS = "lang string, bucket int, phrases binary, counts binary"
COUNTS = "lang string, size int, phrase string, count long"


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each distinct key starts in it and how often it occurs."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return order, starts, np.diff(np.append(starts, len(keys)))


class _Transform:
    """The words before each place of a text, with its places sorted by the ``depth`` words from there on.

    Sorting by so many words only leaves the intervals of all phrases up to that
    length as a full sort would.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank = text.astype(np.int64)
        order = np.argsort(rank, kind="stable")
        for step in range(1, depth):
            order, starts, sizes = _groups(rank * (int(text.max()) + 1) + np.roll(text, -step))
            rank[order] = np.repeat(np.arange(len(starts)), sizes)
        self.before = np.roll(text, 1)[order]
        # Where the place one word earlier stands among the sorted places.
        self.earlier = np.empty(len(text), np.int64)
        self.earlier[np.argsort(self.before, kind="stable")] = np.arange(len(text))


class Phrases:
    """Phrases of one length: their words, how often they occur, and where their intervals start.

    ``starts`` has the start in the index of the text and in that of the reversed text.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, starts: tuple[np.ndarray, np.ndarray]):
        self.words, self.counts, self.starts = words, counts, starts


class WordIndex:
    """Both transforms of a text of word numbers, in which 0 stands between the pieces."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = np.append(text, 0).astype(np.int32)
        self.ways = _Transform(self.text, depth), _Transform(self.text[::-1], depth)

    def words(self) -> Phrases:
        """All phrases of one word."""
        counts = np.bincount(self.text)
        starts = np.cumsum(counts) - counts
        found = np.flatnonzero(counts)
        found = found[found > 0]
        return Phrases(found[:, None], counts[found], (starts[found], starts[found]))

    def extend(self, phrases: Phrases, way: int) -> Phrases:
        """All phrases that have one more word, on the left (way 0) or on the right (way 1)."""
        total = int(phrases.counts.sum())
        if not total:
            return Phrases(np.zeros((0, phrases.words.shape[1] + 1), np.int64), phrases.counts[:0], (phrases.counts[:0],) * 2)
        owner = np.repeat(np.arange(len(phrases.counts)), phrases.counts)
        first = np.cumsum(phrases.counts) - phrases.counts
        places = np.arange(total) + (phrases.starts[way] - first)[owner]
        beside = self.ways[way].before[places]
        order, starts, counts = _groups(owner * (int(self.text.max()) + 1) + beside)
        chosen = order[starts]
        parent, word = owner[chosen], beside[chosen]
        # In the other index a phrase's places are sorted by the word beside it.
        starts = self.ways[way].earlier[places[chosen]], phrases.starts[1 - way][parent] + starts - first[parent]
        inside = word > 0
        both = [phrases.words[parent[inside]], word[inside, None]]
        return Phrases(np.concatenate(both if way else both[::-1], axis=1), counts[inside],
                       tuple(s[inside] for s in (starts if way == 0 else starts[::-1])))


def phrase_counts(text: np.ndarray, longest: int) -> Iterator[Phrases]:
    """The phrases of one word, of two and so on; they grow on the right and on the left in turn."""
    index = WordIndex(text, longest)
    phrases = index.words()
    yield phrases
    for size in range(2, longest + 1):
        phrases = index.extend(phrases, 1 - size % 2)
        yield phrases


def _slices(text: str) -> Iterator[str]:
    """A text cut behind marks into slices of about ``SLICE_CHARS``."""
    start = 0
    while len(text) - start > SLICE_CHARS and (found := _MARK.search(text, start + SLICE_CHARS)):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


class _Shard:
    """Word numbers of one language's texts."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"\n"] = 0
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str) -> None:
        plain = text.encode("utf-8", "surrogatepass").lower().translate(_PLAIN).replace(b"\n", b" \n ")
        words = [w for w in plain.split(b" ") if w]
        words.append(b"\n")
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def blocks(self, lang: str, longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
        words = pa.array(list(self.numbers), pa.binary())
        codes = np.fromiter(map(zlib.crc32, self.numbers), np.uint64, len(self.numbers))
        text = np.concatenate(self.texts)
        yield _pack(lang, np.zeros(1, np.int64), pa.array([b""]), np.array([np.count_nonzero(text)]))
        for phrases in phrase_counts(text, longest):
            bucket = np.zeros(len(phrases.counts), np.uint64)
            for column in phrases.words.T:
                bucket = mix(bucket + codes[column])
            bucket = (bucket % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for start in range(0, len(order), SHARD_WORDS):
                part = order[start:start + SHARD_WORDS]
                joined = pc.binary_join_element_wise(*(words.take(pa.array(w)) for w in phrases.words[part].T), b" ")
                yield _pack(lang, bucket[part], joined, phrases.counts[part])


def _pack(lang: str, buckets: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each of the sorted ``buckets``."""
    starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    cuts = np.append(starts, len(buckets))
    lines = pc.binary_join_element_wise(phrases, b"", b"\n")
    offsets = np.frombuffer(lines.buffers()[1], np.int32)

    def packed(data: pa.Buffer, ends: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), data])

    return pa.record_batch([pa.array([lang] * len(starts), pa.string()), pa.array(buckets[starts].astype(np.int32)),
                            packed(lines.buffers()[2], offsets[cuts]), packed(pa.py_buffer(counts.astype(np.int64)), cuts * 8)],
                           ["lang", "bucket", "phrases", "counts"])


def _unpack(phrases: pa.Scalar, counts: pa.Scalar) -> pa.Table:
    data = phrases.as_buffer()
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
    return pa.table({"phrase": pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, data]),
                     "count": np.frombuffer(counts.as_buffer(), np.int64)})


def sum_bucket(key: tuple[pa.Scalar, ...], blocks: pa.Table, least: int) -> pa.Table:
    """The phrases of one bucket that occur ``least`` times in all its blocks, and the empty one."""
    every = pa.concat_tables([_unpack(*row) for row in zip(blocks["phrases"], blocks["counts"])])
    summed = every.group_by("phrase").aggregate([("count", "sum")])
    phrase = pc.cast(summed["phrase"], pa.string())
    kept = pc.or_(pc.greater_equal(summed["count_sum"], least), pc.equal(phrase, "\n"))
    phrase = pc.utf8_rtrim(phrase.filter(kept), "\n")
    size = pc.if_else(pc.equal(phrase, ""), 0, pc.add(pc.count_substring(phrase, " "), 1))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(phrase), pa.string()), "size": pc.cast(size, pa.int32()),
                     "phrase": phrase, "count": summed["count_sum"].filter(kept)})


def index_shards(batches: Iterable[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Phrases with their counts, shard by shard, of batches with ``lang`` and ``text``."""
    shards: defaultdict[str, _Shard] = defaultdict(_Shard)
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for part in _slices(text.as_py() or ""):
                before = shards[lang].size
                shards[lang].add(part)
                held += shards[lang].size - before
                if held >= SHARD_WORDS:
                    largest = max(shards, key=lambda k: shards[k].size)
                    full = shards.pop(largest)
                    held -= full.size
                    yield from full.blocks(largest, longest, buckets)
    for lang, shard in shards.items():
        yield from shard.blocks(lang, longest, buckets)


def frequent_phrases(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in a language's texts.

    Returns ``lang``, ``size``, ``phrase`` and ``count``. The empty phrase, of size 0,
    is always there and counts all words.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    buckets = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BUCKET_CHARS + 1
    blocks = texts.mapInArrow(lambda batches: index_shards(batches, longest, buckets), BLOCKS)
    return blocks.groupBy("lang", "bucket").applyInArrow(lambda key, rows: sum_bucket(key, rows, least), COUNTS)


def _part(first: Column, words: Column) -> Column:
    """``words`` words of a phrase from the word at ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def _score(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """``candidates`` with ``l``, ``r`` and ``score`` of their weakest cut."""
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    key = F.struct("lang", "phrase")
    parts = frequent.select(key.alias("part"), F.col("count").alias("found"))
    # The parts of a phrase are as frequent as itself at least, so each is found.
    for name, part in (("l", _part(F.lit(1), F.col("cut"))), ("r", _part(F.col("cut") + 1, F.col("size") - F.col("cut")))):
        cuts = cuts.withColumn("wanted", F.struct("lang", part.alias("phrase")))
        cuts = (hot_key_join(parts, cuts, "part", "wanted", BUCKETS, ["phrase"], min_rows=HOT_PART)
                .withColumnRenamed("found", name).drop("part", "wanted"))
    whole = "cast({} as decimal(18, 0))".format
    cuts = cuts.withColumn("score", F.expr(f"({whole('a')} * {whole('a')} * 1000000BD) div ({whole('l')} * {whole('r')})"))
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "weakest.*")


def collocations(frequent: DataFrame, within: int = 50) -> DataFrame:
    """Phrases of two words and more, scored by how much more often their parts meet than chance has it.

    ``frequent`` comes from :func:`frequent_phrases`. A phrase of count ``a`` that is
    cut into parts of counts ``l`` and ``r`` scores ``floor(1000000 * a * a / (l * r))``;
    its weakest cut counts, of equal ones the first. A phrase is left out if a longer
    one that holds it occurs ``within`` percent as often or more. Returns lang, phrase,
    size, a, l, r and score.
    """
    candidates = frequent.where("size > 1").withColumnRenamed("count", "a")
    # Every shorter phrase inside a candidate, with the most frequent one around it.
    places = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), k -> struct(k, n))))")
    inner = (candidates.where("size > 2").select("*", F.explode(places).alias("place"))
             .select("lang", _part(F.col("place.k"), F.col("place.n")).alias("phrase"), "a")
             .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = (candidates.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * within)).drop("around"))
    return _score(kept, frequent)


def best_of_each(phrases: DataFrame, count: int) -> DataFrame:
    """The ``count`` best phrases of each language with their ``rank``: by score, then ``a``, then bytes."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language is first narrowed down in parts, so that no task ranks all of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))
    narrowed = phrases.withColumn("part", part)
    narrowed = narrowed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= count)
    return narrowed.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= count).drop("part")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language of the documents.

    Words end at blanks and tabs, phrases at marks and line ends; only A to Z are
    lower-cased. A null text is empty, a null language ``und``.
    """
    found = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4()}"
    frequent_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 10).write.parquet(found)
    frequent = spark.read.parquet(found)
    totals = frequent.where("size = 0").select("lang", F.col("count").alias("n"))
    return (best_of_each(collocations(frequent), 2000).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
