"""Benchmark passages inside training documents, found even with replaced words.

Fixed masks lay over every run of words and leave some positions out, so that a
run still hashes alike when a word at such a position was replaced. Document
hashes that also occur in the benchmark are hits; around each hit the document
and the benchmark item are compared word by word, and a stretch counts if it is
long enough and nearly all of its words agree.

The benchmark's hashes go to every task in blocks of a fixed size, so a large
benchmark takes more passes but not more memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import mix, word_hashes
from encore.session import ship_package

#: 1: the word counts, 0: any word may stand there.
MASKS = ("1111011", "1101111", "11011011")
#: A stretch needs this many equal words, and this share of its words equal. Shorter items must be there word for word.
MIN_WORDS = 10
MIN_SHARE = 0.8
#: What a differing word costs a stretch, in equal words.
MISMATCH = 3
BLOCK_CHARS = 4_000_000
_TABLE_BITS = 22


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the masked words at each position."""
    n = max(0, len(words) - len(mask) + 1)
    seeds = np.full(n, int(mask, 2), np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return mix(seeds)


class BenchmarkIndex:
    """The masked hashes of some benchmark items, sorted, and the items' words.

    An item is a text with all ids that it has.
    """

    def __init__(self, items: list[tuple[list[int | None], str]]):
        self.ids = [i for i, _ in items]
        self.words = word_hashes([t for _, t in items])
        seeds, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k, words in enumerate(self.words):
            for mask in MASKS:
                seeds.append(_seeds(words, mask))
                owners.append(np.full(len(seeds[-1]), k))
                places.append(np.arange(len(seeds[-1])))
        seeds = np.concatenate(seeds)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owners, self.places = seeds[order], np.concatenate(owners)[order], np.concatenate(places)[order]
        #: For each length of short items the hashes of their whole texts, sorted, and their numbers.
        self.short = {}
        for size in {len(w) for w in self.words if 0 < len(w) < MIN_WORDS}:
            of = np.array([k for k, w in enumerate(self.words) if len(w) == size])
            whole = np.concatenate([_seeds(self.words[k], "1" * size) for k in of])
            self.short[size] = np.sort(whole), of[np.argsort(whole)]
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.seeds >> np.uint64(64 - _TABLE_BITS)] = True

    def _hits(self, words: np.ndarray) -> set[tuple[int, int, int]]:
        """(item, position of the item's first word, position of the hit) of every hit."""
        found = set()
        for mask in MASKS:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(self.seen[seeds >> np.uint64(64 - _TABLE_BITS)])
            first = np.searchsorted(self.seeds, seeds[at])
            last = np.searchsorted(self.seeds, seeds[at], "right")
            hit = last > first
            for p, a, b in zip(at[hit].tolist(), first[hit].tolist(), last[hit].tolist()):
                found.update((item, p - q, p) for item, q in zip(self.owners[a:b].tolist(), self.places[a:b].tolist()))
        return found

    def _stretch(self, words: np.ndarray, item: int, shift: int) -> tuple | None:
        """The longest stretch in which an item, laid over a document at ``shift``, agrees with it."""
        theirs = self.words[item]
        start, end = max(0, shift), min(len(words), shift + len(theirs))
        equal = words[start:end] == theirs[start - shift:end - shift]
        # It runs from the lowest to the highest point of a running total.
        total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
        stop = int(np.argmax(total - np.minimum.accumulate(total)))
        begin = int(np.argmin(total[:stop + 1]))
        same = int(equal[begin:stop].sum())
        if same >= MIN_WORDS and same >= MIN_SHARE * (stop - begin):
            return item, start + begin, stop - begin, same
        return None

    def _short_leaks(self, words: np.ndarray) -> list[tuple]:
        """(item, start, length, equal words) of the first place of each short item."""
        found = {}
        for size, (whole, items) in self.short.items():
            seeds = _seeds(words, "1" * size)
            for place in np.flatnonzero(np.isin(seeds, whole)).tolist():
                # Items that differ in marks or case only have equal words.
                for item in items[np.searchsorted(whole, seeds[place]):np.searchsorted(whole, seeds[place], "right")].tolist():
                    found.setdefault(item, (item, place, size, size))
        return list(found.values())

    def leaks(self, documents: list[np.ndarray]) -> list[list[tuple]]:
        """For each document (item_id, start, length, equal words) of each item's best stretch."""
        ends = np.cumsum([len(w) for w in documents])
        best: list[dict[int, tuple]] = [{} for _ in documents]
        tried = set()
        # Documents are searched together, as one call for each would cost more than the search.
        for at in np.split(np.arange(len(documents)), np.flatnonzero(np.diff(ends >> 16)) + 1):
            first = ends[at[0]] - len(documents[at[0]]) if len(at) else 0
            for item, shift, place in self._hits(np.concatenate([documents[k] for k in at])) if len(at) else ():
                k = int(np.searchsorted(ends, first + place, "right"))
                shift += int(first - (ends[k] - len(documents[k])))
                if (k, item, shift) in tried:
                    continue
                tried.add((k, item, shift))
                found = self._stretch(documents[k], item, shift)
                if found and found[3] > best[k].get(item, (0, 0, 0, 0))[3]:
                    best[k][item] = found
        found = [[*b.values(), *(self._short_leaks(words) if self.short else [])] for b, words in zip(best, documents)]
        return [sorted(((i, *place) for item, *place in f for i in self.ids[item]), key=lambda x: (x[1], x[2], str(x[0]))) for f in found]


def _leaks_in(index):
    names = ("item_id", "start_word", "n_words", "equal_words")

    @F.pandas_udf("array<struct<item_id: bigint, start_word: bigint, n_words: bigint, equal_words: bigint>>")
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, x)) for x in found] for found in index.value.leaks(word_hashes(texts.tolist()))], dtype=object)

    return leaks


def find_leaks(benchmark: DataFrame, text: Column) -> Column:
    """The benchmark passages in ``text``: an array of structs, empty if there are none.

    ``benchmark`` has ``item_id`` and ``text``. Each struct has ``item_id``,
    ``start_word``, ``n_words`` and ``equal_words``. Items with equal texts are all
    reported. An item of fewer than ten words is found where all its words stand in a row.
    Null texts and texts without words never match.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.where("text is not null").groupBy("text").agg(F.collect_set(F.struct("item_id")).alias("ids"))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([([i["item_id"] for i in r["ids"]], r["text"]) for r in rows]))

        found.append(_leaks_in(index)(text))
    return F.concat(*found)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for each benchmark item found in a document; clean documents have none."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return documents.select("doc_id", F.inline(find_leaks(benchmark, F.col("text"))))
