"""Hashes of words and word runs, computed for many texts at a time with numpy."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are hashed in slices of about this many characters, so memory doesn't follow a batch.
SLICE_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_NOT_WORD = re.compile(r"[\W_]")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _hash_words(lowered: str) -> tuple[np.ndarray, np.ndarray]:
    """The start of each word, in characters, and its hash."""
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = _word_characters()[codes]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bits = max(20, len(codes).bit_length())
    # Differences of prefix sums of code * base^position, moved back to position 0.
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint32(1)) * _powers(_BASE, bits)[:len(codes)], out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), bits)
    return starts, mix((sums[ends] - sums[starts]) * inverse[starts])


def _pieces(text: str) -> Iterator[str]:
    """A text cut between words into pieces of about ``SLICE_CHARS``."""
    while len(text) > SLICE_CHARS:
        found = _NOT_WORD.search(text, SLICE_CHARS)
        if not found:
            break
        yield text[:found.end()]
        text = text[found.end():]
    yield text


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """For each text the 64-bit hashes of its lower-cased words, in order.

    A word is a run of letters and digits. A null text has no words.
    """
    out: list[np.ndarray] = []
    waiting: list[str] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if waiting:
            starts, hashes = _hash_words("\n".join(waiting))
            ends = np.cumsum([len(t) + 1 for t in waiting])
            out.extend(np.split(hashes, np.searchsorted(starts, ends[:-1])))
            waiting.clear()
            size = 0

    for text in texts:
        lowered = (text or "").lower()
        if len(lowered) > SLICE_CHARS:
            flush()
            out.append(np.concatenate([_hash_words(p)[1] for p in _pieces(lowered)]))
            continue
        waiting.append(lowered)
        size += len(lowered)
        if size > SLICE_CHARS:
            flush()
    flush()
    return out


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    runs = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        runs = runs * np.uint64(_BASE) + words[k:len(words) - size + 1 + k]
    return np.unique(mix(runs))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows and never more, picked by a hash of the column ``key``.

    A task hands on its share of the sample only, however many tasks there are.
    """
    share = rows.count() // size + 1
    return rows.where(F.pmod(F.xxhash64(key), F.lit(share)) == 0).orderBy(F.xxhash64(F.lit(1), key), key).limit(size)


def sample_of_each(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """About ``size`` distinct values of ``key`` for each ``group``, picked by a hash; all of them if there are fewer.

    Copies count once, so they can't crowd out other values, and a rare group is
    kept whole however large the others are. Returns the two columns.
    """
    shares = rows.groupBy(group).agg((F.floor(F.approx_count_distinct(F.xxhash64(key)) / size) + 1).alias("_share"))
    return (rows.select(group, key).join(F.broadcast(shares), group)
            .where(F.pmod(F.xxhash64(key), F.col("_share")) == 0).select(group, key).distinct())


def free_name(rows: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``rows`` doesn't have yet."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def key_runs(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of one key at a time, from batches that are sorted by it."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(batch)]
        if held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        for start, end in zip(cuts, cuts[1:]):
            held.append(batch.iloc[start:end])
            if end < len(batch):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]
