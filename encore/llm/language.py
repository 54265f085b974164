"""Language of texts, by a recurrent network that reads their bytes in both directions.

Two gated recurrent layers, one from each end, pass over windows of bytes. They
take two bytes a step and give every position a probability for each language; a
document's probabilities are the means over its positions. Training is plain
backpropagation through time in numpy, on excerpts of a bounded sample of each
language's labelled documents. Scoring reads every byte of every text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import sample_of_each
from encore.session import ship_package

#: About so many different documents of each language are learned from, with an excerpt of each.
TRAINING_DOCUMENTS = 1_000
EXCERPT_CHARS = 500
HIDDEN = 8
#: Bytes of a window; the network starts anew in each.
WINDOW = 128
ROUNDS, BATCH, RATE = 400, 128, 0.02
SLICE_BYTES = 1 << 18
UNKNOWN = "und"


def _windows(text: bytes) -> np.ndarray:
    """A text's byte pairs, one row for each window, filled up with zeros."""
    rows = -(-len(text) // WINDOW)
    filled = np.zeros(rows * WINDOW, np.uint8)
    filled[:len(text)] = np.frombuffer(text, np.uint8)
    return filled.view("<u2").reshape(rows, WINDOW // 2)


def _squash(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x = np.exp(x - x.max(axis=axis, keepdims=True))
    return x / x.sum(axis=axis, keepdims=True)


class ByteNetwork:
    """The network's weights. ``languages`` are its outputs, in order.

    Of a layer's 3 x HIDDEN gates the first third updates, the second resets, and
    the last makes new content. Arrays hold one column for each window.
    """

    def __init__(self, languages: list[str], seed: int = 8):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"out": np.zeros((len(languages), 2 * HIDDEN), np.float32), "bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("ahead", "back"):
            self.weights[f"{way}_first"] = rng.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
            self.weights[f"{way}_second"] = rng.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
            self.weights[f"{way}_state"] = rng.normal(0, HIDDEN ** -0.5, (3 * HIDDEN, HIDDEN)).astype(np.float32)

    def _layer(self, way: str, pairs: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The states at every step, (step, HIDDEN, window). ``keep`` collects what training needs."""
        used = np.flatnonzero(np.bincount(pairs.ravel(), minlength=1 << 16))
        place = np.zeros(1 << 16, np.intp)
        place[used] = np.arange(len(used))
        inputs = self.weights[f"{way}_first"][:, used & 255] + self.weights[f"{way}_second"][:, used >> 8]
        recurrent = self.weights[f"{way}_state"]
        steps = pairs.shape[1]
        states = np.zeros((steps, HIDDEN, len(pairs)), np.float32)
        state = np.zeros((HIDDEN, len(pairs)), np.float32)
        for step in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            given = np.take(inputs, place[pairs[:, step]], axis=1, mode="clip")  # without the slow check
            held = recurrent @ state
            given[:2 * HIDDEN] += held[:2 * HIDDEN]
            gates = _squash(given[:2 * HIDDEN])
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(given[2 * HIDDEN:] + reset * held[2 * HIDDEN:])
            if keep is not None:
                keep.append((step, state, update, reset, new, held[2 * HIDDEN:]))
            state = state + update * (new - state)
            states[step] = state
        return states

    def _positions(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Each position's probabilities, (step, language, window)."""
        out = self.weights["out"]
        return _softmax(out[:, :HIDDEN] @ ahead + out[:, HIDDEN:] @ back + self.weights["bias"], 1)

    def gradients(self, pairs: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss over all positions, and its gradient by each weight."""
        kept: dict[str, list] = {"ahead": [], "back": []}
        states = {way: self._layer(way, pairs, kept[way]) for way in kept}
        found = self._positions(states["ahead"], states["back"])
        windows = np.arange(len(pairs))
        loss = -np.log(found[:, targets, windows] + 1e-9).mean()
        error = found
        error[:, targets, windows] -= 1
        error /= len(pairs) * pairs.shape[1]
        both = np.concatenate([states["ahead"], states["back"]], axis=1)
        slopes = {"out": np.einsum("slw,shw->lh", error, both), "bias": error.sum(axis=(0, 2))[:, None]}
        for way, out in (("ahead", self.weights["out"][:, :HIDDEN]), ("back", self.weights["out"][:, HIDDEN:])):
            recurrent = self.weights[f"{way}_state"]
            slopes[f"{way}_state"] = np.zeros_like(recurrent)
            inner = np.zeros((pairs.shape[1], 3 * HIDDEN, len(pairs)), np.float32)
            later = np.zeros((HIDDEN, len(pairs)), np.float32)
            for step, before, update, reset, new, held in reversed(kept[way]):
                at = out.T @ error[step] + later
                content = at * update * (1 - new ** 2)
                inner[step, :HIDDEN] = at * (new - before) * update * (1 - update)
                inner[step, HIDDEN:2 * HIDDEN] = content * held * reset * (1 - reset)
                inner[step, 2 * HIDDEN:] = content
                through = inner[step].copy()
                through[2 * HIDDEN:] *= reset
                slopes[f"{way}_state"] += through @ before.T
                later = at * (1 - update) + recurrent.T @ through
            flat = inner.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)
            codes = pairs.T.ravel()
            for name, byte in (("first", codes & 255), ("second", codes >> 8)):
                slopes[f"{way}_{name}"] = np.stack([np.bincount(byte, row, 256) for row in flat]).astype(np.float32)
        return float(loss), slopes

    def train(self, texts: list[str], languages: list[str]) -> None:
        """Adam over random windows, drawn alike from every language."""
        rng = np.random.default_rng(4)
        pools = [np.concatenate([np.zeros((0, WINDOW // 2), "<u2"), *(_windows(t.encode()) for t, x in zip(texts, languages) if x == language)])
                 for language in self.languages]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for turn in range(1, ROUNDS + 1):
            targets = (turn * BATCH + np.arange(BATCH)) % len(pools)
            pairs = np.stack([pools[k][rng.integers(len(pools[k]))] for k in targets])
            _, slopes = self.gradients(pairs, targets)
            rate = RATE * min(1, 2 * (1 - turn / (ROUNDS + 1)))
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope ** 2 - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** turn)) / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-8)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Each text's probabilities, the means over its positions; zeros for an empty text."""
        out = np.zeros((len(texts), len(self.languages)))
        waiting: list[tuple[int, np.ndarray, int]] = []

        def flush() -> None:
            if waiting:
                pairs = np.concatenate([w for _, w, _ in waiting])
                found = self._positions(self._layer("ahead", pairs), self._layer("back", pairs))
                ends = np.concatenate([np.minimum(WINDOW // 2, np.arange(-(-size // 2), 0, -(WINDOW // 2))) for _, _, size in waiting])
                found *= np.arange(WINDOW // 2)[:, None, None] < ends
                owners = np.repeat([k for k, _, _ in waiting], [len(w) for _, w, _ in waiting])
                np.add.at(out, owners, found.sum(axis=0).T)
                waiting.clear()

        size = 0
        for k, text in enumerate(texts):
            data = (text or "").encode("utf-8", "surrogatepass")
            for start in range(0, len(data), SLICE_BYTES):
                part = data[start:start + SLICE_BYTES]
                waiting.append((k, _windows(part), len(part)))
                size += len(part)
                if size >= SLICE_BYTES:
                    flush()
                    size = 0
        flush()
        return out / np.maximum(out.sum(axis=1, keepdims=True), 1e-9)


def learn_languages(documents: DataFrame) -> ByteNetwork:
    """A network trained on ``text`` and ``lang`` of labelled documents.

    Every language is learned, however rare: about ``TRAINING_DOCUMENTS`` different
    texts of each are used, or all if it has fewer. Rows without a language or text are passed over. With no labelled row the
    network knows no language, and every text is ``und``.
    """
    ship_package(documents.sparkSession)
    start = F.pmod(F.xxhash64(F.lit(1), "text"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    labelled = (documents.where("lang is not null and length(text) > 0")
                .select("lang", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("text")))
    # Sorted, so that the same documents always train the same network.
    rows = sorted(sample_of_each(labelled, "lang", "text", TRAINING_DOCUMENTS).collect())
    network = ByteNetwork(sorted({r["lang"] for r in rows}))
    if rows:
        network.train([r["text"] for r in rows], [r["lang"] for r in rows])
    return network


def language(network: ByteNetwork, text: Column) -> Column:
    """A struct of ``lang``, the likeliest language of ``text``, and ``score``, its probability.

    The language is ``und``, with score 0, for a null text and one without letters.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = network.predict(texts.tolist())
        return pd.DataFrame({"lang": np.array(network.languages, object)[found.argmax(axis=1)], "score": found.max(axis=1)})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not network.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of the training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    network = learn_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language(network, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
