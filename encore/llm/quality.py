"""Quality of texts, learned from trusted good ones and unlabelled ones.

Nobody has to label bad texts. The loss on them is worked out from the two samples
that there are: the loss on unlabelled texts, less what good ones among them add. For
that the share of good texts is estimated first. The difference can't be below
zero, so training takes back steps that push it there (non-negative risk).

Texts are seen by their form only: how often each character occurs, how words are
spelled, and how much is repeated. So a model serves languages it hasn't seen.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import bounded_sample, sample_of_each, shingle_set, word_hashes
from encore.session import ship_package

#: At most so many good and about so many unlabelled texts are learned from.
TRAINING_DOCUMENTS = 8_000
ROUNDS, RATE, DECAY = 600, 0.05, 1e-4
#: Least count of good texts by which the share is estimated, as a part of all of them.
LEAST_PART = 0.05
#: Numbers that describe a text: shares of the ASCII characters, then those named in ``describe``.
NUMBERS = 128 + 6
_LETTER = re.compile(r"[^\W\d_]")


def describe(texts: list[str | None]) -> np.ndarray:
    """One row of numbers for each text; each is a share or its square root, so length doesn't matter."""
    rows = np.zeros((len(texts), NUMBERS), np.float32)
    for row, text, words in zip(rows, texts, word_hashes(texts)):
        text = text or ""
        if not text:
            row[-1] = 1
            continue
        codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        row[:128] = np.sqrt(np.bincount(codes, minlength=256)[:128] / len(codes))
        if len(words):
            row[128] = min(len(text) / len(words) / 20, 2)
            row[129] = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0
            # Runs of five words, and single words near the start, that are not new.
            row[130] = 1 - len(shingle_set(words, 5)) / max(1, len(words) - 4)
            row[131] = 1 - len(np.unique(words[:200])) / min(len(words), 200)
        row[132] = _LETTER.search(text) is None
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def good_share(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from scores of both.

    Above any score there are at least as many unlabelled texts as good ones among
    them. The score at which this bound is lowest, with an allowance for chance, gives the estimate.
    """
    limits = np.sort(good)[:max(1, int(len(good) * (1 - LEAST_PART)))]
    above_good = 1 - np.searchsorted(np.sort(good), limits) / len(good)
    above_all = 1 - np.searchsorted(np.sort(unlabelled), limits) / len(unlabelled)
    chance = np.sqrt(1 / len(good)) + np.sqrt(1 / len(unlabelled))
    best = np.argmin((above_all + chance) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 0.01, 0.99))


class QualityModel:
    """A linear model over :func:`describe`. Untrained, it gives every text one half."""

    def __init__(self) -> None:
        self.mean, self.scale = np.zeros(NUMBERS), np.ones(NUMBERS)
        self.weights, self.bias, self.share = np.zeros(NUMBERS), 0.0, 0.5

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely each text is good."""
        return _sigmoid((rows - self.mean) / self.scale @ self.weights + self.bias)

    def train(self, good: np.ndarray, unlabelled: np.ndarray) -> None:
        """Learn from the rows of good and of unlabelled texts."""
        both = np.concatenate([good, unlabelled])
        self.mean, self.scale = both.mean(axis=0), both.std(axis=0) + 0.01
        # First told apart plainly; one half of the texts trains, the other one gives the share.
        self._descend(good[::2], unlabelled[::2], None)
        self.share = good_share(self.score(good[1::2]), self.score(unlabelled[1::2]))
        self._descend(good, unlabelled, self.share)

    def _descend(self, good: np.ndarray, unlabelled: np.ndarray, share: float | None) -> None:
        """Adam on the risk; without a share unlabelled texts count as bad."""
        good, unlabelled = (good - self.mean) / self.scale, (unlabelled - self.mean) / self.scale
        weights, mean, square = np.zeros((3, NUMBERS + 1), np.float32)

        def slope(rows: np.ndarray, errors: np.ndarray) -> np.ndarray:
            return np.append(errors @ rows, errors.sum()) / len(rows)

        for turn in range(1, ROUNDS + 1):
            of_good, of_all = good @ weights[:-1] + weights[-1], unlabelled @ weights[:-1] + weights[-1]
            # The slope of the loss when a text counts as good, and when it counts as bad.
            as_good, as_bad = slope(good, _sigmoid(of_good) - 1), slope(unlabelled, _sigmoid(of_all))
            if share is None:
                step = as_good + as_bad
            else:
                bad = np.logaddexp(0, of_all).mean() - share * np.logaddexp(0, of_good).mean()
                rest = as_bad - share * slope(good, _sigmoid(of_good))
                step = share * as_good + rest if bad >= 0 else -rest
            step[:-1] += DECAY * weights[:-1]
            mean += 0.1 * (step - mean)
            square += 0.01 * (step ** 2 - square)
            rate = RATE * min(1, 2 * (1 - turn / (ROUNDS + 1)))
            weights -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
        self.weights, self.bias = weights[:-1], float(weights[-1])


def learn_quality(documents: DataFrame, trusted: DataFrame) -> QualityModel:
    """A model of the ``documents`` whose ``doc_id`` is in ``trusted``, against all documents.

    At most ``TRAINING_DOCUMENTS`` trusted ids are used, and about as many different
    texts of all documents; copies count once in both. Only their descriptions reach the
    driver. Without trusted texts the model stays untrained.
    """
    ship_package(documents.sparkSession)
    picked = bounded_sample(trusted.select("doc_id").where("doc_id is not null").distinct(), "doc_id", TRAINING_DOCUMENTS)
    # The sample is bounded, so it can be sent to every task.
    good = documents.join(F.broadcast(picked), "doc_id", "left_semi").where("text is not null").select("text").distinct()
    every = documents.where("text is not null").select(F.lit(0).alias("all"), "text")
    unlabelled = sample_of_each(every, "all", "text", TRAINING_DOCUMENTS).select("text")

    @F.pandas_udf("array<float>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series(list(describe(texts.tolist())))

    # Sorted, so that the same documents always train the same model.
    rows = [sorted(tuple(r[0]) for r in texts.select(described("text")).collect()) for texts in (good, unlabelled)]
    model = QualityModel()
    if all(len(r) > 1 for r in rows):
        shuffled = [np.random.default_rng(11).permutation(np.array(r)) for r in rows]
        model.train(*shuffled)
    return model


def quality(model: QualityModel, text: Column) -> Column:
    """How likely ``text`` is good, from 0 to 1; a null text counts as an empty one."""
    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(describe(texts.tolist())), dtype=float)

    return predict(text)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document; a fifth of them is held out of the labels that are learned from."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where((F.col("quality") == 1) & ~held_out)
    model = learn_quality(documents, trusted)
    return (documents.select("doc_id", held_out.alias("held_out"), quality(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
