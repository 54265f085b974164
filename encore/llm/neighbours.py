"""Nearest vectors by cosine, found through one-bit codes with error bounds.

A random rotation spreads every vector's length over all dimensions; the signs
of the rotated components are its code, eight to a byte. A table lookup for each
byte gives a query's inner product with the code, and one correction scalar turns
it into an estimate of the cosine whose error has a known bound. Only vectors
whose estimate could beat the query's best five are compared exactly.

Queries go to the tasks in blocks of a fixed size. Each task keeps five results
for each query, so what is shuffled doesn't grow with the vectors of a task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.session import ship_package

NEAREST = 5
QUERY_BLOCK = 2048
#: Half-width of the bound, in standard deviations of the estimate.
CERTAINTY = 3.0
ROWS = 2048


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every call."""
    return np.linalg.qr(np.random.default_rng(10).normal(size=(dimensions, dimensions)))[0]


def _dimensions(size: int) -> int:
    return -(-size // 8) * 8


def _matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors as rows in double precision, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), dimensions))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def add_codes(vectors: DataFrame, size: int) -> DataFrame:
    """Add ``code``, the packed signs of the rotated ``embedding``, and ``agreement``, the cosine of both."""
    dimensions = _dimensions(size)

    @F.pandas_udf("code binary, agreement double")
    def encode(embeddings: pd.Series) -> pd.DataFrame:
        rotated = _matrix(embeddings, dimensions) @ rotation(dimensions)
        lengths = np.sqrt((rotated ** 2).sum(axis=1))
        agreement = np.abs(rotated).sum(axis=1) / lengths / np.sqrt(dimensions)
        return pd.DataFrame({"code": [c.tobytes() for c in np.packbits(rotated > 0, axis=1)], "agreement": agreement})

    return vectors.withColumn("_c", encode("embedding")).select(*vectors.columns, "_c.code", "_c.agreement")


class _Best:
    """The nearest vectors seen so far, for each query."""

    def __init__(self, queries: int):
        self.scores = np.full((queries, NEAREST), -np.inf)
        self.ids = np.full((queries, NEAREST), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in new finds; of equal scores the smaller ids stay, and each id stays once."""
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, NEAREST)])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        order = np.lexsort((-scores, ids, query))
        query, ids, scores = query[order], ids[order], scores[order]
        once = np.r_[True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])] | np.isneginf(scores)
        query, ids, scores = query[once], ids[once], scores[once]
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        starts = np.searchsorted(query, touched)
        at = starts[:, None] + np.arange(NEAREST)
        self.ids[touched], self.scores[touched] = ids[at], scores[at]


def _search(batches, queries, dimensions: int):
    """The nearest vectors of this task for each of the block's queries."""
    query_ids, originals = queries.value
    query_lengths = np.sqrt(np.einsum("ij,ij->i", originals, originals))
    turned = originals / query_lengths[:, None] @ rotation(dimensions) / np.sqrt(dimensions)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    # For each byte of a code and each of its values: the part of every query's inner product.
    tables = [(signs @ turned[:, k:k + 8].T).astype(np.float32) for k in range(0, dimensions, 8)]
    best = _Best(len(query_ids))
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.iloc[start:start + ROWS]
            ids, vectors = part["vec_id"].to_numpy(), _matrix(part["embedding"], dimensions)
            lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            codes = np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1)
            agreement = part["agreement"].to_numpy()[:, None]
            estimate = sum(table[codes[:, k]] for k, table in enumerate(tables)) / agreement
            error = CERTAINTY * np.sqrt(np.maximum(0, 1 - agreement ** 2)) / agreement / np.sqrt(max(1, dimensions - 1))
            estimate[ids[:, None] == query_ids] = -np.inf

            def compare(rows: np.ndarray, columns: np.ndarray) -> None:
                for r, c in zip(np.array_split(rows, len(rows) // 100_000 + 1), np.array_split(columns, len(rows) // 100_000 + 1)):
                    scores = np.einsum("ij,ij->i", vectors[r], originals[c]) / (lengths[r] * query_lengths[c])
                    best.add(c, ids[r], scores)

            # The likeliest few first, so that the bound excludes most of the others.
            few = min(2 * NEAREST, len(part))
            top = np.argpartition(-estimate, few - 1, axis=0)[:few]
            rows, columns = top.ravel(), np.tile(np.arange(len(query_ids)), few)
            known = estimate[rows, columns] > -np.inf
            compare(rows[known], columns[known])
            estimate[top, np.arange(len(query_ids))] = -np.inf
            compare(*np.nonzero((estimate + error >= best.scores[:, -1] - 1e-9) & (estimate > -np.inf)))
    query, rank = np.nonzero(best.scores > -np.inf)
    yield pd.DataFrame({"query_id": query_ids[query], "vec_id": best.ids[query, rank], "score": best.scores[query, rank]})


def nearest_vectors(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The five nearest of ``vectors`` for each of ``queries``, nearest first.

    Both have ``vec_id`` and ``embedding``. A query never finds its own id. Ties go
    to the smaller id, and repeated rows of an id count once. Vectors that are null,
    zero or hold a null or non-finite component take no part; shorter vectors count
    as filled up with zeros. Returns ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    asked = queries.where("vec_id is not null").where(usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    given = vectors.select("vec_id", "embedding").where("vec_id is not null").where(usable(F.col("embedding")))
    size = max(df.agg(F.max(F.size("embedding"))).first()[0] or 1 for df in (asked, given))
    dimensions = _dimensions(size)
    coded = add_codes(given, size)
    blocks = asked.count() // QUERY_BLOCK + 1
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast((np.array([r["vec_id"] for r in rows], np.int64),
                                             _matrix([r["embedding"] for r in rows], dimensions)))
        found.append(coded.mapInPandas(partial(_search, queries=sent, dimensions=dimensions), "query_id long, vec_id long, score double"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (every.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
