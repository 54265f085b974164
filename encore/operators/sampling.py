"""Reproducible random samples of stored pages for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FRACTION = 0.05
DEFAULT_SEED = 20261231


def _uniform(key, seed: int):
    """A value in [0, 1) from a seeded 64-bit hash: the same key and seed give
    the same draw on any cluster, so a retried task keeps its sample."""
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sample_pages(pages: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each distinct page with probability ``fraction``; a venue left
    with no page gets one of its pages drawn at random.

    Draws are hashes of ``page_id`` and ``seed``, so a fixed seed gives the
    same sample.  Only ids and draws are shuffled; whole rows are fetched once
    by a semi-join at the end.
    """
    distinct = pages.dropDuplicates(["page_id"])
    draws = distinct.select("page_id", "venue_id",
                            _uniform(F.col("page_id"), seed).alias("_u"),
                            _uniform(F.col("page_id"), seed + 1).alias("_v"))
    kept = draws.where(F.col("_u") < F.lit(fraction)).select("page_id")
    per_venue = draws.groupBy("venue_id").agg(
        F.max((F.col("_u") < F.lit(fraction)).cast("int")).alias("_any"),
        F.min_by("page_id", "_v").alias("page_id"))
    forced = per_venue.where(F.col("_any") == 0).select("page_id")
    chosen = kept.unionByName(forced)
    return distinct.join(chosen, "page_id", "left_semi").select(
        "page_id", "run_id", "venue_id", "url", "fetched_at", "html")
