"""Exact token counts of texts of any length.

Encoding a huge text at once takes memory and time that grow with it, so such a
text is encoded in overlapping chunks with offsets. Two neighbouring chunks are
joined where both have a token boundary at the same place and no token can reach
across it: before a space that follows a letter or digit, as no piece of the
vocabulary holds a space after another character. An overlap without such a place
is widened.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import ship_package

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
LIMIT = 4096


class TokenCounter:
    """Counts the tokens that a sentencepiece model makes of a text."""

    def __init__(self, model_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        #: Without this no place is proven stable, and texts are encoded whole.
        self.splits_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def counts(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk or not self.splits_at_spaces else "" for t in texts]
        found = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [n if s or not t else self._spliced(t) for t, s, n in zip(texts, short, found)]

    def _starts(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of a chunk start, as positions in the text."""
        data = text[start:end].encode("utf-8", "surrogatepass")
        # Offsets count bytes; a character starts at each byte that continues none.
        characters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
        begins = [piece.begin for piece in self.model.encode(text[start:end], return_type="proto").pieces]
        return (start + np.append(characters, end - start)[begins]).tolist()

    def _spliced(self, text: str) -> int:
        total, joined = 0, 0
        start, end = 0, self.chunk
        tokens = self._starts(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                after = max(joined, end - overlap)
                until = min(len(text), after + self.chunk + overlap)
                following = self._starts(text, after, until)
                common = set(tokens).intersection(following)
                place = next((p for p in sorted(common) if after < p < end - 1 and text[p] == " " and text[p - 1].isalnum() and text[p + 1].isalnum()), None)
                if place is not None:
                    break
                if after == joined:
                    # The whole chunk has no such place. Doubled each time, it takes little longer than once.
                    end = min(len(text), start + 2 * (end - start))
                    tokens = self._starts(text, start, end)
                    if end == len(text):
                        return total + sum(t >= joined for t in tokens)
                overlap *= 2
            total += sum(joined <= t < place for t in tokens)
            joined, start, end, tokens = place, after, until, following
        return total + sum(t >= joined for t in tokens)


@cache
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """The number of tokens of ``text``; 0 for null and empty texts.

    ``model_file`` is a sentencepiece model that every executor has at this path.
    """
    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(model_file).counts(texts.fillna("").tolist()), dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    ship_package(spark)
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (spark.read.parquet(f"{sf_dir}/documents.parquet")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    token_count(F.col("text"), model_file).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > LIMIT))
