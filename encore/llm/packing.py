"""Packing of tokenized documents into training sequences, in their order.

The token stream of a partition is cut into windows. A cut is best at the end of
a document, may fall at the end of a sentence, and within a sentence only where
one is long. Dynamic programming picks the cuts with the least padding plus
penalties; as a window's cost is linear in its length, a monotone queue holds the
best starts and every place is looked at once.

A sequence is padded to the full length, unless its length is a power of two.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import ship_package

LENGTH = 2048
END_ID = 1
#: Costs in padding tokens: of a sequence, of a cut after a sentence, and of one inside.
SEQUENCE, SENTENCE_CUT, HARD_CUT = 8, 4, 32
#: In a longer run without a sentence end, every such step may be cut.
STEP = 128
#: Tokens that are planned at once.
PLANNED = 500_000
#: How this byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_tokenizer(ranks_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and for each id whether it ends a sentence."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ends = np.zeros(len(ranks) + 1, bool)
    for token, rank in ranks.items():
        ends[rank] = token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?", b"\n")
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)}), ends


def _places(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a document may be cut, and what each cut costs; ``ends`` marks sentence ends."""
    cuts = np.union1d(np.flatnonzero(ends) + 1, [len(ends)])
    gaps = np.diff(cuts, prepend=0)
    wide = np.flatnonzero(gaps > STEP)
    hard = np.concatenate([np.zeros(0, int), *(np.arange(cuts[k] - gaps[k] + STEP, cuts[k], STEP) for k in wide)])
    places = np.concatenate([cuts, hard])
    costs = np.concatenate([np.full(len(cuts), SENTENCE_CUT), np.full(len(hard), HARD_CUT)])
    costs[len(cuts) - 1] = 0
    order = np.argsort(places)
    return places[order], costs[order]


def choose_cuts(places: list[int], costs: list[int], last: bool) -> list[int]:
    """The cheapest cuts of a stream that starts at 0, among ascending ``places``.

    With ``last`` the stream ends at the final place; else the plan may stop up to
    one sequence before it, where it is cheapest, and the rest waits.
    """
    places, costs = [0, *places], [0, *costs]
    total, came = [0] * len(places), [0] * len(places)
    at = {0: 0}
    #: Starts within reach, cheapest first: cost so far plus place.
    queue: deque[int] = deque([0])
    for k in range(1, len(places)):
        end = places[k]
        while places[queue[0]] < end - LENGTH:
            queue.popleft()
        start = queue[0]
        best = total[start] + places[start] + LENGTH - end
        for exact in (LENGTH // 2, LENGTH // 4):
            other = at.get(end - exact)
            if other is not None and total[other] < best:
                start, best = other, total[other]
        total[k], came[k] = best + SEQUENCE + costs[k], start
        at[end] = k
        value = total[k] + end
        while queue and total[queue[-1]] + places[queue[-1]] >= value:
            queue.pop()
        queue.append(k)
    k = len(places) - 1
    if not last:
        k = min((j for j in range(k, -1, -1) if places[j] > places[-1] - LENGTH), key=lambda j: total[j] - places[j] // 64)
    cuts = []
    while k:
        cuts.append(places[k])
        k = came[k]
    return cuts[::-1]


class Packer:
    """Packs a stream of documents; ``sequence`` is the number of the first sequence."""

    def __init__(self, sequence: int = 0):
        self.sequence = sequence
        #: (doc_id, ids, first id that isn't packed yet, places, costs)
        self.waiting: list[tuple] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray, sentence_ends: np.ndarray) -> list[tuple]:
        self.waiting.append((doc_id, ids, 0, *_places(sentence_ends)))
        self.size += len(ids)
        return self.pack() if self.size >= PLANNED else []

    def pack(self, last: bool = False) -> list[tuple]:
        """Pieces (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of the planned sequences."""
        if not self.waiting:
            return []
        shift, places, costs = 0, [], []
        for _, ids, first, cuts, prices in self.waiting:
            later = cuts > first
            places.append(cuts[later] - first + shift)
            costs.append(prices[later])
            shift += len(ids) - first
        cuts = deque(choose_cuts(np.concatenate(places).tolist(), np.concatenate(costs).tolist(), last))
        pieces, rest, begin, position = [], [], 0, 0
        for doc_id, ids, first, places, costs in self.waiting:
            while first < len(ids) and cuts:
                length = min(len(ids) - first, cuts[0] - position)
                crc = zlib.crc32(ids[first:first + length].astype("<u4").tobytes())
                pieces.append((doc_id, first, length, crc, len(ids), self.sequence, position - begin))
                first += length
                position += length
                if position == cuts[0]:
                    begin = cuts.popleft()
                    self.sequence += 1
            if first < len(ids):
                rest.append((doc_id, ids, first, places, costs))
        self.waiting, self.size = rest, sum(len(ids) - first for _, ids, first, _, _ in rest)
        return pieces


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into sequences of at most 2048 tokens.

    A document is its tokens and an end token; a null text is the end token alone.
    Returns one row for each piece of a document in a sequence: where it starts in
    its document, its length, the CRC-32 of its ids, the document's tokens, and its
    sequence and offset there. Repeated rows are packed as often as they occur.
    ``ranks_file`` is a byte-level vocabulary that every executor has at this path.
    """
    ship_package(documents.sparkSession)

    def pack(batches):
        tokenizer, ends_sentence = load_tokenizer(ranks_file)
        packer = Packer(TaskContext.get().partitionId() << 33)
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = tokenizer.encode_to_numpy(text or "", allowed_special="all")
                pieces += packer.add(doc_id, np.append(ids, np.uint32(END_ID)), np.append(ends_sentence[ids], True))
            yield pd.DataFrame(pieces, columns=COLUMNS)
        yield pd.DataFrame(packer.pack(last=True), columns=COLUMNS)

    return documents.select("doc_id", "text").mapInPandas(pack, ", ".join(f"{c} long" for c in COLUMNS))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents. ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks_file)
