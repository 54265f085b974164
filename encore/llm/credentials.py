"""Secrets in texts: known forms by pattern, others by how random their characters are.

Two character models are learned from labelled samples: how often one character
follows another in random strings, and how often in ordinary identifiers. A long
string is taken for a secret if the random model explains it far better. All of it
is built-in column functions.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import free_name

#: For each kind its pattern, the group that must be long, and its least length.
PATTERNS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings that the character models judge; they hold a letter.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Log-likelihood ratio from which a string counts as random.
MARGIN = 10.0
#: At most about so many documents are learned from.
TRAINING_DOCUMENTS = 20_000
#: Numbers that are added up at once, see ``_running``.
BLOCK = 128
SPAN = "array<struct<start: int, kind: int, end: int>>"
KINDS = [*PATTERNS, "random"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, start: int, add: Callable[[Column, Column], Column]) -> Column:
    """The running total up to each of the ``values``, whole numbers.

    An array is copied whenever it grows, so totals are worked out in blocks.
    """
    def grow(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(add(F.element_at(done, -1), value)))

    def joined(own: Column) -> Column:
        before = F.aggregate(own, F.array(F.lit(start)), lambda done, totals: grow(done, F.element_at(totals, -1)))
        return _let(before, lambda before: F.flatten(F.transform(
            own, lambda totals, block: F.transform(F.slice(totals, 2, BLOCK), lambda total: add(F.get(before, block), total)))))

    def totals(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda k: F.slice(values, k * BLOCK + 1, F.lit(BLOCK)))
        return F.when(F.size(values) > 0, _let(F.transform(blocks, lambda block: F.aggregate(block, F.array(F.lit(start)), grow)), joined))

    return F.coalesce(_let(values, totals), F.array().cast("array<int>"))


def _matches(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Spans of the non-overlapping matches whose ``group`` has ``least`` characters, with that group as ``part``.

    The text between the matches and the matches themselves, laid end to end, give
    every match's place.
    """
    expression = F.lit(pattern)
    found = F.arrays_zip(F.split(text, pattern).alias("between"), F.regexp_extract_all(text, expression, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, expression, F.lit(group)).alias("part"))

    def placed(found: Column) -> Column:
        ends = _running(F.transform(found, lambda m: F.length(m["between"]) + F.length(m["all"])), 0, operator.add)
        spans = F.zip_with(found, ends, lambda m, end: F.struct((end - F.length(m["all"])).alias("start"), F.lit(kind).alias("kind"),
                                                                end.alias("end"), m["part"].alias("part")))
        return F.filter(spans, lambda span: F.length(span["part"]) >= least)

    spans = _let(F.filter(found, lambda m: m["all"].isNotNull()), placed)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start: int, kind: int, end: int, part: string>>"))


def _spans(matches: Column) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))


def known_secrets(text: Column) -> Column:
    """Spans (start, kind, end) of the known forms, in order; kinds are places in ``KINDS``."""
    kinds = [_spans(_matches(text, *rule, KINDS.index(kind))) for kind, rule in PATTERNS.items()]
    return F.sort_array(F.concat(*kinds))


def learn_characters(samples: DataFrame) -> list[float]:
    """For each two characters in a row, how much likelier they are in random strings, as a logarithm.

    ``samples`` has ``string`` and ``random`` (true or false). Without samples of
    both kinds nothing is known and all values are 0.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda k: F.substring("string", k, F.lit(2)))
    counts = {(r["random"], r["pair"]): r["count"] for r in
              samples.where("length(string) > 1 and random is not null").select("random", F.explode(pairs).alias("pair"))
              .where(F.col("pair").rlike(f"^[{CHARACTERS}]{{2}}$")).groupBy("random", "pair").count().collect()}
    if len({kind for kind, _ in counts}) < 2:
        return [0.0] * len(CHARACTERS) ** 2
    logs = {}
    for kind in (True, False):
        every = [sum(counts.get((kind, first + second), 0) for first in CHARACTERS) + 0.5 for second in CHARACTERS]
        # Rare pairs lean on how often their second character occurs at all.
        expected = [n / sum(every) * len(CHARACTERS) for n in every]
        after = [[counts.get((kind, first + second), 0) + e for second, e in zip(CHARACTERS, expected)] for first in CHARACTERS]
        logs[kind] = [math.log(n / sum(row)) for row in after for n in row]
    ratios = [a - b for a, b in zip(logs[True], logs[False])]
    return ratios


def randomness(string: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string of ``CHARACTERS``: high if it looks random."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def add(done: Column, character: Column) -> Column:
        number = F.instr(F.lit(CHARACTERS), character) - 1
        step = F.when(done["last"] >= 0, F.get(table, done["last"] * len(CHARACTERS) + number)).otherwise(0.0)
        return F.struct((done["total"] + step).alias("total"), number.alias("last"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(-1).alias("last"))
    return F.aggregate(F.split(string, ""), start, add, lambda done: done["total"])


def find_secrets(text: Column, ratios: list[float]) -> Column:
    """Spans of known forms and, where none of these is, of random strings; sorted by start, then kind.

    Start and end count characters, the end is exclusive. Null and empty texts have none.
    The time grows with the length of a text, also if it is one long string or full of them.
    """
    strings = F.filter(_matches(text, CANDIDATE, 0, 0, KINDS.index("random")),
                       lambda m: m["part"].rlike("[A-Za-z]") & (randomness(m["part"], ratios) > MARGIN))

    def apart(spans: Column) -> Column:
        """All known forms, and the strings that no known form reaches into from the left or the right."""
        known, none = lambda span: span["kind"] < len(PATTERNS), (1 << 31) - 1
        ends = _running(F.transform(spans, lambda s: F.when(known(s), s["end"]).otherwise(0)), 0, F.greatest)
        starts = _running(F.reverse(F.transform(spans, lambda s: F.when(known(s), s["start"]).otherwise(none))), none, F.least)
        return _let(F.struct(ends.alias("ends"), F.reverse(starts).alias("starts")), lambda reach: F.filter(
            spans, lambda s, k: known(s) | ((F.get(reach["ends"], k) <= s["start"]) & (F.get(reach["starts"], k) >= s["end"]))))

    def with_random(both: Column) -> Column:
        return F.when(F.size(both["random"]) == 0, both["known"]).otherwise(_let(F.sort_array(F.concat(both["known"], both["random"])), apart))

    found = _let(F.struct(known_secrets(text).alias("known"), _spans(strings).alias("random")), with_random)
    return F.coalesce(found, F.array().cast(SPAN))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of each span; spans that overlap are one. Spans are sorted by their start."""
    def pieces(given: Column) -> Column:
        def cut(first: Column, end: Column) -> Column:
            return F.array_join(F.slice(given["characters"], first + 1, end - first), "")

        def piece(span: Column, k: Column) -> Column:
            before = F.when(k > 0, F.get(given["reach"], k - 1)).otherwise(0)
            return F.when(span["start"] >= before, F.concat(cut(before, span["start"]), F.lit(mark))).otherwise("")

        rest = cut(F.element_at(given["reach"], -1), F.size(given["characters"]))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    reach = _running(F.transform(spans, lambda span: span["end"]), 0, F.greatest)
    changed = _let(F.struct(F.split(text, "").alias("characters"), reach.alias("reach")), pieces)
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with "[secret]" in place of each secret in ``text``; ``n_chars`` follows if there is one."""
    ratios = learn_characters(sample_strings(documents))
    spans = free_name(documents, "spans")
    changed = documents.withColumn(spans, find_secrets(F.col("text"), ratios)).withColumn("text", redact(F.col("text"), F.col(spans))).drop(spans)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else changed


def sample_strings(documents: DataFrame) -> DataFrame:
    """Labelled samples from texts: secrets of known form are random, other words ordinary.

    About ``TRAINING_DOCUMENTS`` documents are read, picked by a hash of their text.
    """
    share = documents.count() // TRAINING_DOCUMENTS + 1
    found = F.concat(*(F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) for pattern, group, _ in PATTERNS.values()))
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z][A-Za-z0-9_-]{5,}"), F.lit(0))
    picked = documents.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).select(found.alias("secrets"), words.alias("words"))
    labelled = F.concat(F.transform(F.filter("secrets", lambda x: F.length(x) >= 12), lambda x: F.struct(x.alias("string"), F.lit(True).alias("random"))),
                        F.transform(F.array_except("words", "secrets"), lambda x: F.struct(x.alias("string"), F.lit(False).alias("random"))))
    return picked.select(F.inline(labelled))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document: how many of each known form, their digest, and all spans."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ratios = learn_characters(sample_strings(documents))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    found = documents.select("doc_id", find_secrets(F.coalesce("text", F.lit("")), ratios).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    known = F.filter("found", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
