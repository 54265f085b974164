"""Toxicity scores of texts from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and stems of word
families, that occur in toxic documents and not in clean ones. A chance word of
one text that was copied many times has the same neighbours everywhere, so a
term must also occur after many different words.

The terms form a trie. A Levenshtein automaton over the trie reads a word once,
whatever the number of terms, and tells the term that it spells within one edit.
Around each find, a window of words tells whether the term is quoted or talked
about, which weighs less than abuse.
"""

from __future__ import annotations

import re
from math import log1p, prod

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import bounded_sample
from encore.session import checkpoint_root, ship_package

WORD = re.compile(r"[^\W_]+")
#: At most so many labelled documents are learned from.
TRAINING_DOCUMENTS = 30_000
#: A term occurs in toxic documents after this many different words at least.
CONTEXTS = 4
#: One clean occurrence is allowed for so many toxic ones.
PURITY = 100
STEM_LENGTH, STEM_WORDS = 4, 5
#: Words from this length on may be misspelled by one edit.
FUZZY_LENGTH = 5
MISSPELLED = 0.65
QUOTED = 0.35
WINDOW = 6
#: One find alone may be chance in a long text and counts for so many words; several are judged by the worst so many words.
SPREAD = 150
#: Words that report or discuss a term instead of using it.
REPORTING = frozenset("word words term terms called said says wrote quote quoted wort begriff sagte schrieb mot terme dit palabra dijo escribió".split())
QUOTES = "\"“”„«»‹›"
_MEMO = 500_000


class Lexicon:
    """Terms in a trie with a Levenshtein automaton over it.

    ``terms`` maps a term to its weight, 0 to 1; a term that ends with ``*`` is a
    stem that any ending may follow. ``ordinary`` words are never misspellings.

    A state of the automaton is a set of (trie node, edits so far). States are
    made when a word first needs them and then followed like those of any finite
    automaton.
    """

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset()):
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}]
        self.whole, self.misspelled, self.stem = {}, {}, {}
        for term, weight in terms.items():
            node, word = 0, term.rstrip("*")
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if term.endswith("*"):
                self.stem[node] = weight
            else:
                self.whole[node] = weight
                if len(word) >= FUZZY_LENGTH:
                    self.misspelled[node] = MISSPELLED * weight
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        #: For each state the weight of a word that ends there, of a misspelled one, and of a stem.
        self.ends: list[tuple[float, float, float]] = []
        self.weights: dict[str, float] = {}
        self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """The number of a state; -1 if no term can be reached any more."""
        # The word may lack a letter of the term.
        pairs = pairs | {(child, 1) for node, edits in pairs if not edits for child in self.children[node].values()}
        state = frozenset((node, edits) for node, edits in pairs if not (edits and (node, 0) in pairs))
        if not state:
            return -1
        if state not in self.numbers:
            self.numbers[state] = len(self.members)
            self.members.append(state)
            self.moves.append({})
            correct = [node for node, edits in state if not edits]
            self.ends.append((max((self.whole.get(n, 0.0) for n in correct), default=0.0),
                              max(self.misspelled.get(n, 0.0) for n, _ in state),
                              max((self.stem.get(n, 0.0) for n in correct), default=0.0)))
        return self.numbers[state]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                # A letter too many, or another one in place of the term's.
                reached.add((node, 1))
                reached.update((child, 1) for child in self.children[node].values())
        self.moves[state][letter] = moved = self._state(reached)
        return moved

    def weight(self, word: str) -> float:
        """The weight of the term that a lower-case word spells, less if misspelled, else 0."""
        if word in self.weights:
            return self.weights[word]
        if len(self.weights) + len(self.members) > _MEMO:
            self._restart()
        state, best = 0, 0.0
        for letter in word:
            moved = self.moves[state].get(letter)
            state = self._move(state, letter) if moved is None else moved
            if state < 0:
                break
            best = max(best, self.ends[state][2])
        else:
            right, wrong, _ = self.ends[state]
            best = max(best, right, 0.0 if word in self.ordinary else wrong)
        self.weights[word] = best
        return best

    def score(self, text: str | None) -> float:
        """How likely a text is toxic: 1 less the chance that none of its terms is meant."""
        lowered = (text or "").lower()
        words = WORD.findall(lowered)
        # Kept apart from the memo, which starts anew when it is full, also in the middle of a text.
        found = {w: weight for w in set(words) if (weight := self.weight(w))}
        if not found:
            return 0.0
        finds: list[tuple[int, float]] = []
        recent: list[str] = []
        for place, match in enumerate(WORD.finditer(lowered)):
            word = match.group()
            if word in found:
                finds.append((place, found[word] * _meant(lowered, match.start(), match.end(), recent)))
            recent = [*recent[1 - WINDOW:], word]
        weights = [weight for _, weight in finds]
        overall = (1 - prod(1 - w for w in weights)) * min(1.0, max(1.0, sum(weights)) * SPREAD / len(words))
        return max(overall, _worst_passage(finds))


def _worst_passage(finds: list[tuple[int, float]]) -> float:
    """The highest score of any ``SPREAD`` words that hold two finds or more, whatever the text's length; else 0.

    ``finds`` has each find's place, in words, and its weight.
    """
    # Scores multiply, so their logarithms are what adds up along the text.
    worst, first, doubt, densest = 0.0, 0, 0.0, (0, 0)
    for last, (place, weight) in enumerate(finds):
        doubt -= log1p(-weight)
        while place - finds[first][0] >= SPREAD:
            doubt += log1p(-finds[first][1])
            first += 1
        if last > first and doubt > worst:
            worst, densest = doubt, (first, last + 1)
    return 1 - prod(1 - weight for _, weight in finds[slice(*densest)])


def _meant(text: str, start: int, end: int, before: list[str]) -> float:
    """1 for plain use of a term; less if it stands in quotation marks or after a reporting word."""
    left = text[max(0, start - 10 * WINDOW):start].rpartition("\n")[2]
    right = text[end:end + 10 * WINDOW].partition("\n")[0]
    quoted = sum(left.count(q) for q in QUOTES) % 2 == 1 and any(q in right for q in QUOTES)
    return (QUOTED if quoted else 1) * (QUOTED if REPORTING.intersection(before) else 1)


def learn_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (null: unlabelled). At most ``TRAINING_DOCUMENTS`` labelled rows,
    picked by a hash of their id, are used. Without toxic examples the lexicon is
    empty and every score is 0.
    """
    checkpoint_root(documents.sparkSession)
    ship_package(documents.sparkSession)
    picked = bounded_sample(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", TRAINING_DOCUMENTS)
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    used = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("toxic", words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
            .select("toxic", F.inline(F.arrays_zip("word", "before"))).where("length(word) > 1"))
    toxic = (used.where("toxic = 1").groupBy("word", "before").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("word").agg(F.sum("n").alias("toxic"), F.count(F.lit(1)).alias("contexts"), F.lit(0).alias("clean")))
    clean = used.where("toxic = 0").groupBy("word").agg(F.lit(0).alias("toxic"), F.lit(0).alias("contexts"), F.count(F.lit(1)).alias("clean"))
    counts = toxic.unionByName(clean).groupBy("word").agg(*(F.sum(c).alias(c) for c in ("toxic", "contexts", "clean"))).checkpoint()

    stems = (counts.withColumn("length", F.explode(F.expr(f"sequence({STEM_LENGTH}, {STEM_LENGTH + 3})"))).where("length(word) > length")
             .groupBy(F.concat(F.expr("left(word, length)"), F.lit("*")).alias("word"))
             .agg(*(F.sum(c).alias(c) for c in ("toxic", "contexts", "clean")), F.count_if(F.col("toxic") > 0).alias("words"))
             .where(f"words >= {STEM_WORDS}").drop("words"))
    terms = (counts.unionByName(stems)
             .where(f"toxic >= {PURITY} * clean and contexts >= {CONTEXTS} and contexts * 6 >= toxic")
             .collect())
    weights = {r["word"]: (r["toxic"] + 1) / (r["toxic"] + r["clean"] + 2) for r in terms}
    guess = Lexicon(weights)

    @F.pandas_udf("double")
    def weight(found: pd.Series) -> pd.Series:
        return found.map(guess.weight)

    ordinary = counts.where("clean > 0").where(weight("word") > 0).collect()
    return Lexicon(weights, frozenset(r["word"] for r in ordinary))


def toxicity(lexicon: Lexicon, text: Column) -> Column:
    """The toxicity score of ``text``, 0 to 1; 0 for null and empty texts."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.score)

    return score(text)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a third of them is held out of the training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    lexicon = learn_lexicon(documents, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity(lexicon, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
