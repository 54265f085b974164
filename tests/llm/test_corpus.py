"""Quality scores, Merkle manifests and phrase mining against plain Python on small rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import manifest, phrases, quality


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.mark.parametrize("fanout, levels", [(2, 8), (2, 2), (3, 1)])
def test_manifest_equals_a_plain_hash_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    groups = {None: 1, "": 2, "a": 37, "é": 8, "z": 9}
    leaves = {g: [digest(str(g), str(k)) for k in range(n)] for g, n in groups.items()}
    # Column names that the trees use themselves, and two rows that are equal in all columns.
    rows = [(g, k, leaf, k) for g, found in leaves.items() for k, leaf in enumerate(found)] + [("twice", 1, digest("x"), 1)] * 2
    leaves["twice"] = [digest("x")] * 2
    table = spark.createDataFrame(rows, "tree string, place int, leaf string, path int").repartition(5)
    result = manifest.merkle_manifest(table.select("tree", "place", "leaf", F.col("path").alias("block")), "tree", ["place"], fanout=fanout)
    found = result.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    subroots = {g: plain_root(nodes, fanout) for g, nodes in leaves.items()}
    root = plain_root([subroots[g] for g in (None, "", "a", "twice", "z", "é")], fanout)
    assert len(found) == len(rows)
    assert all((r.subroot, r.root, r.folded, r.block) == (subroots[r.tree], root, root, r.place) for r in found)


def test_manifest_of_no_rows_and_digests_of_odd_values(spark):
    empty = spark.createDataFrame([], "lang string, doc_id int, leaf string")
    assert manifest.merkle_manifest(empty, "lang", ["doc_id"]).count() == 0
    row = spark.createDataFrame([(None, "", "é1")], "a int, b string, c string").select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == digest("-0:3:é1")


def counted(texts, longest):
    counts = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            counts[""] += len(words)
            counts.update(" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    return counts


@pytest.mark.parametrize("shard, piece", [(1 << 21, 1 << 24), (50, 20)])
def test_phrases_equal_plain_counts(spark, monkeypatch, shard, piece):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "SLICE_CHARS", piece)
    monkeypatch.setattr(phrases, "BUCKET_CHARS", 300)
    rng = random.Random(2)
    texts = ["".join(rng.choice(["aa ", "B ", "É\t", "x  ", "y.", "d\n", "  ", " "]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", " ", ".", "aa " * 500, *["same old words"] * 9]
    rows = [("p" if k % 3 else None, t, "extra") for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "lang string, text string, phrase string")
    # A patched module reaches the tasks only through the functions that are called here.
    batches = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").toArrow().to_batches()
    for longest in (1, 3, 4):
        expected = {lang: counted([t for given, t, _ in rows if (given or "und") == lang], longest) for lang in ("p", "und")}
        found = {"p": Counter(), "und": Counter()}
        for block in phrases.index_shards(batches, longest, 7):
            for lang, names, counts in zip(block["lang"], block["phrases"], block["counts"]):
                for name, count in zip(names.as_py().decode().split("\n"), np.frombuffer(counts.as_py(), np.int64)):
                    found[lang.as_py()][name] += int(count)
        assert found == expected
        kept = {(r.lang, r.size, r.phrase, r["count"]) for r in phrases.frequent_phrases(documents, longest, 5).collect()}
        assert kept == {(lang, len(p.split(" ")) if p else 0, p, n) for lang, all_ in expected.items() for p, n in all_.items() if n >= 5 or not p}


def test_collocations_are_scored_exactly_by_their_weakest_cut(spark):
    big = 3 * 10 ** 11
    rows = [("x", 0, "", 10 ** 13), ("x", 1, "a", 4 * big + 1), ("x", 1, "b", 3 * big), ("x", 1, "c", 2 * big), ("x", 1, "d", 70),
            ("x", 2, "a b", big), ("x", 2, "b c", big + 7), ("x", 3, "a b c", big // 2 - 1), ("x", 2, "b d", 40), ("x", 2, "d a", 31), ("x", 3, "b d a", 20)]
    frequent = spark.createDataFrame(rows, "lang string, size int, phrase string, count long")
    counts = {r[2]: r[3] for r in rows}
    expected = {}
    for phrase, a in counts.items():
        words = phrase.split()
        if len(words) > 1 and not any(f" {phrase} " in f" {p} " and 100 * n >= 50 * a for p, n in counts.items() if len(p) > len(phrase)):
            cuts = [(counts.get(" ".join(words[:k])), counts.get(" ".join(words[k:]))) for k in range(1, len(words))]
            expected[phrase] = min((1000000 * a * a // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
    found = {r.phrase: (r.score, r.l, r.r) for r in phrases.collocations(frequent).collect()}
    assert found == {p: (score, left, right) for p, (score, _, left, right) in expected.items()} and "b d" not in found
    ranked = phrases.best_of_each(phrases.collocations(frequent), 2).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2]
    assert [r.phrase for r in ranked] == sorted(expected, key=lambda p: (-expected[p][0], -counts[p], p.encode()))[:2]


def test_quality_is_learned_without_bad_labels(spark):
    rng = random.Random(5)

    def text(good):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(60)]
        return " ".join(words) + "." if good else rng.choice([" | ".join(words), " ".join(words[:3] * 20), " ".join(words).upper()])

    rows = [(k, text(k % 5 > 0), k % 5 > 0) for k in range(2000)]
    odd = [(-1, None, None), (-2, "", None), (-3, "12 !", None), (-4, "word " * 200_000, None), *[(-5, rows[1][1], None)] * 500]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, good boolean")
    model = quality.learn_quality(documents, documents.where("good and doc_id % 3 = 0"))
    found = documents.select("good", "doc_id", quality.quality(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    held_out = [(r.score > 0.5) == r.good for r in found if r.good is not None and r.doc_id % 3]
    assert np.mean(held_out) > 0.97 and 0.7 < model.share < 0.9
    assert len({r.score for r in found if r.doc_id in (-1, -2)}) == 1
    untrained = quality.learn_quality(documents, documents.limit(0))
    assert documents.select(quality.quality(untrained, F.col("text"))).first()[0] == 0.5
