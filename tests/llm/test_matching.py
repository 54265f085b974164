"""Near-duplicates, benchmark passages and nearest vectors, compared with brute force."""

import random

import numpy as np
import pytest

from encore.llm import jaccard
from encore.llm.decontaminate import find_leaks
from encore.llm.jaccard import TARGET_RECALL, drop_near_duplicates, near_duplicates, shared_runs
from encore.llm.neighbours import nearest_vectors
from encore.llm.text import shingle_set, word_hashes

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "en", "ir", "o", "ut")]


def text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def variant(rng, source, changes):
    words = source.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def test_links_and_groups_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [text(rng, 80) for _ in range(60)]
    texts += [variant(rng, texts[k % 5], k % 4) for k in range(120)] + [None, "", "!!", "two words", "two words"]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    sets = [set(shingle_set(w, 5).tolist()) for w in word_hashes(texts)]
    linked = [{j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(texts))]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, text_key string")).collect()}
    assert {i: g for i, (g, _) in found.items()} == dict(enumerate(group))
    # No link is made up, and the share that is found reaches the target.
    assert all(found[i][1] <= len(linked[i]) for i in found)
    assert sum(n for _, n in found.values()) >= TARGET_RECALL * sum(map(len, linked))


@pytest.mark.parametrize("crowd", [0, 400])
def test_pairs_at_the_threshold_are_found_whatever_else_there_is(spark, crowd):
    rng = random.Random(6)
    # 90 runs of five words each, of which 80 are shared: a similarity of exactly 0.8.
    pairs = [(t := text(rng, 94), " ".join(t.split()[:84]) + " " + text(rng, 10)) for _ in range(1500)]
    hot = text(rng, 300)
    rows = [*enumerate(t for pair in pairs for t in pair), *((10_000 + k, f"{hot} {k}") for k in range(crowd))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 10000 and n_links = 1").count()
    assert found >= TARGET_RECALL * 2 * len(pairs)


def test_shorter_prefixes_add_only_pairs_that_longer_ones_miss(spark, monkeypatch):
    rng = random.Random(8)
    pairs = [(t := text(rng, 94), " ".join(t.split()[:84]) + " " + text(rng, 10)) for _ in range(600)]
    documents = spark.createDataFrame(list(enumerate(t for pair in pairs for t in pair)), "doc_id long, text string")
    found = {}
    lengths = jaccard.prefix_lengths()
    assert len(lengths) > 1
    for upto in range(1, len(lengths) + 1):
        monkeypatch.setattr(jaccard, "prefix_lengths", lambda: lengths[:upto])
        found[upto] = {r.doc_id for r in near_duplicates(documents).where("n_links > 0").collect()}
        assert near_duplicates(documents).where("n_links > 1").count() == 0
    assert found[1] < found[len(lengths)] and len(found[len(lengths)]) >= TARGET_RECALL * 1200


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    a, b = text(rng, 50), text(rng, 50)
    rows = [(1, a, 7), (1, a, 7), (2, a, 8), (3, b, 9), (3, a, 9), (None, None, 1), (4, None, 2)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, number long"))
    assert sorted(kept.collect(), key=str) == sorted([(1, a, 7), (3, b, 9), (None, None, 1), (4, None, 2)], key=str)
    assert drop_near_duplicates(kept.limit(0)).count() == 0


def test_shared_runs_counts_common_elements():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 90, 50).astype(np.uint64)) for _ in range(40)]
    assert shared_runs(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_passages_are_found_despite_replaced_words(spark):
    rng = random.Random(4)
    item = text(rng, 30)
    words = item.split()
    words[4::5] = ["replaced"] * len(words[4::5])
    rows = [(1, f"{text(rng, 40)} {item} {text(rng, 40)}"), (2, f"{text(rng, 9)} {' '.join(words)}"), (3, text(rng, 200)),
            (4, " ".join(item.split()[:6])), (5, None), (6, ""), (7, "a very short one here"), (8, "short and one")]
    benchmark = spark.createDataFrame([(10, item), (11, item), (12, None), (13, "short one"), (14, "Short, one!")], "item_id long, text string")
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(x.item_id, x.start_word) for x in r.f] for r in documents.select("doc_id", find_leaks(benchmark, documents.text).alias("f")).collect()}
    assert found == {1: [(10, 40), (11, 40)], 2: [(10, 9), (11, 9)], 3: [], 4: [], 5: [], 6: [], 7: [(13, 2), (14, 2)], 8: []}
    assert documents.select(find_leaks(benchmark.limit(0), documents.text).alias("f")).where("size(f) > 0").count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 20))
    vectors[100:140] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 20), (902, [float("nan")] * 20), (903, [None])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = {}
    for r in nearest_vectors(frame, frame.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    right = 0
    for q in range(0, 900, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -9
        best = np.lexsort((np.arange(900), -scores))[:5]
        right += sum(found[q][k + 1][0] == v for k, v in enumerate(best))
        assert [found[q][k][1] for k in range(1, 6)] == pytest.approx(sorted((s for _, s in found[q].values()), reverse=True))
    assert set(found) == set(range(0, 900, 50)) and right >= 0.9 * 5 * 18


def test_few_unwanted_texts_are_shuffled(spark):
    rows = spark.range(20_000).selectExpr("cast(if(id = 5, null, id) as int) doc_id", "'a text' text")
    wanted = spark.range(0, 20_000, 7).selectExpr("if(id = 7, null, id) doc_id")
    kept = {r.doc_id for r in jaccard.likely_wanted(rows, wanted).collect()}
    asked = {r.doc_id for r in wanted.collect()}
    assert kept >= asked and len(kept) < 1.05 * len(asked)
