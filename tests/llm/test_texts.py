"""Toxicity, secrets, language, token counts, packing, archives and chat trees on small rows."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import chat, credentials, packing, toxicity, warc
from encore.llm.language import ByteNetwork, language, learn_languages
from encore.llm.text import sample_of_each
from encore.llm.tokens import TokenCounter
from encore.llm.toxicity import Lexicon
from encore.session import checkpoint_root

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_finds_terms_within_one_edit():
    rng = random.Random(1)
    terms = {"abcab": 0.9, "bbacc": 0.8, "cab": 0.7}
    lexicon = Lexicon(terms)
    for _ in range(4000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 7)))
        best = max([0.0, *(w if word == t else 0.65 * w for t, w in terms.items() if edits(word, t) <= (len(t) >= 5))])
        assert lexicon.weight(word) == pytest.approx(best)


def test_quotation_weighs_less_than_abuse():
    lexicon = Lexicon({"blockhead": 0.95, "noddy*": 0.9})
    assert lexicon.score("you blockhead") > 0.7 and lexicon.score("such noddyish people") > 0.7
    assert lexicon.score('the word "blockhead" is old') < 0.5
    assert lexicon.score(None) == lexicon.score("") == lexicon.score("a fine day") == 0


def test_length_does_not_hide_abuse():
    lexicon, plain = Lexicon({"blockhead": 0.95, "noddy": 0.9}), "a fine day " * 1500
    tirade = "you blockhead and noddy " * 10
    assert lexicon.score(plain + tirade + plain) == pytest.approx(lexicon.score(tirade)) and lexicon.score(tirade) > 0.99
    assert lexicon.score(f"{plain} blockhead {'so ' * 100} noddy {plain}") > 0.7
    # One term, or two far apart, may be chance in so long a text.
    assert lexicon.score(f"{plain} blockhead {plain}") < 0.1 and lexicon.score(f"blockhead {plain} noddy") < 0.1


def test_scores_do_not_depend_on_a_full_memo(monkeypatch):
    terms = {"blockhead": 0.95, "noddy": 0.9}
    text = " ".join(["you blockhead and noddy", *(f"word{n}" for n in range(300))])
    expected = Lexicon(terms).score(text)
    monkeypatch.setattr(toxicity, "_MEMO", 40)
    assert Lexicon(terms).score(text) == expected > 0.7


def test_harmless_mentions_do_not_hide_a_worse_passage():
    lexicon = Lexicon({"blockhead": 0.5, "noddy": 0.49, "fopdoodle": 0.3})
    passage = "you blockhead and noddy " + "a fine day " * 100
    mentions = 'the word "fopdoodle" is old ' * 20
    assert lexicon.score(passage) > 0.7
    assert lexicon.score(passage + mentions) >= lexicon.score(passage) and lexicon.score(mentions + passage) >= lexicon.score(passage)


def test_secrets_match_the_patterns_and_redaction_hides_them(spark):
    # All of these credentials are made up for the test.
    texts = ["é password=abcdef and TOKEN : 'x1y2z3w4' end", "password=token: abcdefgh", "AKIA" + "A1" * 8 + " AKIA12", "f" * 24 + "é" + "0a" * 12, "", None,
             "secret=abc", "key q7Zx9Kd2LmP4vT8wYb3N here", "ordinarywordsthatarelongandplain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = spark.createDataFrame([("".join(random.Random(k).choices(credentials.CHARACTERS[:62], k=30)), True) for k in range(300)]
                                    + [("ordinary" + w, False) for w in ("words", "that", "are", "long", "and", "plain", "here") * 40], "string string, random boolean")
    ratios = credentials.learn_characters(samples)
    found = rows.withColumn("found", credentials.find_secrets(F.col("text"), ratios))
    result = found.select("doc_id", "found", credentials.redact(F.col("text"), F.col("found")).alias("clean")).orderBy("doc_id").collect()
    for text, row in zip(texts, result):
        expected = sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(credentials.PATTERNS.values())
                          for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least)
        assert [tuple(s) for s in row.found if s.kind < 3] == expected
    assert [s.kind for s in result[7].found] == [3] and not result[8].found
    assert result[0].clean == "é [secret] and [secret]' end" and result[3].clean == "[secret]é[secret]" and result[5].clean is None


def plain_secrets(text, ratios):
    """Spans of a text, one match and one character after another."""
    known = sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(credentials.PATTERNS.values())
                   for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least)
    place = credentials.CHARACTERS.index

    def random_string(m):
        score = sum(ratios[place(a) * len(credentials.CHARACTERS) + place(b)] for a, b in zip(m[0], m[0][1:]))
        return score > credentials.MARGIN and re.search("[A-Za-z]", m[0]) and all(e <= m.start() or m.end() <= s for s, _, e in known)

    return sorted(known + [(m.start(), 3, m.end()) for m in re.finditer(credentials.CANDIDATE, text) if random_string(m)])


def plain_redaction(text, spans):
    out, at = "", 0
    for start, _, end in spans:
        if start >= at:
            out += text[at:start] + "[secret]"
        at = max(at, end)
    return out + text[at:]


def test_long_texts_are_scanned_in_proportion_to_their_length(spark):
    # All strings are made up for the test.
    rng = random.Random(6)
    ratios = [1.0 if (a + b) % 3 else -0.8 for a in range(66) for b in range(66)]
    strings = ["".join(rng.choices(credentials.CHARACTERS, k=rng.randint(18, 40))) for _ in range(400)]
    parts = ["é ", " ", ".", "password=", "token: ", "AKIA" + "B2" * 9, "0a" * 14, "x"]
    texts = ["".join(rng.choice(strings) if rng.random() < 0.5 else rng.choice(parts) for _ in range(rng.randint(0, 700))) for _ in range(40)]
    texts += ["".join(rng.choices(credentials.CHARACTERS, k=1_000_000)), " ".join(rng.choice(strings) for _ in range(35_000)), ("ab" * 16 + " ") * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = rows.withColumn("found", credentials.find_secrets(F.col("text"), ratios))
    started = time.monotonic()
    result = found.select("doc_id", "found", credentials.redact(F.col("text"), F.col("found")).alias("clean")).orderBy("doc_id").collect()
    assert time.monotonic() - started < 60
    for text, row in zip(texts[:-1], result):
        spans = plain_secrets(text, ratios) if len(text) < 10 ** 5 else [tuple(s) for s in row.found]
        assert [tuple(s) for s in row.found] == spans and row.clean == plain_redaction(text, spans)
    assert len(result[-1].found) == 30_000 and result[-1].clean == "[secret] " * 30_000


def test_network_gradient_and_accuracy(spark):
    network, rng = ByteNetwork(["a", "b"]), np.random.default_rng(0)
    network.weights["out"] = rng.normal(size=network.weights["out"].shape)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    pairs, targets = rng.integers(0, 1 << 16, (4, 5)).astype("<u2"), np.array([0, 1, 1, 0])
    _, slopes = network.gradients(pairs, targets)
    weight = network.weights["ahead_state"]
    weight[3, 2] += 1e-2
    above = network.gradients(pairs, targets)[0]
    weight[3, 2] -= 2e-2
    below = network.gradients(pairs, targets)[0]
    assert slopes["ahead_state"][3, 2] == pytest.approx((above - below) / 2e-2, rel=0.05, abs=1e-4)

    make = {"x": ("lor", "ipsa", "dom"), "y": ("kwe", "zug", "yth")}
    rows = [(k, " ".join(random.Random(k).choices(make["xy"[k % 2]], k=40)), "xy"[k % 2]) for k in range(300)]
    documents = spark.createDataFrame([*rows, (-1, "12 !", None), (-2, None, "x")], "doc_id long, text string, lang string")
    found = documents.select("doc_id", "lang", language(learn_languages(documents.where("doc_id % 3 != 0")), F.col("text")).alias("f")).collect()
    assert all(r.f.lang == (r.lang if r.doc_id >= 0 else "und") for r in found)


def test_rare_languages_are_learned_beside_many_copies(spark):
    many = spark.range(60_000).select(F.lit("x").alias("lang"), F.concat(F.lit("lor ipsa "), F.col("id").cast("string")).alias("text"))
    copies = spark.range(20_000).select(F.lit("y").alias("lang"), F.lit("kwe zug yth").alias("text"))
    rare = spark.createDataFrame([("y", f"kwe {k}") for k in range(5)] + [("z", "mun ofo")], "lang string, text string")
    rows = many.unionByName(copies).unionByName(rare)
    assert learn_languages(rows).languages == ["x", "y", "z"]
    sample = [tuple(r) for r in sample_of_each(rows, "lang", "text", 1000).collect()]
    assert len(sample) == len(set(sample)) and 800 < sum(lang == "x" for lang, _ in sample) < 1200
    assert {r for r in sample if r[0] != "x"} == {("y", "kwe zug yth"), ("z", "mun ofo"), *(("y", f"kwe {k}") for k in range(5))}


def test_spliced_counts_equal_whole_encoding():
    counter, rng = TokenCounter(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), chunk=200, overlap=10), random.Random(2)
    parts = ["a", "the ", " ", "  ", "é", "\n", "<s>", "▁", "日本", "x" * 40, "."]
    texts = ["".join(rng.choice(parts) for _ in range(600)) for _ in range(40)] + ["a" * 2000, "", " " * 900]
    assert counter.counts(texts) == [len(ids) for ids in counter.model.encode(texts)]


def test_texts_without_spaces_take_time_in_proportion_to_their_length():
    counter = TokenCounter(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    text = "".join(random.Random(9).choices("日本語文字列東京大阪、。", k=800_000))
    started = time.monotonic()
    assert counter.counts([text]) == [len(counter.model.encode(text))]
    assert time.monotonic() - started < 15


def test_packing_keeps_every_token_in_order():
    rng, packer, pieces = np.random.default_rng(3), packing.Packer(), []
    sizes = [1, 5000, 30, *rng.integers(1, 900, 300).tolist()]
    for k, size in enumerate(sizes):
        pieces += packer.add(k, np.arange(size, dtype=np.uint32), rng.random(size) < 0.05)
    pieces += packer.pack(last=True)
    stream = [(p[0], p[1] + i) for p in pieces for i in range(p[2])]
    assert stream == [(k, i) for k, size in enumerate(sizes) for i in range(size)]
    lengths = np.bincount([p[5] for p in pieces], [p[2] for p in pieces])
    assert lengths.max() <= packing.LENGTH and (packing.LENGTH - lengths[:-1]).mean() < 0.05 * packing.LENGTH


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(20):
        places = np.cumsum(rng.integers(1, 900, 12)).tolist()
        costs = rng.integers(0, 40, 12).tolist()
        best = {0: 0}
        for place, cost in zip(places, costs):
            best[place] = min(best[s] + packing.SEQUENCE + cost + (0 if place - s in (512, 1024) else packing.LENGTH - place + s)
                              for s in best if place - s <= packing.LENGTH)
        cuts = packing.choose_cuts(places, costs, True)
        price = sum(packing.SEQUENCE + costs[places.index(b)] + (0 if b - a in (512, 1024) else packing.LENGTH - b + a) for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == places[-1] and price == best[places[-1]]


def test_archive_rejects_records_inside_payloads(spark):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 20\r\n\r\n"
    rows = [(k, f"http://x/{k}", "é" * (k % 50) + fake * (k % 7) + "z" * (k * 37 % 3000)) for k in range(400)]
    rows += [(1000, None, None), (1001, "a\r\nb", ""), (1002, "u", fake * 3000), (1003, "v", fake * 3000)]
    path = f"{checkpoint_root(spark)}/test-archive-{random.random()}"
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path)
        read = warc.read_archive(spark, path).select(warc.header_field("WARC-Record-ID").alias("id"), warc.header_field("WARC-Refers-To").alias("to"),
                                                     warc.header_field("WARC-Date").alias("date"), warc.header_field("WARC-Profile").alias("profile"), "content").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.date) for r in read)
    assert all(r.profile == (warc.SAME_PAYLOAD if r.to else None) for r in read)
    found = {int(r.id[10:-1]): bytes(r.content).decode() for r in read if not r.to}
    assert len(read) == len(rows) and [r.to for r in read if r.to] == ["<urn:page:1002>"]
    assert found == {k: html or "" for k, _, html in rows if k != 1003}


@pytest.mark.parametrize("split_bytes", ["3000", "10000000"])
def test_archive_keeps_addresses_that_look_like_records(spark, split_bytes):
    # Made-up addresses that hold the start of a record.
    rows = [(k, f"http://x/{k}?" + "WARC/1.0&" * (k % 5 * 40), "z" * (k * 37 % 900) + "\r\n" * (k % 3)) for k in range(120)]
    path = f"{checkpoint_root(spark)}/test-archive-{random.random()}"
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
        read = warc.read_archive(spark, path).select(warc.header_field("WARC-Record-ID").alias("id"), warc.header_field("WARC-Target-URI").alias("url"), "content").collect()
        assert sorted((int(r.id[10:-1]), r.url, bytes(r.content).decode()) for r in read) == rows
        # The same archive, damaged for the test: one record lacks its length.
        text = "".join(r.value for r in spark.read.option("wholetext", True).text(path).collect())
        at = text.index("Content-Length", len(text) // 2)
        spark.createDataFrame([(text[:at] + text[at + 8:],)], "value string").coalesce(1).write.option("lineSep", "\n").text(f"{path}-damaged")
        with pytest.raises(ValueError, match="damaged"):
            warc.read_archive(spark, f"{path}-damaged")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_chat_tree_shares_beginnings_and_shows_each_conversation_its_own_tokens(spark):
    # Made-up turns, some with the template's own strings.
    start = [("system", "Be \\### brief </turn>\n"), ("user", "Hello")]
    talks = {1: [*start, ("assistant", "Hi")], 2: [*start, ("assistant", "Good day"), ("user", "Bye")], 3: [("user", "Hello")], 4: [*start, ("assistant", "Hi")],
             5: [*start, ("assistant", "Good day"), ("user", "More"), (None, None)]}
    rows = [(c, k, role, text) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    tree, ways = chat.format_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), RANKS)
    nodes = {(n.chain, n.depth): n for n in tree.collect()}
    assert len(nodes) == len({tuple(turns[:k + 1]) for turns in talks.values() for k in range(len(turns))})
    layout = [i for n in sorted(nodes.values(), key=lambda n: n.start) for i in n.ids]
    steps = {c: [nodes[w.chain, w.depth] for w in sorted(ways.where(f"conv_id = {c}").collect(), key=lambda w: w.depth)] for c in talks}
    for path in steps.values():
        alone = [i for n in path for i in n.ids]
        assert [i for a in path[-1].attends for i in layout[a.start:a.end]] == alone
        assert path[-1].position == len(alone) - len(path[-1].ids)
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat.read_conversations(tree, ways, RANKS).collect()}
    assert read == {c: [(role or "", text or "") for role, text in turns] for c, turns in talks.items()}


def test_a_conversation_of_very_many_turns_and_one_turn_of_very_many_conversations(spark, monkeypatch):
    monkeypatch.setattr(chat, "HOT_TURN", 1000)
    # Made-up turns: one long talk whose beginning all others share, and rows without a number.
    rows = spark.range(20_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('turn ', id) text")
    rows = rows.unionByName(spark.range(2, 4000).selectExpr("id conv_id", "0L turn", "'user' role", "'turn 0' text"))
    rows = rows.unionByName(spark.createDataFrame([(None, None, "user", "b"), (None, None, "user", "a"), (None, None, "user", "a")], "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: [t.text for t in r.turns] for r in chat.read_conversations(*chat.format_tree(rows, RANKS), RANKS).collect()}
    assert found == {1: [f"turn {k}" for k in range(20_000)], None: ["a", "a", "b"], **{k: ["turn 0"] for k in range(2, 4000)}}
    assert chat.conversation_digests(rows.limit(0), RANKS).count() == 0
