"""Small hand-made tables, with brute-force versions where results can be recomputed."""

import math
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.llm import decontamination, impact_search, language_mixture, likelihood, page_text, piece_lattice
from cabcarbon.llm import quote_linking, source_mixing, toxicity_chain, virtual_slots

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi".split()


def test_benchmark_hits_equal_a_scan_of_all_positions(spark):
    rng = random.Random(3)
    items = [(1, " ".join(WORDS[:12])), (2, "Short item"), (3, None), (4, "?!"), (2, "Short item"), (None, "kappa MU")]
    texts = [None, "", "...", "short-ITEM? yes", "x " + ", ".join(w.upper() for w in WORDS[:12]) + " ünd"]
    texts += [" ".join(rng.choice(WORDS[:3]) for _ in range(30)) + " " + " ".join(WORDS[1:12]) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, body string").withColumn("items", F.lit("own"))
    bench = spark.createDataFrame(items, "item long, q string")
    windows = {}
    for item, text in items:
        words = decontamination.normal_words(text.encode() if text else None)
        for start in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[start : start + 10]), set()).add(item)
    for block_bytes in (1 << 20, 60):
        found = decontamination.find_benchmark_passages(docs, "body", bench, "item", "q", block_bytes=block_bytes)
        rows = found.select("id", "passages", decontamination.hit_words("passages").alias("n")).collect()
        for row in rows:
            text = texts[row.id]
            words = decontamination.normal_words(text.encode() if text else None)
            hit, ids = set(), set()
            for window, of in windows.items():
                for start in range(len(words) - len(window) + 1):
                    if tuple(words[start : start + len(window)]) == window:
                        hit |= set(range(start, start + len(window)))
                        ids |= of
            assert (row.passages.n_words, row.n) == (len(words), len(hit))
            assert row.passages["items"] == sorted(str(i) for i in ids if i is not None)
            for span in row.passages.spans:
                assert len(decontamination.normal_words(text[span.start : span.stop].encode())) == span.last - span.first + 1
        assert len(rows) == len(texts)


def test_word_probability_sums_over_all_segmentations():
    start, inner = [b"a", b"ab", b"b", b"abc"], [b"a", b"b", b"c", b"bc", b"cab"]
    lattice = piece_lattice.PieceLattice(start, inner, np.arange(1.0, 11.0))
    chance = np.exp(lattice.logs)
    first, later = dict(zip(start, chance)), dict(zip(inner, chance[4:]))

    def rest(word):
        return sum(p * rest(word[len(x) :]) for x, p in later.items() if word.startswith(x)) if word else chance[-1]

    words = [b"abcab", b"a", b"bcabcabc", b"abc", b"c"]
    expected = [sum(p * rest(w[len(x) :]) for x, p in first.items() if w.startswith(x)) for w in words]
    assert np.allclose(np.exp(lattice.log_probabilities(words)), expected)
    assert lattice.expected_uses(words[:4])[-1] == 4


def test_pieces_of_every_length_are_used():
    start, inner = piece_lattice.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert b"information" in start and b"formation" in inner and "▁использова"[1:].encode() in start
    lattice = piece_lattice.PieceLattice(list(start), list(inner), np.array([*start.values(), *inner.values(), 1.0]))
    for first, later in ((b"information", []), (b"x", [b"formation"])):
        numbers = [lattice.start.index(first), *(len(start) + lattice.inner.index(piece) for piece in later), -1]
        whole = lattice.logs[numbers].sum()
        assert lattice.log_probabilities([b"".join([first, *later])])[0] >= whole


def test_text_scores(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["the cat sat on the mat", "The dog sat on the log", None, "", "the cat and the doglog", "the cat sat on the mat"]
    rows = [(i, t, "en" if i else None, i < 4) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id int, text string, lang string, seen boolean")
    counts, n_docs = {}, 4
    for t in texts[:4]:
        for w in (t or "").lower().split():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values()) + n_docs
    below = total + 0.5 * (len(counts) + 2)
    for frequent in (likelihood.FREQUENT_WORDS, 1):
        got = likelihood.score_texts(docs, "text", "lang", F.col("seen"), model, frequent).collect()
        assert len(got) == len(texts)
        for row in got:
            tokens = [counts.get(w, 0) for w in (texts[row.id] or "").lower().split()] + [n_docs]
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(c > 0 for c in tokens), total)
            assert row.base_score == pytest.approx(sum(math.log10((c + 0.5) / below) for c in tokens))
            assert -1000 < row.score < 0
    assert likelihood.score_texts(docs.limit(0), "text", "lang", F.col("seen"), model).collect() == []


def test_every_part_of_a_long_word_counts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(0, "the cat sat on the mat", True), (1, "猫が座る" * 800, False), (2, "猫が座る" * 1600, False), (3, "q7x" * 6667, False)]
    docs = spark.createDataFrame(rows, "id int, text string, seen boolean").withColumn("lang", F.lit("en"))
    for frequent in (likelihood.FREQUENT_WORDS, 0):
        score = {r.id: r.score for r in likelihood.score_texts(docs, "text", "lang", F.col("seen"), model, frequent).collect()}
        assert score[2] == pytest.approx(2 * score[1], rel=0.01)
        assert -math.inf < score[3] < -6667


@pytest.mark.parametrize("spread", [3, 200])
def test_search_equals_brute_force(spark, spread):
    rng = np.random.RandomState(1)
    vectors = np.repeat(rng.randint(-spread, spread, (60, 6)) / 256, 3, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [1.0, 2.0]), (None, [0.5] * 6), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    got = impact_search.top_inner_products(table, "vec_id", "v", "vec_id % 9 = 0", k=5, block=50, query_block=7).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, len(rows), 9):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(rows)) if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_languages_are_told_apart(spark):
    english, german = "the quick answer is that they were there with others", "der schnelle Weg ist nicht immer auch der richtige"
    rows = [(english, "en"), (german, "de"), (english, None), (None, "en")] * 3
    model = language_mixture.learn_languages(spark.createDataFrame(rows, "t string, l string"), "t", "l")
    texts = [(0, "they were with the others"), (1, "auch nicht der Weg"), (2, "12 - !"), (3, None), (4, f"{english} {german}" * 9)]
    table = spark.createDataFrame(texts, "id int, t string")
    got = {r.id: r.f for r in table.select("id", language_mixture.identify_language("t", *model).alias("f")).collect()}
    assert [got[i].language for i in range(4)] == ["en", "de", "und", "und"]
    assert set(got[4].mixture) == {"en", "de"} and 0.3 < got[4].share < 0.7
    empty = language_mixture.learn_languages(table.where("false").withColumn("l", F.lit("x")), "t", "l")
    assert table.select(language_mixture.identify_language("t", *empty).alias("f")).first().f.language == "und"


def test_mixing_meets_its_targets(spark):
    rows = [(i, "w " * (i % 5), ("big", "small", None)[(i % 10 > 6) + (i % 10 > 8)], "en" if i % 3 else "de") for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, text string, source string, lang string")
    attributes = {"source": F.col("source"), "language": F.col("lang")}
    wanted = spark.createDataFrame([("big", 0.5), ("small", 0.25), (None, 0.25)], "v string, share double")
    got = source_mixing.mix(docs, "id", "text", attributes, {"source": wanted}).select("id", "source", "mixing").cache()
    expected = F.sum(F.col("mixing.tokens") * F.col("mixing.expected"))
    shares = {r.source: r.n for r in got.groupBy("source").agg(expected.alias("n")).collect()}
    total = sum(shares.values())
    assert [round(shares[s] / total, 2) for s in ("big", "small", None)] == [0.5, 0.25, 0.25]
    present, drawn = got.agg(F.sum("mixing.tokens"), F.sum(F.col("mixing.tokens") * F.col("mixing.copies"))).first()
    assert got.count() == 3000 and total == pytest.approx(present) and drawn == pytest.approx(present, rel=0.05)
    assert got.where("mixing.copies NOT IN (floor(mixing.expected), ceil(mixing.expected))").count() == 0
    assert source_mixing.mix(docs.limit(0), "id", "text", attributes).collect() == []


def test_a_rare_document_does_not_thin_out_the_others(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 60))), f"s{i % 3}", "en" if i % 4 else "de") for i in range(2000)]
    attributes = {"source": F.col("source"), "language": F.col("lang")}

    def kept(documents):
        docs = spark.createDataFrame(documents, "id long, text string, source string, lang string")
        mixed = source_mixing.mix(docs, "id", "text", attributes).where("id >= 0")
        return mixed.agg(F.sum("mixing.copies")).first()[0]

    before, after = kept(rows), kept([*rows, (-1, "Hi", "new", "new")])
    assert abs(after / before - 1) < 0.01 and 0.9 < before / len(rows) < 1.1


def test_topics_follow_the_words(spark):
    rng = random.Random(10)
    fields = [WORDS[:5], WORDS[5:10], WORDS[10:]]
    rows = [(i, " ".join(rng.choices(fields[i % 3], k=30)), "own") for i in range(300)] + [(-1, None, "own"), (-2, " ", "own")]
    docs = spark.createDataFrame(rows, "id long, text string, words string")
    model = source_mixing.learn_topics(docs, "id", "text", topics=4)
    found = source_mixing.with_topics(docs, "text", model)
    assert found.columns == ["id", "text", "words", "topic"]
    topics = {r.id: r.topic for r in found.collect()}
    fields_of = {}
    for i in range(300):
        fields_of.setdefault(topics[i], set()).add(i % 3)
    assert len(fields_of) >= 3 and all(len(held) == 1 for held in fields_of.values())
    assert source_mixing.with_topics(docs, "text", source_mixing.learn_topics(docs.limit(0), "id", "text")).count() == 302


def test_topics_are_learned_from_every_document(spark):
    rows = [(i, f"{WORDS[i % 14]} {WORDS[i % 5]}") for i in range(25_000)]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("text", F.when(F.col("id") != 7, F.col("text")))
    idf = source_mixing.learn_topics(docs, "id", "text", topics=2).stages[0]
    assert idf.numDocs == 25_000
    counted = source_mixing.count_words(docs, "text", into="counted")
    again = source_mixing.learn_topics(counted, "id", "text", topics=2, counts="counted")
    assert again.stages[0].numDocs == 25_000
    assert source_mixing.with_topics(counted, "text", again, counts="counted").columns == ["id", "text", "topic"]


def test_slots_balance_and_move_little(spark, tmp_path):
    rng = random.Random(2)
    sizes = [rng.randint(0, 100) for _ in range(500)]
    first = virtual_slots.SlotMap.balanced(sizes, 4)

    def totals(slot_map, n):
        return [sum(s for s, shard in zip(sizes, slot_map.shards) if shard == k) for k in range(n)]

    assert max(totals(first, 4)) - min(totals(first, 4)) <= 2
    grown = first.rebalanced(sizes, 5)
    moved = [(a, b) for a, b in zip(first.shards, grown.shards) if a != b]
    assert max(totals(grown, 5)) <= sum(sizes) / 5 * 1.02 and {b for _, b in moved} == {4}
    for stored_map in (first, grown):
        stored_map.save(spark, str(tmp_path / "map"))
    assert virtual_slots.SlotMap.load(spark, str(tmp_path / "map")) == grown
    assert virtual_slots.SlotMap.load(spark, str(tmp_path / "map"), 1) == first


def test_page_layout():
    page = """<html><head><title>not shown</title></head><body><h1>Big  news</h1><p>One <b>bold</b> word<p hidden>no
      <p title="hidden">Fish &amp; chips<br>twice<ul><li>first<li>second<ol><li>inner</ol></ul><script>"</p>"</script>
      <table><tr><th>Name<th>n<tr><td>Longer name<td>1</table><div style="display: none">no<div>no</div></div>end"""
    expected = "Big news\n\nOne bold word\n\nFish & chips\ntwice\n\n- first\n- second\n  1. inner\n\nName         n\nLonger name  1\n\nend"
    assert page_text.render(page_text.build_tree(page)) == expected
    assert page_text.render(page_text.build_tree("")) == ""
    deep = page_text.render(page_text.build_tree("<div>" * 3000 + "kept" + "<p 'open"))
    assert deep.startswith("kept")


@pytest.mark.parametrize(
    "attributes, shown",
    [
        ('style="overflow:hidden"', True),
        ('aria-hidden="false"', True),
        ('aria-hidden="true"', True),
        ("class=hidden", True),
        ("data-style='display:none'", True),
        ("hidden='until-found'", True),
        ("hidden style='display:flex'", True),
        ('style="display:none; display:block"', True),
        ("hidden", False),
        ('class="a" HIDDEN=""', False),
        ('style="color:red; Display : None"', False),
        ("style=visibility:hidden", False),
        ('style="display:none !important; display:block"', False),
    ],
)
def test_only_hidden_elements_are_left_out(attributes, shown):
    text = page_text.render(page_text.build_tree(f"<p>first<div {attributes}>inside</div>last"))
    assert text.split() == (["first", "inside", "last"] if shown else ["first", "last"])


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<html><head><meta charset=utf-8><title>no</title><body><p>shown</body></html>", "shown"),
        ("<head><title>no</title>\n<style>no</style><div>shown</div></head> too", "shown\ntoo"),
        ("<head><title>no</title>shown", "shown"),
        ("<p>before <svg/>after", "before after"),
        ("<p>before <svg width=1><title/><path d='M0'/><text>no</text></svg>after", "before after"),
        ("<p>before <svg class=a/>no</svg>after", "before after"),
    ],
)
def test_head_and_drawings_end_where_browsers_end_them(page, expected):
    assert page_text.render(page_text.build_tree(page)) == expected


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<table><tr><td>one<td><ul><li>a<li>b</ul><td>two</table>", "one\n- a\n- b\ntwo"),
        ("<table><tr><td colspan=2>wide<td>c<tr><td>aaaa<td>bb<td>d</table>", "wide      c\naaaa  bb  d"),
        ("<table><tr><td rowspan=2>tall<td>b<tr><td>c<tr><td>d<td>e</table>", "tall  b\n      c\nd     e"),
        ("<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b>no</div>", "yes"),
        ("<select><option>One<option>Two</select>", "One\nTwo"),
        ("kept 1 < 2 <b>bold</b> <a href='x", "kept 1 < 2 bold"),
    ],
)
def test_cells_spans_and_visibility(page, expected):
    assert page_text.render(page_text.build_tree(page)) == expected


@pytest.mark.parametrize(
    "page, most",
    [
        ("<table>" + "<tr><td>x<td>y" * 40_000 + "<tr><td>" + "long " * 80_000 + "<td>z</table>", 3_000_000),
        ("<table><tr>" + "<td>cell" * 60_000 + "<tr><td colspan=60000>x<td>y" * 20_000 + "</table>", 3_000_000),
        ("<table>" + "<tr><td rowspan=9999>r<td>s" * 40_000 + "</table>", 3_000_000),
        ("shown " + "<a b " * 200_000, 10),
        ("shown " + "<div hidden>" * 80_000 + "no" + "</div>" * 80_000 + "too", 20),
    ],
)
def test_text_and_time_grow_with_the_page(page, most):
    start = time.process_time()
    text = page_text.render(page_text.build_tree(page))
    assert 5 <= len(text) <= most and time.process_time() - start < 20


def test_chain_flags_insults(spark):
    # Made-up insults: "grobwort" and "flegelwort" mark the rude texts.
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=20)) + (" grobwort, flegelwort" if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (999, None)], "id long, t string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(300)], "id long, rude int, same int")
    chain = toxicity_chain.train_chain(docs, "id", "t", labels, ["same", "rude"])
    got = {r.id: r.f for r in docs.select("id", toxicity_chain.toxicity("t", *chain).alias("f")).collect()}
    assert all(got[i].rude == (i % 4 == 0) for i in range(400)) and not got[999].rude
    assert not any(f.same for f in got.values())
    untrained = toxicity_chain.train_chain(docs, "id", "t", labels.limit(0), ["rude"])
    assert not docs.select(toxicity_chain.toxicity("t", *untrained).alias("f")).first().f.rude


def test_seldom_used_insults_count_among_many_words(spark):
    # Made-up texts with a made-up insult, "grobwort".
    common = " ".join(f"w{n}" for n in range(70_000))
    docs = spark.createDataFrame([(i, common + " grobwort" * (i % 2)) for i in range(12)], "id long, text string")
    labels = docs.select("id", (F.col("id") % 2).alias("rude"))
    vocabulary, _ = toxicity_chain.train_chain(docs, "id", "text", labels, ["rude"])
    assert len(vocabulary) == 70_001 and b"grobwort" in vocabulary


def test_threads_follow_quotations(spark):
    # Made-up messages.
    rows = [(1, 0, "Shall we meet?\nBring  tea"), (1, 1, "> Shall we meet?\n\nYes."), (1, 2, ">> shall we meet?\n> Yes.\nFine"),
            (1, 3, "> bring tea\nWhich?"), (1, 4, "> never written\nEh?"), (1, 5, None), (None, 1, "> Yes.\nNo"), (2, 0, "Yes."),
            (1, 1, "> Shall we meet?\n\nYes.")]
    table = spark.createDataFrame(rows, "c long, t long, body string").withColumn("depth", F.lit("clash"))
    got = quote_linking.link_threads(table, "c", "t", "body").collect()
    links = {(r.c, r.t): (r.body, r.parent, r.root, r.depth) for r in got}
    assert len(got) == len(rows)
    assert links == {
        (1, 0): ("Shall we meet?\nBring  tea", None, 0, 0), (1, 1): ("Yes.", 0, 0, 1), (1, 2): ("Fine", 1, 0, 2),
        (1, 3): ("Which?", 0, 0, 1), (1, 4): ("Eh?", None, 4, 0), (1, 5): (None, None, 5, 0), (None, 1): ("No", None, 1, 0),
        (2, 0): ("Yes.", None, 0, 0),
    }


def test_marked_lines_that_quote_nothing_are_kept(spark):
    # Made-up messages.
    asked, answered = "How do I install it?", "> how do I install it?\n>\nLike this:\n> npm install\n>>> x = 1\nDone"
    table = spark.createDataFrame([(1, 0, asked), (1, 1, answered), (None, 1, "> alone"), (2, 0, None)], "c long, t long, body string")
    got = {(r.c, r.t): (r.body, r.n_linked, r.unlinked) for r in quote_linking.link_threads(table, "c", "t", "body").collect()}
    assert got == {
        (1, 0): (asked, 0, ""),
        (1, 1): ("Like this:\nDone", 1, "> npm install\n>>> x = 1"),
        (None, 1): ("", 0, "> alone"),
        (2, 0): (None, 0, None),
    }


def test_messages_that_share_a_turn_keep_their_own_links(spark):
    # Made-up messages; two of them are the second of their conversation, and only one of these quotes.
    rows = [(1, 0, "Opening"), (1, 1, "> Opening\nReply"), (1, 1, "Aside"), (1, 2, "> Aside\nTo the aside"), (1, 3, "> Reply\nTo the reply")]
    table = spark.createDataFrame(rows, "c long, t long, body string")
    got = {r.body: (r.parent, r.root, r.depth) for r in quote_linking.link_threads(table, "c", "t", "body").collect()}
    assert got == {"Opening": (None, 0, 0), "Reply": (0, 0, 1), "Aside": (None, 1, 0), "To the aside": (1, 1, 1), "To the reply": (1, 0, 2)}


def test_vectors_with_very_large_components_are_scored(spark):
    rng = random.Random(6)
    rows = [(i, [rng.uniform(-1, 1) * 10 ** rng.choice([0, 0, 0, 7, 12]) for _ in range(3)]) for i in range(80)]
    rows += [(80, [1e300, 0.0, 0.0]), (81, [float("inf"), 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    got = impact_search.top_inner_products(table, "vec_id", "v", "vec_id % 4 = 0", k=5, block=30, query_block=7).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:80]}
    expected = set()
    for q in range(0, 80, 4):
        scores = {i: sum(a * b for a, b in zip(whole[q], v)) for i, v in whole.items() if i != q}
        best = sorted((-min(max(s, -(2**63)), 2**63 - 1), i) for i, s in scores.items())[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    beyond = {q for q, _, _, score in expected if abs(score) >= 2**63 - 1}
    assert {tuple(r) for r in got if r.query_id not in beyond} == {e for e in expected if e[0] not in beyond}
    assert len(got) == len(expected) and len(beyond) < 20
