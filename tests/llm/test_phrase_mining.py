"""Phrase counts and scores against plain counting, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabcarbon.llm import phrase_mining


def plain(rows, least, inside, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for length in range(1, 5):
                for start in range(len(words) - length + 1):
                    counts[lang or "und"][tuple(words[start : start + length])] += 1
    out = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            cuts = [(int(Fraction(2_000_000 * a, n[p[:k]] + n[p[k:]])), k) for k in range(1, len(p))]
            score, k = min(cuts)
            held = any(
                len(q) > len(p) and 100 * b >= inside * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in candidates.items()
            )
            if not held:
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def texts():
    rng = random.Random(11)
    vocabulary = ["The", "of", "a", "ÄR", "är", "x\x01", "new", "york", "city", "rare", " ", "#"]
    weights = [20, 9, 7, 3, 3, 2, 2, 2, 2, 1, 1, 1]
    rows = []
    for i in range(160):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\r\n"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "fr", None])))
    return rows + [(None, "en"), ("", None), ("new york city " * 3000, "fr"), ("same line of text\n", "xx")] + [("copy of a row", "en")] * 40


@pytest.mark.parametrize("per_group, least, inside, top", [(250_000, 30, 80, 2000), (200, 5, 60, 40), (1, 2, 100, 7)])
def test_collocations_equal_plain_counting(spark, monkeypatch, per_group, least, inside, top):
    monkeypatch.setattr(phrase_mining, "SUFFIXES_PER_GROUP", per_group)
    rows = texts() if per_group > 1 else texts()[:40]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("own")).repartition(3)
    found = phrase_mining.collocations(docs, "text", F.coalesce("lang", F.lit("und")), least, inside, top)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, least, inside, top)
    assert {f.dataType.simpleString() for f in found.schema if f.name not in ("lang", "phrase")} == {"bigint"}


def test_no_words(spark):
    docs = spark.createDataFrame([(None, None), (" ?!", "en")], "text string, lang string")
    assert phrase_mining.collocations(docs, "text", F.col("lang")).count() == 0
    assert phrase_mining.collocations(docs.limit(0), "text", F.col("lang")).count() == 0


def test_parts_of_equal_words_are_the_counts():
    rng = np.random.default_rng(1)
    columns = [rng.integers(0, 4, 500), rng.integers(-1, 3, 500)]
    counts = rng.integers(1, 5, 500)
    expected = Counter()
    for a, b, n in zip(*columns, counts):
        expected[(a,)] += n
        expected[(a, b)] += n
    found = {tuple(c[p] for c in columns[:length]): n for p, length, n in phrase_mining.sorted_parts(columns, counts, 60)}
    assert found == {key: n for key, n in expected.items() if n >= 60 and key[-1] >= 0}


def test_suffixes_are_packed_in_small_portions(monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefgh", k=50)) for _ in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 200), pa.array(texts)], ["lang", "text"])
    monkeypatch.setattr(phrase_mining, "SUFFIXES_PER_GROUP", 1000)
    packed, found = list(phrase_mining._routed_suffixes({}, 64)(iter([batch]))), Counter()
    for row in pa.Table.from_batches(packed).to_pylist():
        found.update(dict(zip(row["suffixes"].split("\n"), row["counts"])))
    sizes = [sum(map(sum, b.column("counts").to_pylist())) for b in packed]
    assert sum(sizes) == 10_000 and max(sizes) < 3000
    words = [text.split() for text in texts]
    assert found == Counter(" ".join(w[i : i + 4]) for w in words for i in range(50))
