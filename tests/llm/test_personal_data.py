"""Personal data in made-up texts: strict spans against Python's own matches, added spans against planted ones."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cabcarbon.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": lambda: True,
                "ip": lambda: all(int(part) < 256 for part in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }
            if fits[kind]():
                out.append((kind, m.start(), m.end()))
    return out


def test_confirmed_spans_equal_plain_matches(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        None, "", "nothing here", "a@b.com_x@y.de a@b @c.d é.x@y.zz, a@b.c.", "1.2.3.4.5.6.7.8 256.1.1.1 007.1.1.255 1.2.3",
        "+1+49 (89) 123-456 +1 +123456789012345678 + 1 2 3 4 5 6 7 8 9", "𝄞 4111 1111-1111 1111, 4111111111111112 4111  1111",
        "7" * 30_000, "x" * 30_000 + "@" + "y.y" * 5_000, "1 " * 20_000 + "+1 " + "(" * 9_000,
    ]  # made up for the test
    texts += ["".join(rng.choice("12340 .-+@a(é") for _ in range(400)) for _ in range(120)]
    rows = [(i % 125, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_personal_data(spark, str(tmp_path)).collect()
    got = sorted((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in found)
    expected = []
    for doc_id, text in rows:
        spans = strict_spans(text)
        listed = ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in spans)
        counts = [sum(kind == k for k, _, _ in spans) for kind in PATTERNS]
        expected.append((doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest()))
    assert got == sorted(expected)


def test_lookalikes_of_confirmed_spans_are_added_and_other_numbers_are_not(spark):
    rng = random.Random(4)
    number = lambda: f"{rng.randint(200, 999)} {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"please call +{number()} soon" for _ in range(600)]  # made-up numbers
    texts += [f"please call {number()} soon" for _ in range(12)]
    texts += [f"part {rng.randint(1000, 9999)}/{rng.randint(1000, 9999)}/{rng.randint(10, 99)} in stock" for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, spans string")
    found = personal_data.find_personal_data(docs, "id", "spans")
    assert found.columns == ["id", "spans"]
    rows = {r.id: r.spans for r in found.collect()}
    assert all(len(rows[i]) == 1 and rows[i][0].confirmed for i in range(600))
    added = [rows[i][0] for i in range(600, 612) if rows[i]]
    assert len(added) >= 10 and all(s.kind == "phone" and not s.confirmed and (s.start, s.stop) == (12, 24) for s in added)
    assert not any(rows[i] for i in range(612, len(texts)))


def test_empty_table_and_redaction(spark):
    docs = spark.createDataFrame([(1, "é a@b.cd or 1.2.3.4, +1.2.3.4.5678"), (2, None), (None, "x")], "id long, body string")
    assert personal_data.find_personal_data(docs.limit(0), "id", "body").count() == 0
    found = personal_data.find_personal_data(docs, "id", "body")
    clean = docs.join(found, "id").select("id", personal_data.redacted("body", "spans").alias("clean"))
    assert {r.id: r.clean for r in clean.collect()} == {1: "é [email] or [ip], [phone]", 2: None}
    assert found.where(F.size("spans") == 0).count() == 2
