"""Whole jobs over small made-up tables with nulls and repeated rows, against plain versions."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from cabcarbon.llm import jobs

WORDS = "one two Three four five SIX seven éight nine ten eleven twelve".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    texts = [None, "", " \n", "One", "one\ttwo", "Three four five", "x" * 40_000]
    base = [" ".join(rng.choices(WORDS, k=120)) for _ in range(12)]
    texts += base + base[:4] + [t + " tail" for t in base[:6]] + [" ".join(rng.choices(WORDS[:4], k=25)) for _ in range(20)]
    docs = [(i * 3, text) for i, text in enumerate(texts)]
    items = [(7, " ".join(base[0].split()[5:30])), (12, "Three, FOUR five"), (3, None), (5, "..."), (12, base[3]), (100, "not there")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_comparing_all_fingerprints(spark, corpus):
    folder, docs, _ = corpus
    prints = {doc_id: fingerprint(text) for doc_id, text in docs}
    component = {doc_id: doc_id for doc_id in prints}
    for _ in docs:
        for a in prints:
            near = [component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
            component[a] = min(near)
    found = jobs.near_duplicates(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert {tuple(r) for r in found} == {(d, f"{p:016x}", component[d]) for d, p in prints.items()}
    assert len(found) == len(docs) and len(set(component.values())) < len(docs)


def test_benchmark_overlap_equals_looking_everywhere(spark, corpus):
    folder, docs, items = corpus

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    expected = set()
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            asked = words(item)
            size = min(10, len(asked))
            windows = {tuple(asked[i : i + size]) for i in range(len(asked) - size + 1)} if asked else set()
            for start in range(len(own) - size + 1):
                if tuple(own[start : start + size]) in windows:
                    hit |= set(range(start, start + size))
                    ids.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        expected.add((doc_id, len(own), len(hit), len(ids), digest, bool(hit)))
    found = jobs.benchmark_overlap(spark, folder)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert {tuple(r) for r in found.select(columns).collect()} == expected
    assert len({e[4] for e in expected}) > 2


def test_shards_hold_all_documents_in_near_equal_parts(spark, corpus):
    folder, docs, _ = corpus
    found = jobs.shard_assignment(spark, folder).collect()
    size = {doc_id: len((text or "").encode()) + 1 for doc_id, text in docs}
    checksum = {doc_id: zlib.crc32((text or "").encode()) for doc_id, text in docs}
    assert {(r.doc_id, r["size"], r.text_crc32, r.law, r.grown_shard) for r in found} == {
        (d, size[d], checksum[d], "bytes", None) for d in size
    }
    places = Counter((r.shard, r.slot) for r in found)
    in_shard = Counter(r.shard for r in found)
    assert set(places) == {(shard, slot) for shard, n in in_shard.items() for slot in range(n)} and set(in_shard) <= set(range(8))
    filled = sorted(sum(r["size"] for r in found if r.shard == shard) for shard in range(8))
    assert filled[-1] == 40_001 and filled[-2] - filled[0] < 1000  # one text is longer than any fair share
