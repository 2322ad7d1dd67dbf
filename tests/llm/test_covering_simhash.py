import itertools
import random

import pytest
import xxhash

from cabcarbon.llm import covering_simhash as cs
from cabcarbon.operators.linking import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, radius):
    """Smallest index reachable over pairs within the radius, by trying all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(range(len(values)), 2):
            if (values[i] ^ values[j]).bit_count() <= radius and label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "two words", "A b C", "Ünï A b c d a b c d a b c", "x " * 5000])
def test_fingerprint_equals_bitwise_count(text):
    got = cs.simhash(None if text is None else text.encode())
    assert got % (1 << 64) == slow_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_set_of_positions_escapes_some_mask(radius):
    masks = [m % (1 << 64) for m in cs.covering_masks(radius)]
    for bits in itertools.combinations(range(64), radius):
        flipped = sum(1 << b for b in bits)
        assert any(m & flipped == 0 for m in masks)


@pytest.mark.parametrize("bucket_limit", [cs.BUCKET_LIMIT, 1])
def test_links_have_the_components_of_all_close_pairs(spark, bucket_limit):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(60):
        changed = sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
        values.append(rng.choice(values) ^ changed)
    values = list(dict.fromkeys([0, (1 << 64) - 1, *values]))
    signed = [cs._signed(v) for v in values]
    nodes = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {r.node: r.component for r in connected_components(cs.near_links(nodes, 3, bucket_limit), "a", "b").collect()}
    groups = {}
    for value, label in zip(signed, slow_groups(values, 3)):
        groups.setdefault(label, []).append(value)
    expected = {v: min(g) for g in groups.values() if len(g) > 1 for v in g}
    assert got == expected


def test_groups_of_documents(spark):
    base = "the quick brown fox jumps over the lazy dog while seven wizards brew a strong potion of quartz"
    rows = [(7, base, "x"), (3, base.upper(), None), (9, "entirely other words stand here today", "x"), (5, None, "x"),
            (4, "", "x"), (9, "entirely other words stand here today", "x"), (None, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(cs.near_duplicate_groups(docs, "doc_id", "text").select("doc_id", "component_id").collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([(7, 3), (3, 3), (9, 9), (9, 9), (5, 4), (4, 4), (None, 3)], key=str)
    assert cs.near_duplicate_groups(docs.limit(0), "doc_id", "text").collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(40).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(500, 500), (None, 1)], "a long, b long"))
    got = connected_components(links, "a", "b").collect()
    assert {r.component for r in got} == {0} and len(got) == 41
