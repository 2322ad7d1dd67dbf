"""The manifest against a plain recursive tree, on small made-up documents."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from cabcarbon.llm import jobs, merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COLUMNS = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(nodes):
    """The root of some nodes, and for each the ``(left, right)`` siblings up to it."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, groups = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for slot in range(len(run)):
                for i in members[start + slot]:
                    paths[i].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            parents.append(digest(*run))
            groups.append(sum(members[start : start + 3], []))
        nodes, members = parents, groups
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for group in groups.values():
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r)))
    trees = [tree([leaf_of(*r) for r in groups[s]]) for s in order]
    root, upper = tree([t[0] for t in trees])
    out = []
    for source, (subroot, paths), above in zip(order, trees, upper):
        for row, path in zip(groups[source], paths):
            doc_id, text, *rest = row
            if doc_id is not None and text is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = leaf_of(doc_id, text, *rest)
            for left, right in path + above:
                folded = digest(left, folded, right)
            proof = digest(*[left + right for left, right in path + above])
            out.append((doc_id, leaf_of(*row), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def documents(n_hot):
    rng = random.Random(5)
    rows = [(i * 7 % 10007, f"Zeile {i}\nä {rng.random()}", "de", "hot", i) for i in range(n_hot)]
    rows += [(20000 + i, None if i % 5 == 0 else "\n" * (i % 4), None, f"s{i % 4}é", None) for i in range(23)]
    rows += [(30000, "alone", "en", "z", 5), (30001, "", "en", None, 0), (30002, "x\n" * 50_000, "en", None, 2)]
    return rows + [(30003, "twice", "en", "r", 5)] * 4 + [(30003, "other text, same id", "en", "r", 5)]


@pytest.mark.parametrize("n_hot", [0, 1, 3, 9, 10, 730, 2200])
def test_manifest_equals_a_plain_tree(spark, tmp_path, n_hot):
    rows = documents(n_hot)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_manifest(spark, str(tmp_path))
    assert found.columns == COLUMNS
    assert sorted([tuple(r) for r in found.collect()], key=str) == expected(rows)


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", "p"), (None, None, None)], "root long, merkle string, tree string")
    leaf = merkle_manifest.record_digest("root", "tree")
    proven = merkle_manifest.merkle_manifest(docs, leaf, "tree", "root")
    assert proven.columns == ["root", "tree", "merkle"]
    assert proven.where(merkle_manifest.folded_root("merkle.leaf", "merkle.path") == F.col("merkle.root")).count() == 2
    assert merkle_manifest.merkle_manifest(docs.limit(0), leaf, "tree", "root").count() == 0
