"""Near-duplicate groups from SimHash fingerprints, found with covering masks.

**Fingerprint.**  Each shingle of words is hashed to 64 bits; a fingerprint bit
is set if more than half of the shingles set it.

**Covering masks.**  For radius ``r`` every bit position gets a non-zero vector
of ``r + 1`` bits, and each of the ``2^(r+1) - 1`` tables belongs to such a
vector too.  A table's mask keeps the positions whose vector has an odd overlap
with its own.  Any ``r`` positions leave some table with an even overlap at all
of them, so two fingerprints at most ``r`` bits apart are equal under that mask
and meet in that table.  No pair within the radius is missed.

**Skew.**  Equal fingerprints count once from the start, so a group of exact
copies is one node however large it is.  Within a bucket only a spanning forest
of links is emitted, never all pairs.  Buckets of more than
:data:`BUCKET_LIMIT` different fingerprints are not gathered in one task; their
members are linked through midpoints instead (see :func:`_midpoint_links`),
which is exact as well and grows in proportion to their number.  The links of a very large
group stay spread over tasks.

Defined results: texts without words, null ones included, have fingerprint zero
and are linked like any other.  Shorter texts than one shingle are hashed as a
whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.texts import checkpointed, per_text, plain_words
from cabcarbon.operators.linking import connected_components, with_least

SHINGLE_WORDS = 3
MAX_BITS = 3
BUCKET_LIMIT = 4096
_SEED = 42


def simhash(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit number."""
    words = plain_words(text)
    if not words:
        return 0
    joined = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(s, _SEED) for s in joined]), np.uint8).reshape(-1, 8)
    set_bits = np.unpackbits(digests, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(digests)).view(">i8")[0])


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> Column:
    """SimHash fingerprint of a text column, as long."""
    return per_text(lambda: lambda raw: simhash(raw, width), "long", pa.int64())(F.col(text))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` bit positions are left out by at least one."""
    vectors = range(1, 1 << (radius + 1))
    of_bit = [1 + i % len(vectors) for i in range(64)]
    return [_signed(sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2)) for v in vectors]


def _forest(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join members within the radius into their components, one fewer than members at most."""
    links, left, reached = [], members, []
    while left.size:
        if not reached:
            reached, left = [left[0]], left[1:]
        node = reached.pop()
        near = np.bitwise_count((left ^ node).view(np.uint64)) <= radius
        if near.any():
            found, left = left[near], left[~near]
            links += [(node, other) for other in found]
            reached += list(found)
    return links


def _bucket_links(radius: int):
    """Function for ``mapInArrow`` over rows ``(table, key, fingerprint)`` sorted by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0), np.int64)

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            pairs = [p for bucket in np.split(rows[2], starts) for p in _forest(bucket, radius)]
            ends = np.array(pairs, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

        for batch in batches:
            rows = np.hstack([kept, np.array([c.to_numpy() for c in batch.columns], np.int64).reshape(3, -1)])
            open_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
            kept = rows[:, open_bucket]
            yield linked(rows[:, ~open_bucket])
        yield linked(kept)

    return run


def _midpoint_links(crowded: DataFrame, radius: int) -> DataFrame:
    """Links among many fingerprints without comparing them in pairs.

    Two fingerprints within the radius have a midpoint at most ``radius // 2``
    bits from one and ``radius - radius // 2`` from the other.  Around every
    midpoint, all that lie in reach are within the radius of its nearest
    ones, so each is linked to the smallest of those.
    """

    def moved(most: int) -> DataFrame:
        flips = [_signed(sum(1 << i for i in bits)) for n in range(most + 1) for bits in combinations(range(64), n)]
        step = F.explode(F.from_json(F.lit(str(flips)), "array<bigint>"))
        return crowded.select("fingerprint", step.alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")
        )

    hubs = moved(radius // 2).groupBy("midpoint").agg(F.min("fingerprint").alias("b"))
    return moved(radius - radius // 2).join(hubs, "midpoint").select(F.col("fingerprint").alias("a"), "b").distinct()


def near_links(fingerprints: DataFrame, radius: int = MAX_BITS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs within ``radius`` bits.

    ``fingerprints`` has one column, ``fingerprint``, without repeats.
    """
    keys = [F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
            for t, m in enumerate(covering_masks(radius))]
    entries = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("b")).select("b.*", "fingerprint")
    shared = entries.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1")
    met = checkpointed(entries.join(shared, ["table", "key"]))
    links = (
        met.where(F.col("members") <= bucket_limit)
        .select(F.col("table").cast("long").alias("table"), "key", "fingerprint")
        .repartition("table", "key")
        .sortWithinPartitions("table", "key")
        .mapInArrow(_bucket_links(radius), "a long, b long")
    )
    crowded = met.where(F.col("members") > bucket_limit).select("fingerprint").distinct()
    return links if crowded.isEmpty() else links.union(_midpoint_links(checkpointed(crowded), radius))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str, text: str, width: int = SHINGLE_WORDS, radius: int = MAX_BITS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that a document reaches over any
    number of links, itself included.  Null ids take part in linking but name
    no component.
    """
    marked = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, width).alias("fingerprint")))
    nodes = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    parts = connected_components(near_links(nodes.select("fingerprint"), radius, bucket_limit), "a", "b")
    parts = checkpointed(parts.join(nodes.withColumnRenamed("fingerprint", "node"), "node"))
    joined = with_least(parts, "component", "first_id", "component_id", parts.count())
    joined = joined.select(F.col("node").alias("fingerprint"), "component_id")
    named = nodes.join(joined, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return marked.join(checkpointed(named), "fingerprint").select("doc_id", "fingerprint", "component_id")
