"""Exact nearest vectors by integer inner product, from an impact-ordered index.

Vectors are turned into integers, ``floor(scale * x)``, and dealt into blocks.  The
index of a block has a posting segment per dimension and quantised value, holding
the vectors with that value there.  For a query, every segment has an upper bound on
what it can add.  Segments are processed from the highest bound down and their
bounds summed per vector.  The vectors that lead so far are scored exactly, which
gives a score to beat.  Processing stops once at most a few vectors could still
reach it, which the sums and the next bound prove; only those are scored exactly.
If that proof never comes, all segments are processed, so results are always exact.

Blocks of vectors meet blocks of queries, each pair in a task of its own, and only the
best few of each query leave a task.  No task holds more than two blocks.

Vectors with very large components are few.  They stay out of the index and are scored against every query
in whole numbers of any length, and so are all vectors if the query is one of them.

Defined results: vectors that are null, empty, or hold a null or non-finite component take no part, nor
do those with a component of 2 ** 62 or more after scaling.  A score beyond 64 bits is given as the nearest 64-bit number.  If an id repeats, its smallest vector stands for it.
Vectors of different lengths are not compared.  Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.texts import stored

BLOCK = 8192
QUERY_BLOCK = 1024
LEVELS = 16
_STEPS = (0.5, 0.25, 0.0, -0.25, -np.inf)
_FEW = 64
#: Products of smaller components can be summed in 64 bits.
_WIDE = 2**28


class ImpactIndex:
    """Posting segments of a block of integer vectors, one row each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.quantum = max(1, -(-int(vectors.max() - vectors.min() + 1) // LEVELS))
        levels = (vectors - vectors.min()) // self.quantum
        dims = np.arange(vectors.shape[1])
        segments = (levels + dims * LEVELS).ravel()  # one number per dimension and level
        order = np.argsort(segments, kind="stable")
        self.postings = order // len(dims)
        self.starts = np.searchsorted(segments[order], np.arange(len(dims) * LEVELS + 1))
        self.lowest = vectors.min() + np.arange(LEVELS) * self.quantum

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than ``own_id``, best first."""
        ends = query[:, None] * np.stack([self.lowest, self.lowest + self.quantum - 1])[:, None, :]
        bounds = ends.max(axis=0).ravel()
        order = np.argsort(-bounds, kind="stable")
        ranked, highest = bounds[order], max(int(bounds.max()), 1)
        sums, left = np.zeros(len(self.ids)), np.full(len(self.ids), len(query))
        done, possible = 0, np.arange(len(self.ids))
        for step in _STEPS:
            stop = int(np.searchsorted(-ranked, -step * highest, side="right"))
            sizes = [self.starts[s + 1] - self.starts[s] for s in order[done:stop]]
            if sum(sizes):
                rows = np.concatenate([self.postings[self.starts[s] : self.starts[s + 1]] for s in order[done:stop]])
                sums += np.bincount(rows, np.repeat(ranked[done:stop], sizes), len(sums))
                left -= np.bincount(rows, minlength=len(sums))
            done = stop
            leaders = np.argpartition(-sums, k)[: k + 1] if len(sums) > k + 1 else possible
            scores = np.sort((self.vectors[leaders] @ query)[self.ids[leaders] != own_id])
            if len(scores) < k:
                continue
            reach = sums + left * (ranked[done] if done < len(ranked) else 0)
            possible = np.flatnonzero(reach >= scores[-k])
            if len(possible) <= _FEW:
                break
        possible = possible[self.ids[possible] != own_id]
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]


class _Block:
    """An index of the usual vectors of a block, and the few with very large components apart."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        wide = _is_wide(vectors)
        self.ids, self.vectors = ids, vectors
        self.index = ImpactIndex(ids[~wide], vectors[~wide]) if not wide.all() else None
        self.wide = np.flatnonzero(wide)

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(id, score)``, best first."""
        exact, found = self.wide, []
        if _is_wide(query[None])[0]:
            exact = np.arange(len(self.ids))
        elif self.index:
            found = list(zip(*self.index.search(query, own_id, k)))
        if len(exact):
            scores = self.vectors[exact].astype(object) @ query.astype(object)
            found += [(i, score) for i, score in zip(self.ids[exact], scores) if i != own_id]
            found.sort(key=lambda pair: (-pair[1], pair[0]))
        return [(i, min(max(int(score), -(2**63)), 2**63 - 1)) for i, score in found[:k]]


def _is_wide(vectors: np.ndarray) -> np.ndarray:
    return (np.abs(vectors) >= _WIDE).any(axis=1)


def _search_blocks(k: int):
    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and queries.num_rows:
            ids, vectors = _matrix(block)
            vectors = _Block(ids, vectors)
            for query_id, query in zip(*_matrix(queries)):
                found += [(query_id, *best) for best in vectors.search(query, query_id, k)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])

    run.__annotations__ = {"block": pa.Table, "queries": pa.Table, "return": pa.Table}
    return run


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)


def integer_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with whole-number components, without the rows that take no part."""
    values = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < 2.0**62, F.lit(False)))
    usable = rows.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & fits)
    return usable.select(F.col(vec_id).alias("vec_id"), values.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_inner_products(
    rows: DataFrame, vec_id: str, vector: str, is_query: str, k: int = 5, scale: int = 256,
    block: int = BLOCK, query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other vectors for every vector where ``is_query`` holds.

    ``is_query`` is an SQL condition on the column ``vec_id``.
    """
    vectors = stored(integer_vectors(rows, vec_id, vector, scale), "integer-vectors")
    queries = vectors.where(is_query)
    n_blocks, n_query_blocks = vectors.count() // block + 1, queries.count() // query_block + 1

    def dealt(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row once per block of the other side."""
        return side.select(
            "*",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other),
        ).groupBy("length", "b", "q")

    found = dealt(vectors, "b", n_blocks, "q", n_query_blocks).cogroup(dealt(queries, "q", n_query_blocks, "b", n_blocks))
    best = found.applyInArrow(_search_blocks(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
