"""Connected components of a link table, by alternating star contraction.

Every round replaces links by links to smaller neighbours, first from all
neighbours of a node, then from its smaller ones.  The number of links never
grows, and the rounds needed grow with the logarithm of the graph's size.  Links
and labels never reach the driver.

A node may hold a large share of all links.  Its minimum is combined before the shuffle.  If
it has more than :data:`BUSY_ROWS` links, it is broadcast with its minimum, so its links stay in the tasks
that they are in; smaller graphs have no such node and are joined without looking for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.session import checkpoint_root

#: A key with more rows than this is busy.
BUSY_ROWS = 1_000_000
#: A busy key also holds more than one in so many rows, so there are fewer busy keys than this.
MAX_BUSY_KEYS = 10_000


def with_least(rows: DataFrame, key: str, value: str, name: str, at_most: int, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """``rows`` with the smallest ``value`` of their ``key`` as ``name``.

    ``at_most`` is a number that the rows do not exceed.
    """
    busy_rows = max(busy_rows, at_most // MAX_BUSY_KEYS)
    least = rows.groupBy(key).agg(F.min(value).alias(name), F.count("*").alias("n"))
    if at_most <= busy_rows:
        return rows.join(least.drop("n"), key)
    least = least.checkpoint()
    busy = F.broadcast(least.where(F.col("n") > busy_rows).drop("n"))
    usual = rows.join(busy, key, "left_anti").join(least.drop("n"), key)
    return rows.join(busy, key).unionByName(usual)


def _stars(links: DataFrame, count: int, busy_rows: int) -> DataFrame:
    """One round over ``count`` links ``(high, low)`` with ``high > low``."""
    neighbours = links.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    large = (
        with_least(neighbours, "node", "other", "least", 2 * count, busy_rows)
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )
    if count > busy_rows:
        large = large.checkpoint()  # read several times below
    small = with_least(large, "high", "low", "lowest", count, busy_rows)
    return small.selectExpr("stack(2, high, lowest, low, lowest) AS (high, low)").where("high != low").distinct()


def connected_components(links: DataFrame, a: str, b: str, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    Links may repeat, run both ways or join a node to itself.  Nodes without a
    link to another node, and links with a null end, have no row.
    """
    checkpoint_root(links.sparkSession)
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = ends.distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or state[0] == 0:
            break
        seen, links = state, _stars(links, state[0], busy_rows).checkpoint()
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select("low", "low").distinct())
