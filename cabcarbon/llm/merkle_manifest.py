"""Merkle manifest of a dataset: one hash proves every record, and a short path proves a single one.

The records of each group, in order, are the leaves of a tree.  At every level three
consecutive nodes become the hash of their joined digests, until one node is left, the
group's subroot.  The subroots, ordered by group, form the tree that ends in the root.

Window functions do the folding.  A node keeps the place of its first leaf, so at level ``l``
its siblings are always ``3 ** l`` and ``2 * 3 ** l`` rows away: lag and lead columns with fixed
offsets supply them, the node's slot in its run masks those of other runs, and the row of the
first child hashes the parent.  One shuffle spreads aligned blocks of ``3 ** LEVELS`` nodes and
serves that many levels; the next shuffle takes only one row per block.  So no task ever holds a
whole group, however many records it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.texts import checkpointed, stored

FANOUT = 3
#: Levels folded per shuffle; a block has ``FANOUT ** LEVELS`` neighbouring nodes.
LEVELS = 6
BLOCK = FANOUT**LEVELS


def record_digest(*values: Column | str) -> Column:
    """SHA-256 over values that are framed by their length, so that no two records look alike.

    Each value counts as its UTF-8 byte count, a colon and the value; null counts as ``-``.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf digest leads to along a path; equal to the manifest's root if nothing changed."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column | str) -> Column:
    """SHA-256 over all siblings of a path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Give every row its ``place`` in its group, the group's ``width`` and an ordered number, ``tree``.

    Rows are range-partitioned by group and order, so a large group spreads over many
    tasks; only the row counts per group and task are summed up.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The id counts up within a partition, and its upper bits number the partition.
    rows = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "merkle").withColumn("part", F.shiftright("row", 33))
    everywhere = Window.partitionBy(group)
    earlier = everywhere.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.select(
        F.col(group).alias("_group"),
        F.col("part").alias("_part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(everywhere).alias("width"),
        F.min("first").over(everywhere).alias("tree"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part"))
    placed = rows.join(parts, same).withColumn("place", F.col("row") + F.col("shift"))
    return placed.drop(group, "order", "row", "part", "_group", "_part", "shift")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Fold :data:`LEVELS` levels: adds each level's siblings, and ``top`` on the first row of each block."""
    near = Window.partitionBy("tree", "block").orderBy("place")
    rows = nodes.withColumns({"block": F.expr(f"place div {BLOCK}"), "top": F.col("digest")})
    for level in range(LEVELS):
        stride = FANOUT**level
        slot = F.expr(f"place div {stride} % {FANOUT}")
        unfinished = F.col("top").isNotNull() & (F.col("width") > stride)
        before = [F.when(slot >= i, F.lag("top", i * stride).over(near)) for i in reversed(range(1, FANOUT))]
        after = [F.when(slot < FANOUT - i, F.lead("top", i * stride).over(near)) for i in range(1, FANOUT)]
        siblings = F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))
        rows = rows.withColumn(f"step{level}", F.when(unfinished, siblings))
        parent = F.when(unfinished, F.sha2(F.concat("top", f"step{level}.right"), 256)).otherwise(F.col("top"))
        rows = rows.withColumn("top", F.when(slot == 0, parent))
    return rows


def _tiers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The folded levels, one frame per shuffle, and the last node of every tree."""
    widest = nodes.agg(F.max("width")).first()[0] or 0
    tiers = []
    while True:
        tiers.append(_climbed(nodes))
        tops = tiers[-1].where("top IS NOT NULL")
        nodes = checkpointed(
            tops.select("tree", F.col("block").alias("place"), F.expr(f"ceil(width / {BLOCK})").alias("width"),
                        F.col("top").alias("digest"))
        )
        widest = -(-widest // BLOCK)
        if widest <= 1:
            return tiers, nodes


def _with_paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first tier with their path, continued by the path of the tree's last node in ``above``."""
    for tier in reversed(tiers):
        # The first row of a node comes before its other rows, so the last siblings seen are those of the node.
        so_far = Window.partitionBy("tree", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
        steps = F.array(*[F.last(f"step{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)])
        own = tier.withColumn("steps", steps).drop("top", *[f"step{level}" for level in range(LEVELS)])
        upper = above.select("tree", F.col("place").alias("block"), F.struct("path", "subroot", "root").alias("upper"))
        path = F.concat(F.filter("steps", lambda step: step.isNotNull()), F.col("upper.path"))
        above = own.join(upper, ["tree", "block"]).select("*", path.alias("path"), "upper.subroot", "upper.root")
        above = above.drop("steps", "upper", "block")
    return above


def merkle_manifest(records: DataFrame, leaf: Column, group: str, order: str, into: str = "merkle") -> DataFrame:
    """Add to every record its leaf digest, its path of siblings, its group's subroot and the root.

    ``leaf`` is the digest of a record, such as :func:`record_digest`.  ``into`` becomes a struct of
    ``leaf``, ``path``, ``subroot`` and ``root``; a column of that name is replaced.  All columns of the
    records are shuffled, so leave out long texts once the leaf column is made.

    Null groups form one group, the first; null order values come first.  Records with the same
    order value are ordered by their digest, and equal ones are leaves of their own.  A group of one
    record has its leaf as subroot.  An empty table gives an empty result.
    """
    kept = [F.col(f"`{c}`") for c in records.columns if c != into]
    leaves = records.select(
        F.struct(*kept).alias("record"), leaf.alias("digest"), F.col(group).alias("group"), F.col(order).alias("order")
    )
    tiers, subroots = _tiers(_numbered(leaves, "group", ["order", "digest"]))
    forest = subroots.select("digest", F.lit(0).alias("group"), F.col("tree").alias("order"), F.col("tree").alias("member"))
    upper_tiers, roots = _tiers(_numbered(forest, "group", ["order"]))
    no_steps = F.expr("CAST(array() AS array<struct<left: string, right: string>>)")
    above = roots.select("tree", "place", no_steps.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = _with_paths(upper_tiers, above).select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root"
    )
    proven = _with_paths(tiers, above)
    return proven.select("record.*", F.struct(F.col("digest").alias("leaf"), "path", "subroot", "root").alias(into))
