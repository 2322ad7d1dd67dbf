"""Sharding by fixed virtual slots.

Every record is hashed into one of :data:`SLOTS` slots, for good.  A small map
says which shard holds each slot.  It is made from the bytes per slot, so that
shards have near equal sizes, and stored as a table with a version.  To rebalance
or to add a shard, only some of its entries are edited; records of all other
slots stay where they are.

The map and the sizes per slot have ``SLOTS`` rows whatever the number of
records; only they reach the driver.

Defined results: a null text has no bytes.  Every record counts one byte more
than its text, for its line end.  Records with the same id share a slot.  An
empty table gives an empty result and a map that deals slots out in turn.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def slot_of(doc_id: str, slots: int = SLOTS) -> Column:
    """The fixed slot of a record."""
    return F.pmod(F.xxhash64(F.col(doc_id)), F.lit(slots)).cast("int")


def record_bytes(text: str) -> Column:
    """UTF-8 bytes of the text plus one."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long")


def slot_sizes(records: DataFrame, slot: str, size: str, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of every slot."""
    sums = records.groupBy(slot).agg(F.sum(size), F.count("*")).collect()
    found = {row[0]: row for row in sums}
    return [[found[s][i] if s in found else 0 for s in range(slots)] for i in (1, 2)]


@dataclass(frozen=True)
class SlotMap:
    """The shard of every slot, and the version of this assignment."""

    version: int
    shards: tuple[int, ...]

    @classmethod
    def balanced(cls, sizes: list[int], n_shards: int) -> SlotMap:
        """First version: the largest slots go first, each to the shard with the fewest bytes so far."""
        filled = [(0, shard) for shard in range(n_shards)]
        shards = [0] * len(sizes)
        for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
            total, shards[slot] = heapq.heappop(filled)
            heapq.heappush(filled, (total + max(sizes[slot], 1), shards[slot]))
        return cls(1, tuple(shards))

    def rebalanced(self, sizes: list[int], n_shards: int, slack: float = 0.01) -> SlotMap:
        """Next version for new sizes or more shards, moving slots only out of shards that are too full.

        While the fullest shard is over the mean by more than ``slack``, it hands the
        emptiest one the slot that comes closest to halving the gap between them.
        """
        shards, totals = list(self.shards), [0] * n_shards
        held: list[list[int]] = [[] for _ in range(n_shards)]
        for slot, shard in enumerate(shards):
            totals[shard] += sizes[slot]
            held[shard].append(slot)
        while True:
            full, empty = (pick(range(n_shards), key=totals.__getitem__) for pick in (max, min))
            gap = totals[full] - totals[empty]
            fits = [slot for slot in held[full] if 0 < sizes[slot] < gap]
            if not fits or totals[full] * n_shards <= sum(totals) * (1 + slack):
                return SlotMap(self.version + 1, tuple(shards))
            slot = min(fits, key=lambda s: abs(2 * sizes[s] - gap))
            held[full].remove(slot)
            held[empty].append(slot)
            totals[full] -= sizes[slot]
            totals[empty] += sizes[slot]
            shards[slot] = empty

    def table(self, spark: SparkSession) -> DataFrame:
        """``(virtual_slot, shard)``, one row per slot."""
        return spark.createDataFrame(list(enumerate(self.shards)), "virtual_slot int, shard int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Store this version beside the earlier ones."""
        self.table(spark).coalesce(1).write.parquet(f"{path}/version={self.version}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """A stored version, by default the latest."""
        stored = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
        version = version or stored.agg(F.max("version")).first()[0]
        return cls(version, tuple(r.shard for r in stored.where(F.col("version") == version).orderBy("virtual_slot").collect()))


def place_records(records: DataFrame, slot: str, slot_map: SlotMap, rows: list[int], order: list[str]) -> DataFrame:
    """``records`` with their ``shard`` and their ``position`` in it, from 0 without gaps.

    ``rows`` are the records per slot.  The slots of a shard follow one another,
    so only the records of one slot are ever sorted together.  Earlier columns
    of these two names are replaced.
    """
    starts, filled = [], dict.fromkeys(slot_map.shards, 0)
    for s, shard in enumerate(slot_map.shards):
        starts.append((s, shard, filled[shard]))
        filled[shard] += rows[s]
    table = records.sparkSession.createDataFrame(starts, "_slot int, shard int, _start long")
    place = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    return (
        records.withColumn("_place", place)
        .drop("shard")
        .join(F.broadcast(table), F.col(slot) == F.col("_slot"))
        .withColumn("position", F.col("_start") + F.col("_place") - 1)
        .drop("_slot", "_start", "_place")
    )
