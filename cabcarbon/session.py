"""Session helpers: where jobs keep tables and checkpoints, and settings for large inputs.

Jobs that store layers or cut lineage write below the shared folder named
by ``spark.checkpoint.dir``.  On a cluster this is a shared file system or
object store that every executor can reach, so a written table survives
the loss of any executor.  A machine-local folder is made only for a
session whose executors run inside the driver's own process.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Above this many reduce tasks the blocks of one shuffle become too small to fetch well.
MAX_SHUFFLE_PARTITIONS = 20_000


class MissingCheckpointDir(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, made ready for ``DataFrame.checkpoint()``.

    Read from ``spark.checkpoint.dir``, then from the context.  If neither is
    set, a local session gets a new temporary folder; on a cluster this raises
    :class:`MissingCheckpointDir`, because executors would not share such a folder.
    """
    context = spark.sparkContext
    active = context.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or active
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise MissingCheckpointDir(
                "Set spark.checkpoint.dir to a folder that all executors share before running jobs that store tables"
            )
        root = tempfile.mkdtemp(prefix="cabcarbon-")
    if not active:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/cabcarbon/{name}-{uuid.uuid4().hex[:12]}"


def configure_for_scale(
    spark: SparkSession,
    input_bytes: int,
    kept_share: float = 0.25,
    target_partition_bytes: int = 512 * 1024 * 1024,
    max_split_bytes: int = 512 * 1024 * 1024,
) -> dict[str, str]:
    """Size shuffles and scan splits for an input of ``input_bytes`` and turn on adaptive execution.

    Only pruned columns are shuffled: ``kept_share`` of the input's bytes.  The
    partition count is that volume over ``target_partition_bytes``, between 200
    and :data:`MAX_SHUFFLE_PARTITIONS`; adaptive execution then coalesces small
    shuffles and splits skewed partitions.  Returns the settings applied.
    """
    wanted = -(-int(input_bytes * kept_share) // int(target_partition_bytes))
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(200, wanted))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
