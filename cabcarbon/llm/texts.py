"""Shared ground of the text operators: byte words, row-wise Arrow functions, hold-out splits, checkpoints.

Texts are handled as UTF-8 bytes.  ``bytes.lower`` changes only A-Z and
``bytes.split`` cuts only at ASCII white space, so both leave every other
character as it is, whatever its script.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.session import checkpoint_root, new_work_dir


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each string of an Arrow column."""
    wide = pa.types.is_large_string(column.type)
    return column.cast(pa.large_binary() if wide else pa.binary()).to_pylist()


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space; none for null."""
    return text.lower().split() if text else []


def per_text(prepare: Callable[[], Callable], spark_type: str, arrow_type: pa.DataType):
    """A column function that maps each text, as bytes or None, to one value.

    ``prepare`` runs once per task and returns the function for a single text,
    so indexes are built once per task.  The result is marked as not
    deterministic, which keeps Spark from evaluating it again in a filter.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        value_of = prepare()
        for column in columns:
            yield pa.array([value_of(text) for text in text_bytes(column)], arrow_type)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, spark_type).asNondeterministic()


def id_remainder(column: str, modulus: int) -> Column:
    """``crc32`` of the id written as text, modulo ``modulus``; a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from those files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`checkpointed`, as a Parquet table: smaller, and read by column."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
