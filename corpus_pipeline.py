"""Corpus preparation: from raw documents to balanced, clean and sharded training text.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)`` and
returns the documents it keeps, with their columns unchanged; the last one adds where
each document goes.  :func:`run` stores every stage's result as Parquet in the shared
checkpoint folder and reads it again, so a lost executor repeats one stage at most.

Null texts and texts without letters have no language and go in the first stage.  A null
``doc_id`` cannot name the document of a group that stays, so such rows are not removed as
near duplicates.  Rows that share a ``doc_id`` are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm import covering_simhash, decontamination, jobs, language_mixture, virtual_slots
from cabcarbon.session import new_work_dir

#: A document stays if its main language has at least this share of it.
MAIN_LANGUAGE_SHARE = 0.5


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language, and set ``lang`` to the one found."""
    model = language_mixture.learn_languages(docs, "text", "lang")
    found = docs.withColumn("_found", language_mixture.identify_language("text", *model))
    known = found.where(F.col("_found.share") >= MAIN_LANGUAGE_SHARE)
    return known.withColumn("lang", F.col("_found.language")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and of repeated rows one."""
    groups = covering_simhash.near_duplicate_groups(docs, "doc_id", "text")
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    first = groups.where("doc_id = component_id").select("doc_id", F.col("fingerprint").alias("_fingerprint"))
    shared = docs.join(repeated, "doc_id", "left_semi").withColumn("_fingerprint", covering_simhash.fingerprint("text"))
    once = shared.join(first, ["doc_id", "_fingerprint"], "left_semi").dropDuplicates(["doc_id", "_fingerprint"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    found = decontamination.find_benchmark_passages(docs, "text", benchmark, "item_id", "text", into="_passages")
    return found.where(F.size("_passages.spans") == 0).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources, languages and topics come closer to equal shares of the tokens.

    Documents of rare kinds are repeated, and a few of common kinds are left out.
    """
    mixed = jobs.mixed_documents(docs, into="_mixing")
    copies = F.explode(F.array_repeat(F.lit(1), F.col("_mixing.copies").cast("int"))).alias("_copy")
    return mixed.select(*docs.columns, copies).drop("_copy")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's ``virtual_slot`` and ``shard``; shards have near equal bytes."""
    docs = docs.drop("virtual_slot", "shard")
    placed = docs.withColumn("virtual_slot", virtual_slots.slot_of("doc_id"))
    sized = placed.select("virtual_slot", virtual_slots.record_bytes("text").alias("size"))
    slot_map, _ = jobs.slot_map_by_bytes(sized)
    return placed.join(F.broadcast(slot_map.table(spark)), "virtual_slot").select(*docs.columns, "virtual_slot", "shard")


STAGES = [
    ("language ID", keep_known_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, folder = jobs.read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
