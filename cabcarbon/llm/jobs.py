"""Jobs over a folder of corpus tables, each named ``<table>.parquet``.

Every job reads whole tables and returns one row per document, query or message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm import (
    covering_simhash,
    decontamination,
    impact_search,
    language_mixture,
    likelihood,
    merkle_manifest,
    page_text,
    personal_data,
    phrase_mining,
    source_mixing,
    toxicity_chain,
    virtual_slots,
)
from cabcarbon.llm.texts import checkpointed, id_remainder, stored
from cabcarbon.session import new_work_dir

N_SHARDS = 8


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = covering_simhash.near_duplicate_groups(read_table(spark, root, "documents"), "doc_id", "text")
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie inside passages of which benchmark items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, "text", read_table(spark, root, "benchmark"), "item_id", "text")
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        decontamination.hit_words("passages").alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"),
        F.col("passages.spans").alias("spans"),
    )


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learned from the documents outside the held-out fifth."""
    held_out = F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "lang", "text")
    return likelihood.score_texts(docs, "text", "lang", ~F.col("held_out")).drop("lang")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return impact_search.top_inner_products(read_table(spark, root, "embeddings"), "vec_id", "embedding", "vec_id % 50 = 0")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page, with its layout."""
    return read_table(spark, root, "pages").select("page_id", "url", page_text.visible_text("html").alias("text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, learned from the labelled ones outside the held-out third."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    )
    model = language_mixture.learn_languages(docs.where("NOT held_out"), "text", "lang")
    found = docs.select("doc_id", "held_out", language_mixture.identify_language("text", *model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.share").alias("score"),
        F.col("found.mixture").alias("mixture"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability and flag of low quality and then of toxicity for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity_chain.train_chain(docs, "doc_id", "text", labels, ["junk", "toxic"])
    found = docs.select("doc_id", toxicity_chain.toxicity("text", *chain).alias("found"))
    return found.select("doc_id", *[F.col(f"found.{name}").alias(name) for name in ("toxic", "p_toxic", "junk", "p_junk")])


def mixed_documents(docs: DataFrame, into: str = "mixing") -> DataFrame:
    """``docs`` with how often each is taken for tempered shares of source, language and learned topic."""
    counted = source_mixing.count_words(docs.withColumn("_tokens", source_mixing.token_count("text")), "text", into="_counts")
    counted = stored(counted, "word-counts")  # splitting texts into words costs most, so it is done once
    topics = source_mixing.learn_topics(counted, "doc_id", "text", counts="_counts")
    marked = source_mixing.with_topics(counted, "text", topics, into="_topic", counts="_counts")
    attributes = {"source": F.col("source"), "language": F.col("lang"), "topic": F.col("_topic")}
    mixed = source_mixing.mix(marked, "doc_id", "text", attributes, into=into, tokens=F.col("_tokens"))
    return mixed.drop("_topic", "_tokens")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Expected and drawn number of copies of every document in a mix of sources, languages and topics."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "lang", "text")
    return mixed_documents(docs).select("doc_id", "mixing.*")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document, with near equal bytes per shard."""
    records = read_table(spark, root, "documents").select(
        "doc_id",
        virtual_slots.record_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slots.slot_of("doc_id").alias("virtual_slot"),
    )
    records = checkpointed(records)
    slot_map, rows = slot_map_by_bytes(records)
    order = ["doc_id", "text_crc32", "size"]
    return virtual_slots.place_records(records, "virtual_slot", slot_map, rows, order).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def slot_map_by_bytes(records: DataFrame) -> tuple[virtual_slots.SlotMap, list[int]]:
    """A new map for records with a ``virtual_slot`` and a ``size``, as stored, and the rows per slot."""
    spark = records.sparkSession
    sizes, rows = virtual_slots.slot_sizes(records, "virtual_slot", "size")
    store = new_work_dir(spark, "slot-map")
    virtual_slots.SlotMap.balanced(sizes, N_SHARDS).save(spark, store)
    return virtual_slots.SlotMap.load(spark, store), rows


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, path and root of every document, and whether a copy without its line breaks still leads to the root.

    Every second document, by a hash of its id, is proven from such a damaged copy; the others from themselves.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    damaged = merkle_manifest.record_digest(*columns, F.replace("text", F.lit("\n"), F.lit("")))
    leaves = read_table(spark, root, "documents").select(
        "doc_id",
        "source",
        merkle_manifest.record_digest(*columns, "text").alias("leaf"),
        F.when(id_remainder("doc_id", 2) == 0, damaged).alias("damaged"),
    )
    proven = merkle_manifest.merkle_manifest(leaves, F.col("leaf"), "source", "doc_id")
    folded = merkle_manifest.folded_root(F.coalesce("damaged", "leaf"), "merkle.path")
    return proven.select(
        "doc_id", "leaf", "merkle.subroot", "merkle.root", merkle_manifest.path_digest("merkle.path").alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of the confirmed spans, and the list of all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"), "doc_id", "text")
    confirmed = F.filter("spans", lambda span: span["confirmed"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"])), ",")

    counts = [
        F.size(F.filter(confirmed, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed(confirmed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most, with their counts."""
    docs = read_table(spark, root, "documents")
    return phrase_mining.collocations(docs, "text", F.coalesce("lang", F.lit("und")))
