"""The stages of corpus preparation on a small table with odd rows, all made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabcarbon.llm import source_mixing

WORDS = {
    "en": "the quick answer is that they were there with others and would have gone home before night".split(),
    "de": "der schnelle Weg ist nicht immer auch richtige aber wir gehen ihn doch jeden Tag wieder".split(),
}
PASSAGE = "which of these seven planets has the shortest day and the longest year"
SCHEMA = "doc_id long, text string, lang string, source string, shard string, count int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("q1", PASSAGE), ("q2", None), (None, "")], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    documents(spark).write.parquet(f"{path}/documents.parquet")
    return path


def rows():
    rng = random.Random(6)
    plain = [(i, " ".join(rng.choices(WORDS[lang], k=60)), lang, "web", "own", i) for i, lang in enumerate(["en", "de"] * 15)]
    odd = [
        (100, None, None, None, None, None), (101, "", "en", "web", "own", 1), (102, "12 - 34", "de", None, "own", 1),
        (103, plain[3][1], None, None, None, 1), (104, plain[3][1].upper(), "de", "web", "own", 1), plain[4],
        (2, plain[5][1], "de", "web", "own", 1), (None, plain[6][1], "en", "web", "own", 1),
        (105, f"{plain[8][1]} {PASSAGE}?", "en", "web", "own", 1), (106, " ".join(WORDS["en"] * 20_000), "en", "book", "own", 1),
    ]
    return plain, odd


def documents(spark):
    plain, odd = rows()
    return spark.createDataFrame(plain + odd, SCHEMA)


def test_documents_without_language_go(spark, folder):
    kept = corpus_pipeline.keep_known_language(spark, documents(spark), folder)
    assert kept.columns == documents(spark).columns
    plain, odd = rows()
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r[0]) for r in plain + odd[3:])
    assert {r.lang for r in kept.where("doc_id = 103").collect()} == {"de"}


def test_one_document_of_each_group_stays(spark, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark), folder).collect()
    named = [r for r in kept if r.doc_id is not None]
    assert len(kept) == len(named) + 1
    plain, odd = rows()
    # 100, 101 hold no words; 103 and 104 are copies of 3; the second row of id 2 is the first of the group of 5.
    expected = [r[0] for r in plain if r[0] != 5] + [2, 100, 102, 105, 106]
    assert sorted(r.doc_id for r in named) == sorted(expected)
    assert {r.text for r in named} >= {r[1] for r in plain}


def test_documents_with_benchmark_passages_go(spark, folder):
    kept = corpus_pipeline.drop_benchmark_passages(spark, documents(spark), folder).collect()
    plain, odd = rows()
    assert len(kept) == len(plain + odd) - 1 and 105 not in {r.doc_id for r in kept}


def test_mixing_keeps_whole_rows(spark, folder):
    kept = [tuple(r) for r in corpus_pipeline.mix_sources(spark, documents(spark), folder).collect()]
    assert 0 < len(kept) and set(kept) <= {tuple(r) for r in documents(spark).collect()}


def test_every_document_gets_a_shard(spark, folder):
    placed = corpus_pipeline.assign_shards(spark, documents(spark), folder)
    assert placed.columns == ["doc_id", "text", "lang", "source", "count", "virtual_slot", "shard"]
    assert placed.count() == documents(spark).count() and {r.shard for r in placed.collect()} <= set(range(8))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, folder, stage):
    assert stage(spark, documents(spark).limit(0), folder).collect() == []


def test_whole_run(spark, folder):
    result = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in result}
    assert ids and not ids & {5, 100, 101, 102, 103, 104, 105}


def test_mixing_learns_topics_from_every_document(spark, monkeypatch):
    learned, learn = [], source_mixing.learn_topics
    monkeypatch.setattr(source_mixing, "learn_topics", lambda *args, **named: learned.append(learn(*args, **named)) or learned[-1])
    texts = F.concat_ws(" ", F.col("id") % 7, F.col("id") % 11, F.lit("word")).alias("text")
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.lit("web").alias("source"), F.lit("en").alias("lang"), texts)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert [model.stages[0].numDocs for model in learned] == [21_000]
