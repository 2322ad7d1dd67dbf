"""Mixing a corpus to target shares of sources, languages and topics.

Iterative proportional fitting rakes the token weights of the cells
``source x language x topic``: each pass scales the cells to the target share of
one attribute after another, until all of them hold.  The ratio of a cell's fitted weight
to its tokens says how often its documents should occur in the mix, scaled so that the
mix has ``size`` times the tokens of the corpus.  A document with an expected count of 2.3 is taken twice and
drawn once more with probability 0.3.  So a rare cell is repeated, and never thins out the others.
In expectation the tokens of the mix meet every target.

Topics are learned from all texts: documents are clustered by their telling words.

Only built-in functions run here.  Tokens are summed per cell before any
shuffle, so a source that holds a third of all rows costs no more than others.
The fitting works on the cell table alone.  Up to ``CELLS_IN_ONE_TASK`` cells it
runs in one task without shuffles; beyond that the same windows are shuffled.

Defined results: null attributes form a value of their own; null texts have no
tokens and are drawn like the rest of their cell; documents of a cell without tokens
are taken once.  The draw depends only on the id, the text and the seed, so
repeated rows share one fate and a rerun gives the same sample.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.texts import checkpointed

CELLS_IN_ONE_TASK = 200_000
#: How far a target share may move from the present one: 1 keeps the mix, 0 makes all values equal.
TEMPER = 0.9
#: Tokens of the mix over those of the corpus.
SIZE = 1.0
TOPICS = 12
#: Words are hashed to this many features.
TOPIC_FEATURES = 2048


def _words(text: str) -> Column:
    return F.split(F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))), " ")


def count_words(docs: DataFrame, text: str, into: str = "word_counts") -> DataFrame:
    """``docs`` with how often each text has which words, as a sparse vector; a column named ``into`` is replaced."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c != into]
    hashed = HashingTF(inputCol="words", outputCol="counts", numFeatures=TOPIC_FEATURES)
    found = hashed.transform(docs.select(F.struct(*kept).alias("row"), _words(text).alias("words")))
    return found.select("row.*", F.col("counts").alias(into))


def learn_topics(docs: DataFrame, doc_id: str, text: str, topics: int = TOPICS, counts: str | None = None) -> PipelineModel | None:
    """Clusters of documents by their words, rare words counting more; None for an empty table.

    Every row counts, whatever its ``doc_id``.  ``counts`` names a column of :func:`count_words`, if ``docs`` have one.
    """
    counted = (docs if counts else count_words(docs, text, "counts")).select(F.col(counts or "counts").alias("counts"))
    if counted.isEmpty():
        return None
    stages = [
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
        Normalizer(inputCol="weights", outputCol="features"),
        KMeans(k=topics, seed=1, maxIter=10),
    ]
    return Pipeline(stages=stages).fit(counted)


def with_topics(docs: DataFrame, text: str, model: PipelineModel | None, into: str = "topic", counts: str | None = None) -> DataFrame:
    """``docs`` with the number of each document's topic; a column named ``into`` is replaced.

    ``counts`` names a column of :func:`count_words`, which is then left out of the result.
    """
    kept = [c for c in docs.columns if c not in (into, counts)]
    if model is None:
        return docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).alias(into))
    counted = docs if counts else count_words(docs, text, "_counts")
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    found = model.transform(counted.select(row.alias("row"), F.col(counts or "_counts").alias("counts")))
    return found.select("row.*", F.col("prediction").alias(into))


def token_count(text: str) -> Column:
    """Words between white space; 0 for null and blank texts."""
    words = _words(text)
    return F.when(words[0] == "", 0).otherwise(F.size(words)).cast("long")


def tempered_targets(cells: DataFrame, attribute: str, temper: float = TEMPER) -> DataFrame:
    """``(attribute, target)``: present token shares raised to ``temper``, summing to one."""
    sums = cells.groupBy(attribute).agg(F.sum("tokens").alias("n")).where("n > 0")
    raised = F.pow(F.col("n").cast("double"), F.lit(temper))
    total = sums.agg(F.sum(raised)).first()[0]
    return sums.select(attribute, (raised / F.lit(total or 1.0)).alias("target"))


def rake(cells: DataFrame, attributes: list[str], tolerance: float = 1e-3, passes: int = 4, most: int = 40) -> DataFrame:
    """Cells with a ``weight`` whose sums over each attribute meet its ``target_<attribute>`` column.

    Works in steps of ``passes`` passes until no share is off by more than
    ``tolerance`` of its target, or after ``most`` passes, which happens only for
    targets that the filled cells cannot meet together.
    """
    weighted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(0, most, passes):
        for _ in range(passes):
            for a in attributes:
                share = F.sum("weight").over(Window.partitionBy(a))
                weighted = weighted.withColumn(
                    "weight", F.when(share > 0, F.col("weight") * F.col(f"target_{a}") / share).otherwise(0.0)
                )
        weighted = checkpointed(weighted)
        off = [F.abs(F.sum("weight").over(Window.partitionBy(a)) / F.col(f"target_{a}") - 1) for a in attributes]
        worst = weighted.where("tokens > 0").select(F.greatest(*off, F.lit(0.0)).alias("off")).agg(F.max("off")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return weighted


def mix(
    docs: DataFrame, doc_id: str, text: str, attributes: dict[str, Column], targets: dict[str, DataFrame] | None = None,
    temper: float = TEMPER, size: float = SIZE, seed: int = 17, into: str = "mixing", tokens: Column | None = None,
) -> DataFrame:
    """``docs`` with a struct ``into``: the attributes, ``tokens``, the ``expected`` count and the ``copies`` drawn.

    ``attributes`` maps names to columns.  ``targets`` may give tables ``(name,
    target)`` for some of them; the others are tempered.  A value missing from a
    given table has the target zero.  ``tokens`` may give the token counts, if they are known.
    """
    names = list(attributes)
    tokens = token_count(text) if tokens is None else tokens
    marked = docs.withColumn(into, F.struct(tokens.alias("tokens"), *[c.alias(a) for a, c in attributes.items()]))
    cells = checkpointed(marked.select(f"{into}.*").groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    n_cells = cells.count()
    for a in names:
        wanted = (targets or {}).get(a)
        wanted = (tempered_targets(cells, a, temper) if wanted is None else wanted).toDF("_value", f"target_{a}")
        cells = cells.join(wanted, F.col(a).eqNullSafe(F.col("_value")), "left").drop("_value")
    cells = checkpointed(cells.fillna(0.0, [f"target_{a}" for a in names]))
    fitted = rake(cells.coalesce(1) if n_cells <= CELLS_IN_ONE_TASK else cells, names)
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens"))
    present, weight = fitted.agg(F.sum("tokens"), F.sum("weight")).first()
    scale = size * (present or 0) / (weight or 1.0)
    own, chance = {a: f"_{into}_{a}" for a in names}, f"_{into}_expected"  # apart from the columns of ``docs``
    chances = fitted.select(*[F.col(a).alias(own[a]) for a in names], F.coalesce(ratio * scale, F.lit(1.0)).alias(chance))
    same = reduce(Column.__and__, [F.col(f"{into}.{a}").eqNullSafe(F.col(own[a])) for a in names])
    joined = marked.join(F.broadcast(chances) if n_cells <= CELLS_IN_ONE_TASK else chances, same, "left")
    uniform = F.pmod(F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor(F.col(chance) + uniform)
    outcome = F.struct(f"{into}.*", F.col(chance).alias("expected"), copies.alias("copies"))
    return joined.withColumn(into, outcome).select(*[c for c in docs.columns if c != into], into)
