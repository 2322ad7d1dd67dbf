"""Log-probability of whole texts under a subword lattice model.

A text is a sequence of words and an end.  The lattice of a word has an arc for
every piece of an existing subword vocabulary and one for the word as a whole.
Piece arcs carry unigram weights, started from the vocabulary's own scores and
fitted to the different words of the training texts; whole-word arcs carry
discounted training counts.  The discounted share goes to the pieces, so a new
word gets the sum over all its segmentations, and all probabilities sum to one.
Weights and counts are kept per language, and a text's probability is the mixture
over languages.

**Scale.**  The word table grows with the corpus and stays distributed.  Only the
:data:`FREQUENT_WORDS` most frequent words are sent to the tasks that read the texts;
these sum the bulk of each text in place.  The remaining words, rare by
construction, are joined to the word table.  So no word has more joined rows than
its bounded count, and no text or word is left out.

Defined results: null and empty texts consist of the end alone.  Without training
texts all words get their piece probability.  Rows may repeat; each has its own score.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.piece_lattice import PieceLattice, vocabulary_pieces
from cabcarbon.llm.texts import checkpointed, per_text, plain_words, stored, text_bytes

FREQUENT_WORDS = 200_000
MAX_LANGUAGES = 8
DISCOUNT = 0.75
RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_WORDS_HELD = 400_000
_LEVELS_PER_DOUBLING = 8


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, part, n)`` from rows ``(text, part)``; counts are handed on when many words are held."""
    counts: dict[int, Counter] = {}

    def counted():
        for part, words in counts.items():
            columns = [pa.array(words.keys(), pa.binary()), pa.array([part] * len(words), pa.int32()), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "part", "n"])
        counts.clear()

    for batch in batches:
        for text, part in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
            counts.setdefault(part, Counter()).update(plain_words(text))
        if sum(map(len, counts.values())) > _WORDS_HELD:
            yield from counted()
    yield from counted()


def fit_pieces(words: DataFrame, model_file: str, rounds: int = 2) -> PieceLattice:
    """Piece weights fitted to the different words of a table ``(word)``, starting from the vocabulary's scores."""
    start, inner = vocabulary_pieces(model_file)
    weights = np.array([*start.values(), *inner.values(), 0.5 * sum(inner.values())])
    lattice = PieceLattice(list(start), list(inner), weights)
    for _ in range(rounds):

        def uses(batches: Iterator[pa.RecordBatch], lattice=lattice) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(lattice.logs))
            for batch in batches:
                total += lattice.expected_uses(text_bytes(batch.column(0)))
            pieces = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int32()), pa.array(total[pieces])], ["piece", "uses"])

        sums = words.mapInArrow(uses, "piece int, uses double").groupBy("piece").agg(F.sum("uses")).toArrow()
        weights = np.full(len(weights), 0.01)
        weights[np.asarray(sums.column(0))] += np.asarray(sums.column(1))
        lattice = PieceLattice(list(start), list(inner), weights)
    return lattice


def _piece_probabilities(lattices: list[PieceLattice]) -> Column:
    """The natural log of the probability of the column ``word`` under each lattice, as an array."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            words = text_bytes(column)
            logs = np.column_stack([lattice.log_probabilities(words) for lattice in lattices])
            yield pa.array(list(logs), pa.list_(pa.float64()))

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<double>").asNondeterministic()(F.col("word"))


def _sum_frequent(frequent: pa.Table):
    """Per text: its word count, the summed terms of its frequent words, and its other words."""
    n_terms = frequent.num_columns - 1

    def prepare():
        place = {word: n for n, word in enumerate(frequent.column(0).to_pylist())}.get
        terms = np.column_stack([np.asarray(c, dtype=float) for c in frequent.columns[1:]] or [[]])

        def value_of(text: bytes | None):
            words = plain_words(text)
            places = [place(word, -1) for word in words]
            found = np.array(places, np.int64)
            sums = terms[found[found >= 0]].sum(axis=0) if len(terms) else np.zeros(n_terms)
            rare = [word for word, n in zip(words, places) if n < 0]
            return {"n_words": len(words), "sums": sums, "rare": rare}

        return value_of

    arrow_type = pa.struct([("n_words", pa.int64()), ("sums", pa.list_(pa.float64())), ("rare", pa.list_(pa.binary()))])
    return per_text(prepare, "struct<n_words:long,sums:array<double>,rare:array<binary>>", arrow_type)


def score_texts(
    docs: DataFrame, text: str, language: str, training: Column, model_file: str | None = None,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """The other columns of ``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    These replace earlier columns of the same names.
    Learns from the rows where ``training`` is true.  ``base_score`` is the log10
    probability under word counts with 0.5 added to each, for comparison;
    ``score`` is that of the lattice model.  ``model_file`` is a SentencePiece
    vocabulary, by default ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    learned = docs.where(training)
    sizes = learned.groupBy(F.col(language).alias("lang")).agg(F.count("*").alias("n"))
    named = sizes.where("lang IS NOT NULL").orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES - 1).collect()
    n_learned = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    texts = [row.n for row in named]
    if n_learned > sum(texts) or not texts:
        texts.append(n_learned - sum(texts))  # one more part for all other rows
    parts = range(len(texts))
    part = F.lit(parts[-1])
    for k, row in enumerate(named):
        part = F.when(F.col(language) == row.lang, k).otherwise(part)
    part = F.when(training, part).otherwise(-1).cast("int")

    counted = docs.select(text, part).mapInArrow(_count_words, "word binary, part int, n long")
    in_part = [F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in parts]
    counts = stored(counted.groupBy("word").agg(F.sum("n").alias("n_all"), *in_part), "word-counts")
    known = sum((F.col(f"n{k}") for k in parts), F.lit(0))
    lattices = [fit_pieces(counts.where(F.col(f"n{k}") > 0).select("word"), model_file) for k in parts]
    words = stored(counts.withColumn("pieces", _piece_probabilities(lattices)), "words")

    zero = F.lit(0)
    totals = words.agg(
        *[F.coalesce(F.sum(f"n{k}"), zero) for k in parts],
        *[F.coalesce(F.sum((F.col(f"n{k}") > 0).cast("long")), zero) for k in parts],
        F.coalesce(F.sum((known > 0).cast("long")), zero),
    ).first()
    n_part, kinds_part, kinds = totals[: len(parts)], totals[len(parts) : -1], totals[-1]

    def discounted(count: Column, n: int, n_kinds: int, rest: Column) -> Column:
        """Natural logs throughout: the probability of a long word is too small for a number."""
        own, handed_on = count - DISCOUNT, rest + float(np.log(DISCOUNT * n_kinds + 1))
        return F.when(own > 0, F.log(own + F.exp(handed_on))).otherwise(handed_on) - float(np.log(n + 1))

    def in_language(k: int) -> Column:
        overall = discounted(known, sum(n_part), kinds, F.col("pieces")[k])
        return discounted(F.col(f"n{k}"), n_part[k], kinds_part[k], overall)

    terms = [(known > 0).cast("double").alias("known"), F.log10(known + 0.5).alias("base")]
    terms += [(in_language(k) / float(np.log(10))).alias(f"term{k}") for k in parts]
    names = ["known", "base", *(f"term{k}" for k in parts)]

    level = F.floor(F.log2("n_all") * _LEVELS_PER_DOUBLING)
    least, held = float("inf"), 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > frequent_words:
            break
        least = row.level
    frequent = words.where(level >= F.lit(least)).select("word", *terms).toArrow()
    rare_words = words.where(level < F.lit(least)).select("word", *terms)

    others = [c for c in docs.columns if c != text and c not in RESULTS]
    read = docs.select(
        F.struct(*others).alias("row"), F.monotonically_increasing_id().alias("id"), _sum_frequent(frequent)(text).alias("s")
    )
    read = stored(read, "text-sums")  # fixes the ids
    rare = read.select("id", F.explode("s.rare").alias("word")).join(rare_words, "word")
    rare = rare.groupBy("id").agg(*[F.sum(name).alias(name) for name in names])
    total = {name: F.col("s.sums")[i] + F.coalesce(F.col(name), F.lit(0.0)) for i, name in enumerate(names)}

    n_words, n_tokens = F.col("s.n_words"), sum(n_part) + n_learned
    base_end = float(np.log10(n_learned + 0.5))
    base_all = float(np.log10(n_tokens + 0.5 * (kinds + (n_learned > 0) + 1)))
    of_part = []
    for k in parts:
        end = (texts[k] + 0.5) / (n_part[k] + texts[k] + 1)
        begun = float(np.log10((texts[k] + 1) / (n_learned + len(parts))) + np.log10(end))
        of_part.append(total[f"term{k}"] + n_words * float(np.log10(1 - end)) + begun)
    best = F.greatest(*of_part, F.lit(-float("inf")))
    return read.join(rare, "id", "left").select(
        "row.*",
        (n_words + 1).alias("n_tokens"),
        (F.round(total["known"]).cast("long") + int(n_learned > 0)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (total["base"] + base_end - (n_words + 1) * base_all).alias("base_score"),
        (best + F.log10(sum((F.pow(F.lit(10.0), p - best) for p in of_part), F.lit(0.0)))).alias("score"),
    )
