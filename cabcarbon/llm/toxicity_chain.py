"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another.  Each category's logistic regression
sees which words a text holds and the probabilities that the earlier models gave.
For training, those probabilities come from models that were fitted without the row
in question (out-of-fold), so later models learn how far earlier ones can be trusted.
The same out-of-fold probabilities set each category's threshold, at the best F1.

Features are exact words, all that at least ``LEAST_TEXTS`` labelled texts hold, not
hashes: among millions of rare words, shared hash cells would mark clean texts.

Each word counts by how unevenly the classes use it, which keeps rare words from being
learned by heart.  The models are fitted on at most about ``max_rows`` labelled ids, drawn by
a hash, which bounds what reaches the driver; all texts are scored, whole.

Defined results: a null text has no words and is scored as such.  Rows with a null
label do not train that category.  A category without both positive and negative
rows in every training part has the share of its positive rows as constant
probability, and is flagged for none.  Labels without an id are not used.  An id labelled several times has each
category that any of its labels has, and of several texts with one labelled id, one is learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.texts import per_text, stored

MAX_ROWS = 20_000
FOLDS = 3
LEAST_TEXTS = 5

_SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def distinct_words(text: bytes | None) -> list[bytes]:
    """The different lower-cased words of a text, in order of first use."""
    return list(dict.fromkeys(text.decode().lower().encode().translate(_SEPARATORS).split())) if text else []


@dataclass
class Rows:
    """Word numbers of many texts, one after the other; ``starts`` has the first place of each text, and the end."""

    words: np.ndarray
    starts: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The summed weights of each text's words."""
        running = np.concatenate([[0.0], np.cumsum(weights[self.words])])
        return running[self.starts[1:]] - running[self.starts[:-1]]

    def part(self, chosen: np.ndarray) -> Rows:
        lengths = np.diff(self.starts)
        return Rows(self.words[np.repeat(chosen, lengths)], np.concatenate([[0], np.cumsum(lengths[chosen])]))


@dataclass
class Link:
    """The model of one category: weights of words and of earlier probabilities, and the flagging threshold."""

    category: str
    words: np.ndarray
    earlier: np.ndarray
    constant: float
    threshold: float = 2.0

    def probability(self, word_sum, earlier: np.ndarray):
        return 1 / (1 + np.exp(-np.clip(word_sum + earlier @ self.earlier + self.constant, -30, 30)))


def class_ratios(rows: Rows, labels: np.ndarray, size: int) -> np.ndarray:
    """For each word, the log of how much more often positive rows hold it than negative ones do."""
    of_row = np.repeat(np.arange(len(labels)), np.diff(rows.starts))
    positive = np.bincount(rows.words, labels[of_row], size)
    negative = np.bincount(rows.words, minlength=size) - positive
    n = labels.sum()
    return np.log((positive + 1) / (n + 2) / ((negative + 1) / (len(labels) - n + 2)))


def fit_link(
    category: str, rows: Rows, earlier: np.ndarray, labels: np.ndarray, size: int,
    epochs: int = 60, step: float = 0.03, momentum: float = 0.9, decay: float = 1e-4, batch: int = 200,
) -> Link:
    """Logistic regression over words scaled by their class ratio, by gradient steps with momentum."""
    scale = class_ratios(rows, labels, size)
    inputs = np.hstack([earlier, np.ones((len(labels), 1))])
    weights, rest = np.zeros(size), np.zeros(inputs.shape[1])
    moving, moving_rest = np.zeros(size), np.zeros(len(rest))
    for _ in range(epochs):
        for first in range(0, len(labels), batch):
            part = slice(first, min(first + batch, len(labels)))
            at = rows.starts[part.start : part.stop + 1]
            words = rows.words[at[0] : at[-1]]
            of_row = np.repeat(np.arange(len(at) - 1), np.diff(at))
            total = np.bincount(of_row, (weights * scale)[words], len(at) - 1) + inputs[part] @ rest
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels[part]) / len(total)
            moving = momentum * moving - step * (scale * np.bincount(words, error[of_row], size) + decay * weights)
            moving_rest = momentum * moving_rest - step * (error @ inputs[part])
            weights += moving
            rest += moving_rest
    return Link(category, weights * scale, rest[:-1], float(rest[-1]))


def best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which on flagging gives the highest F1."""
    order = np.argsort(-probabilities, kind="stable")
    hits, flagged = np.cumsum(labels[order]), np.arange(1, len(order) + 1)
    ends = np.append(np.diff(probabilities[order]) != 0, True)  # equal probabilities share one fate
    f1 = np.where(ends, 2 * hits / (flagged + labels.sum()), 0)
    best = int(f1.argmax())
    following = probabilities[order[best + 1]] if best + 1 < len(order) else 0.0
    return float(probabilities[order[best]] + following) / 2


def fit_chain(rows: Rows, folds: np.ndarray, labels: dict[str, np.ndarray], size: int) -> list[Link]:
    """One link per category, in order; labels are 0, 1 or NaN."""
    links, earlier = [], np.zeros((len(folds), 0))
    for category, values in labels.items():
        known = ~np.isnan(values)
        held_in = [known & (folds != fold) for fold in range(FOLDS)]
        if not all(np.unique(values[part]).size == 2 for part in held_in):
            positive = float(np.clip(values[known].mean() if known.any() else 0, 1e-9, 1 - 1e-9))
            links.append(Link(category, np.zeros(size), np.zeros(earlier.shape[1]), float(np.log(positive / (1 - positive)))))
            earlier = np.column_stack([earlier, np.full(len(folds), positive)])
            continue

        def fit(part: np.ndarray, category=category, values=values, earlier=earlier) -> Link:
            return fit_link(category, rows.part(part), earlier[part], values[part], size)

        unseen = np.zeros(len(folds))
        for fold, part in enumerate(held_in):
            model, out = fit(part), folds == fold
            unseen[out] = model.probability(rows.part(out).sums(model.words), earlier[out])
        link = fit(known)
        link.threshold = best_threshold(unseen[known], values[known])
        links.append(link)
        earlier = np.column_stack([earlier, unseen])
    return links


def _word_numbers(vocabulary: list[bytes]):
    """Column function from words to their places in the vocabulary; other words are left out."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = {word: n for n, word in enumerate(vocabulary)}
        for column in columns:
            yield pa.array([[number[w] for w in words if w in number] for words in column.to_pylist()], pa.list_(pa.int32()))

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<int>")


def train_chain(
    docs: DataFrame, doc_id: str, text: str, labels: DataFrame, categories: list[str], max_rows: int = MAX_ROWS,
) -> tuple[list[bytes], list[Link]]:
    """Vocabulary and links for ``categories``: columns of 0 and 1 in ``labels``, which shares ``doc_id``."""
    known = labels.where(F.col(doc_id).isNotNull()).groupBy(doc_id).agg(*[F.max(F.col(c).cast("double")).alias(c) for c in categories])
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(share * 1_000_000))
    words = per_text(lambda: distinct_words, "array<binary>", pa.list_(pa.binary()))
    labelled = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).groupBy(doc_id, *categories).agg(F.max(text).alias(text))
    texts = stored(
        labelled.select(
            F.xxhash64(F.lit("order"), doc_id).alias("order"), words(text).alias("words"), *categories
        ),
        "labelled-words",
    )
    spread = texts.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") >= LEAST_TEXTS)
    vocabulary = spread.orderBy(F.desc("count"), "word").toArrow().column("word").to_pylist()
    numbered = texts.select("order", _word_numbers(vocabulary)("words").alias("numbers"), *categories)
    table = numbered.toArrow().sort_by("order").combine_chunks()
    numbers = pa.concat_arrays(table["numbers"].chunks or [pa.array([], pa.list_(pa.int32()))])
    starts = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(numbers)))]).astype(int)
    rows = Rows(numbers.flatten().to_numpy(), starts)
    targets = {c: table[c].to_pandas().to_numpy(float) for c in categories}
    folds = np.asarray(table["order"]) % FOLDS
    return vocabulary, fit_chain(rows, folds, targets, max(1, len(vocabulary)))


def toxicity(text: str, vocabulary: list[bytes], links: list[Link]) -> Column:
    """Struct with the probability ``p_<category>`` and the flag ``<category>`` for every category of the chain."""
    weights = np.column_stack([link.words for link in links])

    def prepare():
        number = {word: n for n, word in enumerate(vocabulary)}

        def value_of(raw: bytes | None):
            sums = weights[[number[w] for w in distinct_words(raw) if w in number]].sum(axis=0)
            result, earlier = {}, []
            for link, word_sum in zip(links, sums):
                earlier.append(float(link.probability(word_sum, np.array(earlier))))
                result |= {f"p_{link.category}": earlier[-1], link.category: earlier[-1] >= link.threshold}
            return result

        return value_of

    fields = [field for link in links for field in ((f"p_{link.category}", "double"), (link.category, "boolean"))]
    arrow_types = {"double": pa.float64(), "boolean": pa.bool_()}
    spark_type = "struct<" + ",".join(f"`{name}`:{kind}" for name, kind in fields) + ">"
    return per_text(prepare, spark_type, pa.struct([(name, arrow_types[kind]) for name, kind in fields]))(F.col(text))
