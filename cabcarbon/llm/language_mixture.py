"""Language identification by mixture inference.

Each document is taken as a mixture of languages.  Expectation-maximisation
estimates the share of every language from the likelihoods of the document's
letter trigrams.  A further language is kept only if it raises the
log-likelihood by more than a penalty, so that noise does not count as a second
language.

The trigram counts of each language are gathered over all training rows by
Spark.  The resulting table has at most ``languages x GRAM_BUCKETS`` numbers,
which bounds what is sent to the tasks whatever the size of the corpus.

Defined results: a null text, or one without letters, has the language ``und``
with share 0 and an empty mixture.  Equal shares go to the language that sorts
first.  Without any training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.texts import per_text

UNDETERMINED = "und"
GRAM_BUCKETS = 1 << 15
MAX_LANGUAGES = 500
PENALTY = 3.0

_NOT_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_RESULT = "language string, share double, mixture map<string,double>"
_ARROW_RESULT = pa.struct(
    [("language", pa.string()), ("share", pa.float64()), ("mixture", pa.map_(pa.string(), pa.float64()))]
)


def trigrams(text: str) -> np.ndarray:
    """Bucket numbers of the byte trigrams of the text's lower-cased words, empty without letters."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    words = text.lower().encode().translate(_NOT_LETTERS).split()
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    grams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return grams * np.uint32(2654435761) >> np.uint32(32 - GRAM_BUCKETS.bit_length() + 1)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def counted():
        for language, found in counts.items():
            grams = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(found[grams])],
                ["language", "gram", "n"],
            )
        counts.clear()

    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if language not in counts:
                if len(counts) >= 64:
                    yield from counted()
                counts[language] = np.zeros(GRAM_BUCKETS, np.int64)
            counts[language] += np.bincount(trigrams(text), minlength=GRAM_BUCKETS)
    yield from counted()


def learn_languages(labelled: DataFrame, text: str, language: str) -> tuple[list[str], np.ndarray]:
    """Languages in order and the smoothed probability of each trigram bucket (rows) in each (columns).

    Rows with a null text or language are left out.  Raises ``ValueError`` for
    more than :data:`MAX_LANGUAGES` languages rather than ignoring some.
    """
    rows = labelled.select(F.col(language).cast("string"), text).where(
        F.col(language).isNotNull() & F.col(text).isNotNull()
    )
    found = rows.mapInArrow(_count_trigrams, "language string, gram int, n long").groupBy("language", "gram")
    totals = found.agg(F.sum("n").alias("n")).groupBy("language")
    per_language = totals.agg(F.collect_list(F.struct("gram", "n")).alias("grams")).limit(MAX_LANGUAGES + 1)
    table = per_language.toArrow().sort_by("language")
    if table.num_rows > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; merge rare labels first")
    counts = np.full((GRAM_BUCKETS, table.num_rows), 0.5)
    for column, grams in enumerate(table["grams"].combine_chunks()):
        counts[np.asarray(grams.values.field("gram")), column] += np.asarray(grams.values.field("n"))
    return table["language"].to_pylist(), counts / counts.sum(axis=0, keepdims=True)


def _fit(weights: np.ndarray, likelihoods: np.ndarray, rounds: int = 40) -> tuple[float, np.ndarray]:
    """Log-likelihood and language shares after expectation-maximisation."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(rounds):
        joint = likelihoods @ shares
        updated = shares * ((weights / joint) @ likelihoods) / weights.sum()
        settled = np.abs(updated - shares).max() < 1e-3
        shares = updated
        if settled:
            break
    return float(weights @ np.log(likelihoods @ shares)), shares


def infer_mixture(grams: np.ndarray, probabilities: np.ndarray, penalty: float = PENALTY) -> dict[int, float]:
    """Share of each language in the set with the best penalised likelihood, by column number."""
    found, weights = np.unique(grams, return_counts=True)
    likelihoods, weights = probabilities[found], weights.astype(float)
    cost = penalty * np.log(weights.sum() + 1)
    alone = weights @ np.log(likelihoods)
    best = int(alone.argmax())
    score, chosen = alone[best] - cost, {best: 1.0}
    columns = np.arange(likelihoods.shape[1])
    while len(columns) > 1:
        likelihood, shares = _fit(weights, likelihoods[:, columns])
        if likelihood - 2 * cost <= score:
            break  # any smaller set of two or more fits no better than this one
        if likelihood - len(columns) * cost > score:
            score = likelihood - len(columns) * cost
            chosen = dict(zip(columns.tolist(), shares.tolist()))
        columns = np.delete(columns, shares.argmin())
    return chosen


def identify_language(text: str, languages: list[str], probabilities: np.ndarray) -> Column:
    """Struct of the main ``language``, its ``share`` and the whole ``mixture`` of the text column."""

    def prepare():
        def value_of(raw: bytes | None):
            grams = trigrams(raw.decode()) if raw and languages else ()
            if not len(grams):
                return {"language": UNDETERMINED, "share": 0.0, "mixture": []}
            mixture = infer_mixture(grams, probabilities)
            main = max(mixture, key=lambda k: (mixture[k], -k))
            return {
                "language": languages[main],
                "share": min(1.0, mixture[main]),
                "mixture": [(languages[k], share) for k, share in mixture.items()],
            }

        return value_of

    return per_text(prepare, _RESULT, _ARROW_RESULT)(F.col(text))
