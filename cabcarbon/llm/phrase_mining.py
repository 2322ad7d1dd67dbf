"""Finds frequent phrases whose words belong together, in each language.

Every word starts a suffix of at most :data:`LONGEST` words.  Suffixes go to tasks by their leading words, so
all occurrences of a phrase meet in one task.  There a multikey quicksort orders pointers to them: it splits
the pointers three ways by one word, goes on to the next word among equal ones, and so finds each phrase's count as the
size of an equal part.  Parts that are too small to matter are abandoned at once, whole subtrees of rare phrases with them.

A single leading word such as "the" would send too much to one task.  Words that start more suffixes than a
task should get are therefore routed together with the words after them, up to the first rarer one.
Phrases of such words alone are routed as a whole; they repeat so often that counting them per block shrinks them.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.texts import stored, text_bytes

LONGEST = 4
#: Suffixes that a task sorts at a time, about.
SUFFIXES_PER_GROUP = 250_000
#: Most words that are routed with their followers, the most frequent first; this only places work, never changes counts.
MAX_HOT_WORDS = 1_000_000
#: Bytes of text that are cut into suffixes at a time.
BLOCK_BYTES = 8 << 20

#: Characters that end a piece of text, which phrases do not cross; a tab separates words like a space.
_CUTS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


class _Words:
    """The words of newline-separated pieces as numbers: ``ids`` into ``known``, and each word's ``piece``."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text + b"\n", np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(stops - starts)])
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])]
        coded = pa.Array.from_buffers(pa.large_string(), len(starts), buffers).dictionary_encode()
        self.known = coded.dictionary
        self.ids = coded.indices.to_numpy(zero_copy_only=False)
        self.piece = np.cumsum(data == 10, dtype=np.int32)[starts]

    def following(self, start: np.ndarray) -> list[np.ndarray]:
        """Word numbers at ``start`` and after it, :data:`LONGEST` in all; -1 beyond the end of the piece."""
        columns = [self.ids[start]]
        for step in range(1, LONGEST):
            place = np.minimum(start + step, len(self.ids) - 1)
            within = (start + step < len(self.ids)) & (self.piece[place] == self.piece[start])
            columns.append(np.where(within, self.ids[place], -1))
        return columns


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    """The words of some texts of one language at a time."""
    for batch in batches:
        texts, size = defaultdict(list), defaultdict(int)
        for language, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            if text:
                texts[language].append(text)
                size[language] += len(text)
                if size[language] >= BLOCK_BYTES:
                    yield language, _Words(b"\n".join(texts.pop(language)).lower().translate(_CUTS))
                    size[language] = 0
        for language, rest in texts.items():
            yield language, _Words(b"\n".join(rest).lower().translate(_CUTS))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, words in _blocks(batches):
        counts = np.bincount(words.ids, minlength=len(words.known))
        names = pa.array([language] * len(counts), pa.string())
        yield pa.RecordBatch.from_arrays([names, words.known.cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "word", "n"])


def _packed(language: str, words: _Words, columns: np.ndarray, head: np.ndarray, way: np.ndarray) -> pa.RecordBatch:
    """One row per way with its distinct suffixes and their counts."""
    # The words that lead the way are joined by tabs, so that they count as one when sorted.
    signs = pa.array(["\t", " "], pa.large_string())
    pieces = words.known.take(pa.array(columns[0]))
    for i in range(1, LONGEST):
        word, sign = words.known.take(pa.array(columns[i], mask=columns[i] < 0)), signs.take(pa.array((i >= head) * 1))
        pieces = pc.binary_join_element_wise(pieces, word, sign, null_handling="skip")
    pieces = pieces.dictionary_encode()
    codes_of = pieces.indices.to_numpy()
    counts, group = np.bincount(codes_of), np.empty(len(pieces.dictionary), np.int64)
    group[codes_of] = way
    order = np.argsort(group, kind="stable")
    ways, first = np.unique(group[order], return_index=True)
    bounds = pa.array(np.append(first, len(order)), pa.int64())
    lines = pa.LargeListArray.from_arrays(bounds, pieces.dictionary.take(pa.array(order)))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([language] * len(ways), pa.string()),
            pa.array(ways),
            pc.binary_join(lines, pa.scalar("\n", pa.large_string())).cast(pa.string()),
            pa.LargeListArray.from_arrays(bounds, pa.array(counts[order], pa.int64())).cast(pa.list_(pa.int64())),
        ],
        ["lang", "way", "suffixes", "counts"],
    )


def _routed_suffixes(hot: dict[str, set[str]], groups: int):
    """Cuts texts into suffixes, and packs those of a block that go the same way into one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _blocks(batches):
            if not len(words.ids):
                continue
            names = words.known.to_pylist()
            is_hot = np.array([name in hot.get(language, ()) for name in names] + [False])
            codes = np.array([zlib.crc32(name.encode()) for name in names] + [0], np.uint64)
            columns = np.stack(words.following(np.arange(len(words.ids))))
            leading = np.logical_and.accumulate(is_hot[columns]).sum(0)
            # Suffixes that reach a rarer word, and all starts of suffixes that consist of hot words.
            reach = columns[np.minimum(leading, LONGEST - 1), np.arange(columns.shape[1])] >= 0
            picked, heads = [columns[:, (leading < LONGEST) & reach]], [leading[(leading < LONGEST) & reach] + 1]
            for length in range(1, LONGEST + 1):
                start = columns[:, leading >= length].copy()
                start[length:] = -1
                picked.append(start)
                heads.append(np.full(start.shape[1], length))
            columns, head = np.concatenate(picked, 1), np.concatenate(heads)

            route = codes[columns[0]]
            for i in range(1, LONGEST):
                route += np.where(i < head, codes[columns[i]] * np.uint64(2 * i + 1), np.uint64(0))
            way = (route % np.uint64(groups)).astype(np.int64)
            # Equal suffixes go the same way, so some ways at a time are spelled out and counted, which takes far less memory.
            parts = len(way) // SUFFIXES_PER_GROUP + 1
            part = way % parts
            for number in range(parts):
                chosen = np.flatnonzero(part == number)
                if len(chosen):
                    yield _packed(language, words, columns[:, chosen], head[chosen], way[chosen])

    return run


def sorted_parts(columns: list[np.ndarray], counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of pointers to word sequences, given as one array per place, -1 after the end.

    Yields ``(pointer, length, count)`` for every start of a sequence that occurs ``least`` times or more:
    a pointer to one of its sequences, its number of words and the sum of its sequences' counts.
    """
    todo = [(np.arange(len(counts)), 0)]
    while todo:
        pointers, depth = todo.pop()
        keys = columns[depth][pointers]
        pivot = keys[len(keys) // 2]
        for part in (pointers[keys < pivot], pointers[keys > pivot]):
            if len(part) and counts[part].sum() >= least:
                todo.append((part, depth))
        equal = pointers[keys == pivot]
        size = int(counts[equal].sum())
        if pivot >= 0 and size >= least:
            yield int(equal[0]), depth + 1, size
            if depth + 1 < len(columns):
                todo.append((equal, depth + 1))


def _phrases_of_group(least: int):
    def run(table: pa.Table) -> pa.Table:
        words = _Words(b"\n".join(text_bytes(table.column("suffixes").combine_chunks())))
        counts = pc.list_flatten(table.column("counts")).to_numpy()
        starts = np.flatnonzero(np.diff(words.piece, prepend=-1))
        columns = words.following(starts)
        found = list(sorted_parts(columns, counts, least))
        pointers, lengths = np.array([f[:2] for f in found], np.int64).reshape(-1, 2).T
        parts = [words.known.take(pa.array(c[pointers], mask=lengths <= i)) for i, c in enumerate(columns)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()), null_handling="skip")
        phrases = pc.replace_substring(phrases, "\t", " ")
        language = [table.column("lang")[0].as_py()] * len(found)
        return pa.table({"lang": pa.array(language, pa.string()), "phrase": phrases.cast(pa.string()),
                         "n": pa.array([f[2] for f in found], pa.int64())})

    return run


def phrase_counts(docs: DataFrame, text: str, language: Column, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of up to :data:`LONGEST` words that occur ``least`` times, and of all words per language.

    The first table has ``lang``, ``phrase`` and ``n``; the second ``lang`` and ``words``.
    """
    texts = docs.select(language.cast("string").alias("lang"), F.col(text).alias("text"))
    counted = texts.mapInArrow(_word_counts, "lang string, word string, n long")
    counts = stored(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    frequent = counts.where(F.col("n") >= SUFFIXES_PER_GROUP).orderBy(F.desc("n"), "lang", "word").limit(MAX_HOT_WORDS)
    hot = defaultdict(set)
    for row in frequent.collect():
        hot[row.lang].add(row.word)
    groups = (counts.agg(F.sum("n")).first()[0] or 0) // SUFFIXES_PER_GROUP + 1
    routed = texts.mapInArrow(_routed_suffixes(dict(hot), groups), "lang string, way long, suffixes string, counts array<long>")
    found = routed.groupBy("lang", "way").applyInArrow(_phrases_of_group(least), "lang string, phrase string, n long")
    return stored(found, "phrases"), counts.groupBy("lang").agg(F.sum("n").alias("words"))


def collocations(docs: DataFrame, text: str, language: Column, least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of 2 to :data:`LONGEST` words that hold together best, ``top`` per language.

    A phrase with count ``a`` is cut into two parts, which occur ``l`` and ``r`` times; its ``score`` is
    2,000,000 ``a / (l + r)``, rounded down, at the cut where that is lowest (the first of equal ones): a million if its
    parts never occur apart.  A phrase is left out if a longer frequent one holds it in at least
    ``inside`` percent of its occurrences.  Equal scores are ordered by count, then by phrase.

    Letters A-Z are lower-cased; phrases do not cross ``. , ; : ! ?`` or line ends.  Null and empty texts have no
    words, and repeated rows count each time.  An empty table gives an empty result.
    """
    counts, totals = phrase_counts(docs, text, language, least)
    words = F.split("phrase", " ")
    candidates = counts.withColumn("words", words).where(F.size("words") > 1)

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.size("words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("CAST(CAST(a AS decimal(19, 0)) * 2000000 div (CAST(l AS decimal(19, 0)) + r) AS long)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), start -> array_join(slice(words, start, length), ' '))))""")
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "n")
    holders = longer.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    exact = "CAST(held AS decimal(19, 0)) * 100 < CAST(a AS decimal(19, 0)) * " + str(inside)
    free = lowest.join(holders, ["lang", "phrase"], "left").where(F.col("held").isNull() | F.expr(exact))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    named = ranked.join(totals, "lang")
    return named.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
