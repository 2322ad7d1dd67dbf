"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Questions and answers are normalised to words and cut into windows of ten
consecutive words; a shorter item is one window.  All windows go into one
automaton whose alphabet is words, not letters.  A document is scanned once, word
by word, and finds every occurrence of every window.  Hits are then mapped back
to character offsets of the original text.

The automaton is sent to every task, so its size is bounded: the items are dealt
into blocks of at most ``block_bytes`` of text, and each further block is one
more scan over the documents, which adds to the hits found so far.

Defined results: a null or empty text has no words and no hits.  An item without
words has no window.  Repeated items count once; an item without an id marks
words but is not listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.texts import checkpointed

WINDOW_WORDS = 10
#: Benchmark text per automaton; each running task holds about 75 times as many bytes.
BLOCK_BYTES = 1 << 22

_SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_OTHER = "\x01"
_RESULT = "struct<n_words:long,items:array<string>,spans:array<struct<first:int,last:int,start:int,stop:int>>>"
_SPAN = pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "stop")])
_ARROW_RESULT = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))])


def normal_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_SEPARATORS).split() if text else []


def item_windows(items: list[tuple[str | None, bytes | None]], width: int) -> dict[tuple[bytes, ...], tuple]:
    """The ids of the items that hold each window."""
    windows: dict[tuple[bytes, ...], tuple] = {}
    for item, text in items:
        words = normal_words(text)
        for start in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[start : start + width]), []).append(item)
    shared = {}  # most windows belong to one item, and all windows of an item share one tuple
    return {window: shared.setdefault(ids := tuple(dict.fromkeys(found)), ids) for window, found in windows.items()}


class WindowAutomaton:
    """Finds all windows in a list of words; each different word of the windows is one letter.

    ``windows`` is emptied meanwhile, as it takes as much memory as the automaton itself.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], tuple]):
        words = dict.fromkeys(word for window in windows for word in window)
        # code points from 2 on, without the surrogates, which no string may hold
        self.letters = {word: chr(n + 2 if n < 0xD7FE else n + 0x802) for n, word in enumerate(words)}
        self.automaton = ahocorasick.Automaton()
        shared = {}
        while windows:
            window, items = windows.popitem()
            found = shared.setdefault((len(window), items), (len(window), items))
            self.automaton.add_word("".join(map(self.letters.get, window)), found)
        self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> Iterator[tuple[int, int, tuple]]:
        """``(first word, last word, item ids)`` of every occurrence."""
        if self.letters:
            letter = self.letters.get
            for last, (length, items) in self.automaton.iter("".join([letter(word, _OTHER) for word in words])):
                yield last - length + 1, last, items


def _scan_texts(windows: dict[tuple[bytes, ...], tuple]):
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = WindowAutomaton(windows)

        def value_of(text: str | None, before: dict | None):
            words = normal_words(text.encode() if text else None)
            hit, items = bytearray(len(words)), set()
            for span in before["spans"] if before else ():
                hit[span["first"] : span["last"] + 1] = b"\1" * (span["last"] - span["first"] + 1)
            for first, last, found in automaton.scan(words):
                hit[first : last + 1] = b"\1" * (last - first + 1)
                items.update(found)
            items = (items - {None}) | set(before["items"] if before else ())
            if not any(hit):
                return {"n_words": len(words), "items": [], "spans": []}
            places = [match.span() for match in _WORD.finditer(text)]
            spans = [(m.start(), m.end() - 1) for m in re.finditer(b"\1+", hit)]
            return {
                "n_words": len(words),
                "items": sorted(items),
                "spans": [{"first": a, "last": b, "start": places[a][0], "stop": places[b][1]} for a, b in spans],
            }

        for texts, before in columns:
            yield pa.array([value_of(*row) for row in zip(texts.to_pylist(), before.to_pylist())], _ARROW_RESULT)

    run.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, _RESULT).asNondeterministic()


def find_benchmark_passages(
    docs: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str, into: str = "passages",
    width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, the ``items`` found and the hit ``spans``.

    A span gives its first and last word (from 0) and its character offsets
    ``start`` and ``stop`` in the text.  Overlapping and adjoining occurrences
    form one span.
    """
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary").alias("text")).distinct()
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    found = docs.withColumn(into, F.lit(None).cast(_RESULT))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toLocalIterator()
        windows = item_windows([(row[0], row[1]) for row in rows], width)
        found = found.withColumn(into, _scan_texts(windows)(F.col(text), F.col(into)))
        if block + 1 < blocks:
            found = checkpointed(found)  # so that one automaton at a time is in memory
    return found


def hit_words(passages: str) -> Column:
    """Number of words inside the hit spans of a passages column."""
    return F.aggregate(
        F.col(f"{passages}.spans"), F.lit(0).cast("long"), lambda n, s: n + s["last"].cast("long") - s["first"] + 1
    )
