"""Threads from quotations: who answers whom, and messages without the quoted text.

A line's quote level is the number of ``>`` marks before it.  Each quoted line is a
passage; its marks, spacing and letter case are normalised and it is hashed.  A passage
is joined to the message of the same conversation that was first to write it.  A message
answers the one that it quotes most of at its lowest quote level, the latest of
equals.  Following answers upwards gives the message that opened the thread.  Messages are told apart
by their turn and text, so those that share a turn keep their own links.

Only built-in functions run here.  Passages are reduced to one original per
conversation and hash before the join, so a line that everybody writes or quotes
adds one joined row per quotation, never pairs.  Threads are followed by doubling
steps, so a chain of ``n`` answers takes about ``log2(n)`` rounds.

Defined results: null and empty messages quote nothing and keep their text.  Marked lines
without an earlier original link nothing.  They may be a message's own, such as code after
a prompt, so they move from the text to ``unlinked`` with their marks.  Messages with
a null conversation or turn open a thread of their own.  Repeated rows stay, with the same links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.texts import checkpointed

_MARKS = r"^(\s*>)+ ?"


def quote_level(line: Column) -> Column:
    """How many ``>`` marks the line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]", ""))


def _body(line: Column) -> Column:
    return F.regexp_replace(line, _MARKS, "")


def passage_hash(body: Column) -> Column:
    """Hash of a line without regard to letter case and spacing; null for a blank line."""
    plain = F.trim(F.regexp_replace(F.lower(body), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def without_quotes(text: str) -> Column:
    """The text without its quoted lines and the blank lines around it."""
    own = F.filter(F.split(F.col(text), "\n"), lambda line: quote_level(line) == 0)
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s*\n|\s+$", "")


def unlinked_lines(text: str, linked: Column) -> Column:
    """The marked lines of the text whose passage hash is not in ``linked``; lines of marks alone are left out."""
    found = F.coalesce(linked, F.array().cast("array<long>"))
    lines = F.filter(
        F.split(F.col(text), "\n"), lambda line: (quote_level(line) > 0) & ~F.array_contains(found, passage_hash(_body(line)))
    )
    return F.array_join(lines, "\n")


def message_key(turn: str, text: str) -> Column:
    """What tells a message from the others of its conversation; null without a turn."""
    return F.when(F.col(turn).isNotNull(), F.struct(F.col(turn).alias("turn"), F.xxhash64(text).alias("text")))


def answered_messages(messages: DataFrame, conversation: str, turn: str, text: str) -> DataFrame:
    """``(conversation, message, parent, n_linked, linked)`` for every message that quotes an earlier one.

    ``message`` and ``parent`` are structs as made by :func:`message_key`.  ``linked`` holds the hashes of the passages that have an earlier original.
    """
    lines = messages.select(
        F.col(conversation).alias("conversation"), message_key(turn, text).alias("message"), F.explode(F.split(F.col(text), "\n")).alias("line")
    )
    passages = lines.select(
        "conversation", "message", quote_level(F.col("line")).alias("level"), passage_hash(_body(F.col("line"))).alias("hash"),
        F.length("line").alias("size"),
    ).where("hash IS NOT NULL AND conversation IS NOT NULL AND message IS NOT NULL")
    passages = checkpointed(passages)
    originals = passages.where("level = 0").groupBy("conversation", "hash").agg(F.min("message").alias("source"))
    quoted = passages.where("level > 0").join(originals, ["conversation", "hash"]).where("source.turn < message.turn")
    by_source = quoted.groupBy("conversation", "message", "level", "source").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.collect_set("hash").alias("hashes")
    )
    first = F.max_by("source", F.struct(-F.col("level"), "size", "source"))
    linked = F.array_distinct(F.flatten(F.collect_list("hashes")))
    return by_source.groupBy("conversation", "message").agg(first.alias("parent"), F.sum("n").alias("n_linked"), linked.alias("linked"))


def thread_roots(answers: DataFrame) -> DataFrame:
    """``(conversation, message, root, depth)`` for answers ``(conversation, message, parent)``; openers have no row."""
    climbing = checkpointed(answers.select("conversation", "message", F.col("parent").alias("above"), F.lit(1).alias("steps")))
    done = None
    while True:
        higher = climbing.select("conversation", F.col("message").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"))
        if done is not None:
            higher = higher.union(done.select("conversation", F.col("message"), F.col("root"), F.col("depth")))
        moved = checkpointed(climbing.join(higher, ["conversation", "above"], "left"))
        arrived = moved.where("next IS NULL").select("conversation", "message", F.col("above").alias("root"), F.col("steps").alias("depth"))
        done = arrived if done is None else done.union(arrived)
        climbing = moved.where("next IS NOT NULL").select(
            "conversation", "message", F.col("next").alias("above"), (F.col("steps") + F.col("more")).alias("steps")
        )
        if climbing.isEmpty():
            return done


def link_threads(messages: DataFrame, conversation: str, turn: str, text: str) -> DataFrame:
    """``messages`` without quotes, with ``parent``, ``root``, ``depth``, ``n_linked`` quotations and ``unlinked`` lines.

    Ordered by conversation, ``root``, ``depth`` and turn, every answer follows the message it answers.
    """
    answers = checkpointed(answered_messages(messages, conversation, turn, text))
    links = answers.join(thread_roots(answers), ["conversation", "message"]).select(
        F.col("conversation").alias("_c"), F.col("message").alias("_m"), F.col("parent.turn").alias("parent"), F.col("root.turn").alias("root"), "depth", "n_linked", F.col("linked").alias("_linked")
    )
    own = [c for c in messages.columns if c not in (text, "parent", "root", "depth", "n_linked", "unlinked")]
    joined = messages.select(*own, text).join(
        checkpointed(links), (F.col(conversation) == F.col("_c")) & (message_key(turn, text) == F.col("_m")), "left"
    )
    return joined.select(
        *own, without_quotes(text).alias(text), "parent", F.coalesce("root", turn).alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("n_linked", F.lit(0)).cast("long").alias("n_linked"), unlinked_lines(text, F.col("_linked")).alias("unlinked"),
    )
