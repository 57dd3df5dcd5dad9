"""Benchmark decontamination by winnowing.

A passage of ``window`` words that a document shares with a benchmark item is a leak. Both
sides are fingerprinted: of the k-grams in each window of words, the one with the least
hash is kept. Equal windows keep equal k-grams, so every shared window shows up in the
join of the fingerprints. From there the hits are extended: the document's windows around
a shared fingerprint are compared with the items' windows word by word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.columns import ascii_lower, saved
from contrail.session import sized_broadcast

#: What lies between words, which are runs of digits, ASCII letters and non-ASCII characters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BROADCAST_ROWS = 250_000


def _words(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(text, _GAP), ""), F.array().cast("array<string>"))


def _sliding(frame: DataFrame, name: str, length: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """Replaces each element of array ``name`` by the join of the ``length`` elements from there on.

    The width covered doubles with each step. The last length-1 results are incomplete.
    """
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        frame = frame.withColumn(name, F.zip_with(name, F.slice(name, step + 1, F.size(name)), join))
        covered += step
    return frame


def _with_marks(frame: DataFrame, window: int) -> DataFrame:
    """Adds ``marks``: for each window of ``words``, by its start, the least hash of its k-grams."""
    gram = 1 << ((window + 1) // 2).bit_length() - 1
    frame = frame.withColumn("marks", F.transform("words", lambda word: F.xxhash64(word)))
    frame = _sliding(frame, "marks", gram, lambda a, b: F.xxhash64(a, b))
    frame = _sliding(frame, "marks", window - gram + 1, lambda a, b: F.least(a, b))
    return frame.withColumn("marks", F.slice("marks", 1, F.greatest(F.size("words") - (window - 1), F.lit(0))))


def _window_texts(starts: Column, window: int) -> Column:
    return F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.array_join(F.slice("words", i + 1, window), " ").alias("passage")))


def _starts() -> Column:
    return F.transform("marks", lambda _, i: i)


def leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Leaked passages: one row for each start, with doc_id, start, length (in words) and ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text. An item of fewer than
    ``window`` words, but not none, is a passage as a whole. Null texts have no words. Rows
    of ``docs`` that share a doc_id share their leaks.
    """
    words = saved(items.select("item_id", _words(ascii_lower(F.col("text"))).alias("words")).where(F.size("words") > 0))
    lengths = sorted(r[0] for r in words.select(F.least(F.size("words"), F.lit(window))).distinct().collect())
    texts = docs.select("doc_id", _words(ascii_lower(F.col("text"))).alias("words"))
    found = []
    for length in lengths:
        marked = _with_marks(words.where(F.least(F.size("words"), F.lit(window)) == length), length)
        passages = saved(marked.select("item_id", "marks", F.explode(_window_texts(_starts(), length)).alias("at"))
                         .groupBy(F.element_at("marks", F.col("at.start") + 1).alias("mark"), F.col("at.passage").alias("passage"))
                         .agg(F.collect_set("item_id").alias("items")))
        marks = sized_broadcast(passages.select("mark").distinct(), _BROADCAST_ROWS)
        shared = (_with_marks(texts.where(F.size("words") >= length), length)
                  .select("doc_id", F.explode(F.array_distinct("marks")).alias("mark"))
                  .join(marks, "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("shared")))
        near = F.filter(_starts(), lambda i: F.array_contains("shared", F.element_at("marks", i + 1)))
        found.append(_with_marks(texts.join(sized_broadcast(shared, _BROADCAST_ROWS), "doc_id"), length)
                     .select("doc_id", F.explode(_window_texts(near, length)).alias("at"))
                     .select("doc_id", "at.start", F.lit(length).alias("length"), "at.passage")
                     .join(sized_broadcast(passages.select("passage", "items"), _BROADCAST_ROWS), "passage").drop("passage"))
    if not found:
        return docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"),
                           F.array(F.lit(None)).alias("items")).where("false")
    return reduce(DataFrame.unionByName, found)


def leak_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For each doc_id with a leak: ``n_hit``, its words inside a leaked passage, and ``items``, sorted as strings."""
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    new = end - F.greatest("start", F.least(end, F.coalesce(F.max(end).over(before), F.lit(0))))
    return (saved(leaks(docs, items, window)).withColumn("new", new).groupBy("doc_id")
            .agg(F.sum("new").cast("long").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")).alias("items")))


def word_total(text: Column) -> Column:
    """Number of words as this operator counts them; 0 for a null text."""
    return F.size(_words(text)).cast("long")


def without_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that share a passage with an item."""
    leaked = sized_broadcast(leaks(docs, items, window).select("doc_id").distinct(), _BROADCAST_ROWS)
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
