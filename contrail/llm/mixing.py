"""Mixing sources to target weights by weighted fair queueing.

Each source's documents wait in a queue in shuffled order. A document's virtual finish
time is the number of words its source has sent once it is out, divided by the source's
target, so all sources reach time 1 together. The mix is the documents of all queues in
order of finish time, cut off where the word budget is used up. A source whose target is
above its size sends its queue again, ``max_repeats`` times at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.columns import saved, word_count

_BUCKETS = 1024
_BINS = 4096
_CUT_LEVELS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words each source should give: (source, source_size, target).

    ``sizes`` has source (as ``_key`` gives it) and source_size. Sources in order take the
    weights in turn. Together the targets make up all words there are. No target is above
    ``max_repeats`` times its source's size; what is over goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everything.orderBy("source")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (rank % len(weights) + 1).cast("int"))
    by_fill = everything.orderBy("fill", "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    # Sources fill up in the order of cap / weight. What the full ones leave, shared by the
    # weights of the rest, rises until no more source is full and falls from there.
    filled = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
              .withColumn("fill", F.col("cap") / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", F.col("left") / F.col("open_weight"))
              .withColumn("level", F.max("level").over(everything)))
    target = F.least("cap", F.col("level") * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def _queued(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """``rows`` (row, source, size, turn, bucket) with ``sent``: words their source has sent once they are out."""
    here = Window.partitionBy("source", "bucket").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(starts, ["source", "bucket"])
            .withColumn("sent", F.col("sent_before") + F.sum("size").over(here)))


def _finish(repeat: Column | int) -> Column:
    """Virtual finish time, mapped from [0, infinity) to [0, 1) without changing the order."""
    time = (F.lit(repeat) * F.col("source_size") + F.col("sent")) / F.nullif(F.col("target"), F.lit(0.0))
    return time / (time + 1)


def _cut(queued: DataFrame, budget: int, max_repeats: int) -> float:
    """The finish time up to which documents fit the budget.

    A histogram of words by finish time, over all rows, finds the range in which the
    budget runs out; the next one looks into that range only.
    """
    times = queued.where("size > 0").select("size", F.explode(F.array(*(_finish(i) for i in range(max_repeats)))).alias("time"))
    low, width, below = 0.0, 1.0, 0
    for _ in range(_CUT_LEVELS):
        place = F.floor((F.col("time") - low) / (width / _BINS))
        words = dict(times.where((F.col("time") >= low) & (F.col("time") < low + width))
                     .groupBy(place.alias("bin")).agg(F.sum("size").alias("words")).collect())
        for at in sorted(words):
            if below + words[at] > budget:
                low, width = low + at * (width / _BINS), width / _BINS
                break
            below += words[at]
        else:
            return low + width
    return low


def _key() -> Column:
    """The source as a text that is never null: sources in code-point order, null after all others."""
    return F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("t")).alias("source")


def _turn() -> list[Column]:
    """Place in the shuffled queue, and the part of the queue that one task numbers."""
    turn = F.xxhash64(F.lit("turn"), "doc_id")
    return [turn.alias("turn"), F.pmod(F.shiftright(turn, 40), F.lit(_BUCKETS)).alias("bucket")]


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
             size: Column | None = None) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, source, text, ...).

    Returns ``doc`` (the row), size, source_size, target (its source's) and ``times``: a
    virtual finish time for each turn that the mix takes, none for documents it leaves out
    or that have no words. ``size`` is the number of words unless given. The budget is the
    size of all documents. A null source is a source of its own; repeated rows are
    separate documents; an empty table gives an empty result.
    """
    size = (word_count(F.col("text")) if size is None else size).alias("size")
    sizes = saved(docs.select(_key(), size, *_turn()))
    parts = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = saved(source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("sent_before"))
    starts = saved(before.join(sources, "source"))
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    cut = _cut(saved(_queued(sizes, starts)), budget, max_repeats)
    times = F.array(*(_finish(i) for i in range(max_repeats)))
    taken = F.filter(times, lambda time: (F.col("size") > 0) & (time < cut))
    rows = docs.select(F.struct("*").alias("doc"), _key(), size, *_turn())
    return _queued(rows, starts).select("doc", "size", "source_size", "target", taken.alias("times"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mix: rows of ``docs`` in order of virtual finish time, repeated where their source repeats."""
    turns = mix_plan(docs, weights, max_repeats).select("doc", F.explode("times").alias("time"))
    return turns.orderBy("time").select("doc.*")
