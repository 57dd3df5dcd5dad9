"""Shards of near-equal bytes by histogram sort.

Every document has a two-part key: a hash of its text, then a hash of its id. The
search for shard boundaries counts exact bytes below candidate keys, all partitions at
once, and looks closer only into the key ranges where a boundary still misses its
target by more than the tolerance. Rows are exchanged once, when the boundaries are
known. Equal texts share the first part of the key, so they land in one shard unless
that alone would make the shards uneven; then their ids divide them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.columns import saved

_KEY_BITS = 60
_FIRST_BITS = 12
_MORE_BITS = 8
_SLOT_BUCKETS_BITS = 12


def text_bytes(text: Column) -> Column:
    """Storage size of a document: UTF-8 bytes of its text (null: none) plus 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _text_key() -> Column:
    return F.shiftrightunsigned(F.xxhash64("text"), 64 - _KEY_BITS)


def _id_key() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("id"), "doc_id"), 64 - _KEY_BITS)


def _prefix(bits: int) -> tuple[Column, Column]:
    """The key's first ``bits`` bits, as a part of the text hash and a part of the id hash."""
    if bits <= _KEY_BITS:
        return F.shiftright("k_text", _KEY_BITS - bits), F.lit(0).cast("long")
    return F.col("k_text"), F.shiftright("k_id", 2 * _KEY_BITS - bits)


def _within(ranges: set[tuple[int, int]], bits: int) -> Column:
    text, doc = _prefix(bits)
    if bits <= _KEY_BITS:
        return text.isin(sorted(t for t, _ in ranges))
    return reduce(Column.__or__, ((text == t) & (doc == d) for t, d in sorted(ranges)))


def byte_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys at which shards 1, 2, ... begin, each within ``tolerance`` of a shard's bytes.

    ``keys`` has k_text, k_id and size. A range that holds one document can't be cut, so
    there the nearer end is taken. The driver sees at most 4,096 sums, then 256 for each
    boundary that is still open.
    """
    def widen(prefix: tuple[int, int], bits: int) -> tuple[int, int]:
        if bits <= _KEY_BITS:
            return prefix[0] << (_KEY_BITS - bits), 0
        return prefix[0], prefix[1] << (2 * _KEY_BITS - bits)

    def counts(rows: DataFrame, bits: int) -> list:
        text, doc = _prefix(bits)
        return sorted(rows.groupBy(text.alias("t"), doc.alias("d")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n")).collect())

    histogram = counts(keys, bits := _FIRST_BITS)
    total = sum(r["size"] for r in histogram)
    found: dict[int, tuple[int, int]] = {}
    open_: dict[int, tuple[list, int]] = {j: (histogram, 0) for j in range(1, shards)}
    while open_:
        narrower: dict[int, tuple[tuple[int, int], int]] = {}
        for j, (rows, below) in open_.items():
            target = total * j / shards
            for at, r in enumerate(rows):
                if below + r["size"] >= target:
                    break
                below += r["size"]
            else:
                found[j] = (1 << _KEY_BITS, 0)
                continue
            low, high = target - below, below + r["size"] - target
            if min(low, high) <= tolerance * total / shards or r["n"] == 1 or bits == 2 * _KEY_BITS:
                after = rows[at + 1] if at + 1 < len(rows) else None
                if low <= high:
                    found[j] = widen((r["t"], r["d"]), bits)
                elif after:
                    found[j] = widen((after["t"], after["d"]), bits)
                else:  # the range's end, which is the start of the next one
                    step = 1 << (_KEY_BITS - bits if bits <= _KEY_BITS else 2 * _KEY_BITS - bits)
                    t, d = widen((r["t"], r["d"]), bits)
                    found[j] = (t + step, 0) if bits <= _KEY_BITS else (t, d + step)
            else:
                narrower[j] = ((r["t"], r["d"]), below)
        open_ = {}
        if narrower:
            ranges, was = {prefix for prefix, _ in narrower.values()}, bits
            bits = min(bits + _MORE_BITS, _KEY_BITS if bits < _KEY_BITS else 2 * _KEY_BITS)
            rows = counts(keys.where(_within(ranges, was)), bits)
            down = bits - was
            inside: dict[tuple[int, int], list] = {}
            for r in rows:
                parent = (r["t"] >> down, 0) if bits <= _KEY_BITS else (r["t"], r["d"] >> down)
                inside.setdefault(parent, []).append(r)
            open_ = {j: (inside[prefix], below) for j, (prefix, below) in narrower.items()}
    return [found[j] for j in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.01) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``shard`` (0 to shards-1) and ``slot``.

    Shards hold near-equal bytes as ``text_bytes`` counts them. Slots run from 0 without a
    gap in each shard, in the order of a hash of the id, so any range of slots is a random
    part of its shard. A null text counts 1 byte and is a text of its own; repeated rows
    are separate documents; an empty table gives an empty result. Columns of ``docs``
    named shard or slot are replaced.
    """
    bucket_of = F.shiftright("k_id", _KEY_BITS - _SLOT_BUCKETS_BITS)
    keys = saved(docs.select(_text_key().alias("k_text"), _id_key().alias("k_id"),
                             text_bytes(F.col("text")).alias("size")))
    splitters = byte_splitters(keys, shards, tolerance)
    shard = F.lit(0)
    for text, doc in splitters:
        shard = shard + F.when((F.col("k_text") > text) | ((F.col("k_text") == text) & (F.col("k_id") >= doc)), 1).otherwise(0)

    # Rows of a shard are numbered bucket by bucket, so no task has to hold a shard.
    earlier = Window.partitionBy("to_shard").orderBy("to_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keys.groupBy(shard.alias("to_shard"), bucket_of.alias("to_bucket")).agg(F.count("*").alias("n"))
              .select("to_shard", "to_bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_slot")))
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    packed = docs.select(F.struct(*kept).alias("doc"), _text_key().alias("k_text"), _id_key().alias("k_id"))
    within = Window.partitionBy("to_shard", "to_bucket").orderBy("k_id", "k_text")
    return (packed.withColumns({"to_shard": shard, "to_bucket": bucket_of})
            .join(starts, ["to_shard", "to_bucket"])
            .select("doc.*", F.col("to_shard").cast("int").alias("shard"),
                    (F.col("first_slot") + F.row_number().over(within) - 1).alias("slot")))
