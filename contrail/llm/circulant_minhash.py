"""Near duplicates by circulant MinHash, banding and an exact comparison of shingle sets.

A signature needs many random orders of all shingles; its coordinates are the first shingle
of the document in each. Here two permutations give them all: the first scatters the shingles
over a circle of 2**32 places, the second ranks the places, and each coordinate turns the
circle one place further. Two sets agree in a coordinate with the chance of their Jaccard
similarity.

Coordinates are cut into bands, and documents that agree in a whole band meet. Sets that are
80 percent similar miss each other in all of the 40 bands once in five million times. Each document of a
bucket is first compared with its least one, which ties most groups of copies together. Only
buckets whose documents aren't all tied are looked at again, page by page: there, pairs whose
signatures agree well are compared at once, and only links leave the task. All links are
confirmed on the full sets. Documents with equal sets count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrays import mixed, text_groups, word_hashes
from contrail.llm.columns import packed
from contrail.llm.near_duplicates import components, shared_rows
from contrail.session import sized_broadcast

SHINGLE_WORDS = 2
BANDS = 40
BAND_ROWS = 5
_COORDINATES = BANDS * BAND_ROWS
_PAGE_DOCS = 512
_BROADCAST_ROWS = 500_000  # of one or two ids each
_PAGE_SHINGLES = 500_000
_ORDER = mixed(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's sorted set of shingle hashes; a text of fewer words is one shingle, one of none has no set."""
    words, first = word_hashes(texts)
    full = max(len(words) - SHINGLE_WORDS + 1, 0)
    rolled = mixed(sum((words[i : i + full] * _ORDER[i] for i in range(SHINGLE_WORDS)), np.zeros(full, dtype=np.uint64)))
    for start, end in zip(first[:-1], first[1:], strict=True):
        if 0 < end - start < SHINGLE_WORDS:
            yield mixed((words[start:end] * _ORDER[: end - start]).sum(dtype=np.uint64, keepdims=True) + np.uint64(end - start))
        else:
            yield np.unique(rolled[start : max(end - SHINGLE_WORDS + 1, start)])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit coordinates for each set of shingle hashes; an empty set has zeros."""
    rows = np.zeros((len(sets), _COORDINATES), dtype=np.uint16)
    filled = np.array([len(s) > 0 for s in sets], dtype=bool)
    if not filled.any():
        return rows
    sizes = np.array([len(s) for s in sets])[filled]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    place = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    rank, shifted = np.empty_like(place), np.empty_like(place)
    found = np.empty((_COORDINATES, len(sizes)), dtype=np.uint32)
    for turn in range(_COORDINATES):
        # A permutation of all 32-bit numbers: shifts and odd factors can be undone.
        np.add(place, np.uint32(turn), out=rank)
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(rank, np.uint32(shift), out=shifted)
            np.bitwise_xor(rank, shifted, out=rank)
            np.multiply(rank, np.uint32(factor), out=rank)
        np.right_shift(rank, np.uint32(16), out=shifted)
        np.bitwise_xor(rank, shifted, out=rank)
        found[turn] = np.minimum.reduceat(rank, starts)
    rows[filled] = (found * np.uint32(0x9E3779B1) >> np.uint32(16)).T
    return rows


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in text_groups(batch.column("text")):
            sets = list(_shingles(texts))
            keys = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(done, len(texts)).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.binary()), pa.array([row.tobytes() for row in signatures(sets)], pa.binary())],
                ["doc_id", "n", "set_key", "signature"])
            done += len(texts)


def _coordinates(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, _COORDINATES)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, doc_id) for each band of each row of (doc_id, signature)."""
    for batch in batches:
        rows = _coordinates(batch.column("signature")).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
        bucket = mixed(np.arange(BANDS, dtype=np.uint64) + np.zeros((len(rows), 1), dtype=np.uint64))
        for i in range(BAND_ROWS):
            bucket = mixed(bucket + rows[:, :, i])
        yield pa.RecordBatch.from_arrays([pa.array(bucket.ravel().view(np.int64)), pa.array(np.repeat(batch.column("doc_id").to_numpy(), BANDS))], ["bucket", "doc_id"])


def _least_agreement(percent: int) -> int:
    """Coordinates that two similar sets share at least; six standard deviations below the mean, so one pair in a billion has fewer."""
    share = percent / 100
    return int(_COORDINATES * share - 6 * np.sqrt(_COORDINATES * share * (1 - share)))


def _comparable(sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    return 100 * np.minimum(sizes, others) >= percent * np.maximum(sizes, others)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _with_ends(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """The pairs (a, b) with ``columns`` of both documents, from a table by doc_id.

    Few pairs go to the table, so that only the rows they need are dealt out; many are dealt out with it.
    """
    def end(x: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns))

    pairs = sized_broadcast(pairs, _BROADCAST_ROWS)
    ends = sized_broadcast(pairs.select("b").distinct(), _BROADCAST_ROWS)
    return end("a").join(pairs, "a").join(end("b").join(ends, "b", "left_semi"), "b")


def _agreeing(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and signatures allow the similarity."""
    least = _least_agreement(percent)

    @F.arrow_udf("boolean")
    def agree(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
        same = (_coordinates(left) == _coordinates(right)).sum(axis=1)
        return pa.array((same >= least) & _comparable(n_left.to_numpy(), n_right.to_numpy(), percent))

    return _with_ends(pairs, classes, ["n", "signature"]).where(agree("signature_a", "signature_b", "n_a", "n_b")).select("a", "b")


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' full shingle sets are at least ``percent`` similar."""
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = ((s for texts in text_groups(side) for s in _shingles(texts)) for side in (left, right))
        return pa.array([_similar(a, b, percent) for a, b in zip(*sets, strict=True)], pa.bool_())

    return packed(_with_ends(pairs, docs, ["text"]).where(similar("text_a", "text_b")).select("a", "b").distinct())


def _paged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, component, n, doc_id, signature, text), sorted, as pages of one bucket and bounded size each."""
    for batch in batches:
        bucket, component, n, doc = (batch.column(i).to_numpy() for i in range(4))
        signature, text = batch.column(4).to_pylist(), batch.column(5)
        start = 0
        for i in range(1, len(bucket) + 1):
            if i < len(bucket) and bucket[i] == bucket[start] and i - start < _PAGE_DOCS and n[start : i + 1].sum() <= _PAGE_SHINGLES:
                continue
            part = slice(start, i)
            row = (int(bucket[start]), int(doc[start]), int(component[part].min()), int(component[part].max()), int(n[part].min()), int(n[part].max()),
                   component[part].tolist(), n[part].tolist(), doc[part].tolist(), b"".join(signature[part]), text.slice(start, i - start).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [
                "bucket", "page", "from_component", "to_component", "from_n", "to_n", "components", "sizes", "docs", "signatures", "texts"])
            start = i


def _tied(percent: int):
    """Links between documents of two pages that aren't tied yet; texts are compared only where sizes and signatures allow it."""
    least = _least_agreement(percent)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (tied, sizes, docs), (other_tied, other_sizes, others) = (
                    [np.array(row[f"{c}_{x}"]) for c in ("components", "sizes", "docs")] for x in "ab")
                left, right = (np.frombuffer(row[f"signatures_{x}"], dtype=np.uint16).reshape(-1, _COORDINATES) for x in "ab")
                sets, other_sets = (list(_shingles([t.encode() for t in row[f"texts_{x}"]])) for x in "ab")
                found = []
                for i, doc in enumerate(docs):
                    near = (tied[i] != other_tied) & _comparable(sizes[i], other_sizes, percent)
                    if row["page_a"] == row["page_b"]:
                        near[: i + 1] = False
                    at = np.flatnonzero(near)
                    for j in at[(left[i] == right[at]).sum(axis=1) >= least]:
                        if _similar(sets[i], other_sets[j], percent):
                            found.append((min(doc, others[j]), max(doc, others[j])))
                yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in range(2)], ["a", "b"])

    return search


def _links(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents with different sets that tie together all that are similar."""
    buckets = packed(classes.select("doc_id", "signature").mapInArrow(_banded, "bucket long, doc_id long"))
    shared = packed(buckets.repartitionByRange("bucket", "doc_id").sortWithinPartitions("bucket").mapInArrow(shared_rows, "bucket long, doc_id long"))
    # Copies meet in many bands; one of the buckets with the same documents is enough.
    blocks = (shared.groupBy("bucket").agg(F.count("*").alias("docs"), F.min("doc_id").alias("leader"), F.bit_xor(F.xxhash64("doc_id")).alias("who")).where("docs > 1")
              .groupBy("docs", "leader", "who").agg(F.min("bucket").alias("bucket")).select("bucket", "leader"))
    shared = packed(shared.join(blocks, "bucket"))
    stars = (shared.where("doc_id > leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = _confirmed(_agreeing(stars, classes, percent), docs, percent)

    members = shared.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", F.coalesce("component", "doc_id").alias("component"), "doc_id")
    # A bucket of two has been compared already.
    open_ = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("docs")).where("low < high and docs > 2")
    rows = packed(members.join(open_.select("bucket"), "bucket"))
    ids = sized_broadcast(rows.select("doc_id").distinct(), _BROADCAST_ROWS)
    texts = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    rows = rows.join(classes.select("doc_id", "n", "signature").join(ids, "doc_id", "left_semi").join(texts, "doc_id"), "doc_id")
    order = ["bucket", "component", "n", "doc_id"]
    pages = packed(rows.select(*order, "signature", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _paged, "bucket long, page long, from_component long, to_component long, from_n long, to_n long, "
                "components array<long>, sizes array<long>, docs array<long>, signatures binary, texts array<string>"))
    bounds = ["page", "from_component", "to_component", "from_n", "to_n"]
    a, b = (pages.select("bucket", *(F.col(c).alias(f"{c}_{x}") for c in bounds)) for x in "ab")
    one = (F.col("from_component_a") == F.col("to_component_b")) & (F.col("to_component_a") == F.col("from_component_b"))
    sizes = (100 * F.col("to_n_a") >= percent * F.col("from_n_b")) & (100 * F.col("to_n_b") >= percent * F.col("from_n_a"))
    meetings = a.join(b, "bucket").where((F.col("page_a") <= F.col("page_b")) & ~one & sizes).select("bucket", "page_a", "page_b")
    # Pages are fetched by their own key, so the meetings of one bucket are dealt out.
    for x in "ab":
        body = pages.select("bucket", *(F.col(c).alias(f"{c}_{x}") for c in ("page", "components", "sizes", "docs", "signatures", "texts")))
        meetings = meetings.join(body, ["bucket", f"page_{x}"])
    return links.union(packed(meetings.mapInArrow(_tied(percent), "a long, b long").distinct()))


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and ``kept``.

    A document's set holds its distinct shingles of two words (A-Z as a-z). Documents are
    linked when their sets' intersection is at least ``percent`` of the union. component_id is
    the smallest doc_id that links lead to, the document's own included; that document is kept.
    A text of fewer than two words is one shingle. A null text, or one without words, has an
    empty set and no links. Rows that share a doc_id are expected to share their text. A row
    without a doc_id belongs to the documents with the same set, if there are any; else it has
    no component and is kept.
    """
    sets = packed(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, n long, set_key binary, signature binary"))
    classes = packed(sets.where("n > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("signature").alias("signature")))
    tied = components(_links(classes, docs.select("doc_id", "text"), percent))
    named = classes.select("set_key", F.col("doc_id").alias("node")).join(tied, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return sets.join(named, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
