"""Near duplicates: all pairs of documents with similar sets of word shingles, and their groups.

Shingles are hashed into groups, and a document's number of shingles in each group is a
point. Two documents share at most the sum of the coordinate minima of their points, which
rules out most pairs without looking at a shingle. The points are kept in pages, each with
the box that holds them, so one comparison of two boxes rules out whole pages.

Spark deals the documents to the pages: similar sets always share one of their first
shingles, in an order that all documents agree on and that puts widespread shingles last,
so pages are built and compared for each such shingle alone. Documents with equal sets
count once. A first round links each document to one other that it shares a shingle with;
the second compares only pages whose documents aren't linked yet. What survives is
verified on the texts, so links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrays import mixed, text_groups, word_hashes
from contrail.llm.columns import saved
from contrail.session import sized_broadcast

SHINGLE_WORDS = 5
_GROUPS = 256
_PAGE = 256
_COUNTED_AT_ONCE = 4_000_000
_BROADCAST_ROWS = 500_000
_ORDER = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's sorted set of shingle hashes; a text of fewer words is one shingle, one of none has no set."""
    words, first = word_hashes(texts)
    full = max(len(words) - SHINGLE_WORDS + 1, 0)
    rolled = np.zeros(full, dtype=np.uint64)
    for i, factor in enumerate(_ORDER):
        rolled += words[i : i + full] * factor
    rolled = mixed(rolled)
    for start, end in zip(first[:-1], first[1:], strict=True):
        if 0 < end - start < SHINGLE_WORDS:
            short = words[start:end] * _ORDER[: end - start]
            yield mixed(np.array([short.sum(dtype=np.uint64) + np.uint64(end - start)], dtype=np.uint64))
        else:
            yield np.unique(rolled[start : max(end - SHINGLE_WORDS + 1, start)])


def _point(shingles: np.ndarray) -> bytes:
    """Number of shingles in each group, a byte each after a common factor; never too low."""
    counts = np.bincount((shingles & np.uint64(_GROUPS - 1)).astype(np.int64), minlength=_GROUPS)
    factor = counts.max() // 255 + 1
    return np.int32(factor).tobytes() + (-(-counts // factor)).astype(np.uint8).tobytes()


def _coordinates(points: bytes) -> np.ndarray:
    """One row for each of the joined ``points``."""
    rows = np.frombuffer(points, dtype=np.uint8).reshape(-1, _GROUPS + 4)
    return rows[:, 4:] * rows[:, :4].copy().view(np.int32)


def _allowed(minima: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets that share at most ``minima`` and have ``sizes`` together can be similar."""
    return (100 + percent) * minima >= percent * sizes


def _column_sets(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in text_groups(column):
        yield from _shingles(texts)


def widespread_shingles(docs: DataFrame, share: float = 5e-5, at_least: int = 16) -> np.ndarray:
    """Sorted hashes of shingles that more than ``share`` of all documents and ``at_least`` documents hold.

    There can't be more of them than the mean document has shingles, divided by ``share``.
    They only set an order, so it does no harm that a shingle which many tasks see once isn't counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for batch in batches:
            for shingles in _column_sets(batch.column(0)):
                held.append(shingles)
                size += len(shingles)
                if size > _COUNTED_AT_ONCE:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    least = max(at_least, share * docs.count())
    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > least).select("shingle").toArrow().column(0).to_numpy()
    return np.sort(found.view(np.uint64))


def shingle_sets(docs: DataFrame, percent: int) -> DataFrame:
    """For each row of ``docs``: doc_id, n (size of its set), set_key, first shingles and point.

    Two sets that are ``percent`` similar share at least that part of either, so they
    can't differ in all of the first shingles of both: one more than the rest may be missing.
    """
    widespread = widespread_shingles(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in _column_sets(batch.column("text")):
                n = len(shingles)
                order = shingles
                if len(widespread) and n:
                    at = np.minimum(np.searchsorted(widespread, shingles), len(widespread) - 1)
                    common = widespread[at] == shingles
                    order = np.concatenate([shingles[~common], shingles[common]])
                first = order[: n - -(-n * percent // 100) + 1] if n else order
                rows.append((n, blake2b(shingles.tobytes(), digest_size=16).digest() if n else None, first.view(np.int64), _point(shingles)))
            n, keys, first, points = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(first, pa.list_(pa.int64())), pa.array(points, pa.binary())],
                ["doc_id", "n", "set_key", "first", "point"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n long, set_key binary, first array<long>, point binary")


def shared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by their first column, those whose value another row has too.

    The first and the last row stay in any case: the next task may hold their like.
    """
    before, last = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        value = table.column(0).to_numpy()
        same = value[1:] == value[:-1]
        keep = np.concatenate([[before is None or before == value[0]], same]) | np.concatenate([same, [False]])
        before, last = (value[-2] if len(value) > 1 else before), table.slice(len(value) - 1)
        yield table.slice(0, len(value) - 1).filter(pa.array(keep[:-1]))
    if last is not None:
        yield last


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose points allow the similarity."""
    @F.arrow_udf("boolean")
    def possible(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
        found = [_allowed(np.minimum(_coordinates(a.as_py()), _coordinates(b.as_py())).sum(), n.as_py(), percent)
                 for a, b, n in zip(left, right, sizes, strict=True)]
        return pa.array(found, pa.bool_())

    for end in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("point").alias(f"point_{end}")), end)
    return pairs.where(possible("point_a", "point_b", F.col("n_a") + F.col("n_b"))).select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts' shingle sets are at least ``percent`` similar."""
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(_column_sets(left), _column_sets(right), strict=True):
            shared = len(a) + len(b) - len(np.union1d(a, b))
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    pairs = sized_broadcast(pairs, _BROADCAST_ROWS)
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).join(pairs, "a")
    ends = sized_broadcast(pairs.select("b").distinct(), _BROADCAST_ROWS)
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).join(ends, "b")
    return left.join(right, "b").where(similar("text_a", "text_b")).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component's name is its smallest node.

    Every step ties each node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until all are tied to the smallest node they reach.
    """
    links = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        links = saved(large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                      .select("e.*").where("u > v").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        state = now


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (shingle, component, doc_id, n, point), sorted, as pages of one shingle each.

    A page has its members, their points, and the box's upper corner; its components and
    sizes lie between the given ones.
    """
    names = ["shingle", "page", "from_component", "to_component", "from_n", "to_n", "corner", "docs", "components", "sizes", "points"]
    for batch in batches:
        shingle, component, doc, n = (batch.column(i).to_numpy() for i in range(4))
        if not len(shingle):
            continue
        points = batch.column(4).to_pylist()
        cuts = [0, *(np.flatnonzero(shingle[1:] != shingle[:-1]) + 1).tolist(), len(shingle)]
        rows = []
        for start, end in ((i, min(i + _PAGE, stop)) for begin, stop in zip(cuts, cuts[1:]) for i in range(begin, stop, _PAGE)):
            part = slice(start, end)
            rows.append((int(shingle[start]), int(doc[start]), int(component[part].min()), int(component[part].max()), int(n[part].min()),
                         int(n[part].max()), _coordinates(b"".join(points[part])).max(axis=0).astype(np.int32).tobytes(),
                         doc[part].tobytes(), component[part].tobytes(), n[part].tobytes(), b"".join(points[part])))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names)


def _candidates(percent: int):
    """Pairs of documents in two pages that aren't linked yet and whose points allow the similarity."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in batch.to_pylist():
                left, right = (_coordinates(row[f"points_{x}"]) for x in "ab")
                corner = np.frombuffer(row["corner_b"], dtype=np.int32)
                docs, others = (np.frombuffer(row[f"docs_{x}"], dtype=np.int64) for x in "ab")
                tied, other_tied = (np.frombuffer(row[f"components_{x}"], dtype=np.int64) for x in "ab")
                sizes, other_sizes = (np.frombuffer(row[f"sizes_{x}"], dtype=np.int64) for x in "ab")
                for i in np.flatnonzero(_allowed(np.minimum(left, corner).sum(axis=1), sizes + row["from_n_b"], percent)):
                    near = (tied[i] != other_tied) & _allowed(np.minimum(left[i], right).sum(axis=1), sizes[i] + other_sizes, percent)
                    if row["same"]:
                        near &= np.arange(len(others)) > i
                    a.extend([docs[i]] * int(near.sum()))
                    b.extend(others[near])
            a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return search


def _links(sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents with different sets that tie together all that are similar."""
    classes = sets.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("first").alias("first"))
    first = classes.select(F.explode("first").alias("shingle"), "doc_id")
    shared = saved(first.repartitionByRange("shingle", "doc_id").sortWithinPartitions("shingle").mapInArrow(shared_rows, "shingle long, doc_id long"))
    # Copies of a document share many shingles; one of those with the same documents is enough.
    blocks = (shared.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("doc_id").alias("leader"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
              .groupBy("docs", "leader", "who").agg(F.min("shingle").alias("shingle")).select("shingle", "leader"))
    shared = saved(shared.join(blocks, "shingle"))

    stars = (shared.where("doc_id > leader").groupBy(F.col("doc_id").alias("b"), F.col("leader").alias("a")).count()
             .groupBy("b").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a")))
    links = saved(_verified(_possible(stars, sets, percent), docs, percent))
    tied = components(links)

    members = shared.join(tied.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "shingle", F.coalesce("component", "doc_id").alias("component"), "doc_id")
    open_ = members.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    points = members.join(open_, "shingle").join(sets.select("doc_id", "n", "point"), "doc_id")
    order = ["shingle", "component", "n", "doc_id"]
    pages = saved(points.select("shingle", "component", "doc_id", "n", "point").repartitionByRange(*order)
                  .sortWithinPartitions(*order)
                  .mapInArrow(_pages, "shingle long, page long, from_component long, to_component long, from_n long, to_n long, "
                                      "corner binary, docs binary, components binary, sizes binary, points binary"))
    a, b = (pages.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in pages.columns[1:])) for x in "ab")
    one = (F.col("from_component_a") == F.col("to_component_b")) & (F.col("to_component_a") == F.col("from_component_b"))
    sizes = (100 * F.col("to_n_a") >= percent * F.col("from_n_b")) & (100 * F.col("to_n_b") >= percent * F.col("from_n_a"))
    met = a.join(b, "shingle").where((F.col("page_a") <= F.col("page_b")) & ~one & sizes).withColumn("same", F.col("page_a") == F.col("page_b"))
    pairs = saved(met.mapInArrow(_candidates(percent), "a long, b long").distinct())
    return links.union(_verified(pairs, docs, percent))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    A document's set holds its distinct shingles of five words (A-Z as a-z). Documents are
    linked when their sets' intersection is at least ``percent`` of the union. component_id
    is the smallest doc_id that links lead to, the document's own included. A text of fewer
    than five words is one shingle. A null text, or one without words, has an empty set and
    no links. Rows that share a doc_id are expected to share their text.
    """
    sets = saved(shingle_sets(docs, percent))
    groups = components(_links(sets, docs.select("doc_id", "text"), percent))
    classes = (sets.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
               .join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component")))
    return sets.join(classes, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; of rows that share it, one."""
    kept = near_duplicate_groups(docs, percent).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns)
