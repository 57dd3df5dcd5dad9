"""Merkle manifests: one digest for a whole table, and for every row a proof that it belongs to it.

The rows of each group are the leaves of a tree, ordered by key; the groups' roots, ordered by
group, are the leaves of one more tree. Every ``arity`` neighbouring nodes have a parent, which
is the digest of their digests. A level is one Spark job: each node finds its siblings by
joining the level to itself on computed positions, and the first node of each run emits the
parent. Nodes are dealt out by group and position, so a large group is spread over all tasks.

A row's proof lists the siblings that it meets on the way up. Proofs are put together from the
root down, so that rows share the work for the levels above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.columns import packed

_STEP = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes; a null is a dash."""
    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(c.cast("string")) for c in columns)), 256)


def _numbered(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` (group, order, digest, ...) with ``at``, the place in the group, and ``n``, the group's size; and the largest size."""
    row = F.monotonically_increasing_id()
    order = ["group", "order", "digest"]
    rows = packed(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumns({"part": F.shiftright(row, 33), "row": row}))
    # One row for each partition that holds a part of the group.
    parts = rows.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("here"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("group", "part", F.sum("here").over(whole).alias("n"),
                         (F.coalesce(F.sum("here").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    widest = rows.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    return rows.join(parts, ["group", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift"), widest


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` (group, at, digest, ...) with the joined digests of the siblings ``before`` and ``after`` each."""
    slot = F.col("at") % arity
    before, after = [], []
    linked = nodes
    for shift in range(1, arity):
        others = nodes.select("group", F.col("at").alias("sibling"), F.col("digest").alias(f"sibling_{shift}"))
        linked = (linked.withColumn("sibling", F.col("at") - slot + (slot + shift) % arity)
                  .join(others, ["group", "sibling"], "left").drop("sibling"))
        digest = F.coalesce(f"sibling_{shift}", F.lit(""))
        after.append(F.when(slot + shift < arity, digest).otherwise(""))
        before.append(F.when(slot + shift >= arity, digest).otherwise(""))
    return linked.withColumns({"before": F.concat(*before), "after": F.concat(*after)}).drop(
        *(f"sibling_{shift}" for shift in range(1, arity)))


def _levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the groups' trees from the leaves up; a group's root is its only node (n = 1) of a level."""
    levels = []
    nodes, widest = _numbered(leaves)
    while widest:
        levels.append(packed(_with_siblings(nodes, arity)))
        widest = 0 if widest == 1 else -(-widest // arity)
        nodes = levels[-1].where((F.col("n") > 1) & (F.col("at") % arity == 0)).select(
            "group", F.floor(F.col("at") / arity).alias("at"), F.ceil(F.col("n") / arity).alias("n"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
    return levels


def _paths(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves with ``subroot`` and ``path``: the steps to the group's root, then those in ``tops`` (group, path)."""
    found = None
    for level in reversed(levels):
        roots = level.where("n = 1").join(tops, "group").withColumn("subroot", F.col("digest"))
        if found is not None:
            parents = found.select("group", F.col("at").alias("parent"), "subroot", "path")
            inner = (level.where("n > 1").withColumn("parent", F.floor(F.col("at") / arity)).join(parents, ["group", "parent"])
                     .withColumn("path", F.concat(F.array(F.struct("before", "after")), "path")).drop("parent"))
            roots = roots.unionByName(inner)
        found = roots
    return found


def with_proofs(rows: DataFrame, group: str, key: str, digest: str, arity: int = 3) -> DataFrame:
    """``rows`` with ``subroot`` (its group's digest), ``root`` (the table's) and ``path``, the proof.

    ``digest`` names the column with a row's own digest. Rows of a group are ordered by ``key``,
    nulls first; rows that share it by digest, so repeated rows count each and their order
    doesn't matter. Null is a group of its own, before all others. A run of nodes at the end of
    a level may be shorter than ``arity``. Columns of ``rows`` with the results' names are
    replaced. An empty table has no root and gives an empty result. ``path`` grows with the
    logarithm of the table's size.
    """
    kept = F.struct(*(F.col(c) for c in rows.columns if c.lower() not in ("subroot", "root", "path")))
    name = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    levels = _levels(rows.select(kept.alias("leaf"), name.alias("group"), F.col(key).alias("order"), F.col(digest).alias("digest")), arity)
    if not levels:
        return rows.limit(0).select(F.lit(None).cast("string").alias("subroot"), F.lit(None).cast("string").alias("root"),
                                    F.lit(None).cast(_STEP).alias("path"), kept.alias("leaf")).select("leaf.*", "subroot", "root", "path")
    subroots = levels[0].where("n = 1").select("group", "digest")
    for level in levels[1:]:
        subroots = subroots.union(level.where("n = 1").select("group", "digest"))
    upper = _levels(subroots.select(F.lit("").alias("group"), F.col("group").alias("order"), "digest"), arity)
    root = upper[-1].first()["digest"]
    top = upper[0].sparkSession.range(1).select(F.lit("").alias("group"), F.array().cast(_STEP).alias("path"))
    tops = packed(_paths(upper, top, arity).select(F.col("order").alias("group"), "path"))
    return _paths(levels, tops, arity).select("leaf.*", "subroot", F.lit(root).alias("root"), "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along a path; it differs from the table's if the row was changed."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from left to right and from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
