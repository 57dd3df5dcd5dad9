"""Merkle manifests against a tree built in plain Python, on rows made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from contrail.llm.merkle import folded, path_digest, row_digest, with_proofs

SCHEMA = "doc_id long, source string, text string, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, arity):
    """The root, and for each node the siblings on its way up."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for at in run:
                for i in under[at]:
                    paths[i] += [nodes[k] for k in run if k != at]
        nodes, under = [digest(*(nodes[k] for k in run)) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return nodes[0], paths


def expected(rows, arity):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(*r[:3]) for r in groups[name]], arity) for name in names]
    root, tops = tree([sub for sub, _ in trees], arity)
    return sorted((leaf(*r[:3]), sub, root, digest(*path, *top)) for name, (sub, paths), top in zip(names, trees, tops)
                  for r, path in zip(groups[name], paths))


def proofs(spark, rows, arity=3):
    docs = spark.createDataFrame(rows, SCHEMA)
    return with_proofs(docs.withColumn("leaf", row_digest(*(F.col(c) for c in ("doc_id", "source", "text")))), "source", "doc_id", "leaf", arity)


def test_proofs_equal_a_plain_tree(spark):
    odd = [(None, "a", "no id", "x"), (500, None, None, "x"), (501, "", "", "x"), (7, "a", "same id", "x"), (502, "é", "ü" * 50_000, None)]
    rows = odd + [(i, "hot" if i % 3 else "bc"[i % 2], f"text {i}", "x") for i in range(100)] + [(100, "hot", "twice", "x")] * 2
    for arity in (2, 3, 5):
        found = proofs(spark, rows, arity)
        assert sorted(map(tuple, found.select("leaf", "subroot", "root", path_digest(F.col("path"))).collect())) == expected(rows, arity)
    assert found.where(folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == len(rows)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    found = proofs(spark, [(i, "s", f"text {i}", None) for i in range(20)])
    changed = F.when(F.col("doc_id") % 4 == 0, F.upper("text")).otherwise(F.col("text"))
    arrived = row_digest(F.col("doc_id"), F.col("source"), changed)
    intact = found.where(folded(arrived, F.col("path")) == F.col("root"))
    assert sorted(r.doc_id for r in intact.collect()) == [i for i in range(20) if i % 4]


def test_small_tables(spark):
    one = proofs(spark, [(1, None, None, None)]).first()
    assert one.leaf == one.subroot == one.root and one.path == []
    none = proofs(spark, [])
    assert none.count() == 0 and none.columns == proofs(spark, [(1, None, None, None)]).columns
