"""What counting word sequences for the suffix tree takes, and what goes to every task."""

import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from contrail.llm import suffix_tree
from contrail.session import checkpoint_root


def made_up_pairs(n=200_000):
    rng = np.random.default_rng(1)
    words = rng.integers(1, 1 << 62, 300)
    return words[rng.integers(0, 300, n)], words[rng.integers(0, 300, n)]


def test_summing_pairs_takes_little_memory():
    prefix, suffix = made_up_pairs()
    for n in (None, np.ones(len(prefix), dtype=np.int64)):
        tracemalloc.start()
        _, first, second, count = suffix_tree._summed(prefix, suffix, n)
        taken = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert taken < 48 * len(prefix)  # six numbers for each pair
        pairs, seen = np.unique(np.stack([prefix, suffix]), axis=1, return_counts=True)
        assert dict(zip(zip(first, second), count)) == dict(zip(zip(*pairs), seen))


def test_packed_pairs_are_restored():
    prefix, suffix = made_up_pairs(5000)
    order = np.argsort(prefix)
    given = prefix[order], suffix[order], np.arange(5000)
    packed = suffix_tree._small(*given)
    assert all((a == b).all() for a, b in zip(suffix_tree._restored(*packed), given))
    assert len(packed[2]) < 5000 * 8


def test_sorted_pairs_take_few_bytes():
    _, prefix, suffix, n = suffix_tree._summed(*made_up_pairs())
    order = np.lexsort((suffix, prefix))
    given = prefix[order], suffix[order], n[order]
    packed = suffix_tree._small(*given)
    assert all((a == b).all() for a, b in zip(suffix_tree._restored(*packed), given))
    assert len(packed[2]) < 0.6 * len(order)


def test_counted_pairs_are_all_there_and_nearly_sorted():
    prefix, suffix = made_up_pairs()
    first, second, n = suffix_tree._counted(prefix, suffix, suffix_tree._Keys(np.unique(suffix)[::2]))
    assert (np.diff(first >> 20) >= 0).all()
    key, _, _, total = suffix_tree._summed(first, second, n)
    expected, _, _, times = suffix_tree._summed(prefix, suffix)
    assert (key == expected).all() and (total == times).all() and len(n) < 1.01 * len(key)


def test_marks_tell_nearly_all_other_keys_apart(spark):
    keys = spark.range(2_000_000).select(F.shiftrightunsigned(F.xxhash64("id"), 1).alias("key"), "id")
    marks = suffix_tree._marks(keys.where("id % 2 = 0"))
    known, others = (keys.where(f"id % 2 = {i}").select("key").toArrow().column(0).to_numpy() for i in (0, 1))
    assert suffix_tree._marked(marks, known).all()
    assert suffix_tree._marked(marks, others).mean() < 0.005


def test_fitting_leaves_nothing_but_the_tree(spark):
    texts = spark.createDataFrame([("a b c a b d",)] * 20, "text string")
    before = set(os.listdir(checkpoint_root(spark)))
    tree = suffix_tree.fit_suffix_tree(texts, least_gain=0.1)[0]
    assert len(set(os.listdir(checkpoint_root(spark))) - before) == 1
    assert tree.count() > 5


def test_only_so_many_sequences_go_to_every_task(spark, monkeypatch):
    tree = spark.createDataFrame([(n,) for n in [1, 2, 2, 3, 4, 7, 8, 9, 100]], "n long")
    assert suffix_tree._least_frequent(tree, 2.5) == 2.5
    monkeypatch.setattr(suffix_tree, "_FREQUENT", 4)
    assert suffix_tree._least_frequent(tree, 2.5) == 8
    assert suffix_tree._least_frequent(tree, 50.0) == 50


def test_as_many_sequences_as_may_go_to_every_task_do(spark):
    tree = spark.createDataFrame([(n,) for n in [1, 2, 2, 3, 4, 7, 8, 9, 100]], "n long")
    for least, most, expected in ((2.5, 4, 4), (2.5, 5, 5), (0, 7, 6), (0, 9, 9), (50, 4, 1)):
        assert tree.where(suffix_tree._most_frequent(tree, least, most)).count() == expected


def test_keys_are_found_and_named():
    words = np.unique(np.append(made_up_pairs()[0], [1, (1 << 63) - 2]))
    for known in (words[::2], words[:0]):
        names = suffix_tree._Keys(known)
        at, found = names.find(words)
        assert (found == np.isin(words, known)).all() and (at == np.searchsorted(known, words)).all()
        short = suffix_tree._named(names, words)
        assert (short[found] < len(words)).all() and (suffix_tree._unnamed(known, short) == words).all()


def test_scores_do_not_depend_on_which_sequences_are_looked_up(spark, monkeypatch):
    # Texts made up for the test, of words that are rare and of some that aren't.
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{i}" for i in rng.zipf(1.3, 300) % 5000) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", texts[0]])] + [(None, texts[1])], "doc_id long, text string").repartition(3)
    training = docs.where("doc_id % 5 > 0").select("text")

    def scores(share):
        return suffix_tree.score_texts(docs, training, share, least_gain=1.0)

    whole = scores(0.0).toPandas().sort_values("doc_id").reset_index(drop=True)
    for name, value in (("_TREE_PART", 500), ("_HELD", 5000), ("_NAMED", 100)):
        monkeypatch.setattr(suffix_tree, name, value)
    trees, looked_up = [], suffix_tree._looked_up
    monkeypatch.setattr(suffix_tree, "_looked_up", lambda docs, score, tree: trees.append(tree) or looked_up(docs, score, tree))
    joined = scores(1.0).toPandas().sort_values("doc_id").reset_index(drop=True)
    assert trees[0].count() > 500 * 3
    assert len(whole) == 304 and list(whole.n_tokens[:2]) == [301, 301]
    for name in whole.columns:
        assert np.allclose(whole[name].astype(float), joined[name].astype(float), rtol=1e-12, equal_nan=True), name
