"""Circulant MinHash groups against a comparison of all pairs, on rows made up for the tests."""

import random

import numpy as np

from contrail.llm.circulant_minhash import signatures, similar_groups

rng = random.Random(11)
WORDS = [f"w{i}" for i in range(500)]


def groups_by_all_pairs(texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 2]) for i in range(len(w) - 1)} if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_groups_equal_all_pairs(spark):
    texts = [None, "", " \n", "x", "X", "É", "x y", " ".join(rng.choice(WORDS) for _ in range(40_000))]
    # Versions of a text around the threshold: many meet in a bucket without being similar.
    for length in (12, 60, 250):
        words = [rng.choice(WORDS) for _ in range(length)]
        for _ in range(40):
            copy = list(words)
            for _ in range(rng.randint(0, length // 8)):
                copy[rng.randrange(length)] = rng.choice(WORDS).upper()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, signature string")
    found = {r.doc_id: tuple(r[1:]) for r in similar_groups(docs).collect()}
    assert found == groups_by_all_pairs(texts)
    assert len({g for _, g, _ in found.values()}) < len(texts) - 20


def test_rows_without_an_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "one two three"), (4, "one two three"), (9, "One two three"), (None, "alone here")], "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in similar_groups(docs).collect()))) == sorted(map(str, [
        (None, 2, 4, False), (4, 2, 4, True), (9, 2, 4, False), (None, 1, None, True)]))
    assert similar_groups(docs.limit(0)).count() == 0


def test_coordinates_agree_as_often_as_the_sets_are_similar():
    hashes = np.random.default_rng(3).integers(0, 2**64, 3000, dtype=np.uint64)
    shares = []
    for i in range(0, 2000, 100):  # 800 of 1,000 in common
        a, b = signatures([hashes[i:i + 900], hashes[i + 100:i + 1000]])
        shares.append((a == b).mean())
    assert abs(np.mean(shares) - 0.8) < 0.03
