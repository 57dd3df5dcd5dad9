"""Periodic runs against a search of every period, on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from contrail.llm.periodic_runs import periodic_runs, runs_of, strongest

rng = random.Random(5)


def every_period(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def periodic(n, words):
    text = [rng.choice(words) for _ in range(n)]
    at, period = rng.randrange(n), rng.randint(1, max(n // 3, 1))
    return text[:at] + [text[at + i % period] if at + i % period < n else text[-1] for i in range(n - at)]


def test_runs_equal_a_search_of_every_period():
    for _ in range(400):
        texts = [periodic(rng.randint(1, 80), [b"a", b"b", b"c", b"\xc3\xa9"][:rng.randint(1, 4)]) for _ in range(rng.randint(0, 4))] + [[]]
        assert [[tuple(map(int, run)) for run in runs] for runs in runs_of(texts)] == [every_period(t) for t in texts]


def test_texts_lose_their_repetitions(spark):
    long = [f"w{i}" for i in range(30_000)]
    texts = [None, "", " \n", "a A a A a A", "ha ha ha ha ha\tha ha!", "x " + "a b c " * 4 + "y", " ".join(long + long[-5000:] * 4)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("r")).select("*", strongest(F.col("r.runs")).alias("best")).orderBy("doc_id").collect()
    assert [r.r.collapsed for r in found] == ["", "", "", "a A a A a A", "ha ha!", "x a b c y", " ".join(long)]
    assert [r.best and tuple(r.best) for r in found] == [None, None, None, None, (0, 6, 1), (1, 12, 3), (25_000, 25_000, 5000)]


def test_the_strongest_of_equal_runs_comes_first(spark):
    text = "a a a a a a - b c b c b c b c b c b c - d d d d d d"
    row = spark.createDataFrame([(text,)], "text string").select(periodic_runs(F.col("text")).alias("r")).select(strongest(F.col("r.runs")).alias("best")).first()
    assert tuple(row.best) == (0, 6, 1)
