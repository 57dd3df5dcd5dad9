"""A quality classifier from trusted texts and unlabelled ones.

Positive-unlabelled learning: no text is taken as bad. The unlabelled texts hold good ones
in a share that is estimated beforehand, so their risk as negatives, less that share of the
trusted texts' risk as negatives, is the risk of the bad ones. That difference can't be
below zero; where the model has fitted so well that it is, the step goes back instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrays import text_groups, word_hashes
from contrail.llm.columns import packed

_CLASSES = 8


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 128:
        return 7
    if char in "\n\r":
        return 4
    if char.isspace():
        return 3
    if char.isalpha():
        return int(char.isupper())
    return 2 if char.isdigit() else 5 if char in ".,;:'\"-?()" else 6


_KIND = np.array([_kind(b) for b in range(256)])


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: list[bytes]) -> np.ndarray:
    """A row for each text: shares of its character-kind trigrams, repetition, word and text length."""
    kinds = _KIND[np.frombuffer(b"".join(b" " + t + b"  " for t in texts) + b"  ", dtype=np.uint8)]
    grams = kinds[:-2] * _CLASSES**2 + kinds[1:-1] * _CLASSES + kinds[2:]
    stops = np.cumsum([len(t) + 3 for t in texts])
    rows = np.zeros((len(texts), _CLASSES**3 + 4))
    words, first = word_hashes(texts)
    for i, stop in enumerate(stops):
        size = len(texts[i])
        rows[i, : _CLASSES**3] = np.sqrt(np.bincount(grams[stop - size - 3 : stop - 2], minlength=_CLASSES**3) / (size + 1))
        own = words[first[i] : first[i + 1]]
        n = max(len(own), 1)
        rows[i, -4:] = len(np.unique(own)) / n, np.log(n), np.log(1 + size / n), len(np.unique(own)) / n * np.log(n)
    return rows


def _described(texts: DataFrame) -> DataFrame:
    """(x): the features of each row of ``texts`` (text), as packed half-precision numbers."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in features(group).astype(np.float16)], pa.binary())], ["x"])

    return texts.select("text").mapInArrow(describe, "x binary")


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float16).reshape(-1, _CLASSES**3 + 4).astype(np.float32)


def _totals(described: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of ``terms``, which turns feature rows into a vector of their sums; added up in Spark."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((terms(_rows(batch.column(0))) for batch in batches if batch.num_rows), 0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.float64))], ["i", "v"])

    found = described.mapInArrow(part, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").toArrow()
    return found.column("v").to_numpy()


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def _losses(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over the rows: their loss as bad texts, then its slope by each weight."""
    p = _chance(x, weights)
    return np.concatenate([[-np.log(1 - p + 1e-12).sum()], p @ x, [p.sum()]])


def fit_quality(docs: DataFrame, trusted: DataFrame, prior: float, sample: int = 5000, passes: int = 4, steps: int = 400, decay: float = 1e-4) -> QualityModel:
    """A model from all ``docs`` (doc_id, text), unlabelled, and the ids of those that are ``trusted`` (doc_id).

    ``prior`` is the estimated share of good texts in ``docs``. At most ``sample`` trusted texts are
    used, the first by a hash of the id. The features' mean and scale and the risk of the unlabelled
    texts cover all documents. In each of the ``passes``, one Spark job takes that risk and its
    slope; the ``steps`` that follow look at ``sample`` texts only, with what these lack against all
    added. Without trusted texts, or without any, every score is the prior.
    """
    described = packed(_described(docs))
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    good = _rows(_described(docs.join(F.broadcast(chosen), "doc_id", "left_semi")).toArrow().column(0))
    width = _CLASSES**3 + 4
    sums = _totals(described, lambda x: np.concatenate([[len(x)], x.sum(axis=0, dtype=np.float64), np.square(x, dtype=np.float64).sum(axis=0)]))
    if not len(good) or not len(sums):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    n, mean = sums[0], sums[1 : width + 1] / sums[0]
    scale = np.sqrt(np.maximum(sums[width + 1 :] / n - mean**2, 0)) + 1e-3
    some = _rows(described.orderBy(F.xxhash64("x")).limit(sample).toArrow().column(0))
    good, some = (good - mean) / scale, (some - mean) / scale

    weights = np.zeros(width + 1)
    for _ in range(passes):
        start = weights
        lacking = _totals(described, lambda x, start=start: _losses((x - mean) / scale, start)) / n - _losses(some, start) / len(some)
        speed, size = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, steps + 1):
            mixed, own = _losses(some, weights) / len(some), _losses(good, weights) / len(good)
            bad_risk = mixed[0] + lacking[0] + lacking[1:] @ (weights - start) - prior * own[0]
            bad_slope = mixed[1:] + lacking[1:] - prior * own[1:]
            as_good = own[1:] - np.append(good.mean(axis=0), 1)
            gradient = (prior * as_good + bad_slope if bad_risk >= 0 else -bad_slope) + decay * weights
            speed, size = 0.9 * speed + 0.1 * gradient, 0.999 * size + 0.001 * gradient**2
            weights = weights - 0.02 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights[:-1], float(weights[-1]))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Chance from 0 to 1 that a text is good; a null text counts as an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [((features(group) - model.mean) / model.scale) @ model.weights + model.bias for group in text_groups(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(rows or [np.zeros(0)]), -30, 30))))

    return score(text)
