"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier over letter
trigrams tells the languages that have a 1 there from those that have a 0. A text gets the
language whose codeword costs least, where each bit costs the logistic loss of its
classifier's margin. When the second codeword costs about as little, the text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.arrays import segment_sums, text_groups

UNKNOWN = "und"
_GRAMS = 1 << 16
_PARTS = 64
#: Letters in lower case, bytes of other scripts as they are, and a space for the rest.
_SYMBOL = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords (-1 or 1) and each bit's log-odds by trigram."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    log_odds: np.ndarray


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram of every position, and where each text's positions start and end."""
    data = _SYMBOL[np.frombuffer(b"".join(b"  " + t + b" " for t in texts) + b"  ", dtype=np.uint8)]
    packed = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    grams = (packed * np.uint32(2654435761)) >> 16
    grams[packed == 0x202020] = _GRAMS  # no letters: counts for no language
    ends = np.cumsum([len(t) + 3 for t in texts])
    return grams, np.concatenate([[0], ends[:-1]]), ends


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language; every column has both.

    Up to 6 languages get all distinct splits in two. More get random splits, enough that
    any two rows differ in many places.
    """
    if languages < 2:
        return np.zeros((languages, 0))
    if languages <= 6:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]).T
    random = np.random.default_rng(0)
    split = np.arange(languages) % 2 * 2 - 1
    return np.array([random.permutation(split) for _ in range(int(np.ceil(10 * np.log2(languages))))]).T


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = iter(batch.column("lang").to_pylist())
        for texts in text_groups(batch.column("text")):
            grams, starts, ends = _trigrams(texts)
            for language, start, end in zip(languages_of(languages, len(texts)), starts, ends, strict=True):
                counts = found.setdefault(language, np.zeros(_GRAMS + 1, dtype=np.int64))
                np.add.at(counts, grams[start:end], 1)
    for language, counts in found.items():
        at = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "gram", "n"])


def languages_of(values: Iterator[str], n: int) -> list[str]:
    """The next ``n`` values."""
    return [next(values) for _ in range(n)]


def fit_languages(labelled: DataFrame, per_language: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """A model of the languages in ``labelled`` (doc_id, text, lang); rows with a null lang are left out.

    It learns from the whole texts of at most ``per_language`` documents of each language,
    the first by a hash of the id.
    """
    labelled = labelled.where("lang is not null")
    chosen = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("place"))
    # The first of each part hold the first of all, so no task numbers a whole language.
    for keys in (["lang", F.pmod("place", F.lit(_PARTS))], ["lang"]):
        first = Window.partitionBy(*keys).orderBy("place", "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language)
    sample = labelled.select("doc_id", "text", "lang").join(chosen.select("doc_id").distinct(), "doc_id", "left_semi")
    counts = sample.select("text", "lang").mapInArrow(_gram_counts, "lang string, gram long, n long")
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = rows.column("lang").to_numpy()
    languages = tuple(sorted(set(names)))
    table = np.full((len(languages), _GRAMS), smoothing)
    table[[languages.index(x) for x in names], rows.column("gram").to_numpy()] += rows.column("n").to_numpy()
    table /= table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    odds = [np.log(table[bit > 0].mean(axis=0)) - np.log(table[bit < 0].mean(axis=0)) for bit in codes.T]
    log_odds = np.zeros((_GRAMS + 1, codes.shape[1]), dtype=np.float32)
    log_odds[:-1] = np.array(odds).reshape(-1, _GRAMS).T
    return LanguageModel(languages, codes, log_odds)


def language_of(text: Column, model: LanguageModel, least_score: float = 0.6) -> Column:
    """Struct of ``language``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    The language is ``und``, with score 0, for a null text, one without a letter, or a
    model without languages. ``ambiguous`` marks scores below ``least_score``.
    """
    kind = "struct<language: string, score: double, ambiguous: boolean>"
    names = np.array(model.languages, dtype=object)

    @F.arrow_udf(kind)
    def decode(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for group in text_groups(texts):
            grams, starts, ends = _trigrams(group)
            margins = segment_sums(model.log_odds[grams], starts, ends) / np.sqrt(ends - starts)[:, None]
            losses = np.logaddexp(0, -margins[:, None, :] * model.codewords[None]).sum(axis=2)
            likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
            best.extend(losses.argmin(axis=1))
            score.extend(likely.max(axis=1) / likely.sum(axis=1))
        score = np.array(score, dtype=np.float64)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.array(best, dtype=int)], pa.string()), pa.array(score), pa.array(score < least_score)],
            ["language", "score", "ambiguous"])

    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return unknown
    return F.when(readable, decode(text)).otherwise(unknown)
