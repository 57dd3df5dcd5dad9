"""Periodic runs: stretches of a text in which the same few words repeat over and over.

A run of period p holds at least four periods, so it also holds a block of words that starts at
a multiple of its own length and is at least p, at most 2p words long (a power of two). Such a block
occurs again exactly p words further on or back. So every block is looked up among the suffixes
of the text, sorted: those that begin like it lie next to each other, and a wavelet tree over
their positions finds the nearest one after the block and the nearest one before it. The
distances, if less than the block's length, are the candidate periods; the words themselves then tell where
each period begins and ends to hold.

Several texts are searched at once, with marks between them that occur only once. Memory grows
with the longest single text, by some 200 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.llm.arrays import text_groups

PERIODS = 4
LEAST_WORDS = 6
_GROUP = 1 << 19


class WaveletTree:
    """Distinct numbers 0 to n-1 in any order, for searches by value within a range of places.

    Each level holds one bit of every number, packed, with counts of the zeros before each word of bits.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in range(max(len(values) - 1, 1).bit_length() - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            bits = np.packbits(np.pad(~one, (0, -len(one) % 64 + 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]]).astype(np.int32)
            zeros = int(len(one) - one.sum())
            self.levels.append((bit, bits, before, zeros))
            values = np.concatenate([values[~one], values[one]])

    @staticmethod
    def _zeros(bits: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Number of zeros among the first ``at`` numbers of a level."""
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(bits[word] & mask)

    def smaller(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers at places ``low`` to ``high`` (exclusive) are less than ``value``."""
        found = np.zeros(len(low), dtype=np.int64)
        for bit, bits, before, zeros in self.levels:
            a, b = self._zeros(bits, before, low), self._zeros(bits, before, high)
            one = (value >> bit & 1).astype(bool)
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros + low - a, a), np.where(one, zeros + high - b, b)
        return found

    def ranked(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with ``rank`` smaller ones at places ``low`` to ``high`` (exclusive)."""
        found = np.zeros(len(low), dtype=np.int64)
        for bit, bits, before, zeros in self.levels:
            a, b = self._zeros(bits, before, low), self._zeros(bits, before, high)
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            found |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros + low - a, a), np.where(one, zeros + high - b, b)
        return found


def _sorted_suffixes(words: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """The suffixes' order, and for each block length, the blocks that occur again: where, and the range of suffixes like them.

    Blocks of 2, 4, 8, ... words start at multiples of their length; none is longer than ``longest``.
    """
    n = len(words)
    blocks, length = [], 1
    _, rank = np.unique(words, return_inverse=True)
    while True:
        # Equal blocks of twice the length have equal halves.
        further = np.zeros(n, dtype=np.int64)
        further[: max(n - length, 0)] = rank[length:] + 1
        pair = rank.astype(np.int64) * (n + 2) + further
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[True], np.diff(pair[order]) > 0])
        first = np.flatnonzero(new)
        length *= 2
        if length > longest:
            return order, blocks
        group = np.cumsum(new) - 1
        rank = np.empty(n, dtype=np.int64)
        rank[order] = first[group]
        size = np.diff(np.append(first, n))
        at = np.arange(0, n, length)
        low = rank[at]
        high = low + size[group[low]]
        again = high - low > 1
        blocks.append((np.full(int(again.sum()), length), at[again], low[again], high[again]))
        if len(first) == n:
            return order, blocks


def candidate_periods(words: np.ndarray, longest: int) -> np.ndarray:
    """Distances between a block of words and its next occurrence after or before it, if less than the block."""
    order, blocks = _sorted_suffixes(words, longest)
    length, at, low, high = (np.concatenate(x) for x in zip(*blocks, strict=True)) if blocks else (np.zeros(0, dtype=np.int64),) * 4
    if not len(at):
        return at
    tree = WaveletTree(order)
    rank = tree.smaller(low, high, at)
    found = []
    for step, there in ((1, low + rank + 1 < high), (-1, rank > 0)):
        other = tree.ranked(low[there], high[there], rank[there] + step)
        distance = np.abs(other - at[there])
        found.append(distance[distance < length[there]])
    return np.unique(np.concatenate(found))


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as its words, the rows (start, length, period) of its runs, by start and period."""
    stops = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    words = np.full(int(stops[-1]) if len(texts) else 0, -1, dtype=np.int64)
    words[stops - 1] -= np.arange(1, len(texts) + 1)
    words[words == -1] = pa.array(chain.from_iterable(texts), pa.large_binary()).dictionary_encode().indices.to_numpy()
    found = []
    for period in candidate_periods(words, max(map(len, texts), default=0) // 2):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edge = np.flatnonzero(same[1:] != same[:-1])
        start, length = edge[::2], edge[1::2] - edge[::2] + period
        long = length >= max(LEAST_WORDS, PERIODS * period)
        found.append(np.stack([start[long], length[long], np.full(int(long.sum()), period)], axis=1))
    rows = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    # A run also repeats at multiples of its period; the least one comes first.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])[: len(rows)]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    owner = np.searchsorted(stops, rows[:, 0], side="right")
    rows[:, 0] -= np.concatenate([[0], stops])[owner]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [rows[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that only repeat a run's first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """A text's ``runs`` (start, length, period; counted in words) and its ``collapsed`` text.

    Words are what ASCII white space separates. A run is as long as its words repeat at its
    least period, ``LEAST_WORDS`` words and ``PERIODS`` periods at least. Of the collapsed text, each
    run keeps its first period. A null text, or one without words, has no runs and an empty collapsed text.
    """
    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        counts, rows, left = [0], [np.zeros((0, 3), dtype=np.int64)], []
        for group in _word_groups(texts):
            for words, runs in zip(group, runs_of(group), strict=True):
                counts.append(len(runs))
                rows.append(runs)
                left.append(collapsed(words, runs))
        fields = [pa.array(x) for x in np.concatenate(rows).T]
        runs = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return pa.StructArray.from_arrays([runs, pa.array(left, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return search(text)


def strongest(runs: Column) -> Column:
    """The run with the most periods for its length; of equal ones that which starts first, then has the least period."""
    return F.aggregate(runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), lambda best, run: F.when(
        best.isNotNull() & (run["length"] * best["period"] <= best["length"] * run["period"]), best).otherwise(run))


def _word_groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    for group in text_groups(texts, _GROUP):
        yield [text.split() for text in group]
