"""Text as numpy arrays, for operators that run in Arrow-fed Python tasks.

Texts are handled in groups of bounded size, so a task's memory doesn't grow with the
number or the length of the rows that Spark hands it at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The column's texts as UTF-8 (null: empty), in groups of about ``limit`` bytes."""
    group, size = [], 0
    for text in column.cast(pa.large_binary()):
        value = text.as_py() or b""
        if group and size + len(value) > limit:
            yield group
            group, size = [], 0
        group.append(value)
        size += len(value)
    if group:
        yield group


def segment_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each segment; 0 for an empty one."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[ends] - total[starts]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """64-bit hashes with every input bit spread over all output bits."""
    h = hashes ^ (hashes >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTER = mixed(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, GROUP_BYTES * 2), base, dtype=np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row, dtype=np.uint64)
    return _powers[base][:n]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z as a-z) and, for each text, the index of its first word, with the total last.

    Words are runs of anything but ASCII white space. A word's hash depends on its bytes alone.
    """
    data = np.frombuffer(b" ".join(texts).lower() + b" ", dtype=np.uint8)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space])))
    starts, ends = edge[::2], edge[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTER[data] * _power(_BASE, len(data)), dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(data))[starts])
    at = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, at)
