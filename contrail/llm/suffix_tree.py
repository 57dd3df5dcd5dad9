"""Language-model scores from a probabilistic suffix tree of words.

The model predicts a text word by word, then its end. What it knows without context is how
often each word occurs. A context of one or more words is kept only where what follows it
differs enough from what follows its suffix. Each word is predicted by the longest context
kept; the distribution of a context is smoothed with that of the next shorter one. The tree
grows with the training texts: any sequence seen a few times can become part of it.

A text's score is a sum with one term for each word sequence in it, so scoring is a join of
sequences with the tree. The most frequent ones go to every task instead. The others travel
packed: from a group of texts to the parts of the tree, and what they add up to back to the group.

Words are runs of anything but ASCII white space, with A-Z in lower case. Sequences are known
by 63-bit hashes. A null text is an empty one; repeated rows count, and are scored, each time.
A task holds at most one whole text beyond its fixed buffers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.arrays import mixed, text_groups, word_hashes
from contrail.llm.columns import packed, scratch

CONTEXT_WORDS = 3
_END = 1  # the key of a text's end
_HELD = 1_000_000
_FREQUENT = 1_500_000
_PART = 1_000_000
_TREE_PART = 500_000
_NAMED = 1_000_000
_MARKS = 1 << 26
_HEAVY = 1e-4
_SIGN = np.int64(-1 << 63)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _joined(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of the sequence that begins with one sequence and ends with another, each a word shorter."""
    return (mixed(prefix.view(np.uint64) * _FACTOR + suffix.view(np.uint64)) >> np.uint64(1)).view(np.int64)


def _sequences(texts: list[bytes], longest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the sequences of 1 to ``longest`` words that end at each word, and where each text's words start.

    Each text follows an end and is followed by one, which is the next text's start. The key
    is 0 where a sequence would reach beyond its text.
    """
    hashes, first = word_hashes(texts)
    words = np.concatenate([[_END], np.insert((hashes >> np.uint64(1)).view(np.int64), first[1:], _END)])
    keys = [words]
    for length in range(2, longest + 1):
        prefix, suffix = keys[-1][:-1], keys[-1][1:]
        whole = (prefix != 0) & (suffix != 0)
        if length == 3:
            whole &= words[:-1] != _END
        keys.append(np.concatenate([[0], np.where(whole, _joined(prefix, suffix), 0)]))
    return keys, first + np.arange(len(first)) + 1


class _Keys:
    """Distinct keys in ascending order, in which many others are looked up.

    Keys are hashes, so their first bits tell nearly where they stand.
    """

    def __init__(self, keys: np.ndarray) -> None:
        bits = len(keys).bit_length()
        self.shift = 63 - bits
        self.first = np.searchsorted(keys, np.arange(1 << bits) << self.shift).astype(np.int32)
        self.keys = np.append(keys, np.iinfo(np.int64).max)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of ``keys`` stands, or would stand, and whether it is there."""
        at = self.first[keys >> self.shift]
        found = self.keys[at]
        late = np.flatnonzero(found < keys)
        while len(late):
            at[late] += 1
            found[late] = self.keys[at[late]]
            late = late[found[late] < keys[late]]
        return at, found == keys


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where in the marks each key's 64 bits are, and which two of them are its own."""
    return (keys & _MARKS - 1) >> 6, keys & 63, keys >> 32 & 63


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at, one, other = _places(keys)
    bits = marks[at]
    return bits >> one & bits >> other & 1 > 0


def _marks(keys: DataFrame) -> np.ndarray:
    """Bits of a fixed number, set for all ``keys`` (key) and, by chance, for some others.

    They spare tasks most of the sequences that a table doesn't have; results don't depend on them.
    """
    width = _MARKS // 64

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            size += len(batch)
            if size > _HELD:
                yield sent(held)
                held, size = [], 0
        if size:
            yield sent(held)

    def sent(held: list[np.ndarray]) -> pa.RecordBatch:
        at, one, other = _places(np.concatenate(held))
        at = np.unique(np.concatenate([at << 6 | one, at << 6 | other]))
        part, start = np.unique(at // width, return_index=True)
        rows = [(len(x), _compressed(np.diff(x, prepend=0))) for x in np.split(at, start[1:])]
        return pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(x) for x in zip(*rows))], ["part", "count", "packed"])

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = {}
        for batch in batches:
            for part, count, compressed in zip(*(x.to_pylist() for x in batch.columns)):
                marks.setdefault(part, np.zeros(width, dtype=bool))[np.cumsum(_expanded(count, compressed)) % width] = True
        for part, mark in marks.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(mark, bitorder="little").tobytes()])], ["part", "bits"])

    rows = (keys.select("key").mapInArrow(places, "part long, count long, packed binary").repartition("part")
            .mapInArrow(bits, "part long, bits binary").collect())
    marks = np.zeros((64, width // 8), dtype=np.uint8)
    for part, mark in rows:
        marks[part] = np.frombuffer(mark, dtype=np.uint8)
    return marks.ravel().view("<i8")


def _word_counts(texts: DataFrame) -> DataFrame:
    """(key, n) for each distinct word and the end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for group in text_groups(batch.column(0)):
                held.append(_sequences(group, 1)[0][0][1:])
                size += len(held[-1])
                if size > _HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["key", "n"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _summed(prefix: np.ndarray, suffix: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs with their keys and the sum of their counts."""
    key = _joined(prefix, suffix)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    at = order[first]
    return key[first], prefix[at], suffix[at], np.diff(first, append=len(key)) if n is None else np.add.reduceat(n[order], first)


def _joined_up(held: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The arrays of all entries end to end; ``held`` is emptied, so that no row stays in memory twice."""
    columns = [np.concatenate(x) for x in zip(*held)]
    held.clear()
    return columns


def _compressed(numbers: np.ndarray) -> bytes:
    """Numbers of 8 bytes. Bytes of the same rank stand together, so the many that are zero take no space."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _expanded(count: int, compressed: bytes) -> np.ndarray:
    """The ``count`` numbers that ``_compressed`` was given, as integers."""
    ranks = np.frombuffer(pa.decompress(compressed, decompressed_size=count * 8, codec="zstd"), dtype=np.uint8)
    return ranks.reshape(8, -1).T.copy().view(np.int64)[:, 0]


def _small(prefix: np.ndarray, suffix: np.ndarray, n: np.ndarray) -> tuple[int, int, bytes]:
    """Pairs, their number and that of all numbers written; in fewest bytes if sorted by prefix, then suffix.

    Each pair is a cell in a grid of the distinct prefixes and suffixes, written as the step from the one before.
    """
    new = np.diff(prefix, prepend=~prefix[:1]) != 0
    begins, row = prefix[new], np.cumsum(new) - 1
    ends, place = np.unique(suffix, return_inverse=True)
    numbers = np.concatenate([[len(begins)], np.diff(row * len(ends) + place, prepend=0), n, np.diff(begins, prepend=0), np.diff(ends, prepend=0)])
    return len(n), len(numbers), _compressed(numbers)


def _restored(pairs: int, numbers: int, packed_pairs: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``_small`` was given."""
    rows, *numbers = np.split(_expanded(numbers, packed_pairs), [1, 1 + pairs, 1 + 2 * pairs])
    steps, n, distinct = numbers
    begins, ends = np.split(distinct, rows)
    row, place = np.divmod(np.cumsum(steps), len(ends))
    return np.cumsum(begins)[row], np.cumsum(ends)[place], n


def _least_frequent(tree: DataFrame, least: float, most: int | None = None) -> float:
    """How often a sequence must be seen, ``least`` times or more, for at most ``most`` (``_FREQUENT``) to be seen so often."""
    held = 0
    for digits, count in tree.where(F.col("n") >= least).groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect():
        held += count
        if held > (_FREQUENT if most is None else most):
            return max(least, 2.0 ** digits)
    return least


def _most_frequent(sequences: DataFrame, least: float, most: int) -> Column:
    """Condition for those of ``sequences`` (n) seen ``least`` times or more, or if they are more than ``most``, the most frequent of them."""
    n = F.col("n")
    bound = _least_frequent(sequences, least, most)
    if bound > least:
        held = sequences.where(n >= bound).count()
        for times, count in sequences.where((n >= max(least, bound / 2)) & (n < bound)).groupBy("n").count().orderBy(F.desc("n")).collect():
            held += count
            if held > most:
                break
            bound = times
    return n >= bound


def _names(sequences: DataFrame) -> np.ndarray:
    """Keys of the most frequent of ``sequences`` (key, n), in ascending order: each one's place is its short name."""
    return np.sort(sequences.where(_most_frequent(sequences, 0, _NAMED)).select("key").toArrow().column(0).to_numpy())


def _named(names: _Keys, keys: np.ndarray) -> np.ndarray:
    """Short names for keys that have one; the others as negative numbers in the same order."""
    at, short = names.find(keys)
    return np.where(short, at, keys | _SIGN)


def _unnamed(names: np.ndarray, short: np.ndarray) -> np.ndarray:
    """The keys that ``_named`` was given."""
    keys = short & ~_SIGN
    keys[short >= 0] = names[short[short >= 0]]
    return keys


def _counted(prefix: np.ndarray, suffix: np.ndarray, names: _Keys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs and how often each occurs, nearly sorted by prefix, then by whether the suffix has a short name, then by suffix.

    Only the first bits of both are compared, so now and then a pair comes in two rows.
    """
    order = np.argsort(prefix & -(1 << 20) | names.find(suffix)[1].astype(np.int64) << 19 | suffix >> 44)
    prefix, suffix = prefix[order], suffix[order]
    first = np.flatnonzero((np.diff(prefix, prepend=~prefix[:1]) != 0) | (np.diff(suffix, prepend=~suffix[:1]) != 0))
    return prefix[first], suffix[first], np.diff(first, append=len(prefix))


def _longer(texts: DataFrame, shorter: DataFrame, length: int, least_count: int, total: int) -> DataFrame:
    """(key, prefix, suffix, n) for each sequence of ``length`` words seen ``least_count`` times.

    ``shorter`` has those of one word less: a sequence can't be seen more often than its parts.
    Its context's suffix must be kept, which shows by ``more`` in the sequence's own suffix.
    Sequences travel packed together, sorted by prefix, to parts of bounded size, each a range of
    prefixes, so that neighbours differ little; those with a very frequent prefix are spread over
    all parts. Frequent words and sequences go by short names.
    """
    begins, ends_with = _marks(shorter), _marks(shorter.where("more is not null"))
    frequent = _Keys(np.sort(shorter.where(F.col("n") >= _HEAVY * total).select("key").toArrow().column(0).to_numpy()))  # at most 1 / _HEAVY
    parts = total // _PART + 1
    width = ((1 << 63) - 1) // parts
    names = _names(shorter)

    def dealt(pairs: list[tuple[np.ndarray, np.ndarray]], short: _Keys) -> Iterator[pa.RecordBatch]:
        prefix, suffix, n = _counted(*_joined_up(pairs), short)
        part = np.where(frequent.find(prefix)[1], prefix ^ suffix, prefix) // width
        prefix, suffix = _named(short, prefix), _named(short, suffix)
        order = np.argsort((2 * part + (prefix >= 0)).astype(np.min_scalar_type(2 * parts + 1)), kind="stable")  # small numbers sort fastest
        number, start = np.unique(part[order], return_index=True)
        for at in range(0, len(number), 64):
            rows = [_small(prefix[i], suffix[i], n[i]) for i in np.split(order, start[1:])[at:at + 64]]
            yield pa.RecordBatch.from_arrays([pa.array(number[at:at + 64]), *(pa.array(x) for x in zip(*rows))], ["part", "pairs", "numbers", "packed"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, short = [], 0, _Keys(names)
        for batch in batches:
            for group in text_groups(batch.column(0)):
                keys = _sequences(group, length)[0]
                at = np.flatnonzero(keys[-1][1:])
                at = at[_marked(ends_with, keys[-2][at + 1])]
                at = at[_marked(begins, keys[-2][at])]
                held.append((keys[-2][at], keys[-2][at + 1]))
                size += len(at)
                if size > _HELD:
                    yield from dealt(held, short)
                    size = 0
        if size:
            yield from dealt(held, short)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_restored(*row) for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))]
        if held:
            prefix, suffix, n = _joined_up(held)
            key, prefix, suffix, n = _summed(_unnamed(names, prefix), _unnamed(names, suffix), n)
            often = n >= least_count
            yield pa.RecordBatch.from_arrays([pa.array(x[often]) for x in (key, prefix, suffix, n)], ["key", "prefix", "suffix", "n"])

    found = texts.select("text").mapInArrow(pairs, "part long, pairs long, numbers long, packed binary")
    return found.repartition(parts, "part").mapInArrow(add, "key long, prefix long, suffix long, n long")


def fit_suffix_tree(texts: DataFrame, least_count: int = 5, least_gain: float = 5.0, smoothing: float = 0.1,
                    discount: float = 0.75) -> tuple[DataFrame, int, float]:
    """The suffix tree of all ``texts`` (text), their number of words and ends, and an unknown word's log10 probability.

    Without context, a word's count is raised by ``smoothing``. A context is kept if its
    suffix is and predicting by it instead gains ``least_gain`` nats over the texts. It predicts
    words seen ``least_count`` times after it by their counts, less ``discount``; all that
    is left goes to its suffix's distribution.

    The tree has a row for each word sequence that matters: ``key``, ``n`` (times seen),
    ``base`` (by how much a single word's log10 probability exceeds an unknown word's; 0 for
    longer sequences) and ``tree``: what a text's log10 probability gains wherever the sequence
    occurs, as a context's last word predicted or as the context of what follows.
    """
    with scratch(texts.sparkSession) as kept:
        return _fitted(texts, kept, least_count, least_gain, smoothing, discount)


def _fitted(texts: DataFrame, kept: Callable[[DataFrame], DataFrame], least_count: int, least_gain: float, smoothing: float,
            discount: float) -> tuple[DataFrame, int, float]:
    """What ``fit_suffix_tree`` returns. ``kept`` holds rows that nothing needs once the tree is written."""
    words = kept(_word_counts(texts))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + smoothing * (distinct + 1)
    unknown = float(np.log10(smoothing / scale))
    n, p, q, before, left = (F.col(name) for name in ("n", "p", "q", "before", "left"))
    level = words.where(n >= least_count).select("key", "n", ((n + smoothing) / scale).alias("p"), F.lit(0.0).alias("more"))
    word = words.select("key", "n", F.lit(True).alias("word"), F.lit(0.0).alias("tree"))
    rows = [word.where(n >= least_count)]

    def part(frame: DataFrame, tree: Column) -> DataFrame:
        return frame.select("key", "n", F.lit(False).alias("word"), tree.alias("tree"))

    own = (n - discount) / before + left * q
    for length in range(2, CONTEXT_WORDS + 2):
        with scratch(texts.sparkSession) as briefly:
            seen = briefly(_longer(texts, level, length, least_count, total)
                           .join(level.where("more is not null").select(F.col("key").alias("suffix"), p.alias("q")), "suffix").select("key", "prefix", "n", "q"))
            contexts = (seen.groupBy("prefix").agg(F.sum("n").alias("followed"), F.sum(n - discount).alias("sure"))
                        .join(level.select(F.col("key").alias("prefix"), n.alias("before")), "prefix")
                        .select("prefix", "before", (before - F.col("followed")).alias("others"), (1 - F.col("sure") / before).alias("left")))
            gain = F.sum(n * F.log(own / q)) + F.first("others") * F.log(F.first("left"))
            contexts = kept(seen.join(contexts, "prefix").groupBy("prefix").agg(F.first("before").alias("before"), F.first("left").alias("left"), gain.alias("gain"))
                            .where(F.col("gain") >= least_gain).drop("gain"))
            level = kept(seen.join(contexts, "prefix", "left").select(
                "key", "n", F.coalesce(own, q).alias("p"), F.log10(own / q / left).alias("more")))
        rows += [part(level.where("more is not null"), F.col("more")),
                 part(contexts.select(F.col("prefix").alias("key"), before.alias("n"), "left"), F.log10("left"))]
    tree = reduce(DataFrame.union, rows).groupBy("key").agg(F.max("n").alias("n"), F.max("word").alias("word"), F.sum("tree").alias("tree"))
    tree = tree.union(word.where(n < least_count))  # nothing longer has these
    base = F.when(F.col("word"), F.log10((n + smoothing) / scale) - unknown).otherwise(0.0)
    return packed(tree.select("key", "n", base.alias("base"), "tree")), total, unknown


def _looked_up(docs: DataFrame, score: Callable, tree: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, tree_score) for each of ``docs``: what ``score`` knows and what ``tree`` adds.

    Groups of texts send the keys they look up to the tree's parts, each a range of keys, and
    get back one sum for each text and part. All of it travels as packed numbers. In a task
    are a part of the tree and what one group looks up there.
    """
    parts = tree.count() // _TREE_PART + 1
    width = ((1 << 63) - 1) // parts

    def message(part: int, group: int, numbers: list[np.ndarray], doc_id: pa.Array | None = None) -> pa.RecordBatch:
        numbers = np.concatenate([x.view(np.int64) for x in numbers])
        ids = pa.nulls(1, pa.list_(pa.int64())) if doc_id is None else pa.ListArray.from_arrays(pa.array([0, len(doc_id)], pa.int32()), doc_id)
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([group]), ids, pa.array([len(numbers)]), pa.array([_compressed(numbers)])],
                                          ["part", "group", "doc_id", "count", "packed"])

    def dealt(group: int, key: np.ndarray, *more: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(key)
        number, start = np.unique(key[order] // width, return_index=True)
        for part, i in zip(number, np.split(order, start[1:])):
            yield message(part, group, [np.diff(key[i], prepend=0), *(x[i] for x in more)])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> Iterator[pa.RecordBatch]:
            yield message(first % parts, first, [np.concatenate(sums, axis=1).ravel()], pa.concat_arrays(ids))
            yield from dealt(first, *_joined_up(held))

        ids, sums, held, size, texts = [], [], [], 0, 0
        for row, doc_id, own, key, text in score(batches):
            first = first if ids else row
            ids.append(doc_id)
            sums.append(own)
            held.append((key, text + texts))
            texts += len(doc_id)
            size += len(doc_id) + len(key)
            if size > _HELD:
                yield from sent()
                ids, sums, size, texts = [], [], 0, 0
        if ids:
            yield from sent()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([batch.column(i).to_numpy() for i in range(3)])
            size += len(batch)
            if size > _HELD:
                yield from dealt(-1, *_joined_up(held))
                size = 0
        if held:
            yield from dealt(-1, *_joined_up(held))

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for i in range(len(batch)):
                part, group, doc_id, count, compressed = (batch.column(name)[i] for name in ("part", "group", "doc_id", "count", "packed"))
                yield part.as_py(), group.as_py(), doc_id.values, _expanded(count.as_py(), compressed.as_py())

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, there = None, [], None
        for part, group, doc_id, numbers in messages(batches):
            if part != here:
                here, held, there = part, [], None
            if doc_id is not None:
                yield message(part, group, [numbers], doc_id)
            elif group < 0:
                step, base, gain = np.split(numbers, 3)
                held.append((np.cumsum(step), base.view(np.float64), gain.view(np.float64)))
            elif held or there:
                if held:
                    key, base, gain = _joined_up(held)
                    order = np.argsort(key)
                    there = key[order], base[order], gain[order]
                key, text = np.split(numbers, 2)
                key = np.cumsum(key)
                at = np.minimum(np.searchsorted(there[0], key), len(there[0]) - 1)
                hit = there[0][at] == key
                at, (texts, text) = at[hit], np.unique(text[hit], return_inverse=True)
                yield message(part, group, [texts, *(np.bincount(text, x[at], len(texts)).astype(np.float64) for x in (there[1] > 0, *there[1:]))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = None
        for _, _, doc_id, numbers in messages(batches):
            if doc_id is not None:
                if ids is not None:
                    yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in sums)], names)
                ids, sums = doc_id, numbers.view(np.float64).reshape(4, -1).copy()
            else:
                text, *more = np.split(numbers, 4)
                sums[1:, text] += np.stack(more).view(np.float64)
        if ids is not None:
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in sums)], names)

    names = ["doc_id", "n_tokens", "n_known", "base_score", "tree_score"]
    kind = "part long, group long, doc_id array<long>, count long, packed binary"
    # A part's tree comes before what is looked up there, a group's own sums before those that are added.
    # With more partitions than parts, few of them get several parts.
    found = (docs.mapInArrow(asked, kind).union(tree.select("key", "base", "tree").mapInArrow(kept, kind))
             .repartition(4 * parts, "part").sortWithinPartitions("part", "group").mapInArrow(answered, kind))
    return (found.repartition("group").sortWithinPartitions("group", F.col("doc_id").isNull())
            .mapInArrow(summed, "doc_id long, n_tokens double, n_known double, base_score double, tree_score double"))


def score_texts(docs: DataFrame, training: DataFrame, frequent_share: float = 1e-7, **model: float) -> DataFrame:
    """Scores for each row of ``docs`` (doc_id, text) by models of all texts in ``training`` (text).

    Returns doc_id, ``n_tokens`` (words and an end), ``n_known`` (those that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by word frequency alone)
    and ``score`` (log10 probability by the suffix tree). Without training texts every word is
    unknown, with probability 1. Sequences of at least ``frequent_share`` of all words go to
    every task, or the most frequent of them if they are too many; the others are joined. The
    scores don't depend on it. ``model`` is passed to ``fit_suffix_tree``.
    """
    tree, total, unknown = fit_suffix_tree(training, **model)
    frequent = _most_frequent(tree, frequent_share * total, _FREQUENT)
    rows = tree.where(frequent).select("key", "base", "tree").toArrow()
    order = np.argsort(rows.column("key").to_numpy())
    known = rows.column("key").to_numpy()[order]
    values = [np.append(rows.column(name).to_numpy()[order], 0.0) for name in ("base", "tree")]
    del rows, order
    marks = _marks(tree.where("base = 0"))  # of more than one word

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """For each group of texts its first row, their ids and sums so far, and keys to look up with the places of their texts."""
        common = _Keys(known)
        for batch in batches:
            done = 0
            for texts in text_groups(batch.column("text")):
                row, doc_id = (batch.column(name).slice(done, len(texts)).cast(pa.int64()) for name in ("row", "doc_id"))
                done += len(texts)
                keys, starts = _sequences(texts, CONTEXT_WORDS + 1)
                sums = np.zeros((4, len(texts)))
                sums[0] = np.diff(starts)
                wanted, of = [], []
                place = np.arange(1, len(keys[0]))
                text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
                for length, key in enumerate(keys, 1):
                    # The tree has no sequence without its suffix.
                    place = place[key[place] != 0]
                    if length > 1:
                        place = place[_marked(marks, key[place])]
                    sought, text = key[place], text_of[place - 1]
                    at, hit = common.find(sought)
                    if length == 1:
                        sums[1] = np.bincount(text[hit], minlength=len(texts))
                    for i, value in enumerate(values, 2):
                        sums[i] += np.bincount(text[hit], weights=value[at[hit]], minlength=len(texts))
                    wanted.append(sought[~hit])
                    of.append(text[~hit])
                yield row[0].as_py(), doc_id, sums, np.concatenate(wanted), np.concatenate(of)

    sums = _looked_up(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), score, tree.where(~frequent))
    base = F.col("base_score") + F.col("n_tokens") * unknown
    return sums.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), F.round("n_known").cast("long").alias("n_known"),
                       F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("tree_score")).alias("score"))
