"""Secret scans with a trigram index.

For each rule, a Boolean trigram query is derived from its regular expression: every match
holds all trigrams of one of some literal texts. An inverted index of those trigrams gives
the documents that can match, and only they are searched. Rules whose matches need no
particular trigram search every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MOST_LITERALS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern that Python and Java read alike, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def _literals(parsed: Sequence) -> list[list[str] | None]:
    """The parts of a parsed pattern, each as all texts it can match, or None where they are too many to list."""
    parts: list[list[str] | None] = []
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            parts.append([chr(value)])
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            parts.append([chr(char) for _, char in value])
        elif name == "SUBPATTERN":
            parts.append(_texts(value[3]))
        elif name == "BRANCH":
            choices = [_texts(choice) for choice in value[1]]
            parts.append(None if None in choices else sum(choices, []))
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1) and (once := _texts(value[2])):
            parts.append(["", *once])
        else:
            parts.append(None)
    return parts


def _texts(parsed: Sequence) -> list[str] | None:
    parts = _literals(parsed)
    if None in parts:
        return None
    texts = ["".join(t) for t in product(*parts)]
    return texts if len(texts) <= _MOST_LITERALS else None


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which is whole in every match of ``pattern``; none if there is no such list."""
    runs: list[list[str]] = [[""]]
    for part in _literals(re._parser.parse(pattern)):
        if part is None or len(runs[-1]) * len(part) > _MOST_LITERALS:
            runs.append([""])
        if part is not None:
            runs[-1] = [a + b for a in runs[-1] for b in part]
    best = max(runs, key=lambda run: min(map(len, run)))
    if min(map(len, best)) < 3:
        return []
    return [frozenset(text[i : i + 3].lower() for i in range(len(text) - 2)) for text in best]


def candidates(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, kinds): for each document with the trigrams of some indexed rules' matches, those rules.

    The index holds the trigrams that the rules ask for, each with its documents.
    """
    clauses = [(rule.kind, i, gram, len(clause)) for rule in rules for i, clause in enumerate(trigram_query(rule.pattern)) for gram in sorted(clause)]
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, gram string, needed int")
    grams = sorted({gram for _, _, gram, _ in clauses})
    text = F.col("lowered")
    held = F.array_compact(F.array(*(F.when(text.contains(gram), gram) for gram in grams))).cast("array<string>")
    index = docs.select("doc_id", F.lower("text").alias("lowered")).select("doc_id", F.explode(held).alias("gram")).distinct()
    return (index.join(F.broadcast(wanted), "gram").groupBy("doc_id", "kind", "clause", "needed").count()
            .where(F.col("count") == F.col("needed")).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule) -> Column:
    """The rule's matches in order: structs of start, kind number and end, in code points."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    whole = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.zip_with(F.slice(between, 1, F.size(found)), F.arrays_zip(found.alias("match"), whole.alias("part")), lambda gap, hit: F.struct(
        gap.alias("gap"), F.length(hit["match"]).alias("length"), F.length(hit["part"]).alias("part")))
    span = "struct<start: int, length: int, part: int>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        new = F.struct(start.alias("start"), step["length"].alias("length"), step["part"].alias("part"))
        return F.struct((start + step["length"]).alias("at"), F.concat(done["spans"], F.array(new)).alias("spans"))

    return F.filter(F.aggregate(steps, begin, add)["spans"], lambda s: s["part"] >= rule.least)


def _located(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), (s["start"] + s["length"]).alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id and ``secrets``, an array of (start, rank, end, kind).

    Matches of a rule are leftmost and don't overlap; those whose group is too short are
    dropped afterwards. Positions count code points from 0, the end excluded. ``rank`` is the
    rule's place among ``rules``; secrets are in order of start, then rank. A null text has
    none. Rows that share a doc_id are searched for what any of them may hold.
    """
    text = F.col("text")
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    found = []
    for rank, rule in enumerate(rules):
        searched = text.rlike(rule.pattern)
        if trigram_query(rule.pattern):
            searched = F.array_contains("kinds", rule.kind) & searched
        found.append(F.when(searched, _located(_spans(text, rule), rank, rule.kind)).otherwise(none))
    return (docs.select("doc_id", "text").join(candidates(docs, rules), "doc_id", "left")
            .select("doc_id", F.array_sort(F.concat(*found)).alias("secrets")))
