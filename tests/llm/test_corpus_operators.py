"""The corpus operators against brute force, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.llm import secrets
from contrail.llm.decontamination import leak_report, without_leaks, word_total
from contrail.llm.language import UNKNOWN, codewords, fit_languages, language_of
from contrail.llm.mixing import mix_documents, mix_plan
from contrail.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from contrail.llm.order_minhash import likeness, with_signature
from contrail.llm.quality import features, fit_quality, quality_of
from contrail.llm.sharding import shard_by_bytes, text_bytes
from contrail.llm.suffix_tree import score_texts
from contrail.llm.warc import parse_record, read_archives, write_archives

SCHEMA = "doc_id long, text string, lang string, source string, shard string"
rng = random.Random(7)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(300)]


def prose(n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


def table(spark, texts, source=lambda i: f"s{i % 3}", lang=lambda i: None):
    """Documents with a column whose name clashes with one of the results'."""
    return spark.createDataFrame([(i, t, lang(i), source(i), "old") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n", "x", "x", "É É", prose(40_000)]


def test_near_duplicates_equal_all_pairs(spark):
    texts = list(ODD)
    for _ in range(15):
        words = prose(rng.randint(5, 90)).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS).upper()
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = table(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = without_near_duplicates(docs.union(docs.limit(4)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


def test_leaks_equal_a_search_for_every_window(spark):
    items = [prose(30), prose(12), prose(10), "Zwei Wörter", "einzig", None, "", prose(14)]
    texts = [*ODD, prose(20) + " " + items[0].upper() + ", " + prose(9), items[1][10:], "a " + items[3] + "! " + items[3] + " einzig", items[2] + " " + items[2]]
    bench = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(items)], "item_id string, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for name, item in enumerate(items):
            w = words(item)
            n = min(10, len(w))
            windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(f"i{name}")
        if hit:
            expected[i] = (len(hit), sorted(found))
    docs = table(spark, texts)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in leak_report(docs, bench).collect()} == expected and expected
    assert {r.doc_id for r in without_leaks(docs, bench).collect()} == set(range(len(texts))) - set(expected)
    assert [r[0] for r in docs.orderBy("doc_id").select(word_total(F.col("text"))).collect()] == [len(words(t)) for t in texts]
    assert leak_report(docs, bench.limit(0)).count() == 0


def test_a_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = table(spark, [*ODD[:5], *(prose(rng.randint(1, 60)) for _ in range(900))], source=lambda i: [None, "a", "b", "b", "b", "b"][i % 6])
    rows = mix_plan(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", F.size("times").alias("n")).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.n <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.n
        targets[r.source] = r.target
        assert not (r["size"] == 0 and r.n)
    total = sum(sizes.values())
    # Weights 5, 2 and 1 for a, b and null; a stops at three times its size.
    a = min(3 * sizes["a"], total * 5 / 8)
    assert targets == pytest.approx({"a": a, "b": (total - a) * 2 / 3, None: (total - a) / 3})
    assert all(abs(taken[s] - targets[s]) <= 120 for s in targets) and total - 60 <= sum(taken.values()) <= total
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.n for r in rows if r.n})
    assert mix_documents(docs.limit(0)).count() == 0


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = [*ODD[:6], *(prose(rng.randint(1, 40)) for _ in range(600))] * 2
    docs = table(spark, texts)
    rows = shard_by_bytes(docs, 4).withColumn("size", text_bytes(F.col("text"))).collect()
    slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r.slot)
        sizes[r["shard"]] += r["size"]
        homes[r.text].add(r["shard"])
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= 1.05 * sum(sizes.values()) / 4 and all(len(h) == 1 for h in homes.values())
    # One text that is most of the table has to be divided.
    hot = shard_by_bytes(table(spark, ["same text"] * 500 + texts[:100]), 4).groupBy("shard").agg(F.sum(text_bytes(F.col("text")))).collect()
    assert len(hot) == 4 and max(r[1] for r in hot) <= 1.3 * min(r[1] for r in hot)
    assert shard_by_bytes(docs.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    kinds = {"aa": ["tor", "fam", "gil"], "bb": ["öst", "ük", "wen"], "cc": ["zip", "quo", "rya"]}
    texts = [*ODD[:3], "123 !?", *(prose(20, kinds[k]) for k in ("aa", "bb", "cc") * 40)]
    docs = table(spark, texts, lang=lambda i: None if i < 4 else ["aa", "bb", "cc"][(i - 4) % 3])
    model = fit_languages(docs.where("doc_id < 60"))
    rows = docs.select("doc_id", "lang", language_of(F.col("text"), model).alias("found")).collect()
    assert all(r.found.language == (r.lang or UNKNOWN) for r in rows)
    assert language_of(F.col("text"), fit_languages(docs.limit(0))) is not None
    codes = codewords(9)
    assert all((a != b).sum() > 5 for i, a in enumerate(codes) for b in codes[:i])


def test_quality_is_learned_from_good_and_unlabelled_texts(spark):
    texts = [prose(30) + "." if i % 3 else prose(30).upper().replace(" ", "!! ") for i in range(600)]
    docs = table(spark, [*texts, *ODD[:3]])
    trusted = docs.where("doc_id % 3 > 0 and doc_id < 200")
    model = fit_quality(docs.where("doc_id < 400"), trusted, 2 / 3, sample=150)
    rows = docs.select("doc_id", quality_of(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == len(texts) + 3
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows if 400 <= r.doc_id < 600) > 190
    # The features' mean covers all texts, not only those sampled.
    every = features([r.text.encode() for r in docs.where("doc_id < 400").collect()])
    assert model.mean == pytest.approx(every.mean(axis=0), abs=2e-3)
    for nothing in (fit_quality(docs.limit(0), trusted, 0.7), fit_quality(docs, trusted.limit(0), 0.7)):
        assert docs.limit(5).select(quality_of(F.col("text"), nothing)).first()[0] == pytest.approx(0.7)


def test_text_scores_equal_counted_words(spark):
    docs = table(spark, [*ODD, *(prose(50) for _ in range(200))])
    rows = score_texts(docs, docs.where("doc_id < 150")).collect()
    known = Counter(w for t in [r.text for r in docs.where("doc_id < 150").collect()] for w in (t or "").lower().encode().split())
    total = sum(known.values()) + 150
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rows:
        own = texts[r.doc_id].lower().encode().split()
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) + 1, sum(w in known for w in own) + 1, total)
        assert r.score < 0
    late = [r for r in rows if r.doc_id > 150]
    assert sum(r.score for r in late) > -len(late) * 50 * 4 * 2.4  # far better than bytes at random
    assert score_texts(docs.limit(3), docs.limit(0)).count() == 3


def test_suffix_tree_keeps_every_telling_context(spark):
    telling = "one two three four, two three five, six three seven "
    texts = [None, "", "two three", "unheard three four, É", *(prose(60) for _ in range(150)), *[telling * 3 + prose(4)] * 20, *[telling.upper()] * 20]
    training, least, gain, discount, smoothing = texts[1:2] * 6 + texts[3:100] + texts[-30:], 5, 5.0, 0.75, 0.1
    streams = [[None, *(t or "").lower().split(), None] for t in texts]
    after = defaultdict(Counter)
    for t in training:
        s = [None, *t.lower().split(), None]
        for i in range(1, len(s)):
            for k in range(min(i, 3) + 1):
                after[tuple(s[i - k:i])][s[i]] += 1
    total, distinct = after[()].total(), len(after[()])
    kept = {}

    def p(word, context):
        if not context:
            return (after[()][word] + smoothing) / (total + smoothing * (distinct + 1))
        shorter = p(word, context[1:])
        if context not in kept:
            return shorter
        seen, left = kept[context]
        return (seen[word] - discount) / after[context].total() + left * shorter if word in seen else left * shorter

    for context in sorted(after, key=len)[1:]:
        n, seen = after[context].total(), {w: m for w, m in after[context].items() if m >= least}
        if seen and (len(context) == 1 or context[1:] in kept):
            left = 1 - sum(m - discount for m in seen.values()) / n
            gained = sum(m * math.log((m - discount) / n / p(w, context[1:]) + left) for w, m in seen.items())
            if gained + (n - sum(seen.values())) * math.log(left) >= gain:
                kept[context] = seen, left
    assert {len(c) for c in kept} == {1, 2, 3}
    expected = [sum(math.log10(p(s[i], tuple(s[max(i - 3, 0):i]))) for i in range(1, len(s))) for s in streams]
    docs, learned = table(spark, texts), table(spark, training)
    for share in (0.0, 0.01, 2.0):
        found = {r.doc_id: r.score for r in score_texts(docs, learned, frequent_share=share).collect()}
        assert [found[i] for i in range(len(texts))] == pytest.approx(expected, rel=1e-9)


def test_secrets_equal_a_scan_of_every_text(spark):
    # All credentials here are made up.
    key = "AKIA" + "Q7" * 9
    texts = [*ODD, "é PassWord = 'hunter2x' token: token: abcdef", f"{key} and {key[:15]}", "0123456789abcdef" * 2 + "x api-key=1234567", "secret=abc api_key:zzzzzz9 APIKEY=\"" + "f" * 30]
    expected = {}
    for i, text in enumerate(texts):
        spans = []
        for rank, rule in enumerate(secrets.RULES):
            spans += [(m.start(), rank, m.end(), rule.kind) for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
        expected[i] = sorted(spans)
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(table(spark, texts)).collect()}
    assert found == expected and sum(map(len, expected.values())) >= 6
    assert secrets.trigram_query("ab(c|d)e?f+") == [frozenset({"abc"}), frozenset({"abc", "bce"}), frozenset({"abd"}), frozenset({"abd", "bde"})]
    assert secrets.trigram_query("[0-9]{9}") == []


def test_fingerprints_follow_the_order_of_a_text(spark):
    words = prose(200).split()
    rows = [(" ".join(words), " ".join(words)), (" ".join(words), " ".join(words[:150] + prose(50).split())),
            (" ".join(words), " ".join(rng.sample(words, 200))), (None, ""), ("a a a a", "a a")]
    pairs = with_signature(with_signature(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    same, edited, shuffled, empty, repeated = (r[0] for r in pairs.select(likeness(F.col("x"), F.col("y"))).collect())
    assert same == empty == 1 and 0.3 < edited < 1 and shuffled < 0.1 and repeated < 1


def test_fingerprints_of_text_without_spaces_follow_its_characters(spark):
    # Made-up text: random characters of each script.
    for first, last in ((0x4E00, 0x4FFF), (0x0E01, 0x0E2E), (0x3041, 0x3090)):
        text = [chr(rng.randint(first, last)) for _ in range(300)]
        end = [chr(rng.randint(first, last)) for _ in range(60)]
        rows = [("".join(text), "".join(text[:240] + end), "kept"), ("".join(text), "".join(rng.sample(text, 300)), "kept")]
        frame = spark.createDataFrame(rows, "a string, b string, x_runs string")
        signed = with_signature(with_signature(frame, "a", "x"), "b", "y")
        assert signed.columns == ["a", "b", "x_runs", "x", "y"]
        edited, shuffled = signed.select(likeness(F.col("x"), F.col("y")), "x_runs").collect()
        assert 0.3 < edited[0] < 1 and shuffled[0] < 0.1 and edited[1] == "kept"


def test_archives_come_back_whole(spark, tmp_path):
    texts = [None, "", "short", "short", "long é " * 300, "long é " * 300, *(f"<p>{prose(80)}</p>" for _ in range(60))]
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    paths = write_archives(pages.withColumn("payload", F.col("html").cast("binary")), str(tmp_path))
    rows = {int(r.record_id.split(":")[-1]): r for r in read_archives(paths).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", "urn:page:5") if i == 4 else ("response", None))
        assert i == 4 or bytes(rows[i].payload) == payload


@pytest.mark.parametrize("record", [
    # Made-up records, each deliberately damaged in another way.
    b"HTTP/1.1 200 OK\r\n\r\n", b"WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n",
    b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: d\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n",
    b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: d\r\nWARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
])
def test_damaged_records_are_refused(record):
    with pytest.raises(ValueError):
        parse_record(record)
