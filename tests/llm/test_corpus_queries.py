"""The corpus jobs over whole tables, with nulls and repeated rows among them, and the pipeline."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from contrail.llm import queries

SPACE = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def lowered(text):
    return (text or "").encode().lower().decode()


def test_word_frequency_scores_equal_a_plain_count(spark, odd_dir, docs):
    words = {i: [*re.findall(SPACE, lowered(r.text)), None] for i, r in docs.items()}
    counts = Counter(w for i, own in words.items() if remainder(i, 10) for w in own)
    total = counts.total()
    for r in queries.text_scores(spark, odd_dir).collect():
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (remainder(r.doc_id, 10) == 0, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))


def test_secret_digests_equal_a_plain_scan(spark, odd_dir, docs):
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    for r in queries.secret_spans(spark, odd_dir).collect():
        found = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, group, least)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, docs[r.doc_id].text or "") if len(m[group]) >= least)
        assert r.base_sha256 == hashlib.sha256(",".join(span for *_, span in found).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(rank == k for _, rank, _ in found) for k in range(3)]


def test_languages_and_quality_are_right_on_held_out_documents(spark, odd_dir, docs):
    rows = queries.language_predictions(spark, odd_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: remainder(i, 4) == 2 for i in docs}
    known = [r for r in rows if r.held_out and docs[r.doc_id].lang and len(docs[r.doc_id].text or "") > 100]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in known) >= 0.97 * len(known) > 0
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect() if r.quality is not None}
    rows = queries.quality_scores(spark, odd_dir).collect()
    assert {r.doc_id: (r.held_out, r.predicted) for r in rows} == {r.doc_id: (remainder(r.doc_id, 5) == 0, int(r.score >= 0.3)) for r in rows} and len(rows) == len(docs)
    labelled = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in labelled) >= 0.9 * len(labelled) > 0


def test_shards_and_the_mix_keep_their_laws(spark, odd_dir, docs):
    slots, sizes = defaultdict(list), Counter()
    for r in queries.byte_shards(spark, odd_dir).collect():
        text = (docs[r.doc_id].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.15 * min(sizes.values())
    taken, targets = Counter(), {}
    for r in queries.source_mix(spark, odd_dir).collect():
        assert r["size"] == len(re.findall(SPACE, docs[r.doc_id].text or "")) and 0 <= r.taken <= 3 * r["size"]
        taken[docs[r.doc_id].source] += r.taken
        targets[docs[r.doc_id].source] = r.target
    assert all(abs(taken[s] - t) <= 0.1 * t + 6000 for s, t in targets.items())


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, odd_dir, docs):
    kept = {i: r for i, r in docs.items()}
    frame = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        frame = spark.createDataFrame(stage(spark, frame, odd_dir).collect(), frame.schema)
        left = {r.doc_id for r in frame.collect()}
        assert frame.columns == list(docs[0].__fields__) and 0.5 * len(kept) < len(left) <= len(kept), name
        kept = {i: kept[i] for i in left}
    shards = corpus_pipeline.run(spark, odd_dir)
    assert {r.doc_id for r in shards.collect()} <= set(kept) and {"shard", "slot"} <= set(shards.columns)


def test_pipeline_takes_an_empty_table(spark, odd_dir):
    frame = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        frame = stage(spark, frame, odd_dir)
        assert frame.count() == 0
