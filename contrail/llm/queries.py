"""The corpus operators applied to whole tables of a data folder.

Each function takes a session and the folder that holds the Parquet tables. Results
carry ids, counts, spans and digests instead of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import decontamination, language, mixing, quality, secrets, sharding, suffix_tree, warc
from contrail.llm.circulant_minhash import similar_groups
from contrail.llm.columns import id_remainder, saved, word_count
from contrail.llm.near_duplicates import near_duplicate_groups
from contrail.session import new_run_dir, read_table


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2 and 1 in turn, takes from every document."""
    docs = saved(read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words")))
    return mixing.mix_plan(docs, size=F.col("words")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("times")).alias("taken"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes."""
    text = F.col("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", sharding.text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_by_bytes(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside passages of ten words that a benchmark item shares."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    report = leak_digest(decontamination.leak_report(docs, read_table(spark, data_dir, "benchmark")))
    n_hit, n_items = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("n_items", F.lit(0)).cast("long")
    return (docs.select("doc_id", decontamination.word_total(F.col("text")).alias("n_words")).join(report, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), n_items.alias("n_items"),
                    F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), (n_hit > 0).alias("contaminated")))


def leak_digest(report: DataFrame) -> DataFrame:
    """Item lists as a count and a hash of the comma-joined ids."""
    return report.select("doc_id", "n_hit", F.size("items").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 80 percent similar."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 percent similar, and the one to keep of each."""
    return similar_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under models of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    scores = suffix_tree.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from those labelled good in four fifths of the labels and from unlabelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out & F.col("quality").isNotNull())
    prior = labels.agg(F.avg("quality")).first()[0]
    model = quality.fit_quality(docs.where(~held_out), labels.where("quality = 1"), 0.5 if prior is None else prior)
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, access keys and long hexadecimal strings in every document, as counts and spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in secrets.RULES]
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from the web archives that all pages are written to."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    records = warc.read_archives(warc.write_archives(pages, new_run_dir(spark, "archives")))
    page = [F.substring_index(name, ":", -1).cast("long") for name in ("record_id", "refers_to")]
    return records.select(page[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page[1].alias("refers_to"))
