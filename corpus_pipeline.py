"""The corpus pipeline: from raw documents to shards for training.

Each stage takes a session, the documents that the stage before it kept, and the folder
with the other tables. All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import without_leaks
from contrail.llm.language import UNKNOWN, fit_languages, language_of
from contrail.llm.mixing import mix_documents
from contrail.llm.near_duplicates import without_near_duplicates
from contrail.llm.sharding import shard_by_bytes
from contrail.session import new_run_dir, read_table


def in_a_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear to a model of the labelled ones; text without letters goes."""
    found = language_of(F.col("text"), fit_languages(docs))
    return docs.where((found["language"] != UNKNOWN) & ~found["ambiguous"])


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with a benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources in the mix's proportions; documents of sources that it needs more of repeat."""
    return mix_documents(docs)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, with every document's shard and slot."""
    return shard_by_bytes(docs, 8)


STAGES = [
    ("language", in_a_known_language),
    ("near_duplicates", without_copies),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed_by_source),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table; each one's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
