"""Labelled text lines (``ALERT> ...``, ``COUNTRY-WINDOW> ...``) as a text sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str) -> None:
    """Append the ``line`` column as text files under ``path``."""
    lines.select("line").write.mode("append").text(path)


def read_lines(spark, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")
