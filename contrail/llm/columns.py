"""Column expressions and small frame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_root, new_run_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    # For pure ASCII text, lower() is the same and works on bytes.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def saved(frame: DataFrame) -> DataFrame:
    """The frame's rows, computed once and kept in the shared checkpoint folder.

    Later jobs read the files, so losing an executor loses none of the work.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def packed(frame: DataFrame) -> DataFrame:
    """The frame's rows, computed once and kept as Parquet in the shared checkpoint folder.

    Many narrow rows take far less space so than with ``saved``, and Spark knows their size.
    """
    return _written(frame, f"{new_run_dir(frame.sparkSession, 'packed')}/rows")


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Keeps frames as ``packed`` does, in a folder of its own that is removed when the block ends."""
    folder, number = new_run_dir(spark, "scratch"), count()
    try:
        yield lambda frame: _written(frame, f"{folder}/{next(number)}")
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
