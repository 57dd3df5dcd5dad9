"""The stored flights table as a Parquet folder: create, append, scan.

Rows are appended, never rewritten; each written file is sorted by the table key
``(icao24, time_position)`` so Parquet row-group statistics skip files on key
predicates. Readers converge the table with ``latest_versions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schema import FLIGHTS_COLUMNS, FLIGHTS_KEY, FLIGHTS_SCHEMA


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whichever store the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def create_flights_table(spark: SparkSession, path: str) -> None:
    """Create an empty table with the fixed schema if ``path`` holds none."""
    if not path_exists(spark, path):
        spark.createDataFrame([], FLIGHTS_SCHEMA).write.mode("ignore").parquet(path)


def conform(rows: DataFrame) -> DataFrame:
    """Rows cast to the stored schema's column order and types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLIGHTS_SCHEMA])


def append_flights(rows: DataFrame, path: str) -> None:
    """Append stored rows, creating the table first if absent; existing files stay untouched."""
    create_flights_table(rows.sparkSession, path)
    (conform(rows).sortWithinPartitions(*FLIGHTS_KEY)
     .write.mode("append").parquet(path))


def scan_flights(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All stored rows, every version and replay included.

    A table may span several folders (for example a read-only base and the folder
    new batches are appended to); they are scanned together as one table.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(*paths).select(*FLIGHTS_COLUMNS)


def write_flights(rows: DataFrame, path: str) -> None:
    """Write stored rows as a new table at ``path`` (which must not exist yet)."""
    (conform(rows).sortWithinPartitions(*FLIGHTS_KEY)
     .write.mode("errorifexists").parquet(path))
