"""Rows that a stream carries from one micro-batch to the next.

Each micro-batch saves its own copy, so a batch replayed after a crash starts from the same
rows as before and replaces what it had saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class CarriedRows:
    """A small table for each micro-batch, in ``folder``, which belongs to one stream's checkpoint."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark, self.folder, self.schema = spark, folder, schema
        self._written: list[int] = []

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def _files(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def finished(self, batch_id: int) -> bool:
        """Whether this batch's rows have been saved completely."""
        files, path = self._files(f"{self._path(batch_id)}/_SUCCESS")
        return files.exists(path)

    def read(self, batch_id: int) -> DataFrame:
        """The rows that a batch saved; none before the first batch."""
        if batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(batch_id))

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Save a batch's rows. Copies that this run wrote and no replay can need any more are removed."""
        rows.write.mode("overwrite").parquet(self._path(batch_id))
        for old in [b for b in self._written if b < batch_id - 1]:
            files, path = self._files(self._path(old))
            files.delete(path, True)
            self._written.remove(old)
        self._written.append(batch_id)
