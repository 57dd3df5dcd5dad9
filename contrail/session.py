"""Session-level helpers: the shared work folder, fresh run folders and size-checked broadcasts.

Jobs that must cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session with no such
setting gets a private temporary folder, so tests and laptops work unchanged while a
cluster never writes job state to a machine-local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set for local sessions that lack one."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return _local(root).rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for "
            "checkpoints and streaming progress"
        )
    root = tempfile.mkdtemp(prefix="contrail-")
    sc.setCheckpointDir(root)
    return root


def _local(path: str) -> str:
    """``file:`` URIs as plain paths; other schemes unchanged."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier run used, under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if ":" not in path.split("/", 1)[0]:
        os.makedirs(path, exist_ok=True)
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder: ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used to cut lineage before a result is read twice (a count, then a join); a lost
    executor then re-reads the files instead of recomputing the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``max_rows`` rows.

    The row count is checked on a materialized copy; above the bound the same frame
    is returned unmarked and the join falls back to a shuffle join.
    """
    small = materialize(small)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
