"""Jobs over the stored flights table itself: convergence and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import table
from contrail.session import new_run_dir, read_table
from contrail.sources import flights_table


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table.converged_flights(read_table(spark, data_dir, "flights"))


def flights_compaction(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the stored table with only its latest versions, at a new location."""
    out = path or new_run_dir(spark, "flights-compacted") + "/flights"
    flights_table.write_flights(table.converged_flights(read_table(spark, data_dir, "flights")), out)
    return flights_table.scan_flights(spark, out)
