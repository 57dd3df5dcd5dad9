"""Dashboard panels kept current while stored rows stream in.

Each micro-batch is merged into the converging table, which recomputes the panels' shares of the
hours it touches. The seven panels are then put together from all hours' shares, so a refresh
reads a few hundred short rows for each hour instead of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.dashboard import panels_from_parts
from contrail.schema import DASHBOARD_REFRESH_S
from contrail.streaming.runner import run_query
from contrail.streaming.table import merge_batch, merging, read_panel_parts

EVERY = f"{DASHBOARD_REFRESH_S} seconds"
SUMMARY = {"total_flights": "n_flights", "airborne_flights": "n_airborne", "distinct_countries": "n_countries", "avg_altitude": "avg_altitude_m"}


def refresh_dashboard(rows: DataFrame, table_dir: str, out: str, checkpoint: str,
                      trigger: str | None = EVERY, wait: bool = True):
    """Merge stored rows into ``table_dir`` and refresh the panels, at most once per trigger.

    Refresh ``id`` is in ``out/refresh=<id>``, a folder each for the four numbers
    (``summary``), ``top_countries``, ``altitude_histogram`` and ``live_feed``.
    """
    spark = rows.sparkSession
    merged = merging(spark, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, table_dir, merged, batch_id)
        for name, panel in panels_from_parts(read_panel_parts(spark, table_dir)).items():
            panel.coalesce(1).write.mode("overwrite").parquet(f"{out}/refresh={batch_id}/{name}")

    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger, wait)


def read_summary(spark: SparkSession, out: str, refresh_id: int) -> DataFrame:
    """One refresh's four numbers in one row."""
    return spark.read.parquet(f"{out}/refresh={refresh_id}/summary")


def read_refresh(spark: SparkSession, out: str, refresh_id: int) -> DataFrame:
    """One refresh's panels in long form: ``panel``, ``label``, ``value``."""
    def panel(name: str, folder: str, label, value) -> DataFrame:
        return spark.read.parquet(f"{out}/refresh={refresh_id}/{folder}").select(
            F.lit(name).alias("panel"), label.cast("string").alias("label"), value.cast("double").alias("value"))

    parts = [panel(name, "summary", F.lit(""), F.col(column)) for name, column in SUMMARY.items()]
    parts.append(panel("top_countries", "top_countries", F.col("origin_country"), F.col("flights")))
    parts.append(panel("altitude_histogram", "altitude_histogram", F.col("bucket_lo"), F.col("n")))
    feed = F.concat_ws("|", "icao24", "callsign", F.col("last_contact").cast("string"))
    parts.append(panel("live_feed", "live_feed", feed, F.col("baro_altitude")))
    return reduce(DataFrame.unionByName, parts)
