"""Dashboard panels and ad-hoc queries over stored rows.

Each panel takes stored rows that are already converged (``latest_versions``) or, for
the raw view, the table as stored. Aggregates use partial + final aggregation, so a
hot country or bucket is combined map-side before the shuffle; top-k panels plan as
``TakeOrderedAndProject`` and keep only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import (
    ALTITUDE_SAMPLE_ROWS,
    HISTOGRAM_BUCKET_M,
    LIVE_FEED_ROWS,
    TOP_COUNTRIES_ADHOC,
    TOP_COUNTRIES_PANEL,
)

LIVE_FEED_COLUMNS = ["icao24", "callsign", "origin_country", "baro_altitude",
                     "velocity", "vertical_rate", "on_ground", "last_contact"]


def airborne() -> Column:
    """Rows not on the ground; a NULL ground flag counts as airborne."""
    return ~F.coalesce(F.col("on_ground"), F.lit(False))


def positive_altitude() -> Column:
    """A known, finite-or-infinite, non-NaN altitude above zero (Spark orders NaN above all numbers)."""
    alt = F.col("baro_altitude")
    return alt.isNotNull() & ~F.isnan(alt) & (alt > 0)


def summary_columns() -> list[Column]:
    """The four single-number panels as aggregate expressions, for one pass over the rows."""
    alt = F.when(airborne() & F.col("baro_altitude").isNotNull(), F.col("baro_altitude"))
    return [
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(airborne(), F.lit(1))).alias("n_airborne"),
        F.count_distinct("origin_country").alias("n_countries"),
        F.bround(F.avg(alt), 0).alias("avg_altitude_m"),
    ]


def dashboard_summary(rows: DataFrame) -> DataFrame:
    """Rows, airborne rows, distinct countries and rounded mean airborne altitude, in one row."""
    return rows.agg(*summary_columns())


def total_flights(rows: DataFrame) -> DataFrame:
    """Number of rows (positions, not aircraft)."""
    return rows.agg(F.count(F.lit(1)).alias("n_flights"))


def airborne_flights(rows: DataFrame) -> DataFrame:
    """Number of rows not on the ground, over all history."""
    return rows.agg(F.count(F.when(airborne(), F.lit(1))).alias("n_airborne"))


def distinct_countries(rows: DataFrame) -> DataFrame:
    """Exact number of distinct origin countries; ``''`` counts as one."""
    return rows.agg(F.count_distinct("origin_country").alias("n_countries"))


def approx_distinct_countries(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct origin countries.

    A fixed-size sketch per task instead of a shuffle of distinct values; with
    ``rsd=0.01`` the estimate stays well within 5% of the exact count.
    """
    return rows.agg(F.approx_count_distinct("origin_country", rsd).cast("double")
                    .alias("n_countries_est"))


def avg_altitude(rows: DataFrame) -> DataFrame:
    """Mean altitude of airborne rows with a known altitude, rounded half to even.

    Zero and negative altitudes count; a NaN altitude makes the mean NaN; no row gives NULL.
    """
    alt = F.when(airborne() & F.col("baro_altitude").isNotNull(), F.col("baro_altitude"))
    return rows.agg(F.bround(F.avg(alt), 0).alias("avg_altitude_m"))


def country_counts(rows: DataFrame) -> DataFrame:
    """Rows per origin country, ``''`` included."""
    return rows.groupBy("origin_country").agg(F.count(F.lit(1)).alias("flights"))


def top_countries(rows: DataFrame, k: int = TOP_COUNTRIES_PANEL,
                  skip_empty: bool = True) -> DataFrame:
    """The ``k`` countries with the most rows; ties broken by country name.

    The panel leaves out the unknown country ``''``; the ad-hoc form keeps it.
    """
    if skip_empty:
        rows = rows.where(F.col("origin_country") != "")
    return (country_counts(rows)
            .orderBy(F.col("flights").desc(), F.col("origin_country"))
            .limit(k))


def top_countries_panel(rows: DataFrame) -> DataFrame:
    return top_countries(rows, TOP_COUNTRIES_PANEL, skip_empty=True)


def top_countries_adhoc(rows: DataFrame) -> DataFrame:
    return top_countries(rows, TOP_COUNTRIES_ADHOC, skip_empty=False)


def _bucketed(alt_rows: DataFrame, bucket_m: int) -> DataFrame:
    lo = (F.floor(F.col("baro_altitude") / F.lit(float(bucket_m))) * bucket_m).cast("bigint")
    return (alt_rows.groupBy(lo.alias("bucket_lo"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("bucket_lo", (F.col("bucket_lo") + bucket_m).alias("bucket_hi"), "n"))


def altitude_histogram(rows: DataFrame, bucket_m: int = HISTOGRAM_BUCKET_M) -> DataFrame:
    """Airborne rows with a positive altitude, counted in half-open buckets of ``bucket_m`` metres."""
    return _bucketed(rows.where(airborne() & positive_altitude()), bucket_m)


def altitude_sample(rows: DataFrame, n: int = ALTITUDE_SAMPLE_ROWS) -> DataFrame:
    """Up to ``n`` positive airborne altitudes, the chart's input rows.

    The rows are the first ``n`` by position key, a deterministic choice; the chart
    itself states no order.
    """
    return (rows.where(airborne() & positive_altitude())
            .orderBy("icao24", "time_position")
            .limit(n)
            .select("baro_altitude"))


def altitude_sample_histogram(rows: DataFrame, n: int = ALTITUDE_SAMPLE_ROWS,
                              bucket_m: int = HISTOGRAM_BUCKET_M) -> DataFrame:
    """The altitude sample binned like ``altitude_histogram``: the chart's capped distribution."""
    return _bucketed(altitude_sample(rows, n), bucket_m)


def live_feed(rows: DataFrame, n: int = LIVE_FEED_ROWS) -> DataFrame:
    """The ``n`` rows with a call sign and the newest last contact; an aircraft may repeat."""
    return (rows.where(F.col("callsign").isNotNull())
            .orderBy(F.col("last_contact").desc(), "icao24", "time_position")
            .limit(n)
            .select(*LIVE_FEED_COLUMNS))


# A panel's share of a part of the table: rows per country, rows per altitude bucket, newest rows.
PANEL_PARTS_SCHEMA = T.StructType([
    T.StructField("origin_country", T.StringType()), T.StructField("flights", T.LongType()),
    T.StructField("n_airborne", T.LongType()), T.StructField("altitude_sum", T.DoubleType()),
    T.StructField("n_altitudes", T.LongType()), T.StructField("bucket_lo", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("newest", T.StructType([
        T.StructField("icao24", T.StringType()), T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()), T.StructField("baro_altitude", T.DoubleType()),
        T.StructField("velocity", T.DoubleType()), T.StructField("vertical_rate", T.DoubleType()),
        T.StructField("on_ground", T.BooleanType()), T.StructField("last_contact", T.LongType()),
        T.StructField("time_position", T.LongType())]))])


def panel_parts(rows: DataFrame, part: str, bucket_m: int = HISTOGRAM_BUCKET_M,
                n: int = LIVE_FEED_ROWS) -> DataFrame:
    """What the panels need of each ``part`` of converged rows; parts are put together by ``panels_from_parts``."""
    altitude = F.when(airborne(), F.col("baro_altitude"))
    countries = rows.groupBy(part, "origin_country").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(airborne()).alias("n_airborne"),
        F.sum(altitude).alias("altitude_sum"), F.count(altitude).alias("n_altitudes"))
    lo = (F.floor(F.col("baro_altitude") / F.lit(float(bucket_m))) * bucket_m).cast("bigint")
    buckets = (rows.where(airborne() & positive_altitude()).groupBy(part, lo.alias("bucket_lo"))
               .agg(F.count(F.lit(1)).alias("n")))
    newest = Window.partitionBy(part).orderBy(F.col("last_contact").desc(), "icao24", "time_position")
    feed = (rows.where(F.col("callsign").isNotNull()).withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") <= n).select(part, F.struct(*LIVE_FEED_COLUMNS, "time_position").alias("newest")))
    found = countries.unionByName(buckets, allowMissingColumns=True).unionByName(feed, allowMissingColumns=True)
    return found.select(*PANEL_PARTS_SCHEMA.fieldNames(), part)


def panels_from_parts(parts: DataFrame, k: int = TOP_COUNTRIES_PANEL, bucket_m: int = HISTOGRAM_BUCKET_M,
                      n: int = LIVE_FEED_ROWS) -> dict[str, DataFrame]:
    """The seven dashboard panels of the whole table; the four single numbers share one row."""
    counted = parts.where(F.col("flights").isNotNull())
    countries = counted.groupBy("origin_country").agg(F.sum("flights").alias("flights"))
    total = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("flights", "n_flights"), ("n_airborne", "n_airborne"))]
    return {
        "summary": counted.agg(*total, F.count_distinct("origin_country").alias("n_countries"),
                               F.bround(F.try_divide(F.sum("altitude_sum"), F.sum("n_altitudes")), 0).alias("avg_altitude_m")),
        "top_countries": countries.where(F.col("origin_country") != "")
        .orderBy(F.col("flights").desc(), "origin_country").limit(k),
        "altitude_histogram": parts.where(F.col("bucket_lo").isNotNull()).groupBy("bucket_lo").agg(F.sum("n").alias("n"))
        .select("bucket_lo", (F.col("bucket_lo") + bucket_m).alias("bucket_hi"), "n"),
        "live_feed": parts.where(F.col("newest").isNotNull()).select("newest.*")
        .orderBy(F.col("last_contact").desc(), "icao24", "time_position").limit(n).select(*LIVE_FEED_COLUMNS),
    }
