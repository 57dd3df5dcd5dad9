"""Climb and descent alerts from each aircraft's consecutive events (batch form).

"Previous" means previous to arrive: the same aircraft's event with the greatest
smaller ``seq``, whatever it holds (stale, repeated, NULL or NaN altitude). The alert
state is overwritten by every event and forgotten once ``ttl_s`` seconds of arrival
time (``ingest_s``, standing for the wall clock) pass without a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import alert_message, climb_rate, event_seconds, labelled_line
from contrail.operators.sequence import BLOCK_WIDTH, attach_last_known, attach_previous
from contrail.schema import ALERT_LABEL, ALERT_THRESHOLD_MPS, ALERT_TTL_S
from contrail.session import materialize

ALERT_COLUMNS = ["seq", "icao24", "callsign", "last_contact", "direction",
                 "rate_mps", "baro_altitude", "message"]


def paired_events(events: DataFrame, ttl_s: int | None = ALERT_TTL_S,
                  block_width: int = BLOCK_WIDTH, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events with the previous event their alert state would hold; ``keep`` names further columns.

    Adds ``prev_seq``, ``prev_ingest_s``, ``prev_last_contact``, ``prev_baro_altitude``
    (the candidate, before expiry), ``expired`` and ``seen_prev_*`` (the candidate,
    or NULL once expired). Events without an aircraft address are bad records and
    are left out. ``ttl_s=None`` disables expiry, as a fast replay would see it.
    """
    cols = ["seq", "icao24", "ingest_s", "callsign", "last_contact", "baro_altitude", *keep]
    base = events.where(F.col("icao24").isNotNull()).select(*cols)
    paired = attach_previous(base, "icao24", "seq",
                             ["ingest_s", "last_contact", "baro_altitude"],
                             block_width=block_width)
    if ttl_s is None:
        expired = F.lit(False)
    else:
        expired = (F.col("prev_seq").isNotNull()
                   & ((F.col("ingest_s") - F.col("prev_ingest_s")) >= F.lit(ttl_s)))
    paired = paired.withColumn("expired", expired)
    for c in ["seq", "ingest_s", "last_contact", "baro_altitude"]:
        paired = paired.withColumn("seen_prev_" + c,
                                   F.when(~F.col("expired"), F.col("prev_" + c)))
    return paired


def with_previous(events: DataFrame, **kw) -> DataFrame:
    """Each event with the same aircraft's previous event in arrival order (no expiry)."""
    return paired_events(events, ttl_s=None, **kw).select(
        "seq", "icao24", "prev_seq", "prev_ingest_s", "prev_last_contact",
        "prev_baro_altitude")


def state_ttl(events: DataFrame, ttl_s: int = ALERT_TTL_S, **kw) -> DataFrame:
    """The previous event each event sees once expiry applies, and whether one expired."""
    return paired_events(events, ttl_s=ttl_s, **kw).select(
        "seq", "icao24", F.col("seen_prev_seq").alias("prev_seq"), "expired")


def _rate(paired: DataFrame) -> DataFrame:
    return paired.withColumn("rate_mps", climb_rate(
        F.col("baro_altitude"), F.col("seen_prev_baro_altitude"),
        event_seconds("last_contact"),
        F.when(F.col("seen_prev_seq").isNotNull(), event_seconds("seen_prev_last_contact"))))


def vertical_rates(events: DataFrame, **kw) -> DataFrame:
    """Climb rate of every event since the aircraft's previous event, in m/s (no expiry)."""
    return _rate(paired_events(events, ttl_s=None, **kw)).select("seq", "icao24", "rate_mps")


def _known_rates(rated: DataFrame) -> DataFrame:
    """Rows with a rate; Spark orders NaN above every number, so it is excluded explicitly."""
    return rated.where(F.col("rate_mps").isNotNull() & ~F.isnan("rate_mps"))


def _alerting(rated: DataFrame, threshold: float) -> DataFrame:
    """Rows whose rate reaches the threshold (inclusive), with their direction."""
    rate = F.col("rate_mps")
    direction = F.when(rate > 0, F.lit("CLIMBING")).otherwise(F.lit("DESCENDING"))
    return _known_rates(rated).where(F.abs(rate) >= threshold).withColumn("direction", direction)


def alerts_from_rates(rated: DataFrame, threshold: float = ALERT_THRESHOLD_MPS) -> DataFrame:
    """Rows whose rate reaches the threshold (inclusive), with direction and message."""
    return (_alerting(rated, threshold)
            .withColumn("message", alert_message(F.col("direction"), F.col("icao24"),
                                                 F.col("callsign"), F.col("rate_mps"),
                                                 F.col("baro_altitude")))
            .select(*ALERT_COLUMNS))


def rate_alerts(events: DataFrame, threshold: float = ALERT_THRESHOLD_MPS,
                ttl_s: int | None = ALERT_TTL_S, **kw) -> DataFrame:
    """Climb and descent alerts: events whose altitude changed at least ``threshold`` m/s."""
    return alerts_from_rates(_rate(paired_events(events, ttl_s=ttl_s, **kw)), threshold)


#: What a stream remembers of each aircraft's last event. ``source`` is the topic partition.
LAST_EVENT_SCHEMA = ("seq bigint, icao24 string, ingest_s bigint, callsign string, last_contact bigint, "
                     "baro_altitude double, source int")


def alerts_after(events: DataFrame, last: DataFrame, threshold: float = ALERT_THRESHOLD_MPS,
                 ttl_s: int | None = ALERT_TTL_S, **kw) -> DataFrame:
    """Alerts that ``events`` raise when ``last`` holds the event before them of each aircraft."""
    known = last.select(*events.columns, F.lit(False).alias("is_new"))
    rows = events.withColumn("is_new", F.lit(True)).unionByName(known)
    paired = paired_events(rows, ttl_s=ttl_s, keep=("is_new",), **kw)
    return alerts_from_rates(_rate(paired).where("is_new"), threshold)


def last_events(events: DataFrame, last: DataFrame, ttl_s: int | None = ALERT_TTL_S) -> DataFrame:
    """``last`` brought up to date with ``events``, without aircraft whose state has expired.

    A state has expired when its partition's newest event in ``events`` arrived ``ttl_s`` later.
    Partitions have clocks of their own, as a stream may be further ahead in one than in another.
    """
    rows = events.where(F.col("icao24").isNotNull())
    newest = rows.unionByName(last).groupBy("icao24").agg(
        F.max_by(F.struct(*[c for c in last.columns if c != "icao24"]), "seq").alias("event"))
    newest = newest.select("icao24", "event.*").select(*last.columns)
    if ttl_s is None:
        return newest
    clocks = rows.groupBy("source").agg(F.max("ingest_s").alias("now"))
    return newest.join(clocks, "source", "left").where(
        F.col("now").isNull() | (F.col("now") - F.col("ingest_s") < ttl_s)).select(*last.columns)


def rate_alerts_no_ttl(events: DataFrame, threshold: float = ALERT_THRESHOLD_MPS,
                       **kw) -> DataFrame:
    """Alerts with no state expiry, as a fast replay of the stream raises them."""
    return rate_alerts(events, threshold, ttl_s=None, **kw)


def alert_episodes(events: DataFrame, threshold: float = ALERT_THRESHOLD_MPS,
                   ttl_s: int | None = ALERT_TTL_S, block_width: int = BLOCK_WIDTH) -> DataFrame:
    """One row per uninterrupted climb or descent: an aircraft's consecutive alerts of one direction.

    Any other event of the aircraft in between ends the episode. ``altitude_change_m`` counts
    from the event before the first alert. Only alerts are kept after the pairing; they are
    written once, since finding the episodes' starts reads them more than once.
    """
    rated = _alerting(_rate(paired_events(events, ttl_s=ttl_s, block_width=block_width)), threshold)
    alerts = materialize(rated.select("icao24", "seq", "prev_seq", "last_contact", "direction",
                                      "rate_mps", "baro_altitude", "prev_baro_altitude"))
    linked = attach_previous(alerts, "icao24", "seq", ["direction"], "alert_", block_width)
    continues = F.coalesce((F.col("alert_seq") == F.col("prev_seq"))
                           & (F.col("alert_direction") == F.col("direction")), F.lit(False))
    start = F.when(~continues, F.col("seq"))
    return (attach_last_known(linked, "icao24", "seq", {"earlier_start": start}, block_width)
            .groupBy("icao24", F.coalesce(start, "earlier_start").alias("first_seq"))
            .agg(F.max("seq").alias("last_seq"),
                 F.first("direction").alias("direction"),
                 F.min_by("last_contact", "seq").alias("start_s"),
                 F.max_by("last_contact", "seq").alias("end_s"),
                 F.count(F.lit(1)).alias("n_alerts"),
                 F.max_by("rate_mps", F.abs("rate_mps")).alias("peak_rate_mps"),
                 (F.max_by("baro_altitude", "seq") - F.min_by("prev_baro_altitude", "seq"))
                 .alias("altitude_change_m")))


def reported_rate_audit(events: DataFrame, threshold: float = ALERT_THRESHOLD_MPS,
                        ttl_s: int | None = ALERT_TTL_S, **kw) -> DataFrame:
    """Per aircraft, how far reported climb rates are from computed ones, and the alerts they miss.

    Only events with a computed rate count. A NULL or NaN reported rate is unreported; an alert
    is missed when its rate is unreported or below ``threshold``.
    """
    rates = _known_rates(_rate(paired_events(events, ttl_s=ttl_s, keep=("vertical_rate",), **kw)))
    reported = F.when(~F.isnan("vertical_rate"), F.col("vertical_rate"))
    alert = F.abs("rate_mps") >= threshold
    missed = alert & (reported.isNull() | (F.abs(reported) < threshold))
    return rates.groupBy("icao24").agg(
        F.count(F.lit(1)).alias("n_rates"),
        F.count_if(reported.isNull()).alias("n_unreported"),
        F.avg(F.abs(reported - F.col("rate_mps"))).alias("mean_abs_diff_mps"),
        F.count_if(alert).alias("n_alerts"),
        F.count_if(missed).alias("n_missed"))


def alert_lines(alerts: DataFrame) -> DataFrame:
    """The alert branch's printed lines: ``ALERT> message``."""
    return alerts.select(labelled_line(ALERT_LABEL, F.col("message")).alias("line"))
