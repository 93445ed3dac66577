"""Contacts: bursts of grid rows with unusual force, and whether other robots felt them too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, TelemetryConfig
from cellgrid.operators.outliers import high_rows
from cellgrid.operators.series import with_bridged_neighbours

SERIES = ["run_uuid", "robot_id"]
EVENT = [*SERIES, "start_time"]
SPAN_US = 10_000_000  # events are compared within spans of this length


def with_event_start(rows: DataFrame, gap_us: int, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``start_time``: the first row's time of the burst a row belongs to.

    A burst goes on while each row comes at most ``gap_us`` after the one before it in its series.
    """
    timed = rows.withColumn("_us", F.unix_micros("time")).withColumn("_row", F.col("_us"))
    before = with_bridged_neighbours(timed, SERIES, "_us", ["_row"], config.chunk_us)
    first = F.coalesce(F.col("_us") - F.col("prev__row.t") > gap_us, F.lit(True))
    marked = before.select(*rows.columns, "_us", F.when(first, F.col("_us")).alias("_start")).checkpoint(eager=True)
    found = with_bridged_neighbours(marked, SERIES, "_us", ["_start"], config.chunk_us)
    start = F.coalesce("_start", F.col("prev__start.v"))
    return found.select(*rows.columns, F.timestamp_micros(start).alias("start_time"))


def contact_events(features: DataFrame, gap_us: int = 100_000) -> DataFrame:
    """One row per burst of high force: duration, peak, place of the peak, and ``shared``.

    ``features`` has the grid keys, ``f``, ``v`` and the positions; it is read several times and
    should be checkpointed. Of equal peaks the earliest counts.
    """
    high = high_rows(features, ("f",)).select(*SERIES, "time", "f", "x", "y", "z", "v")
    peak = F.max(F.struct("f", (-F.unix_micros("time")).alias("early"), "time", "x", "y", "z", "v"))
    events = (with_event_start(high, gap_us).groupBy(*EVENT)
              .agg(F.max("time").alias("end_time"), F.count(F.lit(1)).alias("high_rows"), peak.alias("p"))
              .select(*EVENT, "end_time", "high_rows", F.col("p.f").alias("peak_f"), F.col("p.time").alias("peak_time"),
                      "p.x", "p.y", "p.z", "p.v").checkpoint(eager=True))
    return events.join(_shared(events), EVENT, "left").withColumn("shared", F.coalesce("shared", F.lit(False)))


def _shared(events: DataFrame) -> DataFrame:
    """The events that overlap one of another robot of their run.

    Events meet only within a short span of time, which holds few of them
    however long the run is.
    """
    span = [F.floor(F.unix_micros(c) / SPAN_US) for c in ("start_time", "end_time")]
    own = events.select(*EVENT, "end_time", F.explode(F.sequence(*span)).alias("_span"))
    other = own.select("run_uuid", "_span", F.col("robot_id").alias("_robot"), F.col("start_time").alias("_from"), F.col("end_time").alias("_to"))
    meets = (F.col("robot_id") != F.col("_robot")) & (F.col("_from") <= F.col("end_time")) & (F.col("_to") >= F.col("start_time"))
    return (own.join(other, ["run_uuid", "_span"]).where(meets).select(*EVENT).distinct().withColumn("shared", F.lit(True)))
