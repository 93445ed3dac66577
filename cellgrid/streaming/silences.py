"""Live alerts for channels that stop sending while their run goes on.

A channel is one run, robot and field. It is silent once another channel of its run is received
more than a limit after the channel's last reading. The alert is raised in the batch that shows it, and
raised again with the time of the next reading once there is one.

Between batches a row per channel is kept: its last reading, and when its silence was noticed. Two sets of
these rows are written in turn, and alerts are stored per batch, so a batch that is run again after a
stop reads what its first run read and replaces what that wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgrid.config import DEFAULT_CONFIG, TelemetryConfig
from cellgrid.operators.cleaning import clean_readings, filter_channels
from cellgrid.operators.series import with_bridged_neighbours, with_neighbours
from cellgrid.sources.tables import StoredTable
from cellgrid.streaming.deliveries import scanned_stream

CHANNEL = ["run_uuid", "robot_id", "field"]
LAST = "run_uuid bigint, robot_id bigint, field string, at bigint, noticed bigint, turn int, after_batch bigint"
ALERTS = "run_uuid bigint, robot_id bigint, field string, silent_since timestamp, detected_at timestamp, resumed_at timestamp, batch_id bigint"


def silences(readings: DataFrame, limit_us: int, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """``readings`` (``CHANNEL``, ``at``, ``noticed``) with ``next_at``, the channel's next one, and ``noticed`` filled in where a silence follows.

    ``at`` is in microseconds and unique per channel. ``readings`` are read several times and should be checkpointed.
    """
    after = with_neighbours(readings, CHANNEL, "at", [], config.chunk_us, prev=False).checkpoint()
    quiet = F.col("next_at").isNull() | (F.col("next_at") - F.col("at") > limit_us)
    asked = after.where(quiet & F.col("noticed").isNull())
    # The first reading of the run after the limit. Doubled, instants and limits never coincide.
    seen = readings.select("run_uuid", (F.col("at") * 2).alias("order"), F.col("at").alias("seen")).distinct()
    limits = asked.select("run_uuid", ((F.col("at") + limit_us) * 2 + 1).alias("order"), F.lit(None).cast("long").alias("seen")).distinct()
    shown = with_bridged_neighbours(seen.unionByName(limits).checkpoint(), ["run_uuid"], "order", ["seen"], 2 * config.chunk_us)
    shown = shown.where("seen is null").select("run_uuid", ((F.col("order") - 1) / 2 - limit_us).cast("long").alias("at"), F.col("next_seen.v").alias("_shown"))
    joined = after.join(shown, ["run_uuid", "at"], "left")
    silent = quiet & (F.col("next_at").isNull() | (F.col("_shown") < F.col("next_at")))
    return joined.withColumn("noticed", F.coalesce("noticed", F.when(silent, F.col("_shown")))).drop("_shown")


def alerts_table(spark, root: str) -> StoredTable:
    return StoredTable(spark, f"{root}/alerts", "silence_alerts", partition_by=("batch_id",), order_by=None, casts={}, schema=ALERTS)


def start_silence_alerts(stream: DataFrame, root: str, checkpoint: str, limit_us: int = 500_000,
                         config: TelemetryConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    """Watches readings streamed in order of ``received_at`` and stores alerts under ``root``.

    Readings received more than ``limit_us`` after their time are left out: they neither end a silence nor show one.
    """
    spark = stream.sparkSession
    alerts = alerts_table(spark, root)
    last = StoredTable(spark, f"{root}/last", "last_readings", partition_by=("turn",), order_by=None, casts={}, schema=LAST)

    def watch(batch: DataFrame, batch_id: int) -> None:
        received = F.unix_micros("received_at")
        prompt = filter_channels(batch, config).where(received - F.unix_micros("time") <= limit_us)
        new = prompt.select(*CHANNEL, received.alias("at"), F.lit(None).cast("long").alias("noticed"))
        held = last.read().where((F.col("turn") == (batch_id + 1) % 2) & (F.col("after_batch") == batch_id - 1)).select(*new.columns)
        events = held.unionByName(new).groupBy(*CHANNEL, "at").agg(F.max("noticed").alias("noticed")).checkpoint()
        known = held.where("noticed is not null").select(*CHANNEL, "at", F.lit(True).alias("_known"))
        found = silences(events, limit_us, config).join(known, [*CHANNEL, "at"], "left").checkpoint()
        # New silences, and those raised before that end now.
        raised = found.where("noticed is not null and (_known is null or next_at is not null)")
        alerts.replace_partitions(raised.select(
            *CHANNEL, F.timestamp_micros("at").alias("silent_since"), F.timestamp_micros("noticed").alias("detected_at"),
            F.timestamp_micros("next_at").alias("resumed_at"), F.lit(batch_id).cast("long").alias("batch_id")))
        last.replace_partitions(found.where("next_at is null").select(
            *new.columns, F.lit(batch_id % 2).alias("turn"), F.lit(batch_id).cast("long").alias("after_batch")))

    clean = clean_readings(scanned_stream(stream, config, keep=("received_at",)), config)
    writer = clean.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def current_alerts(spark, root: str) -> DataFrame:
    """One row per silence so far: ``resumed_at`` is null while it lasts."""
    stored = alerts_table(spark, root).read()
    return stored.groupBy(*CHANNEL, "silent_since").agg(F.min("detected_at").alias("detected_at"), F.max("resumed_at").alias("resumed_at"))
