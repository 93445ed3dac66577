"""Streaming jobs over delivery files.

Sources are Parquet file streams: each new file in a folder (optionally
matching a name pattern) is read once, in arrival order. Sinks keep their
own progress in a checkpoint folder, so a stopped query restarts where it
left off without losing or repeating input.

* ``start_clean_stream`` appends clean rows through Spark's file sink, whose
  commit log makes each micro-batch land exactly once; rejected rows are
  counted per batch with ``observe`` and logged by a query listener.
* ``start_block_stream`` merges every micro-batch into block-partitioned
  features and statistics: only the time blocks a batch touches (and their
  neighbours) are recomputed from all readings so far and their stored rows
  replaced. Late readings therefore revise earlier results instead of being
  dropped, and replaying a batch after a failure rewrites the same rows.
* ``start_late_split`` diverts readings that arrive after their run has
  moved on by more than the allowed lateness into a side table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from cellgrid.config import DEFAULT_CONFIG, READINGS_CONTRACT, TelemetryConfig
from cellgrid.operators.cleaning import audit_columns, clean_readings, normalize_strings, warn_rejects
from cellgrid.session import new_workspace
from cellgrid.sources.readings import scan_delivery
from cellgrid.sources.tables import StoredTable, delete_folder, kept_rows
from cellgrid.streaming.blocks import BLOCK_US, BlockStore, merge_batch

log = logging.getLogger(__name__)

AUDIT_NAME = "stream_reject_audit"
BATCH_BYTES = 16 << 30


def delivery_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                    bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A stream of raw readings from delivery files arriving in ``folder``.

    With a ``pattern``, only what matches it is read: files, or folders with all their files. A micro-batch takes waiting
    files up to ``bytes_per_batch``, one file at least. The schema is taken from the files already there (metadata only).
    """
    # Braces make any name a pattern: Spark's file streams take a plain path for a folder.
    path = f"{folder.rstrip('/')}/{{{pattern}}}" if pattern else folder
    schema = spark.read.parquet(path).schema
    return spark.readStream.option("maxBytesPerTrigger", bytes_per_batch).schema(schema).parquet(path)


def scanned_stream(stream: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Headers normalised and scanned into the contract (plus ``keep`` columns)."""
    scanned = scan_delivery(stream, config)
    return scanned.select(*READINGS_CONTRACT.fieldNames(), *[c for c in keep if c in scanned.columns])


class RejectLogger(StreamingQueryListener):
    """Logs each micro-batch's reject counts (a warning when any were rejected)."""

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        row = event.progress.observedMetrics.get(AUDIT_NAME)
        if row is not None:
            warn_rejects(row.asDict(), where=f"batch {event.progress.batchId}")

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass


def start_clean_stream(stream: DataFrame, target: str, checkpoint: str,
                       config: TelemetryConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    """Clean a raw stream continuously, appending to the Parquet table at ``target``."""
    scanned = scanned_stream(stream, config)
    observed = normalize_strings(scanned).observe(AUDIT_NAME, *audit_columns(config))
    clean = clean_readings(observed, config)
    writer = (clean.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_block_stream(stream: DataFrame, store: BlockStore, checkpoint: str,
                       config: TelemetryConfig = DEFAULT_CONFIG, block_us: int = BLOCK_US,
                       available_now: bool = True) -> StreamingQuery:
    """Keep block-partitioned features and run statistics current as readings stream in.

    Each micro-batch is cleaned (rejects counted and logged) and merged into
    ``store`` block by block (see ``cellgrid.streaming.blocks``).
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        audit = Observation(f"batch_rejects_{batch_id}")
        merge_batch(spark, clean_readings(batch, config, audit), store, config, block_us)
        try:
            warn_rejects(audit.get, where=f"batch {batch_id}")
        except Exception:  # an empty batch leaves no metrics to report
            pass

    writer = scanned_stream(stream, config).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_late_split(stream: DataFrame, root: str, checkpoint: str, lateness_us: int = 1_000_000,
                     config: TelemetryConfig = DEFAULT_CONFIG, available_now: bool = True) -> StreamingQuery:
    """Split clean readings into on-time rows and rows too late for their time bin.

    A run's high-water mark is the latest reading time seen for it in
    earlier micro-batches; a reading whose bin starts more than
    ``lateness_us`` before that mark arrives too late for the run's
    already-published bins and goes to the ``late`` table (with the mark it
    missed). Two sets of marks are kept, written in turn: a batch reads those
    its predecessor left and writes the other, so a replayed batch sees the same
    marks and rewrites the same partitions.
    """
    spark = stream.sparkSession
    ontime = StoredTable(spark, f"{root}/ontime", "ontime_readings", partition_by=("batch_id",), casts={})
    late = StoredTable(spark, f"{root}/late", "late_readings", partition_by=("batch_id",), casts={})
    marks = StoredTable(spark, f"{root}/marks", "run_marks", partition_by=("turn",), order_by=None, casts={})

    def split(batch: DataFrame, batch_id: int) -> None:
        folder = new_workspace(spark, "batch")
        rows = kept_rows(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), folder)
        prior = rows.select("run_uuid", F.col("time").alias("mark")).limit(0)
        if marks.exists():
            left = marks.read().where((F.col("turn") == (batch_id + 1) % 2) & (F.col("after_batch") == batch_id - 1))
            prior = left.select("run_uuid", "mark")
        tagged = rows.join(prior, "run_uuid", "left")
        bin_start = F.timestamp_micros(F.unix_micros("time") - F.pmod(F.unix_micros("time"), F.lit(config.bin_us)))
        too_late = F.coalesce(F.unix_micros("mark") - F.unix_micros(bin_start) > F.lit(lateness_us), F.lit(False))
        ontime.replace_partitions(tagged.where(~too_late).drop("mark"))
        late.replace_partitions(tagged.where(too_late))
        seen = prior.union(rows.select("run_uuid", "time")).groupBy("run_uuid").agg(F.max("mark").alias("mark"))
        marks.replace_partitions(seen.withColumns({"after_batch": F.lit(batch_id).cast("long"), "turn": F.lit(batch_id % 2)}))
        delete_folder(spark, folder)

    clean = clean_readings(scanned_stream(stream, config), config)
    writer = clean.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
