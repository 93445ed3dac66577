"""Merging micro-batches into stored results block by block.

Stored tables are partitioned by run and time block (``block_us``, 10 minutes
by default). A micro-batch's readings touch some (run, block) pairs; only
those blocks, plus for every series the nearest non-empty block on either
side (whose edge rows see the touched block as a neighbour), are recomputed
and their partitions replaced. To compute them, the stored readings of those
blocks and of each series' next non-empty blocks beyond them are read back --
the rows just outside that a neighbour lookup needs. Work per batch is
therefore bounded by the batch's time extent, not by the length of the runs
it touches, so a long soak run streamed in many batches costs each batch only
its own blocks.

Run statistics are sums over per-block partials (first/last bin and the sum of
steps of the rows in the block, each step measured from the previous grid row
wherever it lies), re-aggregated for the touched runs from the small partial
table.

Readings are kept by run, block and batch, each batch known by its content.
Replaying a batch replaces its own readings only and rewrites the same results,
and a stop inside a write never costs the readings of earlier batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, READINGS_CONTRACT, TelemetryConfig
from cellgrid.operators.motion import motion_features
from cellgrid.operators.resample import resample_pivot
from cellgrid.sources.tables import StoredTable, content_name

BLOCK_US = 600_000_000
SERIES = ["run_uuid", "robot_id"]
KEYS = ["run_uuid", "block"]
STATISTICS_COLUMNS = ["run_uuid", "robot_id", "start_time", "stop_time", "total_runtime", "total_distance"]


@dataclass
class BlockStore:
    """Block-partitioned stored readings, features, partial and final statistics."""

    spark: SparkSession
    root: str

    def _table(self, name: str, partition_by: tuple[str, ...] = ("run_uuid", "block"),
               order_by: str | None = "time", few_rows: bool = False) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", name, partition_by=partition_by,
                           order_by=order_by, casts={"run_uuid": "bigint", "block": "bigint"}, few_rows=few_rows)

    @property
    def readings(self) -> StoredTable:
        return self._table("readings", partition_by=("run_uuid", "block", "batch"))

    @property
    def features(self) -> StoredTable:
        return self._table("features")

    @property
    def partials(self) -> StoredTable:
        return self._table("block_statistics", order_by=None, few_rows=True)

    @property
    def statistics(self) -> StoredTable:
        return self._table("statistics", partition_by=("run_uuid",), order_by="start_time", few_rows=True)


def _block(ts: str, config: TelemetryConfig, block_us: int):
    us = F.unix_micros(F.col(ts))
    bin_start = us - F.pmod(us, F.lit(config.bin_us).cast("long"))
    return (bin_start - F.pmod(bin_start, F.lit(block_us).cast("long"))) / F.lit(block_us)


def _neighbour_blocks(series_blocks: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (run, block) pairs plus, per series, the nearest block with rows on each side."""
    w = Window.partitionBy(*SERIES).orderBy("block")
    around = series_blocks.select(*SERIES, "block", F.lag("block").over(w).alias("_prev"),
                                  F.lead("block").over(w).alias("_next"))
    hit = around.join(wanted, KEYS, "left_semi")
    sides = hit.select("run_uuid", F.explode(F.array("block", "_prev", "_next")).alias("block"))
    return sides.where(F.col("block").isNotNull()).unionByName(wanted.select(*KEYS)).distinct()


def merge_batch(spark: SparkSession, clean: DataFrame, store: BlockStore,
                config: TelemetryConfig = DEFAULT_CONFIG, block_us: int = BLOCK_US) -> None:
    """Fold one batch of clean readings into the block store."""
    new = (clean.select(*READINGS_CONTRACT.fieldNames())
           .withColumn("block", _block("time", config, block_us).cast("long"))
           .checkpoint(eager=True))
    if new.isEmpty():
        return
    # Blocks where a series has grid rows: those holding a configured channel.
    new_series = new.where(F.col("field").isin(*config.channels)).select(*SERIES, "block").distinct()
    runs = new.select("run_uuid").distinct().checkpoint(eager=True)
    known = (store.partials.read_keys(runs, ["run_uuid"]).select(*SERIES, "block")
             if store.partials.exists() else new_series.limit(0))
    series_blocks = known.unionByName(new_series).distinct().checkpoint(eager=True)

    touched = new.select(*KEYS).distinct()
    affected = _neighbour_blocks(series_blocks, touched).checkpoint(eager=True)
    context = _neighbour_blocks(series_blocks, affected)

    batch, columns = content_name(new), READINGS_CONTRACT.fieldNames()
    store.readings.replace_partitions(new.withColumn("batch", F.lit(batch)))
    earlier = store.readings.read_keys(context, KEYS, columns=[*columns, "block", "batch"]).where(F.col("batch") != batch)
    # Readings that batches share may come twice; resampling ignores repeats.
    grid = resample_pivot(earlier.select(*columns).unionByName(new.select(*columns)), config).checkpoint(eager=True)

    features = motion_features(grid, config, keep_step="manhattan")
    features = (features.withColumn("block", _block("time", config, block_us).cast("long"))
                .join(affected, KEYS, "left_semi").checkpoint(eager=True))

    store.features.replace_partitions(features.drop("step"))
    partials = features.groupBy(*SERIES, "block").agg(
        F.min("time").alias("start_time"), F.max("time").alias("stop_time"),
        F.sum("step").alias("distance"))
    store.partials.replace_partitions(partials)

    per_run = store.partials.read_keys(runs, ["run_uuid"])
    stats = (per_run.groupBy(*SERIES)
             .agg(F.min("start_time").alias("start_time"), F.max("stop_time").alias("stop_time"),
                  F.sum("distance").alias("total_distance"))
             .withColumn("total_runtime", F.col("stop_time") - F.col("start_time"))
             .select(*STATISTICS_COLUMNS))
    store.statistics.replace_partitions(stats)
