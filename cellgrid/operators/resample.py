"""Resampling long readings onto a fixed grid, and lining robots up side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, FEATURE_COLUMNS, TelemetryConfig
from cellgrid.functions.columns import bin_start_micros

SERIES = ("run_uuid", "robot_id")


def resample_pivot(clean: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per run, robot and non-empty bin, with one column per channel.

    Bins are epoch-aligned and half-open; ``time`` is the bin start. A channel's
    value is the one with the latest time in the bin, ties going to the larger
    value, so repeated rows and row order change nothing.

    Plan: one aggregation keyed by (run, robot, bin). Each channel is a
    conditional ``max(struct(time, value))``; all channels share the same
    aggregate, partial aggregation collapses a bin's readings map-side, and
    only one row per bin and task crosses the shuffle. The key includes the
    bin, so a long run is spread over all reducers.
    """
    us = F.unix_micros(F.col("time"))
    rows = (clean.where(F.col("field").isin(*config.channels))
            .select("run_uuid", "robot_id", "field", "value",
                    us.alias("_us"), bin_start_micros(us, config.bin_us).alias("_bin")))
    latest = [F.max(F.when(F.col("field") == c, F.struct(F.col("_us"), F.col("value")))).alias(c)
              for c in config.channels]
    grid = rows.groupBy("run_uuid", "robot_id", "_bin").agg(*latest)
    return grid.select(
        "run_uuid", "robot_id", F.timestamp_micros(F.col("_bin")).alias("time"),
        *[F.col(c).getField("value").alias(c) for c in config.channels])


def wide_columns(config: TelemetryConfig = DEFAULT_CONFIG,
                 features: tuple[str, ...] = FEATURE_COLUMNS) -> list[str]:
    """Stored column order: each robot's feature block, then extra channels by robot."""
    cols = [f"{f}_{r}" for r in config.robots for f in features]
    cols += [f"{c}_{r}" for c in config.extra_channels for r in config.robots]
    return ["run_uuid", *cols, "time"]


def widen_by_robot(features: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                   columns: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """One row per run and bin, each feature suffixed by robot (``x_1``, ``x_2``...).

    A robot with no row in a bin gives nulls. Each output column is an aliased
    ``max(when(robot == r, feature))``; there is one input row per run, robot
    and bin, so ``max`` simply picks it. All aggregates are fixed-width, so this
    is a hash aggregation keyed by (run, bin) -- no skew from long runs.
    """
    names = [c for c in (*columns, *config.extra_channels) if c in features.columns]
    aggs = {f"{c}_{r}": F.max(F.when(F.col("robot_id") == r, F.col(c)))
            for r in config.robots for c in names}
    # Rows already partitioned by run and chunk (see motion_features) are
    # grouped with the chunk as an extra key: same groups, no shuffle.
    keys = ["run_uuid", "_chunk", "time"] if "_chunk" in features.columns else ["run_uuid", "time"]
    wide = (features.where(F.col("robot_id").isin(*config.robots))
            .groupBy(*keys)
            .agg(*[e.alias(n) for n, e in aggs.items()]))
    order = [c for c in wide_columns(config, tuple(c for c in columns if c in names))]
    return wide.select(*order)
