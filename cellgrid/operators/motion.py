"""Motion features and run statistics on the resampled grid.

Rates are per millisecond, at any bin width. ``prev``/``next`` are the previous and next *existing* grid
rows of the series (run, robot), not adjacent bins, and nulls are not
skipped: any null operand gives a null result, and a series' first and last
rows have null velocity and acceleration.

All neighbour lookups go through ``series.with_neighbours``: one window node
per chunk of a series, shared by every feature computed from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, POSITION_CHANNELS, TelemetryConfig
from cellgrid.functions.columns import norm3
from cellgrid.operators.series import with_bridged_neighbours, with_neighbours

SERIES = ["run_uuid", "robot_id"]
_US = "_us"

# Acceleration stencils: "span" divides the second difference by the whole
# neighbour span squared (a quarter of the textbook value on an even grid);
# "three_point" is the standard second derivative for uneven spacing.
STENCILS = ("span", "three_point")
# Step metrics for distance travelled between consecutive grid rows.
METRICS = ("manhattan", "euclidean")


def _ms(us: Column) -> Column:
    """A difference of times in milliseconds. Whole microseconds are subtracted first: divided times would round."""
    return us / F.lit(1000.0)


def with_grid_neighbours(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                         by_run: bool = False) -> DataFrame:
    """Grid rows plus ``_us`` and the previous/next row's time and positions.

    ``by_run`` partitions the rows by run and chunk (keeping ``_chunk``), so
    that lining the robots up per run and bin needs no further shuffle.
    """
    g = grid.withColumn(_US, F.unix_micros(F.col("time")))
    return with_neighbours(g, SERIES, _US, list(POSITION_CHANNELS), config.chunk_us,
                           cluster_keys=["run_uuid"] if by_run else None)


def velocity_expr(c: str) -> Column:
    """Central difference (c₊ − c₋) / (t₊ − t₋); the row's own value is not used."""
    dt = _ms(F.col(f"next_{_US}") - F.col(f"prev_{_US}"))
    return (F.col(f"next_{c}") - F.col(f"prev_{c}")) / dt


def acceleration_expr(c: str, stencil: str = "span") -> Column:
    """Second difference of channel ``c`` with the chosen stencil."""
    prev_t, t, next_t = F.col(f"prev_{_US}"), F.col(_US), F.col(f"next_{_US}")
    p, x, n = F.col(f"prev_{c}"), F.col(c), F.col(f"next_{c}")
    span = _ms(next_t - prev_t)
    if stencil == "span":
        return (n - F.lit(2.0) * x + p) / (span * span)
    if stencil == "three_point":
        return F.lit(2.0) * ((n - x) / _ms(next_t - t) - (x - p) / _ms(t - prev_t)) / span
    raise ValueError(f"unknown stencil {stencil!r}; expected one of {STENCILS}")


def step_expr(metric: str = "manhattan") -> Column:
    """Distance from the previous grid row; null if any of the six coordinates is null."""
    d = [F.col(c) - F.col(f"prev_{c}") for c in POSITION_CHANNELS]
    if metric == "manhattan":
        return F.abs(d[0]) + F.abs(d[1]) + F.abs(d[2])
    if metric == "euclidean":
        return norm3(*d)
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def _grid_columns(grid: DataFrame) -> list[str]:
    return [c for c in grid.columns if c not in (_US,) and not c.startswith(("prev_", "next_"))]


def velocity(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """``vx vy vz`` per grid row."""
    n = with_grid_neighbours(grid, config)
    return n.select(*SERIES, "time", *[velocity_expr(c).alias(f"v{c}") for c in POSITION_CHANNELS])


def acceleration(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                 stencil: str = "span") -> DataFrame:
    """``ax ay az`` per grid row with the chosen stencil."""
    n = with_grid_neighbours(grid, config)
    return n.select(*SERIES, "time",
                    *[acceleration_expr(c, stencil).alias(f"a{c}") for c in POSITION_CHANNELS])


def step_distance(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                  metric: str = "manhattan") -> DataFrame:
    """``delta_x_norm``: distance moved since the previous grid row of the series."""
    n = with_grid_neighbours(grid, config)
    return n.select(*SERIES, "time", step_expr(metric).alias("delta_x_norm"))


def magnitudes(df: DataFrame) -> DataFrame:
    """Add ``f``, ``v`` and ``a``: Euclidean norms of force, velocity, acceleration."""
    return df.withColumns({
        "f": norm3(F.col("fx"), F.col("fy"), F.col("fz")),
        "v": norm3(F.col("vx"), F.col("vy"), F.col("vz")),
        "a": norm3(F.col("ax"), F.col("ay"), F.col("az")),
    })


def feature_exprs(stencil: str = "span") -> dict[str, Column]:
    feats = {f"v{c}": velocity_expr(c) for c in POSITION_CHANNELS}
    feats.update({f"a{c}": acceleration_expr(c, stencil) for c in POSITION_CHANNELS})
    return feats


def motion_features(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                    stencil: str = "span", keep_step: str | None = None,
                    for_widening: bool = False) -> DataFrame:
    """Grid rows plus ``vx vy vz ax ay az f v a``.

    With ``keep_step`` set to a metric, a ``step`` column (distance from the
    previous row) is kept as well, so run statistics can reuse the same
    window pass instead of sorting the grid a second time. ``for_widening``
    keeps the rows partitioned by run and chunk, with a ``_chunk`` column that
    ``widen_by_robot`` uses to line robots up without another shuffle.
    """
    n = with_grid_neighbours(grid, config, by_run=for_widening)
    base = _grid_columns(grid)
    cols = [F.col(c) for c in base] + [e.alias(k) for k, e in feature_exprs(stencil).items()]
    if keep_step:
        cols.append(step_expr(keep_step).alias("step"))
    if for_widening:
        cols.append(F.col("_chunk"))
    out = magnitudes(n.select(*cols))
    order = [*base, "vx", "vy", "vz", "ax", "ay", "az", "f", "v", "a"]
    return out.select(*order, *(["step"] if keep_step else []), *(["_chunk"] if for_widening else []))


def bridged_motion_features(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Motion features whose neighbours skip rows where the channel is null.

    For each position channel the previous/next row is the nearest strictly
    earlier/later grid row of the series where that channel is present.
    Velocity needs both neighbours; acceleration also needs the row's value.
    """
    g = grid.withColumn(_US, F.unix_micros(F.col("time")))
    n = with_bridged_neighbours(g, SERIES, _US, list(POSITION_CHANNELS), config.chunk_us)
    feats = {}
    for c in POSITION_CHANNELS:
        p, q = F.col(f"prev_{c}"), F.col(f"next_{c}")
        span = _ms(q.getField("t") - p.getField("t"))
        feats[f"v{c}"] = (q.getField("v") - p.getField("v")) / span
        feats[f"a{c}"] = (q.getField("v") - F.lit(2.0) * F.col(c) + p.getField("v")) / (span * span)
    base = _grid_columns(grid)
    out = magnitudes(n.select(*[F.col(c) for c in base], *[e.alias(k) for k, e in feats.items()]))
    return out.select(*base, "vx", "vy", "vz", "ax", "ay", "az", "f", "v", "a")


def run_duration(grid: DataFrame) -> DataFrame:
    """Per series: first and last bin start and the interval between them."""
    return (grid.groupBy(*SERIES)
            .agg(F.min("time").alias("start_time"), F.max("time").alias("stop_time"))
            .withColumn("total_runtime", F.col("stop_time") - F.col("start_time")))


def statistics_from_steps(stepped: DataFrame) -> DataFrame:
    """Per series from rows carrying ``step``: start, stop, runtime and distance.

    ``total_distance`` sums the non-null steps and is null when there are none.
    A hash aggregation: partial sums are formed map-side, so even a very long
    series contributes one row per task to the shuffle.
    """
    return (stepped.groupBy(*SERIES)
            .agg(F.min("time").alias("start_time"), F.max("time").alias("stop_time"),
                 F.sum("step").alias("total_distance"))
            .select(*SERIES, "start_time", "stop_time",
                    (F.col("stop_time") - F.col("start_time")).alias("total_runtime"),
                    "total_distance"))


def run_distance(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                 metric: str = "manhattan") -> DataFrame:
    """Per series: the sum of non-null steps (null if none)."""
    steps = with_grid_neighbours(grid, config).select(*SERIES, step_expr(metric).alias("step"))
    return steps.groupBy(*SERIES).agg(F.sum("step").alias("total_distance"))


def run_statistics(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                   metric: str = "manhattan") -> DataFrame:
    """The statistics table: one row per run and robot."""
    stepped = with_grid_neighbours(grid, config).select(*SERIES, "time", step_expr(metric).alias("step"))
    return statistics_from_steps(stepped)


def block_statistics(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                     block_us: int = 600_000_000, metric: str = "manhattan") -> DataFrame:
    """Per run, robot and time block: first and last bin and the distance moved.

    A block's distance sums the steps of its rows, each measured from the
    series' previous grid row wherever that lies, so block distances add up
    to the run's total. Long runs get a profile over time; the same partials
    let stored statistics be refreshed one block at a time.
    """
    stepped = with_grid_neighbours(grid, config).select(
        *SERIES, "time", step_expr(metric).alias("step"),
        (F.col(_US) - F.pmod(F.col(_US), F.lit(block_us).cast("long"))).alias("_block_us"))
    return (stepped.groupBy(*SERIES, "_block_us")
            .agg(F.min("time").alias("start_time"), F.max("time").alias("stop_time"),
                 F.count(F.lit(1)).alias("bins"), F.sum("step").alias("distance"))
            .select(*SERIES, F.timestamp_micros("_block_us").alias("block_start"),
                    "start_time", "stop_time", "bins", "distance"))
