"""How close two robots of a run come: at the same moment, and in the same place at different times.

Both robots must report positions in one coordinate system, that of their cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.config import POSITION_CHANNELS
from cellgrid.functions.columns import interval_from_micros, is_finite, norm3
from cellgrid.operators.places import cube_edge
from cellgrid.operators.series import with_bridged_neighbours

CHUNK_US = 60_000_000


def arm_clearance(grid: DataFrame, robots: tuple[int, int] = (1, 2)) -> DataFrame:
    """Per run, the least distance between the ``robots`` at one moment, with its time and both places.

    ``bins`` counts the grid rows where both places are known and finite; runs without any are left out.
    Of equal distances the earliest counts. Rows are matched by run and time, so a long run is spread over all tasks.
    """
    place = F.struct(*POSITION_CHANNELS)
    sides = [F.max(F.when(F.col("robot_id") == r, place)).alias(f"_{r}") for r in robots]
    both = grid.where(F.col("robot_id").isin(*robots)).groupBy("run_uuid", "time").agg(*sides)
    apart = norm3(*[F.col(f"_{robots[0]}")[c] - F.col(f"_{robots[1]}")[c] for c in POSITION_CHANNELS])
    near = both.withColumn("clearance", apart).where(is_finite(F.col("clearance")))
    closest = F.min(F.struct("clearance", "time", *[f"_{r}" for r in robots])).alias("at")
    return near.groupBy("run_uuid").agg(F.count(F.lit(1)).alias("bins"), closest).select(
        "run_uuid", "bins", "at.clearance", "at.time", *[F.col(f"at._{r}.{c}").alias(f"{c}_{r}") for r in robots for c in POSITION_CHANNELS])


def shared_space(grid: DataFrame, edge: float = 50.0, robots: tuple[int, int] = (1, 2)) -> DataFrame:
    """Per run, the cubes of space that both ``robots`` pass through, and how close in time they do.

    ``shortest_gap`` is the least time between a grid row of one robot in the cube and one of the other; ``time`` is when the
    first of ``robots`` was there (the earliest such moment). A small gap marks a place where a slight change of
    timing could make the arms collide. Rows without a finite place don't count. A cube in which an arm rests
    for hours is cut into chunks of a minute.
    """
    cube = [f"{c}_from" for c in POSITION_CHANNELS]
    seen = [F.max(F.when(F.col("robot_id") == r, F.lit(r))).alias(f"_{r}") for r in robots]
    placed = grid.where(F.col("robot_id").isin(*robots))
    for c in POSITION_CHANNELS:
        placed = placed.where(is_finite(F.col(c)))
    visits = (placed.groupBy("run_uuid", *[cube_edge(c, edge) for c in POSITION_CHANNELS], F.unix_micros("time").alias("_us")).agg(*seen)
              .checkpoint(eager=True))
    a, b = (f"_{r}" for r in robots)
    beside = with_bridged_neighbours(visits, ["run_uuid", *cube], "_us", [b], CHUNK_US)
    us = F.col("_us")
    gap = F.when(F.col(b).isNotNull(), F.lit(0)).otherwise(F.least(us - F.col(f"prev_{b}.t"), F.col(f"next_{b}.t") - us))
    closest = F.min(F.when(F.col(a).isNotNull() & gap.isNotNull(), F.struct(gap.alias("gap"), us.alias("us")))).alias("at")
    return beside.groupBy("run_uuid", *cube).agg(*[F.count(f"_{r}").alias(f"bins_{r}") for r in robots], closest).where("at IS NOT NULL").select(
        "run_uuid", *cube, *[f"bins_{r}" for r in robots], interval_from_micros(F.col("at.gap")).alias("shortest_gap"),
        F.timestamp_micros("at.us").alias("time"))
