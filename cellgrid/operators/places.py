"""Where in space programs press hardest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgrid.config import POSITION_CHANNELS
from cellgrid.functions.columns import is_finite


def cube_edge(c: str, edge: float) -> Column:
    """The lower edge of the cube that holds a coordinate. A quotient may round up to the next cube's."""
    low = F.floor(F.col(c) / F.lit(edge)) * F.lit(edge)
    return F.when(low > F.col(c), low - edge).otherwise(low).alias(f"{c}_from")


def force_map(features: DataFrame, runs: DataFrame, edge: float = 10.0) -> DataFrame:
    """Per program, robot and cube of space: runs and grid rows there, mean and peak force, and the peak's run.

    Only rows with a finite place and force count, of runs registered with a program. Rows are first
    added up per run, so a busy cube is a row per run and task when it is shuffled.
    """
    cube = [f"{c}_from" for c in POSITION_CHANNELS]
    held = features.where(is_finite(F.col("f"))).where(" AND ".join(f"abs({c}) < double('Infinity')" for c in POSITION_CHANNELS))
    by_run = held.groupBy("run_uuid", "robot_id", *[cube_edge(c, edge) for c in POSITION_CHANNELS]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("f").alias("total"), F.max("f").alias("peak"))
    named = by_run.join(runs.where("program IS NOT NULL").select("run_uuid", "program"), "run_uuid")
    top = F.max(F.struct("peak", (-F.col("run_uuid")).alias("run")))
    return named.groupBy("program", "robot_id", *cube).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("n").alias("grid_rows"), (F.sum("total") / F.sum("n")).alias("mean_f"), top.alias("top")).select(
        "program", "robot_id", *cube, "runs", "grid_rows", "mean_f", F.col("top.peak").alias("peak_f"), (-F.col("top.run")).alias("peak_run"))
