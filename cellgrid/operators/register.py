"""Joining telemetry results to the run and robot registers.

The registers are small next to the readings but grow with them (one row per
run), so no side is forced into a broadcast: Spark (with adaptive execution)
broadcasts a side only when its measured size is under the configured
threshold, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.functions.columns import interval_from_micros


def statistics_with_register(statistics: DataFrame, runs: DataFrame) -> DataFrame:
    """Each statistics row with its run's cell, program and planned start.

    ``start_delay`` is actual minus planned start (may be negative); register
    columns are null for unregistered runs.
    """
    reg = runs.select("run_uuid", "cell", "program", "scheduled_start")
    joined = statistics.join(reg, "run_uuid", "left")
    return joined.select(
        "run_uuid", "robot_id", "start_time", "total_runtime", "total_distance",
        "cell", "program", "scheduled_start",
        (F.col("start_time") - F.col("scheduled_start")).alias("start_delay"))


def register_reconcile(seen_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs with a register issue: seen but unregistered, or registered (not
    cancelled) but never seen."""
    seen = seen_runs.select("run_uuid").distinct().withColumn("_seen", F.lit(True))
    reg = runs.select("run_uuid", F.lower(F.trim(F.col("status"))).alias("_status"),
                      F.lit(True).alias("_registered"))
    both = seen.join(reg, "run_uuid", "full")
    issue = (F.when(F.col("_seen") & F.col("_registered").isNull(), F.lit("unregistered"))
             .when(F.col("_registered") & F.col("_seen").isNull()
                   & ~F.coalesce(F.col("_status") == "cancelled", F.lit(False)), F.lit("no_readings")))
    return both.select("run_uuid", issue.alias("issue")).where(F.col("issue").isNotNull())


def fleet_distance_by_robot(statistics: DataFrame, robots: DataFrame) -> DataFrame:
    """Per registered robot: runs worked, distance travelled, total runtime.

    Statistics are aggregated per robot first (partial sums map-side), then
    joined to the register, so the join sees one row per robot.
    """
    per_robot = statistics.groupBy("robot_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("total_distance").alias("total_distance"),
        F.sum("total_runtime").alias("total_runtime"))
    joined = robots.select("robot_id", "robot_name").join(per_robot, "robot_id", "left")
    return joined.select(
        "robot_id", "robot_name", F.coalesce("runs", F.lit(0).cast("long")).alias("runs"),
        "total_distance",
        F.coalesce("total_runtime", interval_from_micros(F.lit(0).cast("long"))).alias("total_runtime"))
