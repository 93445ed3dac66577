"""Fleet plans: telemetry results joined to the run and robot registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgrid.config import DEFAULT_CONFIG, READINGS_CONTRACT
from cellgrid.operators import clocks, paths, places, register, usage
from cellgrid.operators.motion import motion_features, run_statistics
from cellgrid.operators.resample import resample_pivot
from cellgrid.plans.ingest import ingest_deliveries
from cellgrid.plans.inputs import clean, grid, table
from cellgrid.session import shared_folder


def statistics_with_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statistics beside the register's cell, program and planned start."""
    return register.statistics_with_register(run_statistics(grid(spark, data_dir)),
                                             table(spark, data_dir, "runs"))


def register_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs seen but unregistered, and registered runs never seen."""
    seen = ingest_deliveries(spark, data_dir).select("run_uuid")
    return register.register_reconcile(seen, table(spark, data_dir, "runs"))


def grid_of_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid over both deliveries' clean rows together, checkpointed: small, and read several times."""
    both = ingest_deliveries(spark, data_dir).select(*READINGS_CONTRACT.fieldNames())
    shared_folder(spark)
    return resample_pivot(both).checkpoint(eager=True)


def statistics_of_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statistics over both deliveries' clean rows together."""
    return run_statistics(grid_of_both(spark, data_dir))


def fleet_distance_by_robot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered robot: runs, distance and runtime over both deliveries."""
    return register.fleet_distance_by_robot(statistics_of_both(spark, data_dir),
                                            table(spark, data_dir, "robots"))


def cell_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per work cell and day: how long runs kept it busy, overlapped, or left it idle between them."""
    return usage.cell_utilisation(statistics_of_both(spark, data_dir), table(spark, data_dir, "runs"), DEFAULT_CONFIG.bin_us)


def program_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's distance and runtime against earlier runs of its program and robot: drifting programs, worn arms."""
    return usage.program_drift(statistics_of_both(spark, data_dir), table(spark, data_dir, "runs"))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run received live: how many of its readings the deliveries lack, and from when to when."""
    return usage.delivery_completeness(*[clean(spark, data_dir, name) for name in ("live_readings", "readings", "late_readings")])


def force_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in space each program presses hardest, per robot, over all its runs in both deliveries."""
    return places.force_map(motion_features(grid_of_both(spark, data_dir)), table(spark, data_dir, "runs"))


def path_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each run strays from the usual path of its program and robot, and where most."""
    return paths.path_deviation(grid_of_both(spark, data_dir), table(spark, data_dir, "runs"))


def clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset and drift of each robot's clock against the collector's, from the readings received live."""
    return clocks.clock_drift(clean(spark, data_dir, "live_readings"))
