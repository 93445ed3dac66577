"""Grid plans: resampling, motion features, run statistics, side-by-side robots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG
from cellgrid.functions.columns import bin_start_micros
from cellgrid.operators import clearance, contacts, fits, lag, motion, outliers, phases, spectrum
from cellgrid.operators.resample import widen_by_robot as _widen
from cellgrid.plans.inputs import channels, clean, grid, lazy_grid
from cellgrid.session import shared_folder

GRID_KEYS = ["run_uuid", "robot_id", "time"]


def resample_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings on the 10 ms grid, one column per channel."""
    return lazy_grid(spark, data_dir)


def motion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows with velocity, acceleration (span stencil) and magnitudes."""
    return motion.motion_features(grid(spark, data_dir))


def bridged_motion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motion features whose neighbours skip rows missing the channel."""
    return motion.bridged_motion_features(grid(spark, data_dir))


def velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid row: vx, vy, vz by central difference over the neighbouring rows (units per ms)."""
    return motion.velocity(grid(spark, data_dir))


def acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid row: ax, ay, az by the second difference over the whole neighbour span squared."""
    return motion.acceleration(grid(spark, data_dir), stencil="span")


def acceleration_three_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid row: ax, ay, az by the three-point second derivative for uneven spacing."""
    return motion.acceleration(grid(spark, data_dir), stencil="three_point")


def step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid row: Manhattan distance moved since the previous grid row of the series."""
    return motion.step_distance(grid(spark, data_dir), metric="manhattan")


def vector_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid row: Euclidean magnitudes of force, velocity and acceleration."""
    return motion.motion_features(grid(spark, data_dir)).select(*GRID_KEYS, "f", "v", "a")


def run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and robot: first and last bin start and the interval between them."""
    start = bin_start_micros(F.unix_micros("time"), DEFAULT_CONFIG.bin_us)
    return motion.run_duration(channels(spark, data_dir).withColumn("time", F.timestamp_micros(start)))


def run_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and robot: the sum of non-null Manhattan steps (null if none)."""
    return motion.run_distance(grid(spark, data_dir), metric="manhattan")


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics table: per run and robot, first/last bin, runtime, distance."""
    return motion.run_statistics(grid(spark, data_dir), metric="manhattan")


def run_statistics_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statistics with Euclidean instead of Manhattan steps."""
    return motion.run_statistics(grid(spark, data_dir), metric="euclidean")


def widen_by_robot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide feature table: one row per run and bin, features suffixed by robot."""
    return _widen(motion.motion_features(grid(spark, data_dir), for_widening=True))


def block_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, robot and 10-minute block: first/last bin, grid rows and distance moved."""
    return motion.block_statistics(grid(spark, data_dir))


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows whose speed or force is unusually high for their run and robot: possible collisions."""
    features = motion.motion_features(grid(spark, data_dir)).select(*GRID_KEYS, "f", "v")
    return outliers.high_rows(features.checkpoint(eager=True), ("f", "v"))


def contact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of unusual force per run and robot: duration, peak, place, and whether another robot felt them too."""
    features = motion.motion_features(grid(spark, data_dir)).select(*GRID_KEYS, "f", "x", "y", "z", "v")
    return contacts.contact_events(features.checkpoint(eager=True))


def arm_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the time shift at which the two robots' speeds agree best: which arm follows the other."""
    speeds = motion.motion_features(grid(spark, data_dir)).select(*GRID_KEYS, "v")
    return lag.sync_lag(speeds.checkpoint(eager=True), DEFAULT_CONFIG.bin_us, DEFAULT_CONFIG.robots)


def wide_window_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid row: velocity and acceleration from all rows within 50 ms, steadier than neighbour differences."""
    return fits.wide_window_derivatives(lazy_grid(spark, data_dir))


def vibration_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per force channel and frequency: median power over blocks of a second, to spot chatter and worn bearings."""
    shared_folder(spark)
    return spectrum.vibration_spectrum(clean(spark, data_dir))


def motion_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each robot's run cut into dwell, move and contact phases: where its cycle time goes."""
    features = motion.motion_features(grid(spark, data_dir)).select(*GRID_KEYS, "v", "f").checkpoint(eager=True)
    return phases.motion_phases(features, outliers.limits(features, ("f",)))


def arm_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, how close the two robots come at one moment, when and where."""
    return clearance.arm_clearance(lazy_grid(spark, data_dir), DEFAULT_CONFIG.robots)


def shared_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the places both robots pass through and the shortest time between them."""
    shared_folder(spark)
    return clearance.shared_space(lazy_grid(spark, data_dir), robots=DEFAULT_CONFIG.robots)
