"""Profiling and cadence plans over the raw and cleaned readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgrid.operators import cadence, profile
from cellgrid.plans.inputs import channels, clean, lazy_grid, scanned, table
from cellgrid.session import shared_folder, small_tasks

CONTRACT = ["time", "run_uuid", "field", "robot_id", "value", "sensor_type"]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw column's type and non-missing count (NaN is missing), with the row count."""
    return profile.profile_columns(table(spark, data_dir, "readings"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sensor types, robots, channels and runs, as text, before text normalisation."""
    return profile.distinct_values(scanned(spark, data_dir))


def series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, robot and raw channel name (null keys included): rows and non-missing counts."""
    return profile.series_counts(scanned(spark, data_dir))


def series_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, robot and raw channel name: count, mean, min, quartiles and max of reading times."""
    shared_folder(spark)
    rows = scanned(spark, data_dir)
    return profile.series_time_summary(rows, profile.time_buckets(rows).checkpoint(eager=True))


def channel_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 clean readings of channel z in time order."""
    return profile.channel_head(clean(spark, data_dir).select(*CONTRACT), "z", 100)


def readings_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 100 clean readings in time order."""
    return profile.readings_tail(clean(spark, data_dir).select(*CONTRACT), 100)


def null_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: mean number of missing channels per grid row."""
    return profile.null_density(lazy_grid(spark, data_dir))


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: clean reading count of each configured channel."""
    return profile.channel_coverage(clean(spark, data_dir))


def incomplete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series lacking one or more configured channels entirely."""
    return profile.incomplete_series(clean(spark, data_dir))


def duplicate_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: clean rows, repeated rows and instants with conflicting values."""
    return profile.duplicate_readings_audit(clean(spark, data_dir).select(*CONTRACT))


def sample_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean channel reading: time since the previous reading of its run, channel and robot."""
    return cadence.sample_gaps(channels(spark, data_dir))


def cadence_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 90th-percentile sampling gap per run, channel and robot."""
    return cadence.cadence_percentile(channels(spark, data_dir))


def _exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentile gap of every group, checkpointed with the gap histogram it reads twice."""
    shared_folder(spark)
    with small_tasks(spark, table(spark, data_dir, "readings").count()):
        histogram = cadence.gap_histogram(channels(spark, data_dir)).checkpoint(eager=True)
        return cadence.cadence_percentile_exact(None, histogram=histogram).checkpoint(eager=True)


def cadence_percentile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 90th-percentile sampling gap per run, channel and robot."""
    return _exact_percentiles(spark, data_dir)


def cadence_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended bin width: the slowest group's 90th-percentile gap (advisory)."""
    return cadence.cadence_recommendation(cadence.cadence_percentile(channels(spark, data_dir)))


def run_cadence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and robot: recommended bin width beside the share of 10 ms bins without a reading."""
    percentiles = _exact_percentiles(spark, data_dir)
    with small_tasks(spark, table(spark, data_dir, "readings").count()):
        return cadence.run_cadence_report(channels(spark, data_dir), percentiles).checkpoint(eager=True)


def cadence_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: the slowest exact 90th-percentile gap and the number of groups."""
    return cadence.cadence_by_channel(_exact_percentiles(spark, data_dir))
