"""Loading the tables of a data folder and the common first steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgrid.config import DEFAULT_CONFIG, TelemetryConfig
from cellgrid.operators.cleaning import clean_readings, filter_channels
from cellgrid.operators.resample import resample_pivot
from cellgrid.session import shared_folder
from cellgrid.sources.readings import read_delivery, scan_delivery, scan_readings


DELIVERIES = ("readings", "late_readings", "live_readings")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return read_delivery(spark, path) if name in DELIVERIES else spark.read.parquet(path)


def scanned(spark: SparkSession, data_dir: str, name: str = "readings",
            config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """A delivery scanned into the contract (headers normalised first)."""
    raw = table(spark, data_dir, name)
    return scan_delivery(raw, config) if name != "readings" else scan_readings(raw, config)


def clean(spark: SparkSession, data_dir: str, name: str = "readings",
          config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """A delivery scanned and cleaned (lazy)."""
    return clean_readings(scanned(spark, data_dir, name, config), config)


def channels(spark: SparkSession, data_dir: str, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean readings of the configured channels (lazy)."""
    return filter_channels(clean(spark, data_dir, config=config), config)


def lazy_grid(spark: SparkSession, data_dir: str, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The resampled grid for plans that read it once (lazy)."""
    return resample_pivot(clean(spark, data_dir, config=config), config)


def grid(spark: SparkSession, data_dir: str, name: str = "readings",
         config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The resampled grid, checkpointed to the shared folder.

    Neighbour lookups read the grid twice (rows and per-chunk summaries);
    without the checkpoint each read would scan, clean and resample the raw
    delivery again. The grid is far smaller than the raw readings.
    """
    shared_folder(spark)
    return resample_pivot(clean(spark, data_dir, name, config), config).checkpoint(eager=True)
