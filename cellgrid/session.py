"""Session helpers: a shared scratch folder and a local session for tools and tests."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000
TASK_BYTES = 16 << 20  # of input or shuffled rows, as stored: readings take some twenty times that in memory


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, or else the context's checkpoint folder. Only a local session without either gets a
    fresh temporary folder (on a cluster a machine-local folder would be
    invisible to executors, so there the setting is required).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="cellgrid-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_workspace(spark: SparkSession, label: str = "work") -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/cellgrid-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that hold while this lasts."""
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """While this lasts, jobs over ``rows`` rows run in so many tasks that the memory of one does not grow with the rows.

    For steps that sort or count almost as many distinct rows as they read. Only jobs that run inside are affected, not
    plans that are made there and run later.
    """
    shuffles = "spark.sql.shuffle.partitions"
    wanted = {
        shuffles: str(max(int(spark.conf.get(shuffles)), -(-rows // ROWS_PER_TASK))),
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
    }
    with settings(spark, wanted):
        yield


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName("cellgrid")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.driver.memory", os.environ.get("CELLGRID_DRIVER_MEMORY", "8g")))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
