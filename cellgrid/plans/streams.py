"""Streaming plans: deliveries read as file streams.

Each plan drains its stream (available-now trigger) into a new folder under
the shared folder and returns the stored result. The ``*_from`` variants
take the folder the files arrive in; run again on the same checkpoint, a
query finds nothing new and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgrid.streaming.blocks import STATISTICS_COLUMNS, BlockStore
from cellgrid.session import new_workspace
from cellgrid.streaming import deliveries as s
from cellgrid.streaming import silences

FEATURE_COLUMNS = ["run_uuid", "robot_id", "time", "x", "y", "z", "fx", "fy", "fz",
                   "vx", "vy", "vz", "ax", "ay", "az", "f", "v", "a"]
CONTRACT = ["time", "run_uuid", "field", "robot_id", "value", "sensor_type"]
LATE_SCHEMA = ("time timestamp, run_uuid bigint, field string, robot_id bigint, value double, "
               "sensor_type string, mark timestamp, batch_id bigint")


def clean_stream_from(spark: SparkSession, folder: str, pattern: str | None = None,
                      root: str | None = None) -> DataFrame:
    """Clean the readings arriving in ``folder`` into ``root``/clean; return that table."""
    root = root or new_workspace(spark, "stream-clean")
    listener = s.RejectLogger()
    spark.streams.addListener(listener)
    try:
        s.run_to_end(s.start_clean_stream(s.delivery_stream(spark, folder, pattern), f"{root}/clean",
                                          f"{root}/_checkpoint"))
    finally:
        spark.streams.removeListener(listener)
    return spark.read.parquet(f"{root}/clean").select(*CONTRACT)


def features_stream_from(spark: SparkSession, folder: str, pattern: str | None = None,
                         root: str | None = None) -> DataFrame:
    """Motion features kept current block by block while readings arrive in ``folder``."""
    store = BlockStore(spark, root or new_workspace(spark, "stream-features"))
    s.run_to_end(s.start_block_stream(s.delivery_stream(spark, folder, pattern), store,
                                      f"{store.root}/_checkpoint"))
    return store.features.read(columns=FEATURE_COLUMNS)


def statistics_stream_from(spark: SparkSession, sources: list[tuple[str, str | None]],
                           root: str | None = None) -> DataFrame:
    """Statistics kept current while several deliveries (folder, pattern) stream in as one."""
    store = BlockStore(spark, root or new_workspace(spark, "stream-stats"))
    streams = [s.scanned_stream(s.delivery_stream(spark, f, p)) for f, p in sources]
    both = streams[0]
    for other in streams[1:]:
        both = both.unionByName(other)
    s.run_to_end(s.start_block_stream(both, store, f"{store.root}/_checkpoint"))
    return store.statistics.read(columns=STATISTICS_COLUMNS)


def late_stream_from(spark: SparkSession, folder: str, pattern: str | None = None,
                     root: str | None = None, bytes_per_batch: int = s.BATCH_BYTES) -> DataFrame:
    """Readings arriving in ``folder`` too late for their time bin, from the late side table."""
    root = root or new_workspace(spark, "stream-late")
    s.run_to_end(s.start_late_split(s.delivery_stream(spark, folder, pattern, bytes_per_batch), root, f"{root}/_checkpoint"))
    return spark.read.schema(LATE_SCHEMA).parquet(f"{root}/late")


def silence_stream_from(spark: SparkSession, folder: str, pattern: str | None = None,
                        root: str | None = None, bytes_per_batch: int = s.BATCH_BYTES) -> DataFrame:
    """Channels that fell silent while their run went on, from readings arriving in ``folder`` in order of receipt."""
    root = root or new_workspace(spark, "stream-silences")
    s.run_to_end(silences.start_silence_alerts(s.delivery_stream(spark, folder, pattern, bytes_per_batch), root, f"{root}/_checkpoint"))
    return silences.current_alerts(spark, root)


def silent_channel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for channels that stopped sending during a run, and when they resumed."""
    return silence_stream_from(spark, data_dir, "live_readings.parquet")


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings cleaned as a stream into an append-only table."""
    return clean_stream_from(spark, data_dir, "readings.parquet")


def stream_resample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motion features kept current per run while readings stream in."""
    return features_stream_from(spark, data_dir, "readings.parquet")


def stream_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run statistics kept current (upserted by run) while both deliveries stream in."""
    return statistics_stream_from(spark, [(data_dir, "readings.parquet"), (data_dir, "late_readings.parquet")])


def stream_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings diverted as too late for their time bin while streaming."""
    return late_stream_from(spark, data_dir, "readings.parquet")
