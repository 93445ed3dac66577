"""The cell's batch job: raw delivery in, wide features and run statistics out.

Flow: header normalisation and scan -> schema check (fails naming the bad
columns) -> cleaning with a reject audit -> resampling -> motion features,
computed once and checkpointed -> wide table and statistics table.

Two ways to store results:

* ``append``: each delivery's results are appended;
  a run delivered twice gets rows from each delivery.
* ``merge``: a delivery's runs are recomputed from *all* clean readings of
  those runs and their stored rows are replaced. Other runs are left alone.
  Clean readings are kept by run and delivery, and no delivery touches the
  readings of another, so a stop at any point loses nothing: running the
  delivery again leaves the tables exactly as one clean run would.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, READINGS_CONTRACT, TelemetryConfig
from cellgrid.operators.cleaning import clean_readings, reject_audit, warn_rejects
from cellgrid.operators.motion import motion_features, statistics_from_steps
from cellgrid.operators.resample import resample_pivot, wide_columns, widen_by_robot
from cellgrid.session import new_workspace
from cellgrid.sources.readings import scan_delivery
from cellgrid.sources.schema import validate_schema
from cellgrid.sources.tables import StoredTable, content_name, delete_folder, keep_keys, kept_rows

log = logging.getLogger(__name__)

STATISTICS_COLUMNS = ["run_uuid", "robot_id", "start_time", "stop_time", "total_runtime", "total_distance"]
STATISTICS_SCHEMA = ("run_uuid bigint, robot_id bigint, start_time timestamp, stop_time timestamp, "
                     "total_runtime interval day to second, total_distance double")
ALL_STEPS = ("readings", "derived", "statistics")


@dataclass
class CellStore:
    """The job's stored tables under one root folder."""

    spark: SparkSession
    root: str

    @property
    def derived(self) -> StoredTable:
        columns = [(c, {"run_uuid": "bigint", "time": "timestamp"}.get(c, "double")) for c in wide_columns()]
        return StoredTable(self.spark, f"{self.root}/derived", "derived", schema=", ".join(" ".join(c) for c in columns))

    @property
    def statistics(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/statistics", "statistics", order_by="start_time", schema=STATISTICS_SCHEMA, few_rows=True)

    @property
    def readings(self) -> StoredTable:
        # Raw readings are ~50x denser than grid rows: cut files every 10 minutes.
        return StoredTable(self.spark, f"{self.root}/readings", "clean_readings",
                           partition_by=("run_uuid", "delivery"), file_span_us=600_000_000)

    def read_statistics(self) -> DataFrame:
        return self.statistics.read(columns=STATISTICS_COLUMNS)


def prepare(raw: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
            audit: Observation | None = None) -> DataFrame:
    """Scan a raw delivery, check it against the contract, clean it (lazy)."""
    scanned = validate_schema(scan_delivery(raw, config), READINGS_CONTRACT)
    return clean_readings(scanned, config, audit)


def features_for(clean: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                 metric: str = "manhattan") -> DataFrame:
    """Grid features of clean readings, with the step to the previous row kept.

    The grid is checkpointed first: the neighbour lookup reads it twice, and
    re-reading the raw delivery would repeat the scan and resampling.
    """
    grid = resample_pivot(clean, config).checkpoint(eager=True)
    return motion_features(grid, config, keep_step=metric)


def _store(features: DataFrame, store: CellStore, config: TelemetryConfig, mode: str,
           steps: tuple[str, ...]) -> None:
    wide = widen_by_robot(features.drop("step"), config)
    stats = statistics_from_steps(features)
    outputs = (("derived", store.derived, wide), ("statistics", store.statistics, stats))
    for name, table, rows in outputs:
        if name in steps:
            (table.append if mode == "append" else table.replace_partitions)(rows)


def run_job(spark: SparkSession, raw: DataFrame, store: CellStore,
            config: TelemetryConfig = DEFAULT_CONFIG, mode: str = "append",
            steps: tuple[str, ...] = ALL_STEPS, metric: str = "manhattan") -> DataFrame:
    """Process one raw delivery into ``store`` and return the stored statistics.

    Afterwards SQL finds the stored tables as views ``derived`` and ``statistics``. A delivery
    without clean rows writes no file; tables never written to are empty.

    ``mode`` is ``append`` or ``merge`` (see the module docstring). ``steps``
    picks which stored tables to refresh (``readings``,
    ``derived``, ``statistics``); leaving some out stops the job after the
    others, as a failure part way would.
    """
    if mode not in ("append", "merge"):
        raise ValueError(f"unknown mode {mode!r}")
    audit = Observation("reject_audit")
    scanned = validate_schema(scan_delivery(raw, config), READINGS_CONTRACT)
    clean = clean_readings(scanned, config, audit)
    folder = new_workspace(spark, "clean")
    if mode == "merge":
        clean = _merge_clean(clean, store, steps, folder)
    features = features_for(clean, config, metric).checkpoint(eager=True)
    if mode == "merge":
        delete_folder(spark, folder)
    warn_rejects(_audit_counts(audit, scanned, config))
    if features.isEmpty():
        log.info("no clean rows: the tables stay as they are")
    else:
        _store(features, store, config, mode, steps)
    store.derived.register()
    return store.statistics.register().select(*STATISTICS_COLUMNS)


def _audit_counts(audit: Observation, scanned: DataFrame, config: TelemetryConfig) -> dict:
    """Reject counts gathered during the features pass.

    When nothing survives cleaning, adaptive execution may drop the metrics
    node from the final plan; only then are the counts taken in a pass of
    their own.
    """
    try:
        return audit.get
    except Exception:  # metrics missing from an emptied plan
        return reject_audit(scanned, config).first().asDict()


def _merge_clean(clean: DataFrame, store: CellStore, steps: tuple[str, ...], folder: str) -> DataFrame:
    """All clean readings of the runs in ``clean``, earlier deliveries included.

    A delivery is known by its content, so running it again replaces its own
    readings and no others, or leaves them if they are stored in full. Readings that two deliveries share may come back
    twice; resampling ignores repeats. ``folder`` takes the clean rows, which are read several times.
    """
    columns = READINGS_CONTRACT.fieldNames()
    new = kept_rows(clean.select(*columns), folder)
    if new.isEmpty():
        return new
    delivery = content_name(new)
    store.readings.finish_compaction()
    # Listed before this delivery is written: of other deliveries, that changes nothing.
    stored = store.readings.read(columns=[*columns, "delivery"]) if store.readings.exists() else None
    if "readings" in steps and (stored is None or content_name(stored.where(F.col("delivery") == delivery).select(*columns)) != delivery):
        store.readings.replace_partitions(new.withColumn("delivery", F.lit(delivery)))
    if stored is None:
        return new
    earlier = keep_keys(stored.where(F.col("delivery") != delivery), new, ["run_uuid"])
    return earlier.select(*columns).unionByName(new)
