"""Storage plans: writing the job's tables, reading them back, and SQL over them.

Each plan stores into a new folder under the session's shared folder
(``spark.checkpoint.dir``) and returns what it reads back, so repeated calls
never see each other's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG
from cellgrid.operators.motion import motion_features, run_statistics
from cellgrid.operators.resample import resample_pivot, wide_columns, widen_by_robot
from cellgrid.plans.inputs import clean, grid, table
from cellgrid.plans.job import CellStore, prepare, run_job
from cellgrid.session import new_workspace
from cellgrid.sources.readings import normalize_column_names
from cellgrid.sources.tables import StoredTable

FEATURES_SQL = ("SELECT run_uuid, count(*) AS bins, max(f_1) AS peak_f_1, max(f_2) AS peak_f_2 "
                "FROM derived GROUP BY run_uuid")
STATISTICS_SQL = ("SELECT robot_id, count(*) AS runs, sum(total_distance) AS distance "
                  "FROM statistics GROUP BY robot_id")


def _store(spark: SparkSession, label: str) -> CellStore:
    return CellStore(spark, new_workspace(spark, label))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return widen_by_robot(motion_features(grid(spark, data_dir)))


def sink_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the wide table to an empty run-partitioned store and read it back."""
    store = _store(spark, "features")
    store.derived.append(_wide(spark, data_dir))
    return store.derived.read(columns=wide_columns())


def sink_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append run statistics to an empty run-partitioned store and read them back."""
    store = _store(spark, "statistics")
    store.statistics.append(run_statistics(grid(spark, data_dir)))
    return store.read_statistics()


def busiest_run(spark: SparkSession, data_dir: str) -> int | None:
    """The run with the most clean rows (ties: the smallest id)."""
    top = (clean(spark, data_dir).groupBy("run_uuid").count()
           .orderBy(F.desc("count"), F.asc("run_uuid")).limit(1).collect())
    return top[0]["run_uuid"] if top else None


def _stored_wide(spark: SparkSession, data_dir: str) -> StoredTable:
    store = _store(spark, "lookup")
    store.derived.append(_wide(spark, data_dir))
    return store.derived


def run_lookup(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """The earliest stored wide rows of the busiest run, robot 1's columns only.

    The run filter is on the partition column, so only that run's folder is
    listed and read.
    """
    run = busiest_run(spark, data_dir)
    derived = _stored_wide(spark, data_dir).read()
    cols = ["run_uuid", "time", "x_1", "y_1", "z_1", "f_1", "v_1", "a_1"]
    return derived.where(F.col("run_uuid") == F.lit(run).cast("long")).orderBy("time").limit(rows).select(*cols)


def derived_time_range_read(spark: SparkSession, data_dir: str,
                            span_us: int = 1_000_000) -> DataFrame:
    """One second of the busiest run from the stored wide table.

    The run filter prunes to one partition and the time range is pushed into
    the Parquet scan, where row groups outside it are skipped by their
    statistics (files are time-sorted).
    """
    run = busiest_run(spark, data_dir)
    derived = _stored_wide(spark, data_dir).read()
    of_run = derived.where(F.col("run_uuid") == F.lit(run).cast("long"))
    first = of_run.agg(F.min(F.unix_micros("time"))).first()[0]
    if first is None:
        return of_run.select(*wide_columns())
    window = (F.col("time") >= F.timestamp_micros(F.lit(first))) & (F.col("time") < F.timestamp_micros(F.lit(first + span_us)))
    return of_run.where(window).select(*wide_columns())


def sensor_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job over the readings (append mode); returns the stored statistics."""
    return run_job(spark, table(spark, data_dir, "readings"), _store(spark, "job"), mode="append")


def second_delivery_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries appended by separate job runs, nothing merged."""
    store = _store(spark, "append")
    run_job(spark, table(spark, data_dir, "readings"), store, mode="append")
    return run_job(spark, table(spark, data_dir, "late_readings"), store, mode="append")


def compact_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table after both deliveries were appended, rewritten into one time-ordered file per run."""
    store = _store(spark, "compact")
    for delivery in ("readings", "late_readings"):
        run_job(spark, table(spark, data_dir, delivery), store, mode="append", steps=("derived",))
    store.derived.compact()
    return store.derived.read(columns=wide_columns())


def rerun_replace_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries merged by run: touched runs are recomputed from all their readings."""
    store = _store(spark, "merge")
    run_job(spark, table(spark, data_dir, "readings"), store, mode="merge")
    return run_job(spark, table(spark, data_dir, "late_readings"), store, mode="merge")


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A job stopped after storing the wide table, then run again to completion."""
    store = _store(spark, "restart")
    raw = table(spark, data_dir, "readings")
    run_job(spark, raw, store, mode="merge", steps=("readings", "derived"))
    return run_job(spark, raw, store, mode="merge")


def sql_features(spark: SparkSession, data_dir: str, sql: str = FEATURES_SQL) -> DataFrame:
    """Caller SQL over view ``derived`` of the job's stored wide table."""
    store = _store(spark, "sqlf")
    run_job(spark, table(spark, data_dir, "readings"), store, mode="append")
    return store.derived.query(sql)


def sql_statistics(spark: SparkSession, data_dir: str, sql: str = STATISTICS_SQL) -> DataFrame:
    """Caller SQL over view ``statistics`` of the job's stored statistics."""
    store = _store(spark, "sqls")
    run_job(spark, table(spark, data_dir, "readings"), store, mode="append")
    return store.statistics.query(sql)


def scan_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two appends with different columns, read back as one table (union of columns).

    The second append resamples ``temp`` as an extra channel, adding
    ``temp_1`` and ``temp_2``; older rows read them as null.
    """
    store = _store(spark, "merged")
    store.derived.append(_wide(spark, data_dir))
    with_temp = DEFAULT_CONFIG.with_channels(*DEFAULT_CONFIG.channels, "temp")
    late = normalize_column_names(table(spark, data_dir, "late_readings"))
    late_grid = resample_pivot(prepare(late, with_temp), with_temp).checkpoint(eager=True)
    store.derived.append(widen_by_robot(motion_features(late_grid, with_temp), with_temp))
    return store.derived.read(merge_schema=True, columns=wide_columns(with_temp))


def date_partitioned_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table stored by run and then UTC calendar date, read back."""
    path = new_workspace(spark, "dated")
    derived = StoredTable(spark, path, "derived", partition_by=("run_uuid", "date"),
                          casts={"date": "date"})
    wide = _wide(spark, data_dir)
    utc_day = F.floor(F.unix_micros("time") / F.lit(86_400_000_000)).cast("int")
    derived.append(wide.withColumn("date", F.date_from_unix_date(utc_day)))
    return derived.read(columns=[*wide_columns(), "date"])

