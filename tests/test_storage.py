"""Stored tables and the batch job on small hand-built deliveries."""

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cellgrid.plans.job import CellStore, run_job
from cellgrid.sources.tables import StoredTable

RAW = "time string, run_uuid double, field string, robot_id long, value double, sensorType string"


def _delivery(spark, runs=(1024.0,), start=datetime(2026, 3, 2), bins=5, shift=0.0):
    """A made-up delivery for the test: every channel of both robots in each of ``bins`` bins."""
    rows = []
    for run in runs:
        for b in range(bins):
            t = (start + timedelta(milliseconds=10 * b + 3)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
            for robot in (1, 2):
                for f in ("x", "y", "z", "fx", "fy", "fz"):
                    rows.append((t, run, f, robot, float(b) + shift, "Encoder"))
    return spark.createDataFrame(rows, RAW)


def _store(tmp_path, spark, name="store"):
    return CellStore(spark, str(tmp_path / name))


def test_append_twice_doubles_and_keeps_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "t")
    df = spark.createDataFrame([(1, datetime(2026, 3, 2), 1.0), (2, datetime(2026, 3, 2), 2.0)],
                               "run_uuid long, time timestamp, v double")
    table.append(df)
    table.append(df)
    assert table.read().count() == 4
    assert dict(table.read().dtypes)["run_uuid"] == "bigint"


def test_replace_partitions_touches_only_present_runs(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "t")
    rows = "run_uuid long, time timestamp, v double"
    table.append(spark.createDataFrame([(1, datetime(2026, 3, 2), 1.0), (2, datetime(2026, 3, 2), 2.0)], rows))
    table.replace_partitions(spark.createDataFrame([(2, datetime(2026, 3, 2), 9.0)], rows))
    table.replace_partitions(spark.createDataFrame([(2, datetime(2026, 3, 2), 9.0)], rows))
    assert sorted((r.run_uuid, r.v) for r in table.read().collect()) == [(1, 1.0), (2, 9.0)]


def _files(table):
    """Per run, its files by name, each with its times in stored order."""
    found = {}
    rows = table.read().select("run_uuid", "_metadata.file_name", F.monotonically_increasing_id().alias("at"), "time").collect()
    for r in sorted(rows, key=lambda r: (r.run_uuid, r.file_name, r["at"])):
        found.setdefault(r.run_uuid, {}).setdefault(r.file_name, []).append(r.time)
    return found


def _scattered(spark, path, **options):
    """A table of two long runs that two deliveries appended, and of one that came whole."""
    table = StoredTable(spark, str(path), "t", **options)
    start = F.unix_micros(F.lit(datetime(2026, 3, 2)).cast("timestamp"))
    rows = (spark.range(4_000).withColumn("run_uuid", F.col("id") % 2)
            .select("run_uuid", F.timestamp_micros(start + F.col("id") * 100_000).alias("time"), F.rand(1).alias("v")))
    table.append(rows)
    table.append(rows.withColumn("late", F.lit(1)))
    table.append(rows.where("run_uuid = 0").limit(50).withColumn("run_uuid", F.lit(2)))
    return table


def _all_rows(table):
    return sorted(map(str, table.read(merge_schema=True).select("run_uuid", "time", "v", "late").collect()))


def test_compacting_leaves_one_file_per_run_in_time_order(spark, tmp_path):
    table = _scattered(spark, tmp_path / "t")
    rows, before = _all_rows(table), _files(table)
    table.compact()
    after = _files(table)
    assert _all_rows(table) == rows
    assert [len(files) for files in after.values()] == [1, 1, 1] and len(before[0]) > 1
    assert all(times == sorted(times) for files in after.values() for times in files.values())
    assert after[2] == before[2]  # already in one file
    table.compact()
    assert _files(table) == after


def test_compacting_splits_only_runs_above_the_size_limit(spark, tmp_path):
    table = _scattered(spark, tmp_path / "t", file_bytes=16_000)
    rows = _all_rows(table)
    table.compact()
    after = _files(table)
    assert _all_rows(table) == rows
    assert len(after[0]) > 1 and len(after[2]) == 1
    for files in after.values():
        times = [t for _, part in sorted(files.items()) for t in part]
        assert times == sorted(times)


@pytest.mark.parametrize("replaced", [False, True])
def test_stopped_compaction_is_ended_by_the_next_write(spark, tmp_path, monkeypatch, replaced):
    table = _scattered(spark, tmp_path / "t")
    rows = _all_rows(table)
    replace = StoredTable._replace_from

    def stop(self, journal):
        if replaced:
            replace(self, journal)
        raise RuntimeError("stopped")

    monkeypatch.setattr(StoredTable, "_replace_from", stop)
    with pytest.raises(RuntimeError):
        table.compact()
    monkeypatch.undo()
    # The same stop, with the files of run 1 already gone and the new ones not yet there.
    torn = tmp_path / "torn"
    shutil.copytree(tmp_path / "t", torn, ignore=shutil.ignore_patterns("run_uuid=1"))
    shutil.copytree(tmp_path / "t.journal", tmp_path / "torn.journal")
    shutil.copytree(tmp_path / "t.schema", tmp_path / "torn.schema")
    for path in (tmp_path / "t", torn):
        found = StoredTable(spark, str(path), "t")
        new = spark.createDataFrame([(1, datetime(2026, 3, 3), 0.5, 1)], "run_uuid long, time timestamp, v double, late int")
        found.append(new)
        found.compact()
        assert len(_all_rows(found)) == len(rows) + 1
        assert set(rows) < set(_all_rows(found))


def test_run_filter_prunes_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "t")
    table.append(spark.createDataFrame([(r, datetime(2026, 3, 2), 1.0) for r in (1, 2, 3)],
                                       "run_uuid long, time timestamp, v double"))
    plan = table.read().where(F.col("run_uuid") == 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_uuid" in plan and "= 2)" in plan
    ranged = table.read().where(F.col("time") >= F.lit(datetime(2026, 3, 2)))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in ranged._jdf.queryExecution().executedPlan().toString()


def test_job_fails_naming_bad_columns(spark, tmp_path):
    bad = _delivery(spark).drop("value")
    with pytest.raises(ValueError, match="missing.*value"):
        run_job(spark, bad, _store(tmp_path, spark))


def test_job_without_clean_rows_stores_no_rows(spark, tmp_path):
    store = _store(tmp_path, spark)
    only_bench_rig = _delivery(spark).withColumn("robot_id", F.lit(3).cast("long"))
    assert run_job(spark, only_bench_rig, store).count() == 0
    assert store.derived.read().count() == 0 and store.statistics.read().count() == 0


def test_append_mode_duplicates_a_rerun(spark, tmp_path):
    store = _store(tmp_path, spark)
    run_job(spark, _delivery(spark), store)
    assert run_job(spark, _delivery(spark), store).count() == 4
    assert store.derived.read().count() == 10


def test_merge_mode_is_idempotent_and_merges_by_run(spark, tmp_path):
    store = _store(tmp_path, spark)
    run_job(spark, _delivery(spark, runs=(1024.0, 2048.0)), store, mode="merge")
    later = _delivery(spark, runs=(2048.0,), start=datetime(2026, 3, 2, 0, 0, 1))
    first = {(r.run_uuid, r.robot_id): r for r in run_job(spark, later, store, mode="merge").collect()}
    again = {(r.run_uuid, r.robot_id): r for r in run_job(spark, later, store, mode="merge").collect()}
    assert first == again and len(first) == 4
    assert first[(2048, 1)].total_runtime > first[(1024, 1)].total_runtime
    assert store.derived.read().where("run_uuid = 2048").count() == 10


def test_restart_after_partial_run_matches_one_run(spark, tmp_path):
    whole, restarted = _store(tmp_path, spark, "whole"), _store(tmp_path, spark, "restarted")
    expected = run_job(spark, _delivery(spark), whole, mode="merge").collect()
    run_job(spark, _delivery(spark), restarted, mode="merge", steps=("readings", "derived"))
    assert sorted(run_job(spark, _delivery(spark), restarted, mode="merge").collect()) == sorted(expected)
    assert restarted.derived.read().count() == whole.derived.read().count() == 5


def test_a_restart_keeps_readings_stored_in_full_and_replaces_others(spark, tmp_path):
    store, delivery = CellStore(spark, str(tmp_path)), _delivery(spark, runs=(1024.0, 2048.0))
    files = lambda: sorted(p for p in (tmp_path / "readings").rglob("*.parquet"))
    run_job(spark, delivery, store, mode="merge", steps=("readings",))
    stored, rows = files(), sorted(map(str, store.readings.read().collect()))
    run_job(spark, delivery, store, mode="merge")
    assert files() == stored
    stored[0].unlink()  # as if the job had stopped while writing
    run_job(spark, delivery, store, mode="merge")
    assert sorted(map(str, store.readings.read().collect())) == rows


def test_a_table_without_rows_or_with_an_interrupted_first_write_reads_as_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "t")
    rows = spark.createDataFrame([(1, datetime(2026, 3, 2), 2.0)], "run_uuid long, time timestamp, v double")
    table.append(rows.where("false"))
    assert table.exists() and table.read().count() == 0 and table.query("SELECT v FROM t").count() == 0
    (tmp_path / "t" / "_temporary" / "0").mkdir(parents=True)
    table.replace_partitions(rows)
    assert [tuple(r) for r in table.read(columns=["run_uuid", "v"]).collect()] == [(1, 2.0)]


def test_keys_prune_partitions_without_a_collect(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "t", order_by=None)
    table.append(spark.range(50).selectExpr("id AS run_uuid", "id * 2 AS v"))
    found = table.read_keys(spark.createDataFrame([(3,), (7,)], "run_uuid long"), ["run_uuid"])
    assert sorted(r.v for r in found.collect()) == [6, 14]
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString().lower()


@pytest.mark.parametrize("mode", ["append", "merge"])
def test_a_delivery_without_clean_rows_writes_no_file_and_leaves_empty_views(spark, tmp_path, mode):
    # Made-up readings that cleaning rejects: the robot is not listed.
    raw = spark.createDataFrame([("2026-03-02T00:00:00Z", 5.0, "x", 9, 1.0, "Encoder")],
                                "time string, run_uuid double, field string, robot_id long, value double, sensorType string")
    store = CellStore(spark, str(tmp_path / "cell"))
    assert run_job(spark, raw, store, mode=mode).count() == 0
    assert list(tmp_path.rglob("*")) == []
    assert spark.sql("SELECT run_uuid, f_1, time FROM derived").count() == spark.sql("SELECT * FROM statistics").count() == 0


def test_a_stop_inside_a_merge_loses_no_earlier_readings(spark, tmp_path):
    later = _delivery(spark, runs=(2048.0,), start=datetime(2026, 3, 2, 0, 0, 1))
    whole, stopped = _store(tmp_path, spark, "whole"), _store(tmp_path, spark, "stopped")
    for store in (whole, stopped):
        run_job(spark, _delivery(spark, runs=(1024.0, 2048.0)), store, mode="merge")
    expected = run_job(spark, later, whole, mode="merge").collect()

    kept = set((tmp_path / "stopped" / "readings" / "run_uuid=2048").iterdir())
    run_job(spark, later, stopped, mode="merge", steps=("readings",))
    (written,) = set((tmp_path / "stopped" / "readings" / "run_uuid=2048").iterdir()) - kept
    shutil.rmtree(written)   # as if stopped between removing the old files and moving in the new ones
    assert sorted(run_job(spark, later, stopped, mode="merge").collect()) == sorted(expected)
    order = ["run_uuid", "time"]
    assert stopped.derived.read().orderBy(order).collect() == whole.derived.read().orderBy(order).collect()


def test_rows_of_one_partition_are_written_by_several_tasks(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "t", partition_by=("reason",), order_by=None, casts={})
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        table.append(spark.range(200_000, numPartitions=4).selectExpr("id", "'unlisted' AS reason"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "t" / "reason=unlisted").glob("*.parquet"))) > 1


def test_many_small_partitions_are_written_and_listed_by_a_few_tasks_each(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), "t", order_by=None, few_rows=True)
    table.append(spark.range(64, numPartitions=4).selectExpr("id AS run_uuid", "id * 2 AS value"))
    files = list((tmp_path / "t").glob("run_uuid=*/*.parquet"))
    assert len(files) == 64 and len({f.name[:10] for f in files}) > 1
    context = spark.sparkContext
    context.setJobGroup("listing", "list the partitions")
    rows = table.read()
    jobs = context.statusTracker()
    stages = [jobs.getStageInfo(s) for j in jobs.getJobIdsForGroup("listing") for s in jobs.getJobInfo(j).stageIds]
    context.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(tuple(r) for r in rows.select("run_uuid", "value").collect()) == [(i, 2 * i) for i in range(64)]
