"""The library's stream plans over a data folder equal the batch definitions."""

import os
from datetime import datetime

import pytest

from cellgrid.plans import reference_sql as sql
from cellgrid.plans import streams
from cellgrid.streaming import deliveries
from tests.conftest import duck, same_rows

CASES = {
    "stream_clean_readings": (streams.stream_clean_readings, sql.CLEAN_READINGS_SQL),
    "stream_resample_features": (streams.stream_resample_features, sql.MOTION_FEATURES_SQL),
    "silent_channel_alerts": (streams.silent_channel_alerts, sql.SILENT_CHANNEL_ALERTS_SQL),
    "stream_run_statistics": (streams.stream_run_statistics, sql.RERUN_REPLACE_RUNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_plan_matches_batch_sql(spark, data_root, name):
    plan, statement = CASES[name]
    data_dir = f"{data_root}/sf0.001"
    df = plan(spark, data_dir)
    expected = duck(data_dir).execute(statement)
    assert df.columns == [d[0] for d in expected.description]
    same_rows(df.collect(), expected.fetchall())


def test_late_plan_runs_on_one_batch(spark, data_root):
    late = streams.stream_late_quarantine(spark, f"{data_root}/sf0.001")
    assert late.count() == 0   # a single batch has no earlier marks to be late against


def _arrivals(spark, folder, files):
    """Made-up deliveries for the test: per file, readings as (run, second), arriving in this order."""
    folder.mkdir()
    for i, readings in enumerate(files):
        rows = [(f"2026-03-02T00:00:{second:02d}Z", float(run), "x", 1, 1.0, "Encoder") for run, second in readings]
        df = spark.createDataFrame(rows, "time string, run_uuid double, field string, robot_id long, value double, sensorType string")
        df.coalesce(1).write.parquet(str(folder.parent / f"one-{i}"))
        (part,) = (folder.parent / f"one-{i}").glob("*.parquet")
        target = folder / f"{i:03d}.parquet"
        target.write_bytes(part.read_bytes())
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


def test_waiting_files_are_taken_in_one_batch(spark, tmp_path):
    folder = _arrivals(spark, tmp_path / "in", [[(1, s)] for s in range(8)])
    query = deliveries.start_clean_stream(deliveries.delivery_stream(spark, folder), str(tmp_path / "out"), str(tmp_path / "progress"))
    deliveries.run_to_end(query)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 1


def test_late_rows_are_held_against_the_marks_of_all_earlier_batches(spark, tmp_path):
    folder = _arrivals(spark, tmp_path / "in", [[(1, 10), (2, 30)], [(1, 20), (1, 5)], [(1, 20), (1, 12)], [(2, 7), (1, 21)]])
    late = streams.late_stream_from(spark, folder, root=str(tmp_path / "out"), bytes_per_batch=1)
    found = sorted((r.batch_id, r.run_uuid, r.time.second, r.mark.second) for r in late.collect())
    assert found == [(1, 1, 5, 10), (2, 1, 12, 20), (3, 2, 7, 30)]


def test_rows_of_a_batch_are_kept_in_files_until_it_is_split(spark, tmp_path, monkeypatch):
    folder = _arrivals(spark, tmp_path / "in", [[(1, 10), (2, 30)], [(1, 5)]])
    kept, keep = [], deliveries.kept_rows

    def spied(rows, made):
        kept.append((made, keep(rows, made).count()))
        return spark.read.schema(rows.schema).parquet(made)

    monkeypatch.setattr(deliveries, "kept_rows", spied)
    streams.late_stream_from(spark, folder, root=str(tmp_path / "out"), bytes_per_batch=1)
    assert [rows for _, rows in kept] == [2, 1]
    assert not any(os.path.exists(made) for made, _ in kept)


IN_FOLDERS = {
    "silent_channel_alerts": ["field", "silent_since", "resumed_at"],
    "stream_clean_readings": ["field", "time"],
    "stream_resample_features": ["time", "x"],
    "stream_run_statistics": ["start_time", "stop_time"],
}


@pytest.mark.parametrize("name", sorted(IN_FOLDERS))
def test_deliveries_may_be_folders_of_files(spark, tmp_path, name):
    """Made-up readings: channel y sends once, x every second. The first half lies in one file, the rest in another."""
    sent = [("x", 0), ("y", 0), ("x", 1), ("x", 2), ("x", 3)]
    rows = [(f"2026-03-02T00:00:0{s}Z", 1.0, field, 1, float(s), "Encoder", datetime(2026, 3, 2, 0, 0, s)) for field, s in sent]
    schema = "time string, run_uuid double, field string, robot_id long, value double, sensorType string, received_at timestamp"
    for half in (rows[:2], rows[2:]):
        df = spark.createDataFrame(half, schema).coalesce(1)
        df.write.mode("append").parquet(str(tmp_path / "live_readings.parquet"))
        for delivery in ("readings", "late_readings"):
            df.drop("received_at").write.mode("append").parquet(str(tmp_path / f"{delivery}.parquet"))
    at = [datetime(2026, 3, 2, 0, 0, s) for s in range(4)]
    expected = {
        "silent_channel_alerts": [("y", at[0], None)],
        "stream_clean_readings": [("x", at[0]), ("x", at[1]), ("x", at[2]), ("x", at[3]), ("y", at[0])],
        "stream_resample_features": [(at[0], 0.0), (at[1], 1.0), (at[2], 2.0), (at[3], 3.0)],
        "stream_run_statistics": [(at[0], at[3])],
    }
    found = CASES[name][0](spark, str(tmp_path)).select(*IN_FOLDERS[name]).collect()
    assert sorted(map(tuple, found)) == expected[name]
