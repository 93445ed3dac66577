"""Sampling gaps and cadence percentiles on hand-built readings with repeated instants."""

from datetime import datetime, timedelta

import pytest

from cellgrid import session
from cellgrid.operators import cadence
from cellgrid.plans import profiling

T0 = datetime(2026, 3, 2)
CLEAN = "time timestamp, run_uuid long, field string, robot_id long, value double, sensor_type string"


def _rows(spark, ms_list, field="x"):
    return spark.createDataFrame([(T0 + timedelta(milliseconds=ms), 1, field, 1, 1.0, None) for ms in ms_list],
                                 CLEAN)


def test_copies_at_an_instant_give_one_gap_and_zeros(spark):
    rows = cadence.sample_gaps(_rows(spark, [0, 10, 10, 10, 20])).collect()
    ms = timedelta(milliseconds=1)
    by_time = {}
    for r in rows:
        by_time.setdefault(int((r.time - T0) / ms), []).append(r.gap)
    assert by_time[0] == [None]
    assert sorted(by_time[10]) == [0 * ms, 0 * ms, 10 * ms]
    assert by_time[20] == [10 * ms]


def test_exact_percentile_counts_every_copy(spark):
    # gaps sorted: 0, 0, 10, 10 -> k = ceil(0.9 * 4) = 4 -> 10 ms
    row = cadence.cadence_percentile_exact(_rows(spark, [0, 10, 10, 10, 20])).first()
    assert row.p90_gap == timedelta(milliseconds=10)
    # nine copies: 8 zero gaps and one 5 ms gap -> k = ceil(0.9 * 9) = 9 -> 5 ms
    row = cadence.cadence_percentile_exact(_rows(spark, [0] * 9 + [5])).first()
    assert row.p90_gap == timedelta(milliseconds=5)
    # eleven copies: 10 zero gaps and one 5 ms gap -> k = 10 -> 0
    row = cadence.cadence_percentile_exact(_rows(spark, [0] * 11 + [5])).first()
    assert row.p90_gap == timedelta(0)


def test_single_reading_group_has_null_percentile(spark):
    exact = cadence.cadence_percentile_exact(_rows(spark, [7])).collect()
    approx = cadence.cadence_percentile(_rows(spark, [7])).collect()
    assert [r.p90_gap for r in exact] == [None] and [r.p90_gap for r in approx] == [None]


def test_a_hot_instant_is_one_window_row(spark):
    many = _rows(spark, [0] * 5000 + [3] * 5000 + [4])
    hist = {r["_v"]: r["_c"] for r in cadence.gap_histogram(many).collect()}
    assert hist == {None: 1, 0: 9998, 3000: 1, 1000: 1}


def test_a_million_copies_of_one_instant_are_counted_not_gathered(spark):
    copies = spark.range(1_000_000).selectExpr(
        "timestamp'2026-03-02 00:00:00' AS time", "1L AS run_uuid", "'x' AS field", "1L AS robot_id", "1.0D AS value")
    rows = copies.unionByName(_rows(spark, [5, 9]).drop("sensor_type"))
    gaps = cadence.sample_gaps(rows).groupBy("gap").count().collect()
    ms = timedelta(milliseconds=1)
    assert {r.gap: r["count"] for r in gaps} == {None: 1, 0 * ms: 999_999, 5 * ms: 1, 4 * ms: 1}
    assert cadence.cadence_percentile(rows).first().p90_gap == timedelta(0)


def test_approximate_percentile_shifts_by_the_copies(spark):
    for readings in ([0] * 9 + [5], [0] * 11 + [5], [0, 10, 10, 10, 20], [0, 1, 3, 6, 10, 15, 21, 28, 36, 45, 55]):
        exact = cadence.cadence_percentile_exact(_rows(spark, readings)).first().p90_gap
        assert cadence.cadence_percentile(_rows(spark, readings)).first().p90_gap == exact


@pytest.mark.parametrize("name", ["cadence_percentile_exact", "cadence_by_channel", "run_cadence_report"])
def test_exact_cadence_takes_more_tasks_for_more_readings(spark, tmp_path, monkeypatch, name):
    columns = "date_format(timestamp_seconds(id), \"yyyy-MM-dd'T'HH:mm:ss'Z'\") AS time", "1.0D AS run_uuid", "'x' AS field", "1L AS robot_id", "1.0D AS value", "'Encoder' AS sensorType"
    spark.range(300).selectExpr(*columns).write.parquet(str(tmp_path / "readings.parquet"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    seen, histogram = [], cadence.gap_histogram

    def spied(*args):
        seen.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return histogram(*args)

    monkeypatch.setattr(cadence, "gap_histogram", spied)
    assert getattr(profiling, name)(spark, str(tmp_path)).count() == 1
    assert seen == ["30"]


def test_cadence_report_counts_bins_in_more_tasks_for_more_readings(spark, tmp_path, monkeypatch):
    columns = "date_format(timestamp_seconds(id), \"yyyy-MM-dd'T'HH:mm:ss'Z'\") AS time", "1.0D AS run_uuid", "'x' AS field", "1L AS robot_id", "1.0D AS value", "'Encoder' AS sensorType"
    spark.range(300).selectExpr(*columns).write.parquet(str(tmp_path / "readings.parquet"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    seen, report = [], cadence.run_cadence_report

    def spied(*args):
        seen.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return report(*args)

    monkeypatch.setattr(cadence, "run_cadence_report", spied)
    assert profiling.run_cadence_report(spark, str(tmp_path)).first().bins == 29_901
    assert seen == ["30"]
