"""Resampling and motion on hand-computed cases."""

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cellgrid.config import TelemetryConfig
from cellgrid.operators import motion
from cellgrid.operators.resample import resample_pivot, widen_by_robot

T0 = datetime(2026, 3, 2)
CLEAN = "time timestamp, run_uuid long, field string, robot_id long, value double, sensor_type string"


def _readings(spark, rows):
    return spark.createDataFrame([(T0 + timedelta(microseconds=us), run, f, rb, v, None)
                                  for us, run, f, rb, v in rows], CLEAN)


def _gap_series(spark, x_null_at=None):
    """One series on a 10 ms grid with the 40 ms bin missing: x=(t/10)^2, y=t/5, z=0, force (3,4,12)."""
    rows = []
    for t in (0, 10, 20, 30, 50):
        for f, v in (("x", (t / 10) ** 2), ("y", t / 5), ("z", 0.0), ("fx", 3.0), ("fy", 4.0), ("fz", 12.0)):
            if not (f == "x" and t == x_null_at):
                rows.append((t * 1000, 7, f, 1, v))
    return resample_pivot(_readings(spark, rows))


def _by_time(df):
    return {int((r.time - T0) / timedelta(milliseconds=1)): r for r in df.collect()}


def test_features_with_a_gap(spark):
    feats = _by_time(motion.motion_features(_gap_series(spark)))
    assert feats[0].vx is None and feats[50].vx is None and feats[0].ax is None
    assert math.isclose(feats[10].vx, 0.2) and math.isclose(feats[20].vx, 0.4) and math.isclose(feats[30].vx, 0.7)
    assert all(math.isclose(feats[t].vy, 0.2) for t in (10, 20, 30))
    assert math.isclose(feats[10].ax, 0.005) and math.isclose(feats[20].ax, 0.005)
    assert math.isclose(feats[30].ax, 11 / 900) and math.isclose(feats[30].ay, 2 / 900)
    assert all(math.isclose(r.f, 13.0) for r in feats.values())
    three = _by_time(motion.acceleration(_gap_series(spark), stencil="three_point"))
    assert all(math.isclose(three[t].ax, 0.02) for t in (10, 20, 30))
    steps = _by_time(motion.step_distance(_gap_series(spark)))
    assert steps[0].delta_x_norm is None
    assert [steps[t].delta_x_norm for t in (10, 20, 30, 50)] == [3.0, 5.0, 7.0, 20.0]


def test_rates_are_exact_in_bins_of_100_microseconds(spark):
    config = TelemetryConfig(bin_us=100)
    x = lambda us: (us / 1000) ** 2
    rows = [(us, 7, f, 1, x(us) if f == "x" else 0.0) for us in (0, 100, 200, 300) for f in ("x", "y", "z")]
    grid = resample_pivot(_readings(spark, rows), config)
    by_us = lambda df: {(r.time - T0) // timedelta(microseconds=1): r for r in df.collect()}
    v, a = by_us(motion.velocity(grid, config)), by_us(motion.acceleration(grid, config, "three_point"))
    assert all(math.isclose(v[us].vx, 2 * us / 1000, rel_tol=1e-9) for us in (100, 200))
    assert all(math.isclose(a[us].ax, 2.0, rel_tol=1e-9) for us in (100, 200))


def test_statistics_manhattan_and_euclidean(spark):
    man = motion.run_statistics(_gap_series(spark)).first()
    euc = motion.run_statistics(_gap_series(spark), metric="euclidean").first()
    assert man.total_runtime == timedelta(milliseconds=50)
    assert math.isclose(man.total_distance, 35.0)
    assert math.isclose(euc.total_distance, 27.719206562569, rel_tol=1e-12)
    assert euc.total_distance <= man.total_distance


def test_null_position_voids_neighbouring_results(spark):
    feats = _by_time(motion.motion_features(_gap_series(spark, x_null_at=20)))
    assert feats[10].vx is None and feats[30].vx is None and math.isclose(feats[20].vx, 0.4)
    assert all(feats[t].ax is None for t in feats)
    assert math.isclose(motion.run_statistics(_gap_series(spark, x_null_at=20)).first().total_distance, 23.0)


def test_bridged_features_skip_missing_values(spark):
    feats = _by_time(motion.bridged_motion_features(_gap_series(spark, x_null_at=20)))
    assert math.isclose(feats[10].vx, (9 - 0) / 30) and math.isclose(feats[30].vx, (25 - 1) / 40)
    assert feats[20].ax is None and math.isclose(feats[20].vx, (9 - 1) / 20)


def test_one_bin_series(spark):
    grid = resample_pivot(_readings(spark, [(1000, 1, "x", 1, 1.0), (2000, 1, "y", 1, 1.0), (3000, 1, "z", 1, 1.0)]))
    stats = motion.run_statistics(grid).first()
    assert stats.total_runtime == timedelta(0) and stats.total_distance is None
    assert motion.motion_features(grid).first().vx is None


def test_last_value_per_bin_and_ties(spark):
    rows = [(7000, 1, "x", 1, 4.0), (1000, 1, "x", 1, 9.0),      # latest time wins, any row order
            (7000, 1, "y", 1, 4.0), (7000, 1, "y", 1, 6.0),      # equal times: larger value
            (7000, 1, "y", 1, 6.0)]                              # repeats change nothing
    r = resample_pivot(_readings(spark, rows)).first()
    assert (r.x, r.y, r.z) == (4.0, 6.0, None)


def test_bins_are_epoch_aligned_and_half_open(spark):
    rows = [(us, 1, "x", 1, 1.0) for us in (-1, 0, 9_999, 10_000)]
    epoch = datetime(1970, 1, 1)
    df = spark.createDataFrame([(epoch + timedelta(microseconds=us), run, f, rb, v, None)
                                for us, run, f, rb, v in rows], CLEAN)
    starts = sorted(int((r.time - epoch) / timedelta(milliseconds=1)) for r in resample_pivot(df).collect())
    assert starts == [-10, 0, 10]


def test_a_bin_keeps_the_latest_value_of_each_channel(spark):
    rows = [(2_000, 7, "x", 1, 1.5), (9_999, 7, "x", 1, 2.5), (4_000, 7, "fz", 1, -3.0), (10_000, 7, "x", 1, 9.0), (3_000, 7, "x", 2, 4.0)]
    config = TelemetryConfig(channels=("x", "fz"))
    got = sorted(((r.robot_id, r.x, r.fz) for r in resample_pivot(_readings(spark, rows), config).collect()), key=lambda r: r[:2])
    assert got == [(1, 2.5, -3.0), (1, 9.0, None), (2, 4.0, None)]


def test_widen_suffixes_by_robot(spark):
    rows = [(0, 1, "x", 1, 1.0), (0, 1, "x", 2, 2.0), (10_000, 1, "x", 2, 3.0)]
    config = TelemetryConfig(channels=("x",))
    grid = resample_pivot(_readings(spark, rows), config)
    wide = widen_by_robot(grid, config, columns=("x",))
    assert wide.columns == ["run_uuid", "x_1", "x_2", "time"]
    got = {(r.x_1, r.x_2) for r in wide.collect()}
    assert got == {(None, 3.0), (1.0, 2.0)}


def test_features_plan_shares_one_row_window_and_runs_no_python(spark):
    plan = motion.motion_features(_gap_series(spark))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # One window over the rows of each chunk (all lags and leads share it) and
    # one over the per-chunk summaries.
    assert plan.count("Window [") == 2
