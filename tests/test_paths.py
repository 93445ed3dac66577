"""Usual paths, clocks, vibrations and silences on made-up runs, against plain restatements."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from cellgrid.operators import clocks, spectrum
from cellgrid.operators.paths import path_deviation
from cellgrid.operators.phases import PRICE, Cuts, motion_phases
from cellgrid.plans import streams

T0 = datetime(2026, 3, 2)
GRID = "run_uuid long, robot_id long, time timestamp, x double, y double, z double"


def warped(path, usual):
    """Sum of distances and the largest one on the best alignment, by filling in the whole table."""
    n, m = len(path) - 1, len(usual) - 1
    best = {}
    for i, p in enumerate(path):
        for j, q in enumerate(usual):
            if abs(i * m - j * n) * 10 <= n * m:
                far = math.dist(p, q)
                before = [best[k] for k in ((i - 1, j - 1), (i - 1, j), (i, j - 1)) if k in best] if i or j else [(0.0, 0.0)]
                if before:
                    cost, worst = min(before)
                    best[i, j] = (cost + far, max(worst, far))
    return best[n, m]


def test_paths_are_lined_up_as_by_the_whole_table(spark):
    draw, paths = random.Random(4), {}
    for run, n in enumerate((30, 41, 12, 10, 55, 33, 200), 1):
        paths[run] = [(50 * math.sin(6 * i / n) + draw.random(), 100 * i / n + draw.random(), draw.random()) for i in range(n)]
    rows = [(run, 1, T0 + timedelta(milliseconds=10 * i), *p) for run, path in paths.items() for i, p in enumerate(path)]
    rows += [(run, 1, T0 + timedelta(hours=1, milliseconds=i), *p) for run in paths for i, p in enumerate([(None, 1.0, 1.0), (math.inf, 1.0, 1.0)])]
    rows += [(8, 1, T0 + timedelta(seconds=i), 1.0, 1.0, 1.0) for i in range(9)] + [(9, 1, T0 + timedelta(seconds=i), 1.0, 1.0, 1.0) for i in range(50)]
    draw.shuffle(rows)
    runs = spark.createDataFrame([(run, "weld") for run in range(1, 9)] + [(9, None)], "run_uuid long, program string")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    found = {r.run_uuid: r for r in path_deviation(spark.createDataFrame(rows, GRID), runs).collect()}
    assert set(found) == set(paths) and {r.typical_run for r in found.values()} == {6}
    for run, path in paths.items():
        total, worst = warped(path, paths[6])
        r = found[run]
        assert math.isclose(r.deviation, total / max(len(path), 33), abs_tol=1e-9) and math.isclose(r.worst_distance, worst, abs_tol=1e-9)
        assert (r.x, r.y, r.z) == path[(r.worst_time - T0) // timedelta(milliseconds=10)]
    assert found[6].deviation == 0


def test_the_line_lies_below_all_delays_and_is_highest_in_the_middle():
    draw = random.Random(9)
    for n in (1, 2, 3, 20, 200):
        points = sorted((draw.randint(0, 50), draw.randint(-20, 40)) for _ in range(n))
        middle, height, slope = clocks.line_at_middle(clocks.lower_hull(points))
        assert middle == (points[0][0] + points[-1][0]) // 2
        if points[0][0] == points[-1][0]:
            assert slope is None and height == points[0][1]
            continue
        least = lambda s: min(d - s * (t - middle) for t, d in points)
        assert math.isclose(least(slope), height, abs_tol=1e-9)
        others = {(d - e) / (t - u) for t, d in points for u, e in points if t != u} | {0.0}
        for s in others:
            assert least(s) <= height + 1e-9
            assert abs(s) >= abs(slope) - 1e-9 or least(s) < height - 1e-9


def test_powers_match_a_plain_fit_and_settle_ambiguous_ones():
    draw = np.random.default_rng(3)
    t = np.sort(draw.random(120))
    v = 4 + 3 * np.sin(2 * np.pi * 17 * t + 1) + draw.normal(size=120) * 0.1
    plain = []
    for h in spectrum.FREQUENCIES:
        waves = np.stack([np.ones(120), np.cos(2 * np.pi * h * t), np.sin(2 * np.pi * h * t)], axis=1)
        _, a, b = np.linalg.lstsq(waves, v, rcond=None)[0]
        plain.append((a * a + b * b) / 2)
    assert np.allclose(spectrum.powers(t, v), plain, rtol=1e-9) and spectrum.FREQUENCIES[np.argmax(plain)] == 17
    even = np.arange(100) / 100  # at 50 Hz the sine is zero at every reading, so its share is open
    assert math.isclose(spectrum.powers(even, np.cos(np.pi * np.arange(100)))[-1], 0.5)


@pytest.mark.parametrize("files", [1, 7])
def test_alerts_do_not_depend_on_batches_and_are_raised_while_silent(spark, tmp_path, files):
    # Made-up readings every 100 ms: y pauses from 1.0 to 3.0 s, z stops for good at 4.0 s, all pause together at 5.0 s.
    rows = []
    for i in range(80):
        if not 51 <= i < 62:
            for field in ("x", *("y" * (not 11 <= i < 30)), *("z" * (i <= 40))):
                at = T0 + timedelta(milliseconds=100 * i)
                rows.append((at.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), 5.0, field, 1, 1.0, "Encoder", at + timedelta(milliseconds=20)))
    late = [((T0 + timedelta(seconds=1.5)).strftime("%Y-%m-%dT%H:%M:%S.%fZ"), 5.0, "y", 1, 1.0, "Encoder", T0 + timedelta(seconds=2.5))]
    rows = sorted(rows + late, key=lambda r: r[-1])
    schema = "time string, run_uuid double, field string, robot_id long, value double, sensorType string, received_at timestamp"
    folder, root, size = tmp_path / "in", str(tmp_path / "out"), -(-len(rows) // files)
    second = lambda s: T0 + timedelta(seconds=s, milliseconds=20)
    for i in range(files):
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).coalesce(1).write.mode("append").parquet(str(folder))
        found = sorted(map(tuple, streams.silence_stream_from(spark, str(folder), root=root, bytes_per_batch=1).collect()))
        if i == 2 and files == 7:  # up to about 2.6 s: raised, and not over yet
            assert found == [(5, 1, "y", second(1), second(1.6), None)]
    assert found == [(5, 1, "y", second(1), second(1.6), second(3)), (5, 1, "z", second(4), second(4.6), None)]


def best_cuts(rows):
    """Ends of the stretches of least cost, by trying every last stretch for every length."""
    rows = np.asarray(rows)
    best = {0: (-PRICE, 0, [])}
    for t in range(1, len(rows) + 1):
        options = []
        for s in range(t):
            part = rows[s:t]
            cost, cuts, ends = best[s]
            options.append((round(cost + PRICE + ((part - part.mean(axis=0)) ** 2).sum(), 6), cuts + 1, [*ends, t]))
        best[t] = min(options)
    return best[len(rows)][2]


@pytest.mark.parametrize("settle", [7, 10_000])
def test_cuts_match_trying_all(settle):
    draw = np.random.default_rng(2)
    for levels in ([0], [0, 9], [0, 5, 0, 7, -4, 0], [3, 3]):
        rows = np.concatenate([draw.normal(level, 1, (draw.integers(5, 40), 2)) for level in levels])
        cuts, found = Cuts(), []
        for i, (v, f) in enumerate(rows):
            cuts.add(i, v, f, v, f)
            if cuts.n % settle == 0:
                found += cuts.settled()
        found += cuts.rest()
        assert [end + 1 for _, end, *_ in found] == best_cuts(rows)
        assert [start for start, *_ in found] == [0, *[end + 1 for _, end, *_ in found[:-1]]]
        assert np.allclose([[v, f] for *_, v, f in found], [rows[a:b + 1].sum(axis=0) for a, b, *_ in found])


def test_phases_follow_speed_and_force(spark):
    # Made-up cycle: stand still, move, press while moving, stand still; the second robot never changes.
    cycle = [(0.0, 1.0)] * 200 + [(5.0, 1.0)] * 300 + [(5.0, 50.0)] * 80 + [(0.01, 1.0)] * 220
    rows = [(1, 1, T0 + timedelta(milliseconds=10 * i), v, f) for i, (v, f) in enumerate(cycle)] + [(1, 1, T0 - timedelta(seconds=1), None, 1.0)]
    rows += [(1, 2, T0 + timedelta(milliseconds=10 * i), 2.0, 2.0) for i in range(30)]
    features = spark.createDataFrame(rows, "run_uuid long, robot_id long, time timestamp, v double, f double").repartition(3)
    limits = spark.createDataFrame([(1, 1, 10.0), (1, 2, 10.0)], "run_uuid long, robot_id long, f_limit double")
    found = [(r.robot_id, (r.start_time - T0) // timedelta(milliseconds=10), r.phase, r.grid_rows, round(r.mean_f, 6))
             for r in motion_phases(features, limits).orderBy("robot_id", "start_time").collect()]
    assert found == [(1, 0, "dwell", 200, 1.0), (1, 200, "move", 300, 1.0), (1, 500, "contact", 80, 50.0), (1, 580, "dwell", 220, 1.0), (2, 0, "move", 30, 2.0)]


def test_force_readings_are_scanned_once(spark, tmp_path):
    rows = spark.range(200).selectExpr("timestamp_micros(id * 10000) AS time", "1L AS run_uuid", "1L AS robot_id", "'fx' AS field", "double(id) AS value")
    rows.write.parquet(str(tmp_path / "readings"))
    placed = spectrum.force_instants(spark.read.parquet(str(tmp_path / "readings")))
    assert {(r["block"], r["length"]) for r in placed.collect()} == {(0, 1_990_000), (1, 1_990_000)}
    assert "ReusedExchange" in placed._jdf.queryExecution().executedPlan().toString()
