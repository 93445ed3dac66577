"""Offset and drift of each robot's clock, from when its readings were taken and received.

A reading is never received before it was sent, so the delays of a series, clock offset included, lie
on or above a straight line: the clock's offset and drift plus the shortest transmission time. That line is
an edge of the lower convex hull of the delays. Hulls of parts merge into the hull of
the whole, so each task shrinks its readings to a few corners first.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["run_uuid", "robot_id"]
SPAN_US = 3_600_000_000  # corners are merged per hour first
CORNERS = "run_uuid long, robot_id long, us long, delay long"


def lower_hull(points: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners below which no point lies, of points sorted by time, then delay."""
    hull: list[tuple[int, int]] = []
    for t, d in points:
        if hull and hull[-1][0] == t:
            continue
        while len(hull) > 1:
            (t1, d1), (t2, d2) = hull[-2:]
            if (d2 - d1) * (t - t1) < (d - d1) * (t2 - t1):
                break
            hull.pop()
        hull.append((t, d))
    return hull


def line_at_middle(hull: list[tuple[int, int]]) -> tuple[int, float, float | None]:
    """The middle instant, the height there of the highest line below all corners, and its slope (the least steep, of several)."""
    middle = (hull[0][0] + hull[-1][0]) // 2
    if len(hull) == 1:
        return middle, float(hull[0][1]), None
    slopes = [(b[1] - a[1]) / (b[0] - a[0]) for a, b in zip(hull, hull[1:])]
    at = next(i for i in range(len(hull)) if hull[i][0] >= middle)
    t, d = hull[at]
    if t > middle:
        return middle, hull[at - 1][1] + (hull[at][1] - hull[at - 1][1]) * (middle - hull[at - 1][0]) / (t - hull[at - 1][0]), slopes[at - 1]
    low, high = slopes[at - 1] if at else -np.inf, slopes[at] if at < len(slopes) else np.inf
    return middle, float(d), min(max(low, 0.0), high)


def _shrunk(batches):
    for batch in batches:
        run, robot, us, delay = (batch.column(i).to_numpy() for i in range(4))
        order = np.lexsort((delay, us, robot, run))
        run, robot, us, delay = run[order], robot[order], us[order], delay[order]
        cuts = np.flatnonzero((np.diff(run) != 0) | (np.diff(robot) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(run)]):
            if b > a:
                t, d = zip(*lower_hull(zip(us[a:b].tolist(), delay[a:b].tolist())))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(run[a], len(t))), pa.array(np.repeat(robot[a], len(t))), pa.array(t), pa.array(d)],
                                                 names=["run_uuid", "robot_id", "us", "delay"])


def clock_drift(readings: DataFrame) -> DataFrame:
    """Per run and robot: the middle of its readings, and the clock's offset there (``offset_ms``) and drift (``drift_ppm``).

    ``readings`` are clean ones with ``received_at``. Readings of a single instant show no drift: null.
    """
    us = F.unix_micros("time")
    corners = readings.select(*SERIES, us.alias("us"), (F.unix_micros("received_at") - us).alias("delay")).mapInArrow(_shrunk, CORNERS)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["us", "delay"])
        hull = lower_hull(zip(rows["us"].tolist(), rows["delay"].tolist()))
        return pd.DataFrame(hull, columns=["us", "delay"]).assign(run_uuid=rows["run_uuid"].iloc[0], robot_id=rows["robot_id"].iloc[0])

    def line(rows: pd.DataFrame) -> pd.DataFrame:
        hull = merged(rows)
        middle, height, slope = line_at_middle(list(zip(hull["us"].tolist(), hull["delay"].tolist())))
        return pd.DataFrame({"run_uuid": hull["run_uuid"][:1], "robot_id": hull["robot_id"][:1], "us": middle, "height": height,
                             "slope": pd.Series([slope], dtype="float64")})

    by_hour = corners.groupBy(*SERIES, F.floor(F.col("us") / SPAN_US)).applyInPandas(merged, CORNERS)
    found = by_hour.groupBy(*SERIES).applyInPandas(line, "run_uuid long, robot_id long, us long, height double, slope double")
    return found.select(*SERIES, F.timestamp_micros("us").alias("midpoint"), (F.col("height") / 1000).alias("offset_ms"), (F.col("slope") * 1_000_000).alias("drift_ppm"))
