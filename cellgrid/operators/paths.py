"""How far each run strays from the usual path of its program and robot.

Two paths are lined up by dynamic time warping: rows are paired in order so that the
distances add up to the least, and neither path may run ahead of the other by more than a tenth of its length.
Rows of a path stream through a task in time order; only the usual path and a few numbers for
each of its rows are held, so a very long run needs no more memory than a short one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgrid.config import POSITION_CHANNELS
from cellgrid.functions.columns import is_finite

SERIES = ["run_uuid", "robot_id"]
AHEAD = 10   # paths may be 1/AHEAD of their length apart
COPIES = 32  # of a program's usual path, so that its runs are joined in several tasks
FOUND = "run_uuid long, robot_id long, deviation double, worst_distance double, worst_us long, x double, y double, z double"


class Alignment:
    """Lines up a path of ``n`` rows, given one by one, with a ``usual`` path (a row per instant: x, y, z)."""

    def __init__(self, usual: np.ndarray, n: int):
        self.usual, self.n, self.row = usual, n, 0
        self.cost = np.full(len(usual) + 1, np.inf)  # of the best alignment that ends at each row; shifted by one
        self.cost[0] = 0
        self.worst = np.full((len(usual) + 1, 5), -1.0)  # its largest distance, and the path's time and place there

    def _band(self) -> tuple[int, int]:
        """The rows of the usual path that the present row may be paired with, in exact whole numbers."""
        m, n, i = len(self.usual) - 1, self.n - 1, self.row
        return max(0, -((n * m - AHEAD * i * m) // (AHEAD * n))), min(m, (AHEAD * i * m + n * m) // (AHEAD * n)) + 1

    def add(self, us: int, place: np.ndarray) -> None:
        a, b = self._band()
        far = np.sqrt(((self.usual[a:b] - place) ** 2).sum(axis=1))
        # From the row before, one comes from the same usual row or the one before it ...
        straight = self.cost[a:b] < self.cost[a + 1:b + 1]
        before = np.where(straight, self.cost[a:b], self.cost[a + 1:b + 1])
        worst = np.where(straight[:, None], self.worst[a:b], self.worst[a + 1:b + 1])
        # ... and goes on along the usual path: the best start, for each end, is the least of these.
        run = np.cumsum(far)
        start = before - (run - far)
        least = np.minimum.accumulate(start)
        at = np.maximum.accumulate(np.where(start == least, np.arange(b - a), 0))
        # The largest distance since the start, by rank: ranks of a later start are all higher.
        order = np.argsort(far, kind="stable")
        rank = np.empty(b - a, np.int64)
        rank[order] = np.arange(b - a)
        top = far[order[np.maximum.accumulate(at * (b - a) + rank) - at * (b - a)]]
        worst = worst[at]
        here = np.empty_like(worst)
        here[:, 0], here[:, 1], here[:, 2:] = top, us, place
        self.cost[:] = np.inf
        self.cost[a + 1:b + 1] = run + least
        self.worst[a + 1:b + 1] = np.where((top > worst[:, 0])[:, None], here, worst)
        self.row += 1

    def result(self) -> tuple[float, np.ndarray]:
        return float(self.cost[-1]) / max(self.n, len(self.usual)), self.worst[-1]


def _aligned(batches):
    """One row of ``FOUND`` per path. Each path's rows follow a row with its length ``n`` and usual path."""
    names = [field.split()[0] for field in FOUND.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    series, path = None, None

    def found():
        deviation, (far, us, *place) = path.result()
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((*series, deviation, far, int(us), *place), kinds)], names=names)

    for batch in batches:
        us = batch.column(2).to_pylist()
        places = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (3, 4, 5)], axis=1)
        for i, at in enumerate(us):
            if at is None:
                if path:
                    yield found()
                series = (batch.column(0)[i].as_py(), batch.column(1)[i].as_py())
                usual = batch.column(7)[i].values
                path = Alignment(np.stack([usual.field(c).to_numpy()[:] for c in POSITION_CHANNELS], axis=1), batch.column(6)[i].as_py())
            else:
                path.add(at, places[i])
    if path:
        yield found()


def path_deviation(grid: DataFrame, runs: DataFrame, least: int = 10) -> DataFrame:
    """Per run and robot with a program: its deviation from the program's usual run, and where it is farthest off.

    A path is the grid rows with a finite place; it needs ``least`` of them. The usual run of a program and robot (``typical_run``)
    is the middle one by number of rows. ``deviation`` is the mean distance over the longer path.
    ``grid`` is read several times and should be checkpointed.
    """
    rows = grid.where(is_finite(F.col("x")) & is_finite(F.col("y")) & is_finite(F.col("z"))).select(
        *SERIES, F.unix_micros("time").alias("us"), *POSITION_CHANNELS)
    counted = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    program = ["program", "robot_id"]
    paths = counted.join(runs.where("program IS NOT NULL").select("run_uuid", "program"), "run_uuid").checkpoint()  # a row per path
    order = Window.partitionBy(*program).orderBy("n", "run_uuid")
    middle = F.floor((F.count(F.lit(1)).over(Window.partitionBy(*program)) + 1) / 2)
    typical = paths.withColumn("_at", F.row_number().over(order)).withColumn("_middle", middle).where("_at = _middle").select(*program, "run_uuid")
    usual = rows.join(typical, SERIES).groupBy(*program, F.col("run_uuid").alias("typical_run")).agg(
        F.sort_array(F.collect_list(F.struct("us", *POSITION_CHANNELS))).alias("usual"))

    share = F.pmod(F.xxhash64("run_uuid"), F.lit(COPIES)).cast("int").alias("_copy")
    copies = usual.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    heads = paths.select("*", share).join(copies, [*program, "_copy"]).select(*SERIES, "n", "usual")
    stream = rows.join(paths.select(*SERIES), SERIES, "left_semi").unionByName(heads, allowMissingColumns=True)
    dealt = stream.repartition(*SERIES).sortWithinPartitions(*SERIES, F.col("us").asc_nulls_first())
    found = dealt.select(*SERIES, "us", *POSITION_CHANNELS, "n", "usual").mapInArrow(_aligned, FOUND)
    named = paths.select(*SERIES, "program").join(usual.select(*program, "typical_run"), program)
    return found.join(named, SERIES).select(*SERIES, "program", "typical_run", "deviation", "worst_distance",
                                            F.timestamp_micros("worst_us").alias("worst_time"), *POSITION_CHANNELS)
