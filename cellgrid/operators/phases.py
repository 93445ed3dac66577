"""Each robot's run cut into dwell, move and contact phases.

Speed and force are cut where their levels change: of all ways to cut a series into stretches, the one is
taken whose rows lie closest to their stretch's mean, each cut costing a fixed price. Starts
that can't belong to the best cuts any more are dropped as the rows go by. Once all that are left
agree on the earlier cuts, those stretches are handed on, so a long run needs no more memory than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.functions.columns import is_finite

SERIES = ["run_uuid", "robot_id"]
PRICE = 20.0
SETTLE_ROWS = 2_000  # rows between two looks for cuts that are certain
CLOSE = 1e-9         # costs this close, relative to their size, are equal
PHASES = "run_uuid long, robot_id long, start_us long, end_us long, phase string, grid_rows long, mean_v double, mean_f double"


class Cuts:
    """Cuts rows, given one by one, into stretches ``(start, end, rows, sum of v, sum of f)``."""

    def __init__(self, price: float = PRICE):
        self.price, self.n = price, 0
        self.starts, self.cost, self.cuts = np.zeros(1, np.int64), np.array([-price]), np.zeros(1, np.int64)
        self.before = np.zeros((1, 3))  # scaled v, scaled f and their squares, summed up to each start
        self.total = np.zeros(3)
        # Per place after a row: the place of the cut before it, its row's time, the next row's, and the plain sums so far.
        self.places: dict[int, list] = {0: [None, None, None, 0.0, 0.0]}

    def add(self, us: int, v: float, f: float, scaled_v: float, scaled_f: float) -> None:
        last = self.places[self.n]
        last[2] = us
        self.n += 1
        self.total = self.total + (scaled_v, scaled_f, scaled_v * scaled_v + scaled_f * scaled_f)
        inside = self.total - self.before
        spread = inside[:, 2] - (inside[:, 0] ** 2 + inside[:, 1] ** 2) / (self.n - self.starts)
        cost = self.cost + np.maximum(spread, 0)
        least = cost.min()
        near = CLOSE * (1 + abs(least))
        equal = np.flatnonzero(cost <= least + near)
        best = equal[np.argmin(self.cuts[equal])]  # fewer cuts first, then the earlier one
        self.places[self.n] = [int(self.starts[best]), us, None, last[3] + v, last[4] + f]
        # A start that costs more than cutting here never catches up.
        keep = cost <= least + self.price + near
        self.starts = np.append(self.starts[keep], self.n)
        self.cost = np.append(self.cost[keep], least + self.price)
        self.cuts = np.append(self.cuts[keep], self.cuts[best] + 1)
        self.before = np.vstack([self.before[keep], self.total])

    def _chain(self, place: int) -> list[int]:
        chain = [place]
        while self.places[chain[-1]][0] is not None:
            chain.append(self.places[chain[-1]][0])
        return chain

    def _stretches(self, place: int) -> Iterator[tuple]:
        chain = self._chain(place)[::-1]
        for a, b in zip(chain, chain[1:]):
            start, end = self.places[a], self.places[b]
            yield start[2], end[1], b - a, end[3] - start[3], end[4] - start[4]

    def settled(self) -> Iterator[tuple]:
        """The stretches that no later row can change."""
        chains = [self._chain(int(s)) for s in self.starts]
        certain = max(set(chains[0]).intersection(*chains[1:]))
        yield from self._stretches(certain)
        # Sums count from the last certain cut on, so they stay small and exact.
        _, _, _, v, f = self.places[certain]
        live = {place for chain in chains for place in chain if place >= certain}
        self.places = {p: [x[0], x[1], x[2], x[3] - v, x[4] - f] for p, x in self.places.items() if p in live}
        self.places[certain][0] = None

    def rest(self) -> Iterator[tuple]:
        yield from self._stretches(self.n)


def _phases(batches):
    """Rows of ``PHASES`` from rows sorted by series and time: us, v, f, their scaled values, and the limits of dwell and contact."""
    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in PHASES.split(", "))])
    series, cuts, phase, found = None, None, None, []

    def joined(stretches, limits):
        """Neighbouring stretches of one kind become one phase."""
        nonlocal phase
        for start, end, rows, v, f in stretches:
            kind = "contact" if f / rows > limits[1] else "dwell" if v / rows <= limits[0] else "move"
            if phase and phase[2] == kind:
                phase[1] = end
                phase[3:] = [phase[3] + rows, phase[4] + v, phase[5] + f]
            else:
                if phase:
                    found.append(finished())
                phase = [start, end, kind, rows, v, f]

    def finished():
        start, end, kind, rows, v, f = phase
        return (*series, start, end, kind, rows, v / rows, f / rows)

    def close():
        nonlocal phase
        if cuts:
            joined(cuts.rest(), limits)
            found.append(finished())
            phase = None

    limits = None
    for batch in batches:
        for run, robot, *row, dwell, contact in zip(*(column.to_pylist() for column in batch.columns)):
            if (run, robot) != series:
                close()
                series, cuts, limits = (run, robot), Cuts(), (dwell, contact)
            cuts.add(*row)
            if cuts.n % SETTLE_ROWS == 0:
                joined(cuts.settled(), limits)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
            found = []
    close()
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def motion_phases(features: DataFrame, force_limits: DataFrame) -> DataFrame:
    """Per phase of a run and robot: first and last row's time, ``phase``, its rows, and mean speed and force.

    ``features`` are grid rows with ``v`` and ``f`` (others than finite ones are left out), ``force_limits`` the ``f_limit``
    of each series. A stretch is ``contact`` if its mean force exceeds that limit, else ``dwell`` if its mean speed is at
    most a tenth of the series' mean, else ``move``. ``features`` is read twice and should be checkpointed.
    """
    rows = features.where(is_finite(F.col("v")) & is_finite(F.col("f"))).select(*SERIES, F.unix_micros("time").alias("us"), "v", "f")
    scales = rows.groupBy(*SERIES).agg(*[
        expression for c in ("v", "f") for expression in (
            F.avg(c).alias(f"mean_{c}"), F.when(F.max(c) > F.min(c), F.stddev_pop(c)).alias(f"spread_{c}"))])
    known = scales.join(force_limits.select(*SERIES, "f_limit"), SERIES)
    scaled = [F.coalesce((F.col(c) - F.col(f"mean_{c}")) / F.col(f"spread_{c}"), F.lit(0.0)).alias(f"scaled_{c}") for c in ("v", "f")]
    wide = rows.join(known, SERIES).select(*SERIES, "us", "v", "f", *scaled, (F.col("mean_v") / 10).alias("dwell"), F.col("f_limit").alias("contact"))
    found = wide.repartition(*SERIES).sortWithinPartitions(*SERIES, "us").mapInArrow(_phases, PHASES)
    return found.select(*SERIES, F.timestamp_micros("start_us").alias("start_time"), F.timestamp_micros("end_us").alias("end_time"),
                        "phase", "grid_rows", "mean_v", "mean_f")
