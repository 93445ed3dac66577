"""Vibration spectrum of the force channels.

Readings come at uneven times, so each frequency is fitted by least squares instead of a fast
transform. A channel is cut into blocks of a second; the median over its blocks leaves out single knocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgrid.config import FORCE_CHANNELS
from cellgrid.functions.columns import is_finite
from cellgrid.operators.outliers import medians

CHANNEL = ["run_uuid", "robot_id", "field"]
BLOCK_US = 1_000_000
BLOCKS = 60  # fitted in one call
FREQUENCIES = np.arange(5, 51)


def powers(seconds: np.ndarray, values: np.ndarray, frequencies: np.ndarray = FREQUENCIES) -> np.ndarray:
    """Power of the sine wave of each frequency that fits the values best beside a constant; the least, of several."""
    angle = 2 * np.pi * np.outer(frequencies, seconds)
    waves = np.stack([np.cos(angle), np.sin(angle)], axis=1)
    waves -= waves.mean(axis=2, keepdims=True)
    products = waves @ waves.transpose(0, 2, 1)
    target = waves @ (values - values.mean())
    a, b, d = products[:, 0, 0], products[:, 0, 1], products[:, 1, 1]
    area = a * d - b * b
    clear = area > 1e-6 * (a + d) ** 2
    area = np.where(clear, area, 1.0)
    fit = np.stack([d * target[:, 0] - b * target[:, 1], a * target[:, 1] - b * target[:, 0]], axis=1) / area[:, None]
    if not clear.all():
        # Where readings can't tell the two waves apart, the inverse is the one that gives the least power.
        fit[~clear] = (np.linalg.pinv(products[~clear], rcond=1e-9, hermitian=True) @ target[~clear][:, :, None])[:, :, 0]
    return (fit ** 2).sum(axis=1) / 2


def force_instants(clean: DataFrame) -> DataFrame:
    """Largest finite value per instant of a force channel: ``us`` since its first reading, ``block``, and the channel's ``length``."""
    readings = clean.where(F.col("field").isin(*FORCE_CHANNELS) & is_finite(F.col("value")))
    instants = readings.groupBy(*CHANNEL, F.unix_micros("time").alias("at")).agg(F.max("value").alias("value"))
    # The value is carried so that both sides of the join need the same columns and share one scan and shuffle.
    ends = instants.groupBy(*CHANNEL).agg(F.min("at").alias("first"), F.max(F.struct("at", "value"))["at"].alias("last"))
    placed = instants.join(ends, CHANNEL).select(*CHANNEL, (F.col("at") - F.col("first")).alias("us"), "value", (F.col("last") - F.col("first")).alias("length"))
    return placed.withColumn("block", F.floor(F.col("us") / BLOCK_US))


def vibration_spectrum(clean: DataFrame, least: int = 50) -> DataFrame:
    """Per force channel of a run and robot and frequency from 5 to 50 Hz: ``power``, the ``blocks`` behind it, and whether it is ``dominant``.

    Blocks count that end by the channel's last reading and hold ``least`` instants. Of
    readings at one instant the largest counts. The dominant frequency is the strongest that exceeds both of its neighbours.
    """
    placed = force_instants(clean).where((F.col("block") + 1) * BLOCK_US <= F.col("length"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = [b for _, b in rows.groupby("block") if len(b) >= least]
        found = [powers((b["us"] % BLOCK_US).to_numpy() / BLOCK_US, b["value"].to_numpy()) for b in blocks]
        out = pd.DataFrame({"frequency": np.tile(FREQUENCIES, len(found)), "power": np.concatenate([np.zeros(0), *found])})
        return out.assign(**{c: rows[c].iloc[0] for c in CHANNEL})

    fitted = placed.groupBy(*CHANNEL, F.floor(F.col("block") / BLOCKS)).applyInPandas(
        fit, "run_uuid long, robot_id long, field string, frequency int, power double").checkpoint()

    keys = [*CHANNEL, "frequency"]
    counted = fitted.groupBy(*keys).agg(F.count(F.lit(1)).alias("blocks"))
    middle = medians(fitted.withColumnRenamed("power", "value"), "power", keys)
    spectrum = counted.join(middle, keys).withColumn("power", F.when(F.col("power") >= 1e-12, F.col("power")).otherwise(0.0))
    order = Window.partitionBy(*CHANNEL).orderBy("frequency")
    peak = (F.col("power") > F.lag("power").over(order)) & (F.col("power") > F.lead("power").over(order))
    marked = spectrum.withColumn("_peak", F.when(peak, F.struct("power", (-F.col("frequency")).alias("low"))))
    best = F.max("_peak").over(Window.partitionBy(*CHANNEL))
    return marked.select(*keys, "power", "blocks", F.coalesce(F.col("_peak") == best, F.lit(False)).alias("dominant"))
