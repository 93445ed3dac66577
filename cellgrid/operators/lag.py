"""The time shift at which two robots' speeds agree best.

Every run is cut into chunks of time. A chunk gets the first robot's speeds
and the second's with half a second more on both sides, and gives
counts, means and centred sums for each shift. These add up to the run's
correlations, so a long run never meets in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.functions.columns import interval_from_micros

REACH = 50  # bins a shift may span either way
CHUNK = 6_000  # bins
MIN_PAIRS = 30
MOMENTS = ("run_uuid long, shift int, n long, a double, b double, aa double, bb double, ab double, "
           "low_a double, high_a double, low_b double, high_b double")


def _moments(rows: pd.DataFrame) -> pd.DataFrame:
    """Moments of the pairs of one run's chunk, a row per shift that has pairs."""
    at = (rows["bin"] - rows["chunk"] * CHUNK).to_numpy()
    first = rows["first"].to_numpy(bool)
    a, b = np.full(CHUNK, np.nan), np.full(CHUNK + 2 * REACH, np.nan)
    a[at[first]] = rows["v"].to_numpy()[first]
    b[at[~first] + REACH] = rows["v"].to_numpy()[~first]
    found = []
    for shift in range(-REACH, REACH + 1):
        y = b[REACH + shift:REACH + shift + CHUNK]
        both = ~np.isnan(a) & ~np.isnan(y)
        if both.any():
            p, q = a[both], y[both]
            dp, dq = p - p.mean(), q - q.mean()
            found.append((rows["run_uuid"].iloc[0], shift, len(p), p.mean(), q.mean(), dp @ dp, dq @ dq, dp @ dq,
                          p.min(), p.max(), q.min(), q.max()))
    return pd.DataFrame(found, columns=[c.split()[0] for c in MOMENTS.split(", ")])


def sync_lag(speeds: DataFrame, bin_us: int, robots: tuple[int, int] = (1, 2)) -> DataFrame:
    """Per run with rows of both ``robots``: ``lag``, its ``correlation`` and number of ``pairs``.

    ``speeds`` has a row per run, robot and bin with the speed ``v``. A shift counts with at least
    ``MIN_PAIRS`` pairs of finite speeds, neither side constant; all three are null if none does. A positive lag
    means that the second robot follows the first. Of equal scores the shift nearest zero
    wins, then the negative one. ``speeds`` is read twice and should be checkpointed.
    """
    speeds = speeds.where(F.col("robot_id").isin(*robots))
    runs = speeds.groupBy("run_uuid").agg(F.min("robot_id").alias("a"), F.max("robot_id").alias("b")).where("a < b").select("run_uuid")
    first = F.col("robot_id") == robots[0]
    chunk = lambda move: F.floor((F.col("bin") + move) / CHUNK)
    chunks = F.when(first, F.array(chunk(0))).otherwise(F.array_distinct(F.array(chunk(-REACH), chunk(REACH))))
    rows = (speeds.where(F.abs("v") < float("inf")).withColumn("bin", F.floor(F.unix_micros("time") / bin_us))
            .select("run_uuid", first.alias("first"), "bin", "v", F.explode(chunks).alias("chunk")))
    parts = rows.groupBy("run_uuid", "chunk").applyInPandas(_moments, MOMENTS)

    def centred(product: str, x: str, y: str):
        n = F.col("n")
        return F.sum(product) + F.sum(n * F.col(x) * F.col(y)) - F.sum(n * F.col(x)) * F.sum(n * F.col(y)) / F.sum(n)

    sums = parts.groupBy("run_uuid", "shift").agg(
        F.sum("n").alias("pairs"), centred("aa", "a", "a").alias("aa"), centred("bb", "b", "b").alias("bb"), centred("ab", "a", "b").alias("ab"),
        (F.min("low_a") < F.max("high_a")).alias("a_varies"), (F.min("low_b") < F.max("high_b")).alias("b_varies"))
    scored = sums.where(f"pairs >= {MIN_PAIRS} AND a_varies AND b_varies AND aa > 0 AND bb > 0").withColumn(
        "correlation", F.col("ab") / F.sqrt("aa") / F.sqrt("bb"))
    best = scored.groupBy("run_uuid").agg(F.max(F.struct(
        "correlation", (-F.abs("shift")).alias("near"), (-F.col("shift")).alias("back"), "pairs")).alias("p"))
    return runs.join(best, "run_uuid", "left").select(
        "run_uuid", interval_from_micros(-F.col("p.back").cast("long") * bin_us).alias("lag"), "p.correlation", "p.pairs")
