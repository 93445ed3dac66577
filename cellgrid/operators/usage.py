"""How cells and programs are used over time, and whether deliveries are complete."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgrid.functions.columns import interval_from_micros

DAY_US = 86_400_000_000
READING = ["run_uuid", "robot_id", "field", "time"]


def cell_utilisation(statistics: DataFrame, runs: DataFrame, bin_us: int) -> DataFrame:
    """Per cell and UTC date: runs at work, time busy, time overlapping, and the longest idle stretch.

    A run works from its first bin to the end of its last, over all robots. Unregistered runs have
    no cell and are left out. Each day's starts and ends are walked in order with the number of
    runs at work; a cell's day is a small group whatever the input.
    """
    span = statistics.groupBy("run_uuid").agg(
        F.min(F.unix_micros("start_time")).alias("a"), (F.max(F.unix_micros("stop_time")) + bin_us).alias("b"))
    day = F.explode(F.sequence(F.floor(F.col("a") / DAY_US), F.floor((F.col("b") - 1) / DAY_US)))
    cut = span.join(runs.select("run_uuid", "cell"), "run_uuid").select("cell", "a", "b", day.alias("day"))
    ends = F.array(F.struct(F.greatest("a", F.col("day") * DAY_US).alias("at"), F.lit(1).alias("step")),
                   F.struct(F.least("b", (F.col("day") + 1) * DAY_US).alias("at"), F.lit(-1).alias("step")))
    steps = cut.select("cell", "day", F.inline(ends))
    order = Window.partitionBy("cell", "day").orderBy("at")
    # Steps at the same instant all count before the stretch that follows them.
    walked = steps.select("cell", "day", "step", (F.lead("at").over(order) - F.col("at")).alias("length"),
                          F.sum("step").over(order.rangeBetween(Window.unboundedPreceding, 0)).alias("working"))

    def time(value: Column) -> Column:
        return interval_from_micros(F.coalesce(value, F.lit(0)).cast("long"))
    return walked.groupBy("cell", F.date_from_unix_date(F.col("day").cast("int")).alias("date")).agg(
        F.count_if(F.col("step") == 1).alias("runs"),
        time(F.sum(F.when(F.col("working") >= 1, F.col("length")))).alias("busy_time"),
        time(F.sum(F.when(F.col("working") >= 2, F.col("length")))).alias("overlap_time"),
        time(F.max(F.when(F.col("working") == 0, F.col("length")))).alias("longest_idle"))


def _with_earlier(rows: pd.DataFrame) -> pd.DataFrame:
    """Adds the number of strictly earlier rows and the medians of their finite values."""
    rows = rows.sort_values("start_us", ignore_index=True)
    starts = rows["start_us"].tolist()
    earlier = [bisect_left(starts, s) for s in starts]
    out = rows.assign(earlier_runs=earlier)
    for value, usual in (("total_distance", "usual_distance"), ("runtime_us", "usual_runtime_us")):
        values, held, added, medians = rows[value].to_numpy(float), [], 0, []
        for n in earlier:
            while added < n:
                if np.isfinite(values[added]):
                    insort(held, values[added])
                added += 1
            k = len(held)
            medians.append((held[(k - 1) // 2] + held[k // 2]) / 2 if k else None)
        out[usual] = pd.Series(medians, dtype="object")
    return out.drop(columns=["start_us"])


def program_drift(statistics: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's distance and runtime beside the exact medians of earlier runs of its program and robot.

    One small row per run and robot is grouped by program and robot, never readings.
    """
    start = F.unix_micros("start_time")
    rows = statistics.join(runs.where("program IS NOT NULL").select("run_uuid", "program"), "run_uuid").select(
        "run_uuid", "robot_id", "program", start.alias("start_us"), "start_time", "total_distance",
        (F.unix_micros("stop_time") - start).alias("runtime_us"), F.isnan("total_distance").alias("nan"))
    found = rows.groupBy("program", "robot_id").applyInPandas(
        _with_earlier, "run_uuid long, robot_id long, program string, start_time timestamp, total_distance double, "
                       "runtime_us long, nan boolean, earlier_runs long, usual_distance double, usual_runtime_us double")
    # Pandas knows one missing value only, so distances that are NaN come back null.
    found = found.withColumn("total_distance", F.when(F.col("nan"), F.lit(float("nan"))).otherwise(F.col("total_distance")))
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    return found.select(
        "run_uuid", "robot_id", "program", "start_time", "total_distance", interval_from_micros(F.col("runtime_us")).alias("total_runtime"),
        "earlier_runs", "usual_distance", interval_from_micros(F.col("usual_runtime_us")).alias("usual_runtime"),
        ratio("total_distance", "usual_distance").alias("distance_ratio"), ratio("runtime_us", "usual_runtime_us").alias("runtime_ratio"))


def delivery_completeness(live: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """Per run received live: its distinct readings and those missing from the deliveries.

    Readings are the same if run, robot, channel and time agree. Where each one was seen is kept as
    bits, so every table is shuffled once and its copies are merged before.
    """
    seen = [df.select(*READING, F.lit(bit).alias("bit")) for df, bit in ((live, 1), (first, 2), (second, 4))]
    readings = seen[0].union(seen[1]).union(seen[2]).groupBy(*READING).agg(F.bit_or("bit").alias("seen")).where("seen & 1 = 1")
    lost = F.when(F.col("seen") == 1, F.col("time"))
    return readings.groupBy("run_uuid").agg(
        F.count(F.lit(1)).alias("live_count"), F.count_if(F.col("seen").bitwiseAND(2) == 0).alias("missing_first"),
        F.count(lost).alias("missing_both"), F.min(lost).alias("first_missing"), F.max(lost).alias("last_missing"))
