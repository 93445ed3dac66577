"""Sampling cadence of raw readings, used to choose the resampling width.

Gaps are measured between consecutive clean readings of the same run,
channel and robot, before any binning. Readings sharing an instant give zero
gaps. The recommendation is advisory: it never changes the bin width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, TelemetryConfig
from cellgrid.functions.columns import bin_start_micros, interval_from_micros
from cellgrid.operators.ranks import kth_from_histogram
from cellgrid.operators.series import with_neighbours

GROUP = ["run_uuid", "field", "robot_id"]
# Width (µs) of the coarse buckets used to locate exact percentiles: 1 ms.
GAP_BUCKET_US = 1_000
# Most rows made from one row at a time where copies of an instant are written out again.
COPIES_AT_ONCE = 4096


def _instants(readings: DataFrame) -> DataFrame:
    """Distinct instants of each group: ``time`` and ``_n`` readings at it."""
    return readings.groupBy(*GROUP, "time").agg(F.count(F.lit(1)).alias("_n"))


def instant_gaps(readings: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct instant of a group: ``time``, ``_n`` readings at it, and
    ``gap_us`` to the previous instant (null for the group's first).

    Copies of a reading collapse map-side before any shuffle, so however many
    copies share an instant, the window sees one row for them.
    """
    inst = _instants(readings).withColumn("_us", F.unix_micros("time"))
    # "_n" is carried so that rows and chunk summaries need the same columns and share one scan and shuffle.
    n = with_neighbours(inst, GROUP, "_us", ["_n"], config.chunk_us, prev=True, nxt=False)
    return n.withColumn("gap_us", F.col("_us") - F.col("prev__us"))


def sample_gaps(readings: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per reading: its group, time and the gap since the previous reading.

    Of the readings sharing an instant, one carries the gap to the previous
    instant and the others zero; they are identical in every output column,
    so which is which does not matter. The zeros need no neighbour: they are written out in
    steps of bounded size that are dealt over the tasks, however many copies one instant has.
    """
    columns = [*GROUP, "time"]
    firsts = instant_gaps(readings, config).select(*columns, interval_from_micros(F.col("gap_us")).alias("gap"))
    spare = F.col("_n") - 1
    steps = _instants(readings).where(spare > 0).select(
        *columns, spare.alias("_spare"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((spare - 1) / COPIES_AT_ONCE))).alias("_step"))
    left = F.least(F.col("_spare") - F.col("_step") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE))
    copies = steps.repartition(*columns, "_step").select(*columns, F.explode(F.array_repeat(F.lit(0).cast("long"), left.cast("int"))).alias("_zero"))
    return firsts.unionByName(copies.select(*columns, interval_from_micros(F.col("_zero")).alias("gap")))


def cadence_percentile(readings: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                       q: float = 0.9, accuracy: int = 10_000, steps: int = 2_000) -> DataFrame:
    """Approximate q-quantile of gaps per group (rank error at most n / accuracy + n / steps).

    ``percentile_approx`` keeps a bounded sketch per group that is built
    map-side and merged, so group size does not matter. Groups with a single
    reading get null.

    The sketch holds one gap per instant. Copies of an instant add gaps of zero, which come before
    all others: they are only counted, and shift the rank to look up among the instants' gaps.
    """
    shares = F.split(F.lit(" ".join(str(i / steps) for i in range(steps + 1))), " ").cast("array<double>")
    found = instant_gaps(readings, config).groupBy(*GROUP).agg(
        F.percentile_approx("gap_us", shares, accuracy).alias("_gaps"),
        F.count("gap_us").alias("_m"), F.sum(F.col("_n") - 1).alias("_zeros"))
    rank = F.ceil((F.col("_m") + F.col("_zeros")) * F.lit(q)) - F.col("_zeros")
    gap = F.when(rank > 0, F.get("_gaps", F.floor(rank * steps / F.col("_m")).cast("int"))).when(F.col("_zeros") > 0, F.lit(0).cast("long"))
    return found.select(*GROUP, interval_from_micros(gap).alias("p90_gap"))


def gap_histogram(readings: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct gaps per group with their counts: ``keys``, ``_v``, ``_c``.

    Built from instants without expanding copies: an instant read ``n`` times
    adds its gap once and ``n - 1`` zero gaps. A group's first instant adds a
    null gap, which keeps single-reading groups listed.
    """
    g = instant_gaps(readings, config)
    parts = F.array(F.struct(F.col("gap_us").alias("_v"), F.lit(1).cast("long").alias("_c")),
                    F.struct(F.lit(0).cast("long").alias("_v"), (F.col("_n") - 1).alias("_c")))
    contrib = g.select(*GROUP, F.explode(parts).alias("_p")).where(F.col("_p._c") > 0)
    return contrib.groupBy(*GROUP, F.col("_p._v").alias("_v")).agg(F.sum("_p._c").alias("_c"))


def cadence_percentile_exact(readings: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                             q: float = 0.9, histogram: DataFrame | None = None) -> DataFrame:
    """Exact q-quantile per group: the k-th smallest gap, k = ceil(q * n).

    ``histogram`` may be a precomputed (e.g. checkpointed) ``gap_histogram``,
    which is read twice.
    """
    hist = gap_histogram(readings, config) if histogram is None else histogram
    kth = kth_from_histogram(hist, GROUP, {"p": lambda n: F.ceil(F.lit(q) * n)}, GAP_BUCKET_US)
    out = hist.select(*GROUP).distinct().join(kth.drop("rank_name"), GROUP, "left")
    return out.select(*GROUP, interval_from_micros(F.col("_v")).alias("p90_gap"))


def cadence_recommendation(percentiles: DataFrame) -> DataFrame:
    """One row: the largest per-group percentile (the slowest channel's cadence)."""
    return percentiles.agg(F.max("p90_gap").alias("recommended_interval"))


def cadence_by_channel(percentiles: DataFrame) -> DataFrame:
    """Per channel: the largest non-null group percentile and the number of groups."""
    return percentiles.groupBy("field").agg(F.max("p90_gap").alias("max_p90_gap"),
                                            F.count(F.lit(1)).alias("groups"))


def run_cadence_report(readings: DataFrame, percentiles: DataFrame,
                       config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per series: its slowest channel's percentile gap, and how many grid bins stay empty.

    ``readings`` are clean channel readings, ``percentiles`` their exact gaps
    per channel. Bins run from the series' first reading to its last. Each bin
    keeps one bit per channel seen in it, so repeats collapse before the
    shuffle and one pass counts the bins of the series and of every channel.
    """
    series = ["run_uuid", "robot_id"]
    place = F.array_position(F.array(*[F.lit(c) for c in config.channels]), F.col("field")).cast("int")
    slowest = F.max(F.when(F.col("p90_gap").isNotNull(), F.struct("p90_gap", (-place).alias("order"), "field")))
    slow = percentiles.groupBy(*series).agg(slowest.alias("_slow"))

    start = bin_start_micros(F.unix_micros("time"), config.bin_us)
    bit = F.element_at(F.array(*[F.lit(1 << i) for i in range(len(config.channels))]), place)
    bins = readings.groupBy(*series, start.alias("_bin")).agg(F.bit_or(bit).alias("_seen"))
    held = F.array(*[F.count_if(F.col("_seen").bitwiseAND(F.lit(1 << i)) != 0) for i in range(len(config.channels))])
    span = ((F.max("_bin") - F.min("_bin")) / config.bin_us).cast("long") + 1
    counted = bins.groupBy(*series).agg(span.alias("bins"), F.count(F.lit(1)).alias("_any"), held.alias("_held"))

    slowest_held = F.get("_held", -F.col("_slow.order") - 1)
    return counted.join(slow, series).select(
        *series, F.col("_slow.p90_gap").alias("recommended_interval"), F.col("_slow.field").alias("slowest_field"), "bins",
        ((F.col("bins") - F.col("_any")) / F.col("bins")).alias("empty_share"),
        ((F.col("bins") - slowest_held) / F.col("bins")).alias("slowest_empty_share"))
