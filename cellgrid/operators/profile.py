"""Profiling readings: coverage, completeness, distinct values, time summaries.

These answer "what did we receive?" before the job runs: which channels each
series carries, how many values are missing, how readings spread in time,
and how many rows are repeated or conflicting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, TelemetryConfig
from cellgrid.operators.cleaning import made_once
from cellgrid.operators.ranks import kth_from_buckets

SERIES = ["run_uuid", "robot_id"]
SERIES_CHANNEL = ["run_uuid", "robot_id", "field"]
# Coarse bucket (µs) for locating exact time quartiles: 1 s.
TIME_BUCKET_US = 1_000_000


def null_density(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per series: the mean number (0..channels) of null channels per grid row."""
    nulls = sum(F.col(c).isNull().cast("int") for c in config.channels)
    return grid.groupBy(*SERIES).agg(F.avg(nulls).alias("avg_null_field"))


def channel_coverage(clean: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per series present in the clean rows: clean reading count of each channel (0 if none)."""
    return clean.groupBy(*SERIES).agg(
        *[F.count_if(F.col("field") == c).alias(c) for c in config.channels])


def incomplete_series(clean: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Series lacking one or more configured channels entirely, with the missing list."""
    cov = channel_coverage(clean, config)
    names = F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in config.channels])
    missing = F.filter(names, lambda x: x.isNotNull())
    return (cov.select(*SERIES, missing.alias("missing"))
            .withColumn("n_missing", F.size("missing").cast("int"))
            .where(F.col("n_missing") > 0))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type, non-missing count (NaN is missing), table row count.

    A single global aggregation over all columns, then an unpivot of its one
    row.
    """
    present = {}
    for name, t in df.dtypes:
        c = F.col(name)
        ok = c.isNotNull() & ~F.isnan(c) if t in ("double", "float") else c.isNotNull()
        present[name] = F.count_if(ok)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[e.alias(f"_n{i}") for i, e in enumerate(present.values())])
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(t).alias("data_type"),
                                 F.col(f"_n{i}").alias("non_null"))
                        for i, (name, t) in enumerate(df.dtypes)])
    return (counts.select(F.explode(entries).alias("e"), "_rows")
            .select("e.column_name", "e.data_type", "e.non_null", F.col("_rows").alias("rows")))


def distinct_values(scanned: DataFrame,
                    columns: tuple[str, ...] = ("sensor_type", "robot_id", "field", "run_uuid")) -> DataFrame:
    """Distinct values of each column as text (null counts as one value).

    One scan: each row is exploded into (column, value) pairs and a single
    distinct aggregation -- partial per task -- removes repeats.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return scanned.select(F.explode(pairs).alias("p")).select("p.column_name", "p.value").distinct()


def series_counts(scanned: DataFrame) -> DataFrame:
    """Per (run, robot, field) with null keys as groups: rows and non-missing counts."""
    return scanned.groupBy(*SERIES_CHANNEL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("time").alias("n_time"),
        F.count_if(F.col("value").isNotNull() & ~F.isnan("value")).alias("n_value"),
        F.count("sensor_type").alias("n_sensor_type"))


def time_buckets(scanned: DataFrame) -> DataFrame:
    """Reading times per (run, robot, field) and second ``_b``: count ``_bc``, offsets' sum, first and last.

    A row per second and channel, whatever the sampling rate.
    """
    us = F.unix_micros("time")
    rows = made_once(scanned, "time").where(F.col("time").isNotNull()).select(
        *SERIES_CHANNEL, us.alias("_v"), (us - F.pmod(us, F.lit(TIME_BUCKET_US))).alias("_b"))
    return rows.groupBy(*SERIES_CHANNEL, "_b").agg(
        F.count(F.lit(1)).alias("_bc"), F.sum(F.col("_v") - F.col("_b")).alias("_offsets"),
        F.min("_v").alias("_first"), F.max("_v").alias("_last"))


def series_time_summary(scanned: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """Per (run, robot, field): count, mean, min, quartiles and max of reading times.

    Quartile q interpolates linearly between the sorted times at zero-based
    ranks floor and ceil of (n - 1) q. Counts per second (``time_buckets``; pass stored
    ones, which are small) give everything but the quartiles, and tell which seconds
    hold those. Single times are counted in these seconds alone, so no group is held whole in one task.
    The mean is an exact decimal sum of microseconds.
    """
    coarse = time_buckets(scanned) if buckets is None else buckets
    basic = coarse.groupBy(*SERIES_CHANNEL).agg(
        F.sum("_bc").alias("n"),
        F.sum(F.col("_b").cast("decimal(20,0)") * F.col("_bc") + F.col("_offsets")).alias("_total"),
        F.min("_first").alias("_min"), F.max("_last").alias("_max"))
    ranks = {}
    for label, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        ranks[f"{label}_lo"] = (lambda q: lambda n: F.floor((n - 1) * F.lit(q)) + 1)(q)
        ranks[f"{label}_hi"] = (lambda q: lambda n: F.ceil((n - 1) * F.lit(q)) + 1)(q)
    us = F.unix_micros("time")
    fine = made_once(scanned, "time").where(F.col("time").isNotNull()).select(
        *SERIES_CHANNEL, us.alias("_v"), (us - F.pmod(us, F.lit(TIME_BUCKET_US))).alias("_b"), F.lit(1).cast("long").alias("_c"))
    kth = kth_from_buckets(fine, coarse, SERIES_CHANNEL, ranks)
    wide = kth.groupBy(*SERIES_CHANNEL).pivot("rank_name", list(ranks)).agg(F.first("_v"))
    out = basic.join(wide, [basic[k].eqNullSafe(wide[k]) for k in SERIES_CHANNEL], "left")

    def quartile(label: str, q: float):
        lo, hi = out[f"{label}_lo"], out[f"{label}_hi"]
        frac = (F.col("n") - 1) * F.lit(q) - F.floor((F.col("n") - 1) * F.lit(q))
        us = lo.cast("double") + (hi - lo).cast("double") * frac
        return F.timestamp_micros(F.round(us).cast("long"))

    # Mean rounded half up to the microsecond, in exact integer arithmetic.
    mean_us = F.floor((F.col("_total") * 2 + F.col("n")) / (F.col("n") * 2)).cast("long")
    return out.select(
        *[basic[k] for k in SERIES_CHANNEL], F.col("n").cast("long").alias("n"),
        F.timestamp_micros(mean_us).alias("mean_time"),
        F.timestamp_micros("_min").alias("min_time"),
        quartile("p25", 0.25).alias("p25_time"),
        quartile("p50", 0.5).alias("p50_time"),
        quartile("p75", 0.75).alias("p75_time"),
        F.timestamp_micros("_max").alias("max_time"))


def channel_head(clean: DataFrame, channel: str = "z", n: int = 100) -> DataFrame:
    """The first ``n`` clean readings of one channel in time order (a top-k, not a sort)."""
    return (clean.where(F.col("field") == channel)
            .orderBy(F.asc_nulls_first("time"), F.asc_nulls_first("run_uuid"),
                     F.asc_nulls_first("robot_id"), F.asc_nulls_first("value"),
                     F.asc_nulls_first("sensor_type"))
            .limit(n))


def readings_tail(clean: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` clean readings in time order (top-k on the reversed order)."""
    return (clean.orderBy(F.desc_nulls_last("time"), F.desc_nulls_last("run_uuid"),
                          F.desc_nulls_last("robot_id"), F.desc_nulls_last("field"),
                          F.desc_nulls_last("value"), F.desc_nulls_last("sensor_type"))
            .limit(n))


def duplicate_readings_audit(clean: DataFrame) -> DataFrame:
    """Per run: clean rows, repeated rows, and instants carrying conflicting values.

    Nothing is removed. Rows are first counted per distinct row (so repeats
    collapse map-side), then per instant, then per run.
    """
    distinct_rows = clean.groupBy("run_uuid", "robot_id", "field", "time", "value", "sensor_type").agg(
        F.count(F.lit(1)).alias("_c"))
    instants = distinct_rows.groupBy("run_uuid", "robot_id", "field", "time").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        (F.max("value") > F.min("value")).alias("_conflict"))
    return instants.groupBy("run_uuid").agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("repeated_rows"),
        F.count_if("_conflict").alias("conflicting_instants"))
