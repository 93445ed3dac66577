"""Cleaning scanned readings.

Cleaning is a single projection plus a single filter: no shuffle, so it runs
at scan speed on any number of executors. Repeated rows are kept on purpose;
the resampler is insensitive to them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, TelemetryConfig
from cellgrid.functions.columns import exact_long, normalize_text, parse_instant

log = logging.getLogger(__name__)

# Reasons a raw reading is rejected, in the order they are tested.
REJECT_REASONS = ("unlisted_robot", "bad_time", "bad_run_id", "missing_field", "missing_value")


def normalize_strings(df: DataFrame) -> DataFrame:
    """Normalise every string column with ``normalize_text`` in one projection."""
    strings = {name: normalize_text(F.col(name)) for name, t in df.dtypes if t == "string"}
    return df.withColumns(strings) if strings else df


def filter_robots(df: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the listed robots; a null robot id is dropped too. Pushes down to Parquet."""
    return df.where(F.col("robot_id").isin(*config.robots))


def _complete(config: TelemetryConfig) -> Column:
    cond = F.lit(True)
    for c in config.required:
        cond = cond & F.col(c).isNotNull()
    return cond & ~F.isnan(F.col("value"))


def _mark_required(df: DataFrame, config: TelemetryConfig) -> DataFrame:
    """Flag required columns non-nullable (the filter above guarantees it).

    ``coalesce`` with a typed literal that can never be chosen is how Catalyst
    learns the column cannot be null; it costs nothing per row.
    """
    fill = {"time": F.lit(0).cast("timestamp"), "run_uuid": F.lit(0).cast("long"),
            "robot_id": F.lit(0).cast("long"), "field": F.lit(""), "value": F.lit(0.0)}
    cols = {c: F.coalesce(F.col(c), fill[c].cast(dict(df.dtypes)[c]))
            for c in config.required if c in fill}
    return df.withColumns(cols)


def drop_incomplete(df: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop rows missing a required field or with a NaN value; keep infinities.

    The required columns come out marked non-nullable.
    """
    return _mark_required(df.where(_complete(config)), config)


def filter_channels(df: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep readings of the configured channels (compare after normalisation)."""
    return df.where(F.col("field").isin(*config.channels))


def _robot_ok(config: TelemetryConfig) -> Column:
    return F.coalesce(F.col("robot_id").isin(*config.robots), F.lit(False))


def audit_columns(config: TelemetryConfig = DEFAULT_CONFIG) -> list[Column]:
    """Aggregates counting scanned rows by cleaning outcome (robot tested first)."""
    robot_ok = _robot_ok(config)
    complete = _complete(config)
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~robot_ok).alias("rejected_robot"),
        F.count_if(robot_ok & ~complete).alias("rejected_missing"),
        F.count_if(~(robot_ok & complete)).alias("rejected_total"),
        F.count_if(robot_ok & complete).alias("clean_rows"),
    ]


def warn_rejects(counts: dict, where: str = "readings") -> None:
    """Log a warning when cleaning rejected any row."""
    total = counts.get("rejected_total") or 0
    if total > 0:
        log.warning("%s: %d rows rejected (%d unlisted robot, %d missing field or value), %d clean",
                    where, total, counts.get("rejected_robot", 0), counts.get("rejected_missing", 0),
                    counts.get("clean_rows", 0))


def made_once(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` as it is, with these columns computed once per row.

    Spark moves a filter below the projection that makes its columns, and so would parse every time
    and text for the filter and again for the result. It moves none below a generator.
    """
    made = F.inline(F.array(F.struct(*columns)))
    return df.select(*[c for c in df.columns if c not in columns], made).select(*df.columns)


def clean_readings(scanned: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                   audit: Observation | None = None) -> DataFrame:
    """Normalise text, keep listed robots, drop incomplete rows.

    With ``audit``, rejected rows are counted by reason as a side effect of
    whatever action consumes the result (``Observation.get`` afterwards), so
    the audit costs no extra pass over the data.
    """
    df = normalize_strings(scanned)
    # The audit keeps the filter above it too.
    df = made_once(df, "time", "field") if audit is None else df.observe(audit, *audit_columns(config))
    return drop_incomplete(filter_robots(df, config), config)


def reject_audit(scanned: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row counting input rows, rejects by reason, and clean rows.

    A global aggregate: each task counts its share and only partial counts are
    shuffled.
    """
    return normalize_strings(scanned).agg(*audit_columns(config))


def valid_row_guard(clean: DataFrame) -> DataFrame:
    """One row: how many clean rows there are and whether there is anything to do."""
    return clean.agg(F.count(F.lit(1)).alias("clean_rows")).withColumn(
        "has_rows", F.col("clean_rows") > 0)


def reject_reason(config: TelemetryConfig = DEFAULT_CONFIG, time_is_text: bool = True,
                  run_is_double: bool = True) -> Column:
    """First cleaning rule a raw (unscanned) reading fails, or null if it is clean."""
    t, run, fld, val = F.col("time"), F.col("run_uuid"), F.col("field"), F.col("value")
    parsed = parse_instant(t) if time_is_text else t
    run_id = exact_long(run) if run_is_double else run
    return (F.when(~_robot_ok(config), F.lit("unlisted_robot"))
            .when(parsed.isNull(), F.lit("bad_time"))
            .when(run_id.isNull(), F.lit("bad_run_id"))
            .when(fld.isNull(), F.lit("missing_field"))
            .when(val.isNull() | F.isnan(val), F.lit("missing_value")))


def quarantine(raw: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """The raw rows cleaning rejects, exactly as stored, with their first failing reason.

    Together with ``clean_readings`` this partitions the input: quarantined
    plus clean rows equal input rows.
    """
    types = dict(raw.dtypes)
    reason = reject_reason(config, types.get("time") == "string", types.get("run_uuid") == "double")
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
