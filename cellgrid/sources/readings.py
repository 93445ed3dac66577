"""Raw deliveries of readings: headers, casts and the scan into the contract.

A delivery is a Parquet dataset of long-format readings whose time is ISO
text, whose run id is a double, and whose headers may drift (aliases, case,
spaces). ``scan_readings`` turns it into the typed contract without dropping,
merging or adding any row; cleaning happens later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, TelemetryConfig
from cellgrid.functions.columns import exact_long, parse_instant


def read_delivery(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read a raw delivery as stored.

    Parquet is the usual format; any source Spark reads with a schema of its
    own (ORC, Avro, a table format) can feed the same ingestion.
    """
    return spark.read.format(fmt).options(**(options or {})).load(path)


def rename_aliases(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename columns named exactly like an alias key; absent aliases are ignored."""
    aliases = DEFAULT_CONFIG.aliases if aliases is None else aliases
    present = {k: v for k, v in aliases.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_name(name: str) -> str:
    """Trim spaces, lower-case, and turn each remaining space into '_'."""
    return name.strip(" ").lower().replace(" ", "_")


def normalize_column_names(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Apply the alias map, then normalise every header ('Robot ID' -> 'robot_id').

    Raises ``ValueError`` when two headers collapse to the same name, since
    Spark would otherwise carry two columns that cannot be told apart.
    """
    df = rename_aliases(df, aliases)
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names) if names != df.columns else df


def cast_run_id(df: DataFrame, column: str = "run_uuid") -> DataFrame:
    """Replace a raw double run id by the exact 64-bit integer (null when it has none)."""
    return df.withColumn(column, exact_long(F.col(column)))


def parse_time(df: DataFrame, column: str = "time") -> DataFrame:
    """Replace ISO-8601 time text by a timestamp (null for invalid text)."""
    if dict(df.dtypes).get(column) == "string":
        return df.withColumn(column, parse_instant(F.col(column)))
    return df.withColumn(column, F.col(column).cast("timestamp"))


def scan_readings(df: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw delivery -> input contract: alias rename, time parse, exact run id.

    One output row per input row; text is not trimmed or re-cased here, and
    columns the contract does not name pass through. All three steps fold
    into a single projection.
    """
    df = rename_aliases(df, config.aliases)
    df = parse_time(df)
    if dict(df.dtypes).get("run_uuid") != "bigint":
        df = cast_run_id(df)
    return df


def scan_delivery(df: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG) -> DataFrame:
    """Header normalisation followed by ``scan_readings``, for drifting deliveries."""
    return scan_readings(normalize_column_names(df, config.aliases), config)
