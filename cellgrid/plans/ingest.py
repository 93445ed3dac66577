"""Ingestion plans: scanning, header and text normalisation, cleaning, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, READINGS_CONTRACT
from cellgrid.operators import cleaning
from cellgrid.operators.audit import clean_with_warning, warn_when_consumed
from cellgrid.plans.inputs import scanned, table
from cellgrid.session import new_workspace
from cellgrid.sources import readings as src
from cellgrid.sources import schema as contract
from cellgrid.sources.tables import StoredTable

CONTRACT_COLUMNS = READINGS_CONTRACT.fieldNames()


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings in the input contract: one row per stored row."""
    return scanned(spark, data_dir).select(*CONTRACT_COLUMNS)


def cast_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with the run id as an exact 64-bit integer."""
    return src.cast_run_id(table(spark, data_dir, "readings"))


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with time parsed to a timestamp."""
    return src.parse_time(table(spark, data_dir, "readings"))


def rename_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with known column aliases renamed."""
    return src.rename_aliases(table(spark, data_dir, "readings"))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second delivery with drifted headers normalised to contract names."""
    return src.normalize_column_names(table(spark, data_dir, "late_readings"))


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned readings with every string value normalised."""
    return cleaning.normalize_strings(scan_readings(spark, data_dir))


def filter_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned readings of the listed robots."""
    return cleaning.filter_robots(scan_readings(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned readings with every required field present (NaN counts as missing)."""
    return cleaning.drop_incomplete(scan_readings(spark, data_dir))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings; rejects are counted during the consuming action and logged."""
    clean, _ = clean_with_warning(scan_readings(spark, data_dir))
    return clean


def filter_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the configured channels."""
    return cleaning.filter_channels(cleaning.clean_readings(scan_readings(spark, data_dir)))


def reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: input rows, rejects by reason, clean rows."""
    audit = cleaning.reject_audit(scan_readings(spark, data_dir))
    cols = ["input_rows", "rejected_robot", "rejected_missing", "rejected_total", "clean_rows"]
    return warn_when_consumed(audit.select(*cols))


def valid_row_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: clean row count and whether the job has anything to process."""
    return cleaning.valid_row_guard(cleaning.clean_readings(scan_readings(spark, data_dir)))


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract findings for both deliveries, as stored and after scanning."""
    rows = []
    for name in ("readings", "late_readings"):
        raw = table(spark, data_dir, name)
        stages = {"raw": raw, "scanned": src.scan_delivery(raw, DEFAULT_CONFIG)}
        for stage, df in stages.items():
            rows += [(name, stage, p, c) for p, c in contract.schema_findings(df.schema, READINGS_CONTRACT)]
    return contract.findings_frame(spark, rows)


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings that cleaning rejects, with the first reason; stored to a side table."""
    rejected = cleaning.quarantine(table(spark, data_dir, "readings"))
    side = StoredTable(spark, new_workspace(spark, "quarantine"), "quarantine",
                       partition_by=("reason",), order_by=None, casts={})
    side.append(rejected)
    cols = ["time", "run_uuid", "field", "robot_id", "value", "sensorType", "reason"]
    return side.read(columns=cols)


def clean_delivery(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivery, headers normalised, checked against the contract and cleaned;
    ``firmware`` kept (normalised) when the delivery has it."""
    raw = table(spark, data_dir, name)
    checked = contract.validate_schema(src.scan_delivery(raw, DEFAULT_CONFIG), READINGS_CONTRACT)
    clean, _ = clean_with_warning(checked, where=name)
    if "firmware" not in clean.columns:
        clean = clean.withColumn("firmware", F.lit(None).cast("string"))
    return clean.select(*CONTRACT_COLUMNS, "firmware")


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries' clean rows as one long table (a multiset union)."""
    return clean_delivery(spark, data_dir, "readings").unionByName(
        clean_delivery(spark, data_dir, "late_readings"))
