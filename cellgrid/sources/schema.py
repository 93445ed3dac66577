"""Checking a table's schema against a contract.

The check compares metadata only (no data is read). Problems are grouped in
classes checked in order -- missing columns, then types, then (optionally)
nullability -- and only the first failing class is reported, naming every
column in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellgrid.config import READINGS_CONTRACT

FINDINGS_SCHEMA = "table_name string, stage string, problem string, column_name string"


def schema_findings(schema: T.StructType, contract: T.StructType = READINGS_CONTRACT,
                    check_nullable: bool = False) -> list[tuple[str, str]]:
    """``(problem, column)`` pairs of the first failing class, in contract order."""
    actual = {f.name: f for f in schema.fields}
    missing = [f.name for f in contract.fields if f.name not in actual]
    if missing:
        return [("missing", c) for c in missing]
    mistyped = [f.name for f in contract.fields if actual[f.name].dataType != f.dataType]
    if mistyped:
        return [("type", c) for c in mistyped]
    if check_nullable:
        loose = [f.name for f in contract.fields if not f.nullable and actual[f.name].nullable]
        if loose:
            return [("nullable", c) for c in loose]
    return []


def validate_schema(df: DataFrame, contract: T.StructType = READINGS_CONTRACT,
                    check_nullable: bool = False) -> DataFrame:
    """Raise ``ValueError`` naming the failing columns; return ``df`` when it conforms.

    Extra columns are allowed.
    """
    findings = schema_findings(df.schema, contract, check_nullable)
    if findings:
        problem = findings[0][0]
        cols = ", ".join(c for _, c in findings)
        raise ValueError(f"{problem} columns against the contract: {cols}")
    return df


def findings_frame(spark: SparkSession, rows: list[tuple[str, str, str, str]]) -> DataFrame:
    """Schema findings as a DataFrame (one row per failing column)."""
    return spark.createDataFrame(rows, FINDINGS_SCHEMA)
