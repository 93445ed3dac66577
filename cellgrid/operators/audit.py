"""Reporting a reject audit once the action consuming the cleaned rows finishes."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, TelemetryConfig
from cellgrid.operators.cleaning import clean_readings, warn_rejects


def clean_with_warning(scanned: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG,
                       where: str = "readings") -> tuple[DataFrame, Observation]:
    """``clean_readings`` whose reject counts are logged (a warning when any)
    as soon as an action has consumed the rows.

    The counts are gathered in the same pass as the action itself, so the
    audit reads no data twice; a daemon thread waits for them and logs.
    """
    audit = Observation(f"reject_audit_{where}")
    clean = clean_readings(scanned, config, audit)
    threading.Thread(target=lambda: warn_rejects(audit.get, where), daemon=True).start()
    return clean, audit


def warn_when_consumed(audit: DataFrame, where: str = "readings") -> DataFrame:
    """An audit row that logs its reject warning when an action reads it."""
    seen = Observation(f"reject_report_{where}")
    out = audit.observe(seen, *[F.sum(c).alias(c) for c in audit.columns])
    threading.Thread(target=lambda: warn_rejects(seen.get, where), daemon=True).start()
    return out
