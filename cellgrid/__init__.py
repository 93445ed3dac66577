"""cellgrid: Spark jobs for robot-cell sensor telemetry.

Raw long-format readings (one value of one channel of one robot in one run at
one instant) are validated, cleaned, resampled onto a fixed time grid, turned
into motion features (velocity, acceleration, force and their magnitudes),
lined up robot by robot, summarised per run, and stored as run-partitioned
Parquet tables that can be queried with SQL.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so it composes with ``DataFrame.transform`` and Catalyst
plans the whole chain at once.
"""

from cellgrid.config import TelemetryConfig, DEFAULT_CONFIG

__all__ = ["TelemetryConfig", "DEFAULT_CONFIG"]
