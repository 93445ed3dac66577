"""Grid rows whose features are unusually high for their run and robot.

A feature's limit is its median plus ``spread`` times the median distance from
it, which a few collisions cannot move. Both medians are exact and come
from histograms (``ranks.py``), so a long series never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgrid.operators.ranks import kth_from_histogram

SERIES = ["run_uuid", "robot_id"]
GROUP = [*SERIES, "feature"]


def _bucket(value: Column) -> Column:
    """Coarse buckets a thousandth wide relative to the value; values are not negative."""
    return F.when(value > 0, F.floor(F.log(value) * 1000)).otherwise(F.lit(-(1 << 40)))


def medians(values: DataFrame, name: str, keys: list[str] = GROUP) -> DataFrame:
    """The exact median of ``value`` per group; of an even count, the middle two's mean."""
    hist = values.groupBy(*keys, F.col("value").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    middle = kth_from_histogram(hist, keys, {"low": lambda n: F.floor((n + 1) / 2), "high": lambda n: F.floor(n / 2) + 1}, _bucket)
    low, high = F.min("_v"), F.max("_v")
    return middle.groupBy(*keys).agg((low + (high - low) / 2).alias(name))


def limits(rows: DataFrame, features: tuple[str, ...], spread: float = 5.0) -> DataFrame:
    """Per series the limit of each feature, ``<feature>_limit``, from its finite values. ``rows`` is read several times."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features]))
    values = rows.select(*SERIES, each.alias("_f")).select(*SERIES, "_f.*").where(F.col("value") < float("inf"))
    middle = medians(values, "middle").checkpoint(eager=True)  # a row per series and feature
    distances = values.join(middle, GROUP).select(*GROUP, F.abs(F.col("value") - F.col("middle")).alias("value"))
    return middle.join(medians(distances, "distance"), GROUP).groupBy(*SERIES).agg(*[
        F.max(F.when(F.col("feature") == c, F.col("middle") + spread * F.col("distance"))).alias(f"{c}_limit") for c in features])


def high_rows(rows: DataFrame, features: tuple[str, ...], spread: float = 5.0) -> DataFrame:
    """The rows with a feature above its series' limit, with limits and a flag per feature.

    Only finite values count towards a limit. Null and NaN are never high, positive infinity
    always is. ``rows`` is read several times and should be checkpointed.
    """
    def high(c: str) -> Column:
        above = (F.col(c) == float("inf")) | (F.col(c) > F.col(f"{c}_limit"))
        return F.coalesce(~F.isnan(c) & above, F.lit(False)).alias(f"{c}_high")

    flagged = rows.join(limits(rows, features, spread), SERIES, "left").select(
        *rows.columns, *[f"{c}_limit" for c in features], *[high(c) for c in features])
    return flagged.where(" OR ".join(f"{c}_high" for c in features))
