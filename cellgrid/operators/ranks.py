"""Exact order statistics per group without sending a group to one task.

Spark's exact percentile aggregates keep every distinct value of a group in
one task's memory. Here the k-th smallest value of each group is found in two
passes over histograms instead:

1. a histogram of distinct (group, value) counts -- hash-partitioned on the
   value too, so a huge group is spread across reducers, with map-side
   combining;
2. a coarse histogram over fixed-width buckets of the value; a running count
   per group (one row per non-empty bucket) finds the bucket holding rank k;
3. the fine histogram rows of just that bucket (at most ``width`` distinct
   values) are ranked to pick the exact value.

Ranks are 1-based; each requested rank is an expression of the group size n.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct (group, value) pairs with their counts: ``keys``, ``_v``, ``_c``.

    Null values are kept as their own row, so groups without any value still
    appear. Far smaller than the observations when values repeat, and the
    right thing to checkpoint when several ranks or reports are taken.
    """
    obs = df.select(*keys, F.col(value).cast("long").alias("_v"))
    return obs.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))


def kth_values(df: DataFrame, keys: list[str], value: str,
               ranks: dict[str, Callable[[Column], Column]], width: int) -> DataFrame:
    """One row per group and requested rank name: ``keys``, ``rank_name``, ``value``.

    ``df`` holds one row per observation (null values are ignored). Group
    keys may be null; nulls form their own groups. ``width`` is the coarse
    bucket width in units of ``value`` (a long).
    """
    picked = kth_from_histogram(value_histogram(df, keys, value), keys, ranks, width)
    return picked.withColumnRenamed("_v", value)


def kth_from_histogram(hist: DataFrame, keys: list[str],
                       ranks: dict[str, Callable[[Column], Column]],
                       width: int | Callable[[Column], Column]) -> DataFrame:
    """``kth_values`` over a ``value_histogram``: ``keys``, ``rank_name``, ``_v``.

    For values that are not whole numbers, ``width`` is a function that gives a
    value's coarse bucket and never falls as the value rises.
    """
    bucket = width if callable(width) else lambda v: v - F.pmod(v, F.lit(width).cast("long"))
    fine = hist.where(F.col("_v").isNotNull())
    fine = fine.withColumn("_b", bucket(F.col("_v")))
    return kth_from_buckets(fine, fine.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc")), keys, ranks)


def kth_from_buckets(fine: DataFrame, coarse: DataFrame, keys: list[str],
                     ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """``kth_from_histogram`` with the bucket counts given: ``keys``, ``rank_name``, ``_v``.

    ``fine`` has ``keys``, bucket ``_b``, value ``_v`` and count ``_c``; a value may have several rows.
    ``coarse`` has the sum of counts ``_bc`` of every bucket. Only buckets that hold a rank are read from ``fine``.
    """
    wg = Window.partitionBy(*keys)
    upto = F.sum("_bc").over(wg.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    coarse = coarse.select(*keys, "_b", "_bc", upto.alias("_upto"), F.sum("_bc").over(wg).alias("_n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), fn(F.col("_n")).cast("long").alias("k"))
                       for name, fn in ranks.items()])
    targets = (coarse.select(*keys, "_b", (F.col("_upto") - F.col("_bc")).alias("_before"), "_upto", F.explode(wanted).alias("_r"))
               .where((F.col("_r.k") > F.col("_before")) & (F.col("_r.k") <= F.col("_upto")))
               .select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col("_b").alias("_tb"),
                       F.col("_r.name").alias("rank_name"), (F.col("_r.k") - F.col("_before")).alias("_k")))
    cond = fine["_b"] == targets["_tb"]
    for k in keys:
        cond = cond & fine[k].eqNullSafe(targets[f"_t_{k}"])
    # One row per rank and value of its bucket, however many rows have the value.
    held = fine.join(targets, cond).groupBy(*keys, "rank_name", "_k", "_v").agg(F.sum("_c").alias("_c"))
    order = Window.partitionBy(*keys, "rank_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return (held.withColumn("_upto", F.sum("_c").over(order))
            .where((F.col("_k") <= F.col("_upto")) & (F.col("_k") > F.col("_upto") - F.col("_c")))
            .select(*keys, "rank_name", "_v"))
