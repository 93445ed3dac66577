"""Sharding: contiguous shards of near-equal bytes with equal texts kept together.

Texts are ordered by a hash and gathered into at most ``2 ** bits`` atomic
groups; equal texts always share a group. Over the ordered group sizes the
smallest shard capacity that still fits into the wanted number of shards is
found by binary search, each candidate being checked by filling shards
greedily. The groups are then cut within that capacity, as close to the even
boundaries as it allows. The search works on group totals, whose number is
fixed, so its cost does not grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgrid.llm.common import let


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """How many shards greedy filling takes at a capacity no group exceeds."""
    def add(a, x):
        full = a["used"] + x > capacity
        return F.struct(F.when(full, x).otherwise(a["used"] + x).alias("used"),
                        F.when(full, a["shards"] + 1).otherwise(a["shards"]).alias("shards"))
    start = F.struct(F.lit(0).cast("long").alias("used"), F.lit(1).alias("shards"))
    return F.aggregate(sizes, start, add, lambda a: a["shards"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The smallest capacity at which ``sizes``, in order, fill at most ``shards`` shards."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)
    even = F.ceil(total / shards)
    bounds = F.struct(F.greatest(F.array_max(sizes), even).alias("low"),
                      (F.array_max(sizes) + even).alias("high"))

    def halve(b, _):
        middle = F.floor((b["low"] + b["high"]) / 2).cast("long")
        step = let(_shards_needed(sizes, middle) <= shards, lambda fits: F.struct(
            F.when(fits, b["low"]).otherwise(middle + 1).alias("low"),
            F.when(fits, middle).otherwise(b["high"]).alias("high")))
        return F.when(b["low"] < b["high"], step).otherwise(b)

    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), bounds, halve, lambda b: b["high"])


def cut_points(sizes: Column, capacity: Column, shards: int) -> Column:
    """The first position (from 0) of every shard after the first.

    Filling from the end gives the earliest place each cut may have with the
    rest still fitting. Going forward, a shard is closed when the next group
    would overfill it, or from that earliest place on once it has reached its
    even share.
    """
    n = F.size(sizes)
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)

    def back(a, x):
        full = a["used"] + x > capacity
        return F.struct(F.when(full, x).otherwise(a["used"] + x).alias("used"),
                        (a["left"] - 1).alias("left"),
                        F.when(full, F.concat(a["starts"], F.array(a["left"]))).otherwise(a["starts"]).alias("starts"))
    none = F.array().cast("array<int>")
    from_end = F.aggregate(F.reverse(sizes),
                           F.struct(F.lit(0).cast("long").alias("used"), n.alias("left"), none.alias("starts")),
                           back, lambda a: a["starts"])

    def forward(earliest, total):
        def add(a, x):
            k = F.size(a["cuts"]) + 1  # the cut that would come next
            spare = shards - k - F.size(earliest)  # shards the backward filling left over at the front
            first = F.when(spare >= 0, 0).otherwise(F.get(earliest, shards - 1 - k))
            even = (a["before"] + x / 2) * shards > total * k
            cut = (k < shards) & (a["used"] > 0) & (
                (a["used"] + x > capacity) | (even & (a["at"] >= first)))
            return F.struct(F.when(cut, x).otherwise(a["used"] + x).alias("used"),
                            (a["before"] + x).alias("before"), (a["at"] + 1).alias("at"),
                            F.when(cut, F.concat(a["cuts"], F.array(a["at"]))).otherwise(a["cuts"]).alias("cuts"))
        zero = F.lit(0).cast("long")
        return F.aggregate(sizes, F.struct(zero.alias("used"), zero.alias("before"), F.lit(0).alias("at"),
                                           none.alias("cuts")), add, lambda a: a["cuts"])
    return let(from_end, lambda earliest: let(total, lambda t: forward(earliest, t)))


def shard_by_size(df: DataFrame, size: str, key: str, shards: int, bits: int = 14) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) to every row.

    ``key`` is a 64-bit hash column that equal texts share, ``size`` a long.
    Rows with equal keys get the same shard, also where one key holds a large
    part of all bytes (its shard is then as large as that key). An empty
    table stays empty. ``df`` is read twice and should be a stored table; a
    column named ``shard`` is replaced.
    """
    rows = df.drop("shard").withColumn("_group", F.shiftrightunsigned(F.col(key), 64 - bits).cast("int"))
    groups = rows.groupBy("_group").agg(F.sum(size).alias("_bytes"))
    # One row: at most 2 ** bits groups, whatever the input.
    ordered = groups.agg(F.sort_array(F.collect_list(F.struct("_group", "_bytes"))).alias("_groups"))
    sized = ordered.withColumn("_cuts", let(
        F.col("_groups._bytes"),
        lambda sizes: let(smallest_capacity(sizes, shards), lambda c: cut_points(sizes, c, shards))))
    placed = (sized.select("_cuts", F.posexplode("_groups").alias("_at", "_g"))
              .select(F.col("_g._group").alias("_group"),
                      F.size(F.filter("_cuts", lambda c: c <= F.col("_at"))).alias("shard")))
    return rows.join(F.broadcast(placed), "_group").drop("_group")
