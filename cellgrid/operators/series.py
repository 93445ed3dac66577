"""Neighbour lookups along a series without putting a series in one task.

A window partitioned by series alone sends a whole series to one task; a
soak-test run can hold a large share of all rows, and that task would then
sort and scan it alone. Here each series is cut into fixed time chunks and
windowed per chunk. The rows a chunk needs from its neighbours -- the last
row before it and the first row after it -- are found from a small per-chunk
summary and added to the chunk as marked helper rows, which are dropped after
the window. Gaps between chunks may be any length, so the helper rows come
from the nearest non-empty chunk, never from a fixed time overlap.

Work per task is bounded by the chunk length, whatever the series length.
The input is read twice (rows and chunk summaries), so pass a checkpointed or
stored DataFrame when it is expensive to recompute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"
_HELPER = "_helper"


def _chunked(df: DataFrame, order_us: str, chunk_us: int) -> DataFrame:
    o = F.col(order_us)
    start = o - F.pmod(o, F.lit(chunk_us).cast("long"))
    return df.withColumn(_CHUNK, (start / F.lit(chunk_us)).cast("long"))


def with_neighbours(df: DataFrame, keys: list[str], order_us: str, cols: list[str],
                    chunk_us: int, prev: bool = True, nxt: bool = True,
                    cluster_keys: list[str] | None = None) -> DataFrame:
    """Add ``prev_<c>``/``next_<c>`` (and ``prev_<order>``/``next_<order>``) columns.

    ``prev`` and ``next`` are the previous and next existing rows of the same
    ``keys`` in ``order_us`` order (a long, e.g. epoch microseconds). The first
    row of a series has null ``prev_*`` values and the last null ``next_*``.
    Rows tied on ``order_us`` are ordered arbitrarily among themselves.

    With ``cluster_keys`` (a subset of ``keys``), rows are hash-partitioned by
    those keys and the chunk instead of by all keys and the chunk, and the
    output keeps the ``_chunk`` column: a later aggregation grouped by
    ``cluster_keys``, ``_chunk`` and anything finer then needs no shuffle.
    """
    carried = [order_us, *[c for c in cols if c != order_us]]
    chunked = _chunked(df, order_us, chunk_us)
    row = F.struct(*[F.col(c) for c in carried])

    # One row per non-empty chunk: its first and last row (small).
    bounds = chunked.groupBy(*keys, _CHUNK).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    helpers = []
    if prev:
        helpers.append(F.lag("_last").over(wc).alias("_before"))
    if nxt:
        helpers.append(F.lead("_first").over(wc).alias("_after"))
    around = bounds.select(*keys, _CHUNK, *helpers)
    ghost = (around.select(*keys, _CHUNK,
                           F.explode(F.array(*[F.col(h) for h in around.columns[len(keys) + 1:]])).alias("_g"))
             .where(F.col("_g").isNotNull())
             .select(*keys, _CHUNK, *[F.col("_g").getField(c).alias(c) for c in carried],
                     F.lit(True).alias(_HELPER)))
    base = chunked.withColumn(_HELPER, F.lit(False))
    extra = [c for c in base.columns if c not in ghost.columns]
    ghost = ghost.select(*ghost.columns, *[F.lit(None).cast(dict(base.dtypes)[c]).alias(c) for c in extra])
    both = base.unionByName(ghost)

    if cluster_keys:
        both = both.repartition(*cluster_keys, _CHUNK)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(order_us)
    new: dict[str, Column] = {}
    for c in carried:
        if prev:
            new[f"prev_{c}"] = F.lag(c).over(w)
        if nxt:
            new[f"next_{c}"] = F.lead(c).over(w)
    out = both.withColumns(new).where(~F.col(_HELPER))
    return out.drop(_HELPER) if cluster_keys else out.drop(_HELPER, _CHUNK)


def with_bridged_neighbours(df: DataFrame, keys: list[str], order_us: str, cols: list[str],
                            chunk_us: int) -> DataFrame:
    """For each ``c`` add ``prev_<c>``/``next_<c>``: structs ``(t, v)`` of the nearest
    strictly earlier / later row of the series where ``c`` is not null.

    Order values must be unique within a series. The nearest such row may lie
    any number of chunks away; the per-chunk summary carries, for each column,
    the last non-null value before the chunk and the first after it.
    """
    chunked = _chunked(df, order_us, chunk_us)
    t = F.col(order_us)
    point = {c: F.when(F.col(c).isNotNull(), F.struct(t.alias("t"), F.col(c).alias("v"))) for c in cols}

    summary = chunked.groupBy(*keys, _CHUNK).agg(
        *[F.min(point[c]).alias(f"_first_{c}") for c in cols],
        *[F.max(point[c]).alias(f"_last_{c}") for c in cols])
    wc = Window.partitionBy(*keys).orderBy(_CHUNK)
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(_CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, _CHUNK,
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_before_{c}") for c in cols],
        *[F.last(f"_first_{c}", ignorenulls=True).over(after).alias(f"_after_{c}") for c in cols])

    # Two helper rows per chunk: one sorting before every real row, one after.
    lo = F.col(_CHUNK) * F.lit(chunk_us) - 1
    hi = (F.col(_CHUNK) + 1) * F.lit(chunk_us)
    helper_before = carry.select(*keys, _CHUNK, lo.cast("long").alias(order_us),
                                 *[F.col(f"_before_{c}").alias(f"_p_{c}") for c in cols])
    helper_after = carry.select(*keys, _CHUNK, hi.cast("long").alias(order_us),
                                *[F.col(f"_after_{c}").alias(f"_p_{c}") for c in cols])
    helpers = helper_before.unionByName(helper_after).withColumn(_HELPER, F.lit(True))

    base = chunked.select(*chunked.columns, *[point[c].alias(f"_p_{c}") for c in cols],
                          F.lit(False).alias(_HELPER))
    extra = [c for c in base.columns if c not in helpers.columns]
    types = dict(base.dtypes)
    helpers = helpers.select(*helpers.columns, *[F.lit(None).cast(types[c]).alias(c) for c in extra])
    both = base.unionByName(helpers)

    fwd = Window.partitionBy(*keys, _CHUNK).orderBy(order_us).rowsBetween(Window.unboundedPreceding, -1)
    bwd = Window.partitionBy(*keys, _CHUNK).orderBy(F.col(order_us).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    new = {}
    for c in cols:
        new[f"prev_{c}"] = F.last(f"_p_{c}", ignorenulls=True).over(fwd)
        new[f"next_{c}"] = F.last(f"_p_{c}", ignorenulls=True).over(bwd)
    out = both.withColumns(new).where(~F.col(_HELPER))
    return out.drop(_HELPER, _CHUNK, *[f"_p_{c}" for c in cols])
