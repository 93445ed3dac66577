"""Mixing sources to target weights by entropy balancing.

Of all document rates that bring every source to its target number of words,
the one closest (in entropy) to taking each document once is an exponential
tilt by document size: ``rate = min(cap, exp(tilt * size / mean size))``. The
tilt of each source solves a convex dual problem. Newton steps find it, each a
distributed aggregation over the counts of equal sizes. Rates are then rounded
into whole copies, sizes from large to small, each size making up for what
the larger ones were off, so a source misses its target by less than its
smallest documents.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgrid.llm.common import numbered, stored

CAP = 3  # times a document may be taken
CLOSE = 1e-6  # share by which a source's expected words may miss the target
STEPS = 60


def weighted_targets(sizes: DataFrame, weight: Column, cap: int = CAP) -> DataFrame:
    """``source``, ``source_size``, ``target``: all words shared out by weight.

    ``sizes`` has a row per source (``source``, ``source_size``), and so do the windows here. A
    target stops at ``cap`` times its source's size; the excess is shared out
    again by weight. That is the water level ``level * weight`` under each
    source's cap: sources are capped in the order of ``cap * size / weight``
    until the level of the others lies below the next one's.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("full", "source")
    rest = (sizes.withColumn("weight", weight).withColumn("full", cap * F.col("source_size") / F.col("weight"))
            .withColumn("capped", F.coalesce(F.sum("source_size").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * cap)
            .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.sum("source_size").over(everything) - F.col("capped")) / F.col("open")))
    level = F.min(F.when(F.col("level") <= F.col("full") * (1 + 1e-12), F.struct("full", "level"))).over(everything)["level"]
    return rest.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("level") * F.col("weight"), F.lit(cap) * F.col("source_size")).cast("double").alias("target"))


def cyclic_weights(cycle: int = 3) -> Column:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    return (F.row_number().over(order) - 1) % cycle + 1


def balanced_tilts(counts: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """Per source the ``tilt`` and ``mean`` size that meet its target.

    ``counts`` has the number ``n`` of documents per ``source`` and ``size`` (above 0). Newton steps on
    the logarithm of the expected words; one that leaves the bracket is replaced by halving it.
    """
    same = F.col("source").eqNullSafe(F.col("of"))
    start = (counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("all"), F.min("size").alias("least"),
                                          (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
             .join(targets.select(F.col("source").alias("of"), "target"), same)
             .withColumn("ratio", F.greatest(F.col("target") / F.col("all"), F.lit(1e-12))))
    reach = F.col("mean") / F.col("least")
    state = stored(start.select(
        "of", "target", "mean", F.lit(0.0).alias("tilt"), F.least(F.log("ratio") * reach, F.lit(0.0)).alias("low"),
        F.lit(math.log(cap)).alias("log_cap"), (math.log(cap) * reach).alias("high")), "tilts")
    for _ in range(STEPS):
        power = F.col("tilt") * F.col("size") / F.col("mean")
        words = F.col("n") * F.col("size") * F.exp(F.least(power, F.col("log_cap")))
        slope = F.when(power < F.col("log_cap"), words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = (counts.join(state, same)
                .groupBy("of", "target", "mean", "tilt", "low", "high", "log_cap")
                .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")))
        over = F.col("words") > F.col("target")
        bracket = (sums.withColumn("miss", F.abs(F.col("words") / F.greatest("target", F.lit(1e-9)) - 1))
                   .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt")))
                   .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high"))))
        newton = F.col("tilt") - F.log(F.col("words") / F.greatest("target", F.lit(1e-9))) * F.col("words") / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        step = F.when(F.col("miss") < CLOSE, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(bracket.select("of", "target", "mean", step.alias("tilt"), "low", "log_cap", "high", "miss"), "tilts")
        if (state.agg(F.max(F.when(F.col("high") - F.col("low") > 1e-12, F.col("miss")))).first()[0] or 0) < CLOSE:
            break
    return state.select(F.col("of").alias("source"), "mean", "tilt")


def _rounded(cap: int):
    def copies(sizes: pd.DataFrame) -> pd.DataFrame:
        """Whole copies for the documents of each size of one source; a row per distinct size."""
        sizes = sizes.sort_values("size", ascending=False)
        owed, taken = 0.0, []
        for size, n, rate in zip(sizes["size"], sizes["n"], sizes["rate"]):
            owed += n * rate * size
            k = min(max(round(owed / size), 0), cap * n)
            owed -= k * size
            taken.append(k)
        return sizes.assign(copies=taken)[["source", "size", "n", "copies"]]
    return copies


def document_copies(docs: DataFrame, targets: DataFrame, cap: int = CAP) -> DataFrame:
    """Adds ``copies`` to every row of ``docs`` (``source``, ``size`` and columns that order them).

    Rows without words are not taken. Of the documents of one source and size, which differ in
    nothing the balance sees, a hash picks those that get a copy more. ``docs``
    should be a stored table.
    """
    counts = stored(docs.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "counts")
    tilts = balanced_tilts(counts, targets, cap).withColumnRenamed("source", "of")
    rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.log(F.lit(float(cap)))))
    rated = counts.join(tilts, F.col("source").eqNullSafe(F.col("of"))).select("source", "size", "n", rate.alias("rate"))
    kind = docs.schema["source"].dataType.simpleString()
    plan = rated.groupBy("source").applyInPandas(_rounded(cap), f"source {kind}, size long, n long, copies long")
    plan = plan.select(F.col("source").alias("_s"), F.col("size").alias("_z"), "n", "copies")
    order = [c for c in docs.columns if c not in ("source", "size")]
    ranked = numbered(docs, ["source", "size"], order, "_at")
    share = F.floor(F.col("copies") / F.col("n")) + (F.col("_at") < F.col("copies") % F.col("n")).cast("int")
    return (ranked.join(plan, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")), "left")
            .select(*docs.columns, F.coalesce(share, F.lit(0)).cast("long").alias("copies")))
