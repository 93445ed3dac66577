"""Velocity and acceleration from all grid rows around a row, not just its two neighbours.

A parabola is fitted to each position channel over a short stretch of time. Its slope and
bend in the middle are the rates. Missing values and jitter matter less than in differences
of neighbouring rows, and gaps need no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgrid.config import DEFAULT_CONFIG, POSITION_CHANNELS, TelemetryConfig
from cellgrid.functions.columns import is_finite, let, norm3

SERIES = ["run_uuid", "robot_id"]


def _fit(near: Column, c: str, at: Column, least: int) -> Column:
    """Slope and bend at ``at`` of the parabola through channel ``c`` of the rows ``near``; null with too few values.

    Times count from their mean and values from the first one. The parabola is a straight line plus
    a bend that has nothing in common with it, so both are found by plain sums.
    """
    zero = F.lit(0.0)
    points = F.transform(F.filter(near, lambda p: is_finite(p[c])),
                         lambda p: F.struct(((p["us"] - at) / F.lit(1000.0)).alias("t"), p[c].alias("v")))

    def solved(points: Column) -> Column:
        n = F.size(points)
        mean = F.aggregate(points, zero, lambda s, p: s + p["t"]) / n

        def centred(mean: Column) -> Column:
            around = F.transform(points, lambda p: F.struct((p["t"] - mean).alias("w"), (p["v"] - points[0]["v"]).alias("v")))
            names = ("w2", "w3", "w4", "v", "wv", "w2v")
            terms = lambda p: (p["w"] * p["w"], p["w"] * p["w"] * p["w"], p["w"] * p["w"] * p["w"] * p["w"],
                               p["v"], p["w"] * p["v"], p["w"] * p["w"] * p["v"])
            sums = F.aggregate(around, F.struct(*[zero.alias(x) for x in names]),
                               lambda s, p: F.struct(*[(s[x] + term).alias(x) for x, term in zip(names, terms(p))]))

            def rates(s: Column) -> Column:
                skew = s["w3"] / s["w2"]
                bend = ((s["w2v"] - skew * s["wv"] - s["w2"] / n * s["v"])
                        / (s["w4"] - skew * s["w3"] - s["w2"] * s["w2"] / n))
                return let(bend, lambda b: F.struct((s["wv"] / s["w2"] - b * (2 * mean + skew)).alias("slope"), (2 * b).alias("bend")))
            return let(sums, rates)
        return F.when(n >= least, let(mean, centred))
    return let(points, solved)


def wide_window_derivatives(grid: DataFrame, config: TelemetryConfig = DEFAULT_CONFIG, reach_us: int = 50_000,
                            least: int = 5) -> DataFrame:
    """Per grid row: ``vx vy vz ax ay az`` per millisecond and their magnitudes ``v`` and ``a``.

    The fit takes the finite values of all rows of the series at most ``reach_us`` away, the row itself
    included; with fewer than ``least`` there is no rate. Series are cut into chunks, and rows near a
    chunk's edge are also sent to the chunk beyond it, so no series meets in one task.
    """
    us, chunk = F.unix_micros("time"), config.chunk_us
    of = lambda at: F.floor(at / F.lit(chunk))
    rows = grid.select(*SERIES, "time", us.alias("us"), *POSITION_CHANNELS, F.explode(F.sequence(of(us - reach_us), of(us + reach_us))).alias("_chunk"))
    around = Window.partitionBy(*SERIES, "_chunk").orderBy("us").rangeBetween(-reach_us, reach_us)
    near = rows.withColumn("_near", F.collect_list(F.struct("us", *POSITION_CHANNELS)).over(around)).where(F.col("_chunk") == of(F.col("us")))
    fitted = near.select(*SERIES, "time", *[_fit(F.col("_near"), c, F.col("us"), least).alias(c) for c in POSITION_CHANNELS])
    rates = fitted.select(*SERIES, "time", *[F.col(c)[part].alias(f"{name}{c}") for name, part in (("v", "slope"), ("a", "bend")) for c in POSITION_CHANNELS])
    return rates.withColumns({name: norm3(*[F.col(f"{name}{c}") for c in POSITION_CHANNELS]) for name in ("v", "a")})
