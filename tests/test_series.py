"""Chunked neighbour lookups and histogram ranks equal brute force on random series."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cellgrid.operators.ranks import kth_values
from cellgrid.operators.series import with_bridged_neighbours, with_neighbours


def _series(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        t += rnd.choice([1, 2, 3, 50, 400])      # long gaps leave whole chunks empty
        key = rnd.choice([1, 2, 3])
        val = None if rnd.random() < 0.3 else rnd.uniform(-5, 5)
        rows.append((key, t * 10 + key, val))
    return spark.createDataFrame(rows, "k long, o long, v double")


def test_neighbours_match_plain_window(spark):
    df = _series(spark)
    w = Window.partitionBy("k").orderBy("o")
    brute = df.select("k", "o", "v", F.lag("o").over(w).alias("prev_o"), F.lead("o").over(w).alias("next_o"),
                      F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"))
    for chunk in (7, 100, 10_000_000):
        got = with_neighbours(df, ["k"], "o", ["v"], chunk).select(*brute.columns)
        assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_bridged_neighbours_match_brute_force(spark):
    df = _series(spark)
    rows = sorted(df.collect(), key=lambda r: (r.k, r.o))
    expected = {}
    for r in rows:
        same = [s for s in rows if s.k == r.k and s.v is not None]
        before = [s for s in same if s.o < r.o]
        after = [s for s in same if s.o > r.o]
        expected[(r.k, r.o)] = ((before[-1].o, before[-1].v) if before else None,
                                (after[0].o, after[0].v) if after else None)
    for chunk in (5, 300):
        got = with_bridged_neighbours(df, ["k"], "o", ["v"], chunk).collect()
        assert len(got) == len(rows)
        for r in got:
            p = (r.prev_v.t, r.prev_v.v) if r.prev_v else None
            n = (r.next_v.t, r.next_v.v) if r.next_v else None
            assert (p, n) == expected[(r.k, r.o)]


def test_kth_values_match_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([rnd.randint(0, 50), rnd.randint(0, 5000)]))
            for _ in range(700)]
    rows += [("c", None), ("d", 42)]
    df = spark.createDataFrame(rows, "g string, v long")
    ranks = {"p90": lambda n: F.ceil(F.lit(0.9) * n), "first": lambda n: F.lit(1), "last": lambda n: n}
    got = {(r.g, r.rank_name): r.v for r in kth_values(df, ["g"], "v", ranks, 100).collect()}
    for g in ("a", "b", None, "d"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        k90 = -(-9 * n // 10)
        assert got[(g, "p90")] == vals[k90 - 1]
        assert got[(g, "first")] == vals[0] and got[(g, "last")] == vals[-1]
    assert not any(k[0] == "c" for k in got)
