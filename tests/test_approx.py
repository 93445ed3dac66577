"""Approximate cadence percentiles stay within their rank tolerance of the exact ones."""

import math
from collections import defaultdict
from datetime import timedelta

from cellgrid.plans import profiling
from cellgrid.plans import reference_sql as sql
from tests.conftest import duck


def test_approximate_p90_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    gaps = defaultdict(list)
    for run, field, robot, _, gap in duck(data_dir).execute(sql.SAMPLE_GAPS_SQL).fetchall():
        gaps[(run, field, robot)].append(gap)
    approx = {(r.run_uuid, r.field, r.robot_id): r.p90_gap
              for r in profiling.cadence_percentile(spark, data_dir).collect()}
    assert approx.keys() == gaps.keys()
    for key, values in gaps.items():
        ordered = sorted(g for g in values if g is not None)
        if not ordered:
            assert approx[key] is None
            continue
        n = len(ordered)
        k = math.ceil(0.9 * n)
        tol = math.ceil(0.001 * n)
        allowed = set(ordered[max(k - tol, 1) - 1:min(k + tol, n)])
        assert approx[key] in allowed, key
    rec = profiling.cadence_recommendation(spark, data_dir).first().recommended_interval
    assert rec == max(v for v in approx.values() if v is not None)
    assert isinstance(rec, timedelta)
