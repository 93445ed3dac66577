"""Runs compared with earlier ones of their program, on made-up statistics."""

import math
from datetime import datetime, timedelta

from cellgrid.operators.usage import program_drift


def test_a_distance_that_is_not_a_number_stays_one(spark):
    day = lambda n: datetime(2026, 3, n)
    rows = [(1, 1, day(1), day(2), 4.0), (2, 1, day(3), day(4), math.nan), (3, 1, day(5), day(6), None), (4, 1, day(7), day(8), 8.0)]
    statistics = spark.createDataFrame(rows, "run_uuid long, robot_id long, start_time timestamp, stop_time timestamp, total_distance double")
    runs = spark.createDataFrame([(i, "weld") for i in range(1, 5)], "run_uuid long, program string")
    found = {r.run_uuid: r for r in program_drift(statistics, runs).collect()}
    assert math.isnan(found[2].total_distance) and math.isnan(found[2].distance_ratio)
    assert found[3].total_distance is None and found[3].distance_ratio is None
    assert found[4].distance_ratio == 2.0 and found[4].earlier_runs == 3
    assert found[4].total_runtime == timedelta(days=1)
