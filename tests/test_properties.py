"""Laws that hold for any input: order and partitioning independence, row accounting, metric bounds."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellgrid.operators import cleaning, motion
from cellgrid.operators.resample import resample_pivot
from cellgrid.sources.readings import scan_readings

RAW = "time string, run_uuid double, field string, robot_id long, value double, sensorType string"
T0 = datetime(2026, 3, 2)

# Made-up raw readings for the test, including deliberately broken values.
reading = st.tuples(
    st.one_of(st.integers(0, 400_000).map(lambda us: (T0 + timedelta(microseconds=us)).isoformat() + "Z"),
              st.sampled_from(["NaT", "", "2026-02-30T10:00:00Z"]), st.none()),
    st.one_of(st.sampled_from([1024.0, 2048.0, 1.2e19]), st.none()),
    st.one_of(st.sampled_from(["x", "y", "z", "fx", " FY ", "fz", "temp"]), st.none()),
    st.one_of(st.sampled_from([1, 2, 3]), st.none()),
    st.one_of(st.floats(-100, 100), st.sampled_from([float("nan"), float("inf")]), st.none()),
    st.one_of(st.sampled_from(["Encoder", " Load  Cell "]), st.none()),
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=60), st.randoms())
def test_statistics_ignore_row_order_and_partitioning(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = spark.createDataFrame(rows, RAW).repartition(1)
    b = spark.createDataFrame(shuffled, RAW).repartition(5)
    stats = [motion.run_statistics(resample_pivot(cleaning.clean_readings(scan_readings(df)))) for df in (a, b)]
    assert _sorted(stats[0]) == _sorted(stats[1])


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=60))
def test_quarantined_plus_clean_equals_input(spark, rows):
    raw = spark.createDataFrame(rows, RAW)
    clean = cleaning.clean_readings(scan_readings(raw)).count()
    assert cleaning.quarantine(raw).count() + clean == len(rows)
    audit = cleaning.reject_audit(scan_readings(raw)).first()
    assert audit.input_rows == audit.rejected_total + audit.clean_rows == len(rows)
    assert audit.clean_rows == clean


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=60))
def test_euclidean_never_exceeds_manhattan(spark, rows):
    grid = resample_pivot(cleaning.clean_readings(scan_readings(spark.createDataFrame(rows, RAW))))
    man = {(r.run_uuid, r.robot_id): r.total_distance for r in motion.run_statistics(grid).collect()}
    euc = {(r.run_uuid, r.robot_id): r.total_distance for r in motion.run_statistics(grid, metric="euclidean").collect()}
    assert man.keys() == euc.keys()
    for k, d in euc.items():
        assert (d is None) == (man[k] is None)
        assert d is None or d <= man[k] + 1e-9 or d != d
