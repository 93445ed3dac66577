"""Scanning and cleaning on small hand-built rows, odd rows included."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgrid.functions.columns import exact_long, normalize_text, parse_instant
from cellgrid.operators import cleaning
from cellgrid.sources.readings import normalize_column_names, scan_readings
from cellgrid.sources.schema import validate_schema


def test_parse_instant_forms_and_garbage(spark):
    # Made-up time texts for the test, valid and deliberately broken.
    texts = ["2026-03-02T14:32:55.941983Z", "2026-03-02 14:32:55.941983", "2026-03-02T14:32:55.941983+00:00",
             "2026-03-02T14:32:55Z", "not-a-time", "", "NaT", "2026-02-30T10:00:00Z", "2026-03-10T25:61:00Z",
             None, "2026-03-02", " 2026-03-02T14:32:55Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    exact = datetime(2026, 3, 2, 14, 32, 55, 941983)
    assert got[:4] == [exact, exact, exact, datetime(2026, 3, 2, 14, 32, 55)]
    assert got[4:] == [None] * 8


def test_exact_long_never_saturates(spark):
    vals = [4.611686024605118e18, 1.2e19, float(2**63), -float(2**63), float("nan"), None, 1024.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(exact_long(F.col("x"))).collect()]
    assert got == [4611686024605118464, None, None, -(2**63), None, None, 1024]


def test_normalize_text_rules(spark):
    df = spark.createDataFrame([(" Load  Cell ",), (" X ",), ("\tFZ",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_text(F.col("s"))).collect()]
    assert got == ["load__cell", "x", "\tfz", "", None]
    twice = df.select(normalize_text(normalize_text(F.col("s")))).collect()
    assert [r[0] for r in twice] == got


def test_header_normalisation_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Robot ID` long, sensorType long")
    assert normalize_column_names(df).columns == ["robot_id", "sensor_type"]
    clash = spark.createDataFrame([(1, 2)], "`Robot ID` long, `robot id` long")
    with pytest.raises(ValueError, match="robot_id"):
        normalize_column_names(clash)


def test_schema_check_names_the_columns_of_a_spoilt_delivery(spark, data_root):
    scanned = scan_readings(spark.read.parquet(f"{data_root}/sf0.001/readings.parquet"))
    assert validate_schema(scanned) is scanned
    with pytest.raises(ValueError) as lacking:
        validate_schema(scanned.drop("value", "field"))
    assert "value" in str(lacking.value) and "field" in str(lacking.value) and "robot_id" not in str(lacking.value)
    with pytest.raises(ValueError) as retyped:
        validate_schema(scanned.withColumn("robot_id", scanned.robot_id.cast("string")))
    assert "robot_id" in str(retyped.value) and "value" not in str(retyped.value)


@pytest.mark.parametrize("end,valid", [
    ("", True), ("Z", True), (".5", True), (".123456Z", True), ("+01:00", True), (" ", False), ("\t", False), ("\n", False),
    (".", False), (".94 Z", False), (".1GMT+01:00", False), ("5", False)])
def test_only_iso_ends_are_instants(spark, end, valid):
    from cellgrid.functions.columns import parse_instant

    df = spark.createDataFrame([(f"2026-03-02T10:11:55{end}",)], "t string")
    assert (df.select(parse_instant(df.t)).first()[0] is not None) == valid


RAW = ("time string, run_uuid double, field string, robot_id long, value double, sensorType string")


def _raw_rows():
    # Made-up readings for the test, with deliberately broken fields.
    t = "2026-03-02T00:00:00.000100Z"
    return [
        (t, 1024.0, " X ", 1, 1.0, " Load  Cell "),       # kept, normalised
        (t, 1024.0, "fz", 2, float("inf"), "Load Cell"),  # infinity kept
        (t, 1024.0, "x", 3, 1.0, None),                   # unlisted robot
        (t, 1024.0, "x", None, 1.0, None),                # null robot
        ("NaT", 1024.0, "x", 1, 1.0, None),               # bad time
        (t, 1.2e19, "x", 1, 1.0, None),                   # run id out of range
        (t, 1024.0, None, 1, 1.0, None),                  # missing field
        (t, 1024.0, "x", 1, None, None),                  # null value
        (t, 1024.0, "x", 1, float("nan"), None),          # NaN value
        (t, 1024.0, "temp", 1, 20.5, "Thermistor"),       # unlisted channel stays
        (t, 1024.0, " X ", 1, 1.0, " Load  Cell "),       # repeated row stays
    ]


def test_clean_and_audit_and_quarantine_partition_input(spark):
    raw = spark.createDataFrame(_raw_rows(), RAW)
    clean = cleaning.clean_readings(scan_readings(raw))
    rows = clean.collect()
    assert len(rows) == 4
    assert sorted(r.field for r in rows) == ["fz", "temp", "x", "x"]
    assert any(math.isinf(r.value) for r in rows)
    assert {r.sensor_type for r in rows} == {"load__cell", "load_cell", "thermistor"}
    for name in ("time", "run_uuid", "field", "robot_id", "value"):
        assert not clean.schema[name].nullable
    audit = cleaning.reject_audit(scan_readings(raw)).first().asDict()
    assert audit == {"input_rows": 11, "rejected_robot": 2, "rejected_missing": 5, "rejected_total": 7,
                     "clean_rows": 4}
    reasons = sorted(r.reason for r in cleaning.quarantine(raw).collect())
    assert reasons == ["bad_run_id", "bad_time", "missing_field", "missing_value", "missing_value",
                       "unlisted_robot", "unlisted_robot"]


def test_filters_reach_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "raw")
    spark.createDataFrame(_raw_rows(), RAW).write.parquet(path)
    plan = cleaning.clean_readings(scan_readings(spark.read.parquet(path)))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(robot_id, [1,2])" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_schema_findings_of_the_deliveries(spark, data_root):
    from cellgrid.plans import ingest

    rows = {tuple(r) for r in ingest.validate_schema(spark, f"{data_root}/sf0.001").collect()}
    assert rows == {("readings", "raw", "missing", "sensor_type"),
                    ("late_readings", "raw", "missing", "sensor_type")}


def test_other_source_formats_feed_the_same_scan(spark, tmp_path):
    from cellgrid.sources.readings import read_delivery

    path = str(tmp_path / "orc")
    spark.createDataFrame(_raw_rows(), RAW).write.orc(path)
    scanned = scan_readings(read_delivery(spark, path, fmt="orc"))
    assert scanned.count() == len(_raw_rows())
    assert dict(scanned.dtypes)["time"] == "timestamp"


def test_cleaning_parses_each_time_once(spark):
    row = [("2026-03-02T00:00:00Z", 1.0, "x", 1, 1.0, "Encoder")]
    raw = spark.createDataFrame(row, "time string, run_uuid double, field string, robot_id long, value double, sensorType string")
    clean = cleaning.clean_readings(scan_readings(raw))
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as timestamp") + plan.count("try_to_timestamp") == 1
    assert clean.count() == 1


def test_time_summary_parses_each_time_once_a_scan(spark):
    from cellgrid.operators import profile

    row = [("2026-03-02T00:00:00Z", 1.0, "x", 1, 1.0, "Encoder")]
    raw = spark.createDataFrame(row, "time string, run_uuid double, field string, robot_id long, value double, sensorType string")
    scanned = scan_readings(raw)
    buckets = profile.time_buckets(scanned)
    for rows in (buckets, profile.series_time_summary(scanned, buckets.localCheckpoint())):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("as timestamp") + plan.count("try_to_timestamp") == 1


def test_times_that_only_look_like_the_usual_form_are_rejected(spark):
    # Made up for the test: each has the usual length and ends, but another part is out of shape.
    bad = ["12026-3-10T17:38:44.155668Z", "2026-03-10T17:38:44.12345NZ", "2026-03-10T17:38:44.12345 Z", " 2026-3-10T17:38:44.155668Z",
           "2026-03-10T17:38:44.1x5668Z", "2026-02-30T17:38:44.155668Z", "2026-03-10T17:38:44.1556681234Z"]
    df = spark.createDataFrame([(t,) for t in ["2026-03-10T17:38:44.155668Z", *bad]], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_instant(F.col("t")))).collect()]
    assert got == [1773164324155668] + [None] * len(bad)
