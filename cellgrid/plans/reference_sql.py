"""DuckDB SQL stating what the queries return, used to test them.

Each constant is a complete DuckDB query over the raw tables registered as
views under their names (``readings``, ``late_readings``, ``runs``,
``robots``). They restate the definitions independently of the Spark code --
plain windows over whole series, no chunking, no histogram ranks -- so
agreement between the two is a real check. Times come out as naive UTC
timestamps and durations as intervals.
"""

from __future__ import annotations

POSITIONS = ("x", "y", "z")
CHANNELS = ("x", "y", "z", "fx", "fy", "fz")
FEATURES = ("x", "y", "z", "fx", "fy", "fz", "vx", "vy", "vz", "ax", "ay", "az", "f", "v", "a")

# ISO text to a naive UTC timestamp: no zone means UTC, anything that is not
# a valid instant gives null.
_INSTANT = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]\d{{2}}:\d{{2}})?')
    THEN make_timestamp(epoch_us(try_cast(
      CASE WHEN regexp_matches({c}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {c} ELSE {c} || 'Z' END AS TIMESTAMPTZ)))
  END"""
# A double id to the exact 64-bit integer; null when NaN or out of range.
_EXACT_ID = """CASE WHEN {c} >= -9.223372036854775808e18 AND {c} < 9.223372036854775808e18 AND NOT isnan({c})
    THEN try_cast({c} AS BIGINT) END"""
_NORM = "lower(replace(trim({c}, ' '), ' ', '_'))"
_ROBOT_OK = "coalesce(robot_id IN (1, 2), false)"
_COMPLETE = ("(time IS NOT NULL AND run_uuid IS NOT NULL AND field IS NOT NULL AND robot_id IS NOT NULL "
             "AND value IS NOT NULL AND NOT isnan(value))")


def instant(c: str) -> str:
    """DuckDB expression parsing ISO text in column ``c`` to a naive UTC timestamp."""
    return _INSTANT.format(c=c)


def exact_id(c: str) -> str:
    """DuckDB expression turning double column ``c`` into the exact 64-bit id."""
    return _EXACT_ID.format(c=c)


def norm(c: str) -> str:
    """DuckDB expression normalising text column ``c``."""
    return _NORM.format(c=c)


def _scan(table: str, extra: str = "") -> str:
    return (f"SELECT {instant('time')} AS time, {exact_id('run_uuid')} AS run_uuid, field, robot_id, value, "
            f"sensorType AS sensor_type{extra} FROM {table}")


def _clean(scanned: str, extra: str = "") -> str:
    return (f"SELECT time, run_uuid, {norm('field')} AS field, robot_id, value, "
            f"{norm('sensor_type')} AS sensor_type{extra} FROM {scanned} WHERE {_ROBOT_OK} AND {_COMPLETE}")


def _grid(clean: str, channels: tuple[str, ...] = CHANNELS) -> str:
    cols = ",\n    ".join(f"max({{'t': us, 'v': value}}) FILTER (WHERE field = '{c}').v AS {c}" for c in channels)
    chan = ", ".join(f"'{c}'" for c in channels)
    return (f"SELECT run_uuid, robot_id, make_timestamp(b) AS time,\n    {cols}\n"
            f"  FROM (SELECT *, epoch_us(time) AS us, epoch_us(time) - (((epoch_us(time) % 10000) + 10000) % 10000) AS b\n"
            f"        FROM {clean} WHERE field IN ({chan}))\n  GROUP BY run_uuid, robot_id, b")


def _neighbours(grid: str) -> str:
    lags = ", ".join(f"lag({c}) OVER w AS p{c}, lead({c}) OVER w AS n{c}" for c in POSITIONS)
    return (f"SELECT *, CAST(epoch_us(time) AS DOUBLE) / 1000 AS t,\n"
            f"    CAST(lag(epoch_us(time)) OVER w AS DOUBLE) / 1000 AS pt,\n"
            f"    CAST(lead(epoch_us(time)) OVER w AS DOUBLE) / 1000 AS nt, {lags}\n"
            f"  FROM {grid} WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY time)")


def _velocity(c: str) -> str:
    return f"(n{c} - p{c}) / (nt - pt)"


def _accel_span(c: str) -> str:
    return f"(n{c} - 2.0 * {c} + p{c}) / ((nt - pt) * (nt - pt))"


def _accel_three_point(c: str) -> str:
    return f"2.0 * ((n{c} - {c}) / (nt - t) - ({c} - p{c}) / (t - pt)) / (nt - pt)"


def _norm3(a: str, b: str, c: str) -> str:
    return f"sqrt({a} * {a} + {b} * {b} + {c} * {c})"


_MANHATTAN = "abs(x - px) + abs(y - py) + abs(z - pz)"
_EUCLIDEAN = _norm3("(x - px)", "(y - py)", "(z - pz)")


def _features(nb: str, extra: tuple[str, ...] = ()) -> str:
    v = ", ".join(f"{_velocity(c)} AS v{c}" for c in POSITIONS)
    a = ", ".join(f"{_accel_span(c)} AS a{c}" for c in POSITIONS)
    ex = "".join(f", {c}" for c in extra)
    inner = f"SELECT run_uuid, robot_id, time, x, y, z, fx, fy, fz{ex}, {v}, {a} FROM {nb}"
    return (f"SELECT *, {_norm3('fx', 'fy', 'fz')} AS f, {_norm3('vx', 'vy', 'vz')} AS v, "
            f"{_norm3('ax', 'ay', 'az')} AS a FROM ({inner})")


def _wide(feats: str, extra: tuple[str, ...] = ()) -> str:
    cols = [f"max({f}) FILTER (WHERE robot_id = {r}) AS {f}_{r}" for r in (1, 2) for f in FEATURES]
    cols += [f"max({c}) FILTER (WHERE robot_id = {r}) AS {c}_{r}" for c in extra for r in (1, 2)]
    return (f"SELECT run_uuid, {', '.join(cols)}, time FROM {feats} "
            f"WHERE robot_id IN (1, 2) GROUP BY run_uuid, time")


def _stats(nb: str, step: str = _MANHATTAN) -> str:
    return ("SELECT run_uuid, robot_id, min(time) AS start_time, max(time) AS stop_time, "
            f"max(time) - min(time) AS total_runtime, sum({step}) AS total_distance "
            f"FROM {nb} GROUP BY run_uuid, robot_id")


def _with(*ctes: tuple[str, str]) -> str:
    return "WITH " + ",\n".join(f"{name} AS (\n  {sql}\n)" for name, sql in ctes) + "\n"


_R = (("scanned", _scan("readings")), ("clean", _clean("scanned")))
_RG = (*_R, ("grid", _grid("clean")))
_RN = (*_RG, ("nb", _neighbours("grid")))
_RF = (*_RN, ("feats", _features("nb")))
_RW = (*_RF, ("wide", _wide("feats")))
# Both deliveries: late_readings' headers already match once the alias is applied.
_BOTH = (("scanned_r", _scan("readings")), ("scanned_l", _scan("late_readings", ", firmware")),
         ("clean_r", _clean("scanned_r", ", CAST(NULL AS VARCHAR) AS firmware")),
         ("clean_l", _clean("scanned_l", f", {norm('firmware')} AS firmware")),
         ("deliveries", "SELECT * FROM clean_r UNION ALL SELECT * FROM clean_l"))
_BOTH_STATS = (*_BOTH, ("grid", _grid("deliveries")), ("nb", _neighbours("grid")), ("stats", _stats("nb")))

SCAN_READINGS_SQL = _with(("scanned", _scan("readings"))) + "SELECT * FROM scanned"
CAST_RUN_ID_SQL = (f"SELECT time, {exact_id('run_uuid')} AS run_uuid, field, robot_id, value, sensorType "
                   "FROM readings")
PARSE_TIME_SQL = f"SELECT {instant('time')} AS time, run_uuid, field, robot_id, value, sensorType FROM readings"
RENAME_ALIASES_SQL = "SELECT time, run_uuid, field, robot_id, value, sensorType AS sensor_type FROM readings"
NORMALIZE_COLUMN_NAMES_SQL = ("SELECT time, run_uuid, field, robot_id, value, sensorType AS sensor_type, "
                              "firmware FROM late_readings")
NORMALIZE_STRINGS_SQL = _with(_R[0]) + (
    f"SELECT time, run_uuid, {norm('field')} AS field, robot_id, value, {norm('sensor_type')} AS sensor_type "
    "FROM scanned")
FILTER_ROBOTS_SQL = _with(_R[0]) + "SELECT * FROM scanned WHERE robot_id IN (1, 2)"
DROP_INCOMPLETE_SQL = _with(_R[0]) + f"SELECT * FROM scanned WHERE {_COMPLETE}"
CLEAN_READINGS_SQL = _with(*_R) + "SELECT * FROM clean"
FILTER_CHANNELS_SQL = _with(*_R) + "SELECT * FROM clean WHERE field IN ('x', 'y', 'z', 'fx', 'fy', 'fz')"
REJECT_AUDIT_SQL = _with(_R[0]) + f"""
SELECT count(*)::BIGINT AS input_rows,
       count(*) FILTER (WHERE NOT {_ROBOT_OK})::BIGINT AS rejected_robot,
       count(*) FILTER (WHERE {_ROBOT_OK} AND NOT {_COMPLETE})::BIGINT AS rejected_missing,
       count(*) FILTER (WHERE NOT ({_ROBOT_OK} AND {_COMPLETE}))::BIGINT AS rejected_total,
       count(*) FILTER (WHERE {_ROBOT_OK} AND {_COMPLETE})::BIGINT AS clean_rows
FROM scanned"""
VALID_ROW_GUARD_SQL = _with(*_R) + "SELECT count(*)::BIGINT AS clean_rows, count(*) > 0 AS has_rows FROM clean"
REJECT_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT time, run_uuid, field, robot_id, value, sensorType,
    CASE WHEN NOT {_ROBOT_OK} THEN 'unlisted_robot'
         WHEN ({instant('time')}) IS NULL THEN 'bad_time'
         WHEN ({exact_id('run_uuid')}) IS NULL THEN 'bad_run_id'
         WHEN field IS NULL THEN 'missing_field'
         WHEN value IS NULL OR isnan(value) THEN 'missing_value' END AS reason
  FROM readings) WHERE reason IS NOT NULL"""
INGEST_DELIVERIES_SQL = _with(*_BOTH) + "SELECT * FROM deliveries"

RESAMPLE_PIVOT_SQL = _with(*_RG) + "SELECT * FROM grid"
VELOCITY_SQL = _with(*_RN) + (
    "SELECT run_uuid, robot_id, time, " + ", ".join(f"{_velocity(c)} AS v{c}" for c in POSITIONS) + " FROM nb")
ACCELERATION_SQL = _with(*_RN) + (
    "SELECT run_uuid, robot_id, time, " + ", ".join(f"{_accel_span(c)} AS a{c}" for c in POSITIONS) + " FROM nb")
ACCELERATION_THREE_POINT_SQL = _with(*_RN) + (
    "SELECT run_uuid, robot_id, time, " + ", ".join(f"{_accel_three_point(c)} AS a{c}" for c in POSITIONS)
    + " FROM nb")
STEP_DISTANCE_SQL = _with(*_RN) + f"SELECT run_uuid, robot_id, time, {_MANHATTAN} AS delta_x_norm FROM nb"
MOTION_FEATURES_SQL = _with(*_RF) + "SELECT * FROM feats"
VECTOR_MAGNITUDES_SQL = _with(*_RF) + "SELECT run_uuid, robot_id, time, f, v, a FROM feats"
RUN_DURATION_SQL = _with(*_RG) + (
    "SELECT run_uuid, robot_id, min(time) AS start_time, max(time) AS stop_time, "
    "max(time) - min(time) AS total_runtime FROM grid GROUP BY run_uuid, robot_id")
RUN_DISTANCE_SQL = _with(*_RN) + (
    f"SELECT run_uuid, robot_id, sum({_MANHATTAN}) AS total_distance FROM nb GROUP BY run_uuid, robot_id")
RUN_STATISTICS_SQL = _with(*_RN) + _stats("nb")
RUN_STATISTICS_EUCLIDEAN_SQL = _with(*_RN) + _stats("nb", _EUCLIDEAN)
WIDEN_BY_ROBOT_SQL = _with(*_RW) + "SELECT * FROM wide"

_BRIDGE = ", ".join(
    f"last_value(CASE WHEN {c} IS NOT NULL THEN {{'t': epoch_us(time), 'v': {c}}} END IGNORE NULLS) "
    f"OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p{c}, "
    f"first_value(CASE WHEN {c} IS NOT NULL THEN {{'t': epoch_us(time), 'v': {c}}} END IGNORE NULLS) "
    f"OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n{c}" for c in POSITIONS)
_BRIDGED_V = ", ".join(
    f"(n{c}.v - p{c}.v) / (CAST(n{c}.t AS DOUBLE) / 1000 - CAST(p{c}.t AS DOUBLE) / 1000) AS v{c}"
    for c in POSITIONS)
_BRIDGED_A = ", ".join(
    f"(n{c}.v - 2.0 * {c} + p{c}.v) / ((CAST(n{c}.t AS DOUBLE) / 1000 - CAST(p{c}.t AS DOUBLE) / 1000) * "
    f"(CAST(n{c}.t AS DOUBLE) / 1000 - CAST(p{c}.t AS DOUBLE) / 1000)) AS a{c}" for c in POSITIONS)
BRIDGED_MOTION_FEATURES_SQL = _with(
    *_RG, ("bn", f"SELECT *, {_BRIDGE} FROM grid WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY time)"),
    ("bf", f"SELECT run_uuid, robot_id, time, x, y, z, fx, fy, fz, {_BRIDGED_V}, {_BRIDGED_A} FROM bn")) + (
    f"SELECT *, {_norm3('fx', 'fy', 'fz')} AS f, {_norm3('vx', 'vy', 'vz')} AS v, "
    f"{_norm3('ax', 'ay', 'az')} AS a FROM bf")

NULL_DENSITY_SQL = _with(*_RG) + (
    "SELECT run_uuid, robot_id, avg(" + " + ".join(f"({c} IS NULL)::INT" for c in CHANNELS)
    + ") AS avg_null_field FROM grid GROUP BY run_uuid, robot_id")
CHANNEL_COVERAGE_SQL = _with(*_R) + (
    "SELECT run_uuid, robot_id, " + ", ".join(f"count(*) FILTER (WHERE field = '{c}')::BIGINT AS {c}"
                                               for c in CHANNELS)
    + " FROM clean GROUP BY run_uuid, robot_id")
INCOMPLETE_SERIES_SQL = _with(*_R, ("cov", (
    "SELECT run_uuid, robot_id, " + ", ".join(f"count(*) FILTER (WHERE field = '{c}') AS {c}" for c in CHANNELS)
    + " FROM clean GROUP BY run_uuid, robot_id"))) + (
    "SELECT run_uuid, robot_id, missing, len(missing)::INT AS n_missing FROM ("
    "SELECT run_uuid, robot_id, list_filter([" + ", ".join(f"CASE WHEN {c} = 0 THEN '{c}' END" for c in CHANNELS)
    + "], lambda m: m IS NOT NULL) AS missing FROM cov) WHERE len(missing) > 0")
DUPLICATE_READINGS_AUDIT_SQL = _with(
    *_R,
    ("g", "SELECT run_uuid, robot_id, field, time, value, sensor_type, count(*) AS c FROM clean "
          "GROUP BY run_uuid, robot_id, field, time, value, sensor_type"),
    ("i", "SELECT run_uuid, robot_id, field, time, sum(c) AS n, count(*) AS d, max(value) > min(value) AS k "
          "FROM g GROUP BY run_uuid, robot_id, field, time")) + (
    "SELECT run_uuid, sum(n)::BIGINT AS rows, (sum(n) - sum(d))::BIGINT AS repeated_rows, "
    "count(*) FILTER (WHERE k)::BIGINT AS conflicting_instants FROM i GROUP BY run_uuid")

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {c} IS NOT NULL"
    + (f" AND NOT isnan({c})" if t == "double" else "") + ")::BIGINT AS non_null, count(*)::BIGINT AS rows "
    f"FROM readings" for c, t in (("time", "string"), ("run_uuid", "double"), ("field", "string"),
                                  ("robot_id", "bigint"), ("value", "double"), ("sensorType", "string")))
DISTINCT_VALUES_SQL = _with(_R[0]) + " UNION ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM scanned"
    for c in ("sensor_type", "robot_id", "field", "run_uuid"))
SERIES_COUNTS_SQL = _with(_R[0]) + (
    "SELECT run_uuid, robot_id, field, count(*)::BIGINT AS n_rows, count(time)::BIGINT AS n_time, "
    "count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value))::BIGINT AS n_value, "
    "count(sensor_type)::BIGINT AS n_sensor_type FROM scanned GROUP BY run_uuid, robot_id, field")

_Q = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_QUARTILE = ", ".join(
    f"make_timestamp(CAST(round(CAST(max(us) FILTER (WHERE rn = floor((n - 1) * {q}) + 1) AS DOUBLE) + "
    f"CAST(max(us) FILTER (WHERE rn = ceil((n - 1) * {q}) + 1) - max(us) FILTER (WHERE rn = floor((n - 1) * {q}) + 1) "
    f"AS DOUBLE) * ((n - 1) * {q} - floor((n - 1) * {q}))) AS BIGINT)) AS {k}_time"
    for k, q in _Q.items())
SERIES_TIME_SUMMARY_SQL = _with(
    _R[0],
    ("r", "SELECT run_uuid, robot_id, field, epoch_us(time) AS us, "
          "row_number() OVER (PARTITION BY run_uuid, robot_id, field ORDER BY time) AS rn, "
          "count(*) OVER (PARTITION BY run_uuid, robot_id, field) AS n FROM scanned WHERE time IS NOT NULL")) + (
    "SELECT run_uuid, robot_id, field, n::BIGINT AS n, "
    "make_timestamp(CAST((sum(us)::HUGEINT * 2 + n) // (2 * n) AS BIGINT)) AS mean_time, "
    f"make_timestamp(min(us)) AS min_time, {_QUARTILE}, make_timestamp(max(us)) AS max_time "
    "FROM r GROUP BY run_uuid, robot_id, field, n")

_GAPS = (*_R, ("ch", "SELECT * FROM clean WHERE field IN ('x', 'y', 'z', 'fx', 'fy', 'fz')"),
         ("gaps", "SELECT run_uuid, field, robot_id, time, time - lag(time) OVER "
                  "(PARTITION BY run_uuid, field, robot_id ORDER BY time) AS gap FROM ch"))
SAMPLE_GAPS_SQL = _with(*_GAPS) + "SELECT * FROM gaps"
_EXACT_P90 = (*_GAPS, ("ranked", "SELECT run_uuid, field, robot_id, gap, "
                                 "row_number() OVER (PARTITION BY run_uuid, field, robot_id ORDER BY gap) AS rn, "
                                 "count(gap) OVER (PARTITION BY run_uuid, field, robot_id) AS n FROM gaps"),
              ("p90", "SELECT run_uuid, field, robot_id, max(gap) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_gap "
                      "FROM ranked GROUP BY run_uuid, field, robot_id"))
CADENCE_PERCENTILE_EXACT_SQL = _with(*_EXACT_P90) + "SELECT * FROM p90"
CADENCE_BY_CHANNEL_SQL = _with(*_EXACT_P90) + (
    "SELECT field, max(p90_gap) AS max_p90_gap, count(*)::BIGINT AS groups FROM p90 GROUP BY field")

CHANNEL_HEAD_SQL = _with(*_R) + (
    "SELECT * FROM clean WHERE field = 'z' ORDER BY time NULLS FIRST, run_uuid NULLS FIRST, "
    "robot_id NULLS FIRST, value NULLS FIRST, sensor_type NULLS FIRST LIMIT 100")
READINGS_TAIL_SQL = _with(*_R) + (
    "SELECT * FROM clean ORDER BY time DESC NULLS LAST, run_uuid DESC NULLS LAST, robot_id DESC NULLS LAST, "
    "field DESC NULLS LAST, value DESC NULLS LAST, sensor_type DESC NULLS LAST LIMIT 100")

STATISTICS_WITH_REGISTER_SQL = _with(*_RN, ("stats", _stats("nb"))) + """
SELECT s.run_uuid, s.robot_id, s.start_time, s.total_runtime, s.total_distance, r.cell, r.program,
       make_timestamp(epoch_us(r.scheduled_start)) AS scheduled_start,
       s.start_time - make_timestamp(epoch_us(r.scheduled_start)) AS start_delay
FROM stats s LEFT JOIN runs r ON s.run_uuid = r.run_uuid"""
REGISTER_RECONCILE_SQL = _with(*_BOTH, ("seen", "SELECT DISTINCT run_uuid FROM deliveries")) + """
SELECT coalesce(s.run_uuid, r.run_uuid) AS run_uuid,
       CASE WHEN r.run_uuid IS NULL THEN 'unregistered' ELSE 'no_readings' END AS issue
FROM seen s FULL OUTER JOIN runs r ON s.run_uuid = r.run_uuid
WHERE r.run_uuid IS NULL
   OR (s.run_uuid IS NULL AND coalesce(lower(trim(r.status)) <> 'cancelled', true))"""
FLEET_DISTANCE_BY_ROBOT_SQL = _with(*_BOTH_STATS) + """
SELECT b.robot_id, b.robot_name, count(s.robot_id)::BIGINT AS runs, sum(s.total_distance) AS total_distance,
       to_microseconds(coalesce(sum(epoch_us(s.stop_time) - epoch_us(s.start_time)), 0)::BIGINT) AS total_runtime
FROM robots b LEFT JOIN stats s ON b.robot_id = s.robot_id
GROUP BY b.robot_id, b.robot_name"""
RERUN_REPLACE_RUNS_SQL = _with(*_BOTH_STATS) + "SELECT * FROM stats"
STREAM_RUN_STATISTICS_SQL = RERUN_REPLACE_RUNS_SQL
SECOND_DELIVERY_APPEND_SQL = _with(
    *_RN, ("stats_r", _stats("nb")),
    ("scanned_l", _scan("late_readings")), ("clean_l", _clean("scanned_l")), ("grid_l", _grid("clean_l")),
    ("nb_l", _neighbours("grid_l")), ("stats_l", _stats("nb_l"))) + (
    "SELECT * FROM stats_r UNION ALL SELECT * FROM stats_l")

SINK_FEATURES_SQL = WIDEN_BY_ROBOT_SQL
SINK_STATISTICS_SQL = RUN_STATISTICS_SQL
SENSOR_ETL_JOB_SQL = RUN_STATISTICS_SQL
RESTART_AFTER_STOP_SQL = RUN_STATISTICS_SQL
STREAM_CLEAN_READINGS_SQL = CLEAN_READINGS_SQL
STREAM_RESAMPLE_FEATURES_SQL = MOTION_FEATURES_SQL
SQL_FEATURES_SQL = _with(*_RW) + (
    "SELECT run_uuid, count(*)::BIGINT AS bins, max(f_1) AS peak_f_1, max(f_2) AS peak_f_2 "
    "FROM wide GROUP BY run_uuid")
SQL_STATISTICS_SQL = _with(*_RN, ("stats", _stats("nb"))) + (
    "SELECT robot_id, count(*)::BIGINT AS runs, sum(total_distance) AS distance FROM stats GROUP BY robot_id")
DATE_PARTITIONED_DERIVED_SQL = _with(*_RW) + "SELECT *, CAST(time AS DATE) AS date FROM wide"
_BUSIEST = ("busiest", "SELECT run_uuid FROM clean GROUP BY run_uuid ORDER BY count(*) DESC, run_uuid LIMIT 1")
RUN_LOOKUP_SQL = _with(*_RW, _BUSIEST) + (
    "SELECT run_uuid, time, x_1, y_1, z_1, f_1, v_1, a_1 FROM wide "
    "WHERE run_uuid = (SELECT run_uuid FROM busiest) ORDER BY time LIMIT 3")
DERIVED_TIME_RANGE_READ_SQL = _with(
    *_RW, _BUSIEST, ("of_run", "SELECT * FROM wide WHERE run_uuid = (SELECT run_uuid FROM busiest)")) + (
    "SELECT * FROM of_run WHERE time >= (SELECT min(time) FROM of_run) "
    "AND time < (SELECT min(time) FROM of_run) + INTERVAL 1 SECOND")

_LATE_TEMP = (("scanned_l", _scan("late_readings")), ("clean_l", _clean("scanned_l")),
              ("grid_l", _grid("clean_l", (*CHANNELS, "temp"))), ("nb_l", _neighbours("grid_l")),
              ("feats_l", _features("nb_l", ("temp",))), ("wide_l", _wide("feats_l", ("temp",))))
_MERGED_COLUMNS = ", ".join(["run_uuid", *[f"{f}_{r}" for r in (1, 2) for f in FEATURES], "temp_1", "temp_2", "time"])
SCAN_MERGED_SCHEMA_SQL = _with(*_RW, *_LATE_TEMP) + (
    f"SELECT {_MERGED_COLUMNS} FROM (SELECT *, CAST(NULL AS DOUBLE) AS temp_1, CAST(NULL AS DOUBLE) AS temp_2 "
    "FROM wide UNION ALL BY NAME SELECT * FROM wide_l)")

BLOCK_STATISTICS_SQL = _with(*_RN) + f"""
SELECT run_uuid, robot_id, make_timestamp(epoch_us(time) - (((epoch_us(time) % 600000000) + 600000000) % 600000000))
         AS block_start,
       min(time) AS start_time, max(time) AS stop_time, count(*)::BIGINT AS bins,
       sum({_MANHATTAN}) AS distance
FROM nb GROUP BY run_uuid, robot_id, block_start"""

RUN_CADENCE_REPORT_SQL = _with(
    *_EXACT_P90,
    ("slow", """SELECT run_uuid, robot_id, field AS slowest_field, p90_gap AS recommended_interval FROM p90
        WHERE p90_gap IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_uuid, robot_id
            ORDER BY p90_gap DESC, list_position(['x', 'y', 'z', 'fx', 'fy', 'fz'], field)) = 1"""),
    ("binned", "SELECT run_uuid, robot_id, field, CAST(floor(epoch_us(time) / 10000) AS BIGINT) AS bin FROM ch"),
    ("spans", """SELECT run_uuid, robot_id, max(bin) - min(bin) + 1 AS bins, count(DISTINCT bin) AS held
        FROM binned GROUP BY run_uuid, robot_id"""),
    ("per_field", "SELECT run_uuid, robot_id, field, count(DISTINCT bin) AS held FROM binned GROUP BY ALL")) + """
    SELECT s.run_uuid, s.robot_id, recommended_interval, slowest_field, bins,
        (bins - s.held) / bins AS empty_share, (bins - p.held) / bins AS slowest_empty_share
    FROM spans s LEFT JOIN slow USING (run_uuid, robot_id)
    LEFT JOIN per_field p ON p.run_uuid = s.run_uuid AND p.robot_id = s.robot_id AND p.field = slowest_field"""
_FLAGGED = (
    *_RF,
    ("middles", """SELECT run_uuid, robot_id, median(f) FILTER (WHERE isfinite(f)) AS mf,
        median(v) FILTER (WHERE isfinite(v)) AS mv FROM feats GROUP BY run_uuid, robot_id"""),
    ("limits", """SELECT run_uuid, robot_id, any_value(mf) + 5 * median(abs(f - mf)) FILTER (WHERE isfinite(f)) AS f_limit,
        any_value(mv) + 5 * median(abs(v - mv)) FILTER (WHERE isfinite(v)) AS v_limit
        FROM feats JOIN middles USING (run_uuid, robot_id) GROUP BY run_uuid, robot_id"""),
    ("flagged", """SELECT run_uuid, robot_id, time, f, v, f_limit, v_limit,
        coalesce(NOT isnan(f) AND (isinf(f) OR f > f_limit), false) AS f_high,
        coalesce(NOT isnan(v) AND (isinf(v) OR v > v_limit), false) AS v_high
        FROM feats JOIN limits USING (run_uuid, robot_id)"""))
FEATURE_OUTLIERS_SQL = _with(*_FLAGGED) + "SELECT * FROM flagged WHERE f_high OR v_high"
CONTACT_EVENTS_SQL = _with(
    *_FLAGGED,
    ("high", """SELECT run_uuid, robot_id, time, f, x, y, z, v, coalesce(epoch_us(time) - lag(epoch_us(time)) OVER s > 100000, true) AS opens
        FROM flagged JOIN (SELECT run_uuid, robot_id, time, x, y, z FROM feats) USING (run_uuid, robot_id, time)
        WHERE f_high WINDOW s AS (PARTITION BY run_uuid, robot_id ORDER BY time)"""),
    ("numbered", "SELECT *, sum(opens::INT) OVER (PARTITION BY run_uuid, robot_id ORDER BY time) AS event FROM high"),
    ("peaks", """SELECT *, min(time) OVER e AS start_time, max(time) OVER e AS end_time, count(*) OVER e AS high_rows
        FROM numbered WINDOW e AS (PARTITION BY run_uuid, robot_id, event)
        QUALIFY row_number() OVER (PARTITION BY run_uuid, robot_id, event ORDER BY f DESC, time) = 1""")) + """
    SELECT run_uuid, robot_id, start_time, end_time, high_rows, f AS peak_f, time AS peak_time, x, y, z, v,
        EXISTS (SELECT 1 FROM peaks o WHERE o.run_uuid = p.run_uuid AND o.robot_id <> p.robot_id
            AND o.start_time <= p.end_time AND o.end_time >= p.start_time) AS shared
    FROM peaks p"""
ARM_SYNC_LAG_SQL = _with(
    *_RF,
    ("runs_of_two", "SELECT run_uuid FROM feats GROUP BY run_uuid HAVING count(DISTINCT robot_id) = 2"),
    ("speeds", "SELECT run_uuid, robot_id, epoch_us(time) // 10000 AS bin, v FROM feats WHERE isfinite(v)"),
    ("scores", """SELECT a.run_uuid, shift, corr(a.v, b.v) AS correlation, count(*) AS pairs
        FROM speeds a CROSS JOIN (SELECT unnest(range(-50, 51)) AS shift)
        JOIN speeds b ON b.run_uuid = a.run_uuid AND b.bin = a.bin + shift AND a.robot_id = 1 AND b.robot_id = 2
        GROUP BY a.run_uuid, shift HAVING count(*) >= 30 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v)"""),
    ("best", """SELECT * FROM scores
        QUALIFY row_number() OVER (PARTITION BY run_uuid ORDER BY correlation DESC, abs(shift), shift) = 1""")) + """
    SELECT run_uuid, to_microseconds(shift * 10000) AS lag, correlation, pairs FROM runs_of_two LEFT JOIN best USING (run_uuid)"""
CELL_UTILISATION_SQL = _with(
    *_BOTH_STATS,
    ("spans", """SELECT cell, run_uuid, epoch_us(min(start_time)) AS a, epoch_us(max(stop_time)) + 10000 AS b
        FROM stats JOIN runs USING (run_uuid) GROUP BY cell, run_uuid"""),
    ("days", "SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS day FROM spans"),
    ("cuts", "SELECT cell, day, run_uuid, greatest(a, day * 86400000000) AS a, least(b, (day + 1) * 86400000000) AS b FROM days"),
    ("points", "SELECT cell, day, a AS moment FROM cuts UNION SELECT cell, day, b FROM cuts"),
    ("pieces", "SELECT cell, day, moment, lead(moment) OVER (PARTITION BY cell, day ORDER BY moment) AS until FROM points"),
    ("depths", """SELECT p.cell, p.day, until - moment AS length, count(c.run_uuid) AS depth
        FROM pieces p LEFT JOIN cuts c ON c.cell = p.cell AND c.day = p.day AND c.a <= moment AND c.b >= until
        WHERE until IS NOT NULL GROUP BY p.cell, p.day, moment, until"""),
    ("counts", "SELECT cell, day, count(DISTINCT run_uuid) AS runs FROM cuts GROUP BY cell, day")) + """
    SELECT cell, DATE '1970-01-01' + day::INT AS date, any_value(runs) AS runs,
        to_microseconds(coalesce(sum(length) FILTER (WHERE depth >= 1), 0)::BIGINT) AS busy_time,
        to_microseconds(coalesce(sum(length) FILTER (WHERE depth >= 2), 0)::BIGINT) AS overlap_time,
        to_microseconds(coalesce(max(length) FILTER (WHERE depth = 0), 0)::BIGINT) AS longest_idle
    FROM depths JOIN counts USING (cell, day) GROUP BY cell, day"""
PROGRAM_DRIFT_SQL = _with(
    *_BOTH_STATS,
    ("known", """SELECT run_uuid, robot_id, program, start_time, total_distance, epoch_us(stop_time) - epoch_us(start_time) AS runtime
        FROM stats JOIN runs USING (run_uuid) WHERE program IS NOT NULL"""),
    ("usual", """SELECT k.run_uuid, k.robot_id, count(e.run_uuid) AS earlier_runs,
            median(e.total_distance) FILTER (WHERE isfinite(e.total_distance)) AS usual_distance, median(e.runtime) AS usual_runtime
        FROM known k LEFT JOIN known e ON e.program = k.program AND e.robot_id = k.robot_id AND e.start_time < k.start_time
        GROUP BY k.run_uuid, k.robot_id""")) + """
    SELECT run_uuid, robot_id, program, start_time, total_distance, to_microseconds(runtime) AS total_runtime, earlier_runs,
        usual_distance, to_microseconds(usual_runtime::BIGINT) AS usual_runtime,
        CASE WHEN usual_distance <> 0 THEN total_distance / usual_distance END AS distance_ratio,
        CASE WHEN usual_runtime <> 0 THEN runtime / usual_runtime END AS runtime_ratio
    FROM known JOIN usual USING (run_uuid, robot_id)"""
DELIVERY_COMPLETENESS_SQL = _with(
    *[part for name in ("live_readings", "readings", "late_readings") for part in (
        (f"raw_{name}", _scan(name)), (f"clean_{name}", _clean(f"raw_{name}")),
        (f"keys_{name}", f"SELECT DISTINCT run_uuid, robot_id, field, time, true AS held FROM clean_{name}"))],
    ("seen", """SELECT l.run_uuid, l.time, r.held IS NULL AS not_first, r.held IS NULL AND s.held IS NULL AS lost
        FROM keys_live_readings l LEFT JOIN keys_readings r USING (run_uuid, robot_id, field, time)
        LEFT JOIN keys_late_readings s USING (run_uuid, robot_id, field, time)""")) + """
    SELECT run_uuid, count(*) AS live_count, count(*) FILTER (WHERE not_first) AS missing_first, count(*) FILTER (WHERE lost) AS missing_both,
        min(time) FILTER (WHERE lost) AS first_missing, max(time) FILTER (WHERE lost) AS last_missing
    FROM seen GROUP BY run_uuid"""

_FINITE = "coalesce(abs({c}) < 'inf'::DOUBLE, false)"


def _parabola(c: str) -> str:
    """Rates of channel ``c`` from the normal equations of a parabola, solved by Cramer's rule."""
    det = "(s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s2 * s3) + s2 * (s1 * s3 - s2 * s2))"
    q = "(s0 * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2))"
    r = "(s0 * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2))"
    return f"""SELECT run_uuid, robot_id, time, CASE WHEN s0 >= 5 THEN {q} / {det} END AS v{c}, CASE WHEN s0 >= 5 THEN 2 * {r} / {det} END AS a{c} FROM (
      SELECT run_uuid, robot_id, time, count(v)::DOUBLE AS s0, sum(u) AS s1, sum(u * u) AS s2, sum(u * u * u) AS s3, sum(u * u * u * u) AS s4,
        sum(v) AS t0, sum(u * v) AS t1, sum(u * u * v) AS t2
      FROM (SELECT *, w - avg(w) OVER (PARTITION BY run_uuid, robot_id, time) AS v FROM (
        SELECT g.run_uuid, g.robot_id, g.time, (epoch_us(n.time) - epoch_us(g.time)) / 1000.0::DOUBLE AS u, n.{c} AS w
        FROM grid g JOIN grid n ON g.run_uuid = n.run_uuid AND g.robot_id = n.robot_id
          AND n.time BETWEEN g.time - INTERVAL 50 MILLISECOND AND g.time + INTERVAL 50 MILLISECOND
        WHERE {_FINITE.format(c=f"n.{c}")}))
      GROUP BY run_uuid, robot_id, time)"""


WIDE_WINDOW_DERIVATIVES_SQL = _with(*_RG, *[(f"fit_{c}", _parabola(c)) for c in POSITIONS]) + (
    f"SELECT run_uuid, robot_id, time, vx, vy, vz, ax, ay, az, {_norm3('vx', 'vy', 'vz')} AS v, {_norm3('ax', 'ay', 'az')} AS a FROM grid "
    + " ".join(f"LEFT JOIN fit_{c} USING (run_uuid, robot_id, time)" for c in POSITIONS))

_BOTH_FEATURES = (*_BOTH, ("grid", _grid("deliveries")), ("nb", _neighbours("grid")), ("feats", _features("nb")))
FORCE_MAP_SQL = _with(*_BOTH_FEATURES, ("placed", "SELECT program, robot_id, run_uuid, f, " + ", ".join(
    f"floor({c} / 10) * 10 AS {c}_from" for c in POSITIONS) + " FROM feats JOIN runs USING (run_uuid) WHERE program IS NOT NULL AND "
    + " AND ".join(_FINITE.format(c=c) for c in (*POSITIONS, "f")))) + (
    "SELECT program, robot_id, x_from, y_from, z_from, count(DISTINCT run_uuid) AS runs, count(*) AS grid_rows, avg(f) AS mean_f, max(f) AS peak_f, "
    "arg_min(run_uuid, {'f': -f, 'run': run_uuid}) AS peak_run FROM placed GROUP BY ALL")

_LIVE = (("scanned", _scan("live_readings", ", received_at")), ("clean", _clean("scanned", ", received_at")))
# The line is highest at the middle where it joins two readings around it, or touches one just there.
CLOCK_DRIFT_SQL = _with(
    *_LIVE, ("p", "SELECT run_uuid, robot_id, epoch_us(time) AS t, min(epoch_us(received_at) - epoch_us(time)) AS d FROM clean GROUP BY ALL"),
    ("mid", "SELECT run_uuid, robot_id, (min(t) + max(t)) // 2 AS m FROM p GROUP BY ALL"),
    ("pm", "SELECT * FROM p JOIN mid USING (run_uuid, robot_id)"),
    ("across", """SELECT l.run_uuid, l.robot_id, min({'h': l.d + (r.d - l.d)::HUGEINT * (l.m - l.t) / (r.t - l.t)::DOUBLE, 's': (r.d - l.d) / (r.t - l.t)::DOUBLE}) AS e
      FROM pm l JOIN pm r ON l.run_uuid = r.run_uuid AND l.robot_id = r.robot_id AND l.t < l.m AND r.t > r.m GROUP BY ALL"""),
    ("touch", """SELECT c.run_uuid, c.robot_id, c.d, max((c.d - o.d) / (c.t - o.t)::DOUBLE) FILTER (WHERE o.t < c.t) AS low,
        min((o.d - c.d) / (o.t - c.t)::DOUBLE) FILTER (WHERE o.t > c.t) AS high, count(*) AS n
      FROM pm c JOIN pm o ON c.run_uuid = o.run_uuid AND c.robot_id = o.robot_id WHERE c.t = c.m GROUP BY ALL""")) + """
    SELECT run_uuid, robot_id, make_timestamp(m) AS midpoint, CASE WHEN e IS NULL OR d <= e.h THEN d::DOUBLE ELSE e.h END / 1000 AS offset_ms,
      CASE WHEN e IS NOT NULL AND (d IS NULL OR d > e.h) THEN e.s WHEN n > 1 THEN least(greatest(0.0, coalesce(low, '-inf'::DOUBLE)), coalesce(high, 'inf'::DOUBLE)) END * 1000000 AS drift_ppm
    FROM mid LEFT JOIN across USING (run_uuid, robot_id) LEFT JOIN touch USING (run_uuid, robot_id)"""

SILENT_CHANNEL_ALERTS_SQL = _with(
    *_LIVE, ("heard", f"""SELECT DISTINCT run_uuid, robot_id, field, received_at AS heard_at FROM clean
      WHERE field IN {CHANNELS} AND received_at - time <= INTERVAL 500 MILLISECOND"""),
    ("gaps", "SELECT *, heard_at + INTERVAL 500 MILLISECOND AS patience, lead(heard_at) OVER (PARTITION BY run_uuid, robot_id, field ORDER BY heard_at) AS resumed FROM heard"),
    ("runs_heard", "SELECT DISTINCT run_uuid, heard_at AS shown FROM heard")) + """
    SELECT g.run_uuid, g.robot_id, g.field, g.heard_at AS silent_since, r.shown AS detected_at, g.resumed AS resumed_at
    FROM gaps g ASOF JOIN runs_heard r ON g.run_uuid = r.run_uuid AND g.patience < r.shown WHERE g.resumed IS NULL OR r.shown < g.resumed"""

VIBRATION_SPECTRUM_SQL = _with(
    *_R, ("p", f"""SELECT run_uuid, robot_id, field, epoch_us(time) AS t, max(value) AS value FROM clean
      WHERE field IN ('fx', 'fy', 'fz') AND {_FINITE.format(c="value")} GROUP BY ALL"""),
    ("b", """SELECT *, (t - t0) // 1000000 AS block, (t - t0) / 1000000.0::DOUBLE AS s FROM (
      SELECT *, min(t) OVER w AS t0, max(t) OVER w AS t1 FROM p WINDOW w AS (PARTITION BY run_uuid, robot_id, field))
      WHERE t0 + ((t - t0) // 1000000 + 1) * 1000000 <= t1 QUALIFY count(*) OVER (PARTITION BY run_uuid, robot_id, field, block) >= 50"""),
    ("waves", """SELECT run_uuid, robot_id, field, block, frequency, count(*) * covar_pop(c, c) AS cc, count(*) * covar_pop(c, n) AS cn,
        count(*) * covar_pop(n, n) AS nn, count(*) * covar_pop(c, value) AS cv, count(*) * covar_pop(n, value) AS nv
      FROM (SELECT *, cos(2 * pi() * frequency * s) AS c, sin(2 * pi() * frequency * s) AS n FROM b, (SELECT unnest(range(5, 51)) AS frequency)) GROUP BY ALL"""),
    ("powers", """SELECT *, CASE WHEN cc * nn - cn * cn > 1e-9 * (cc + nn) * (cc + nn)
        THEN (pow((nn * cv - cn * nv) / (cc * nn - cn * cn), 2) + pow((cc * nv - cn * cv) / (cc * nn - cn * cn), 2)) / 2
        ELSE (cv * cv + nv * nv) / pow(cc + nn, 2) / 2 END AS power FROM waves"""),
    ("spectrum", """SELECT run_uuid, robot_id, field, frequency::INTEGER AS frequency, CASE WHEN median(power) < 1e-12 THEN 0 ELSE median(power) END AS power, count(*) AS blocks
      FROM powers GROUP BY run_uuid, robot_id, field, frequency"""),
    ("peaks", """SELECT *, coalesce(power > lag(power) OVER w AND power > lead(power) OVER w, false) AS peak
      FROM spectrum WINDOW w AS (PARTITION BY run_uuid, robot_id, field ORDER BY frequency)""")) + """
    SELECT run_uuid, robot_id, field, frequency, power, blocks,
      peak AND row_number() OVER (PARTITION BY run_uuid, robot_id, field, peak ORDER BY power DESC, frequency) = 1 AS dominant FROM peaks"""

_LATE_WIDE = (("scanned_l", _scan("late_readings")), ("clean_l", _clean("scanned_l")), ("grid_l", _grid("clean_l")),
              ("nb_l", _neighbours("grid_l")), ("feats_l", _features("nb_l")), ("wide_l", _wide("feats_l")))
COMPACT_STORED_FEATURES_SQL = _with(*_RW, *_LATE_WIDE) + "SELECT * FROM wide UNION ALL SELECT * FROM wide_l"

ARM_CLEARANCE_SQL = _with(*_RG, ("pairs", f"""
    SELECT a.run_uuid, {_norm3('(a.x - b.x)', '(a.y - b.y)', '(a.z - b.z)')} AS clearance, a.time,
           a.x AS x_1, a.y AS y_1, a.z AS z_1, b.x AS x_2, b.y AS y_2, b.z AS z_2
    FROM grid a JOIN grid b USING (run_uuid, time) WHERE a.robot_id = 1 AND b.robot_id = 2""")) + f"""
SELECT run_uuid, count(*) OVER (PARTITION BY run_uuid) AS bins, clearance, time, x_1, y_1, z_1, x_2, y_2, z_2
FROM pairs WHERE {_FINITE.format(c='clearance')}
QUALIFY row_number() OVER (PARTITION BY run_uuid ORDER BY clearance, time) = 1"""

SHARED_SPACE_SQL = _with(*_RG, ("placed", "SELECT run_uuid, robot_id, time, " + ", ".join(
    f"floor({c} / 50) * 50 AS {c}_from" for c in POSITIONS) + " FROM grid WHERE " + " AND ".join(_FINITE.format(c=c) for c in POSITIONS))) + """
SELECT run_uuid, x_from, y_from, z_from, count(DISTINCT a.time) AS bins_1, count(DISTINCT b.time) AS bins_2,
       to_microseconds(min(abs(epoch_us(a.time) - epoch_us(b.time)))) AS shortest_gap,
       arg_min(a.time, {'gap': abs(epoch_us(a.time) - epoch_us(b.time)), 'at': a.time}) AS time
FROM placed a JOIN placed b USING (run_uuid, x_from, y_from, z_from)
WHERE a.robot_id = 1 AND b.robot_id = 2 GROUP BY run_uuid, x_from, y_from, z_from"""
