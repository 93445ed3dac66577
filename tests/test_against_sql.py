"""Each plan over real tables equals its DuckDB statement (an independent restatement)."""

import pytest

from cellgrid.plans import fleet, grid, ingest, profiling, storage
from cellgrid.plans import reference_sql as sql
from tests.conftest import duck, same_rows

CASES = {
    "scan_readings": (ingest.scan_readings, sql.SCAN_READINGS_SQL),
    "cast_run_id": (ingest.cast_run_id, sql.CAST_RUN_ID_SQL),
    "parse_time": (ingest.parse_time, sql.PARSE_TIME_SQL),
    "rename_aliases": (ingest.rename_aliases, sql.RENAME_ALIASES_SQL),
    "normalize_column_names": (ingest.normalize_column_names, sql.NORMALIZE_COLUMN_NAMES_SQL),
    "normalize_strings": (ingest.normalize_strings, sql.NORMALIZE_STRINGS_SQL),
    "filter_robots": (ingest.filter_robots, sql.FILTER_ROBOTS_SQL),
    "drop_incomplete": (ingest.drop_incomplete, sql.DROP_INCOMPLETE_SQL),
    "clean_readings": (ingest.clean_readings, sql.CLEAN_READINGS_SQL),
    "filter_channels": (ingest.filter_channels, sql.FILTER_CHANNELS_SQL),
    "reject_audit": (ingest.reject_audit, sql.REJECT_AUDIT_SQL),
    "valid_row_guard": (ingest.valid_row_guard, sql.VALID_ROW_GUARD_SQL),
    "reject_quarantine": (ingest.reject_quarantine, sql.REJECT_QUARANTINE_SQL),
    "ingest_deliveries": (ingest.ingest_deliveries, sql.INGEST_DELIVERIES_SQL),
    "resample_pivot": (grid.resample_pivot, sql.RESAMPLE_PIVOT_SQL),
    "velocity": (grid.velocity, sql.VELOCITY_SQL),
    "acceleration": (grid.acceleration, sql.ACCELERATION_SQL),
    "acceleration_three_point": (grid.acceleration_three_point, sql.ACCELERATION_THREE_POINT_SQL),
    "step_distance": (grid.step_distance, sql.STEP_DISTANCE_SQL),
    "motion_features": (grid.motion_features, sql.MOTION_FEATURES_SQL),
    "vector_magnitudes": (grid.vector_magnitudes, sql.VECTOR_MAGNITUDES_SQL),
    "bridged_motion_features": (grid.bridged_motion_features, sql.BRIDGED_MOTION_FEATURES_SQL),
    "run_duration": (grid.run_duration, sql.RUN_DURATION_SQL),
    "run_distance": (grid.run_distance, sql.RUN_DISTANCE_SQL),
    "run_statistics": (grid.run_statistics, sql.RUN_STATISTICS_SQL),
    "run_statistics_euclidean": (grid.run_statistics_euclidean, sql.RUN_STATISTICS_EUCLIDEAN_SQL),
    "widen_by_robot": (grid.widen_by_robot, sql.WIDEN_BY_ROBOT_SQL),
    "block_statistics": (grid.block_statistics, sql.BLOCK_STATISTICS_SQL),
    "feature_outliers": (grid.feature_outliers, sql.FEATURE_OUTLIERS_SQL),
    "wide_window_derivatives": (grid.wide_window_derivatives, sql.WIDE_WINDOW_DERIVATIVES_SQL),
    "vibration_spectrum": (grid.vibration_spectrum, sql.VIBRATION_SPECTRUM_SQL),
    "force_map": (fleet.force_map, sql.FORCE_MAP_SQL),
    "clock_drift": (fleet.clock_drift, sql.CLOCK_DRIFT_SQL),
    "run_cadence_report": (profiling.run_cadence_report, sql.RUN_CADENCE_REPORT_SQL),
    "null_density": (profiling.null_density, sql.NULL_DENSITY_SQL),
    "channel_coverage": (profiling.channel_coverage, sql.CHANNEL_COVERAGE_SQL),
    "incomplete_series": (profiling.incomplete_series, sql.INCOMPLETE_SERIES_SQL),
    "duplicate_readings_audit": (profiling.duplicate_readings_audit, sql.DUPLICATE_READINGS_AUDIT_SQL),
    "profile_columns": (profiling.profile_columns, sql.PROFILE_COLUMNS_SQL),
    "distinct_values": (profiling.distinct_values, sql.DISTINCT_VALUES_SQL),
    "series_counts": (profiling.series_counts, sql.SERIES_COUNTS_SQL),
    "series_time_summary": (profiling.series_time_summary, sql.SERIES_TIME_SUMMARY_SQL),
    "sample_gaps": (profiling.sample_gaps, sql.SAMPLE_GAPS_SQL),
    "cadence_percentile_exact": (profiling.cadence_percentile_exact, sql.CADENCE_PERCENTILE_EXACT_SQL),
    "cadence_by_channel": (profiling.cadence_by_channel, sql.CADENCE_BY_CHANNEL_SQL),
    "channel_head": (profiling.channel_head, sql.CHANNEL_HEAD_SQL),
    "readings_tail": (profiling.readings_tail, sql.READINGS_TAIL_SQL),
    "statistics_with_register": (fleet.statistics_with_register, sql.STATISTICS_WITH_REGISTER_SQL),
    "register_reconcile": (fleet.register_reconcile, sql.REGISTER_RECONCILE_SQL),
    "fleet_distance_by_robot": (fleet.fleet_distance_by_robot, sql.FLEET_DISTANCE_BY_ROBOT_SQL),
    "contact_events": (grid.contact_events, sql.CONTACT_EVENTS_SQL),
    "arm_sync_lag": (grid.arm_sync_lag, sql.ARM_SYNC_LAG_SQL),
    "cell_utilisation": (fleet.cell_utilisation, sql.CELL_UTILISATION_SQL),
    "program_drift": (fleet.program_drift, sql.PROGRAM_DRIFT_SQL),
    "delivery_completeness": (fleet.delivery_completeness, sql.DELIVERY_COMPLETENESS_SQL),
    "arm_clearance": (grid.arm_clearance, sql.ARM_CLEARANCE_SQL),
    "shared_space": (grid.shared_space, sql.SHARED_SPACE_SQL),
    "compact_stored_features": (storage.compact_stored_features, sql.COMPACT_STORED_FEATURES_SQL),
    "sink_features": (storage.sink_features, sql.SINK_FEATURES_SQL),
    "sink_statistics": (storage.sink_statistics, sql.SINK_STATISTICS_SQL),
    "run_lookup": (storage.run_lookup, sql.RUN_LOOKUP_SQL),
    "derived_time_range_read": (storage.derived_time_range_read, sql.DERIVED_TIME_RANGE_READ_SQL),
    "sensor_etl_job": (storage.sensor_etl_job, sql.SENSOR_ETL_JOB_SQL),
    "second_delivery_append": (storage.second_delivery_append, sql.SECOND_DELIVERY_APPEND_SQL),
    "rerun_replace_runs": (storage.rerun_replace_runs, sql.RERUN_REPLACE_RUNS_SQL),
    "restart_after_stop": (storage.restart_after_stop, sql.RESTART_AFTER_STOP_SQL),
    "sql_features": (storage.sql_features, sql.SQL_FEATURES_SQL),
    "sql_statistics": (storage.sql_statistics, sql.SQL_STATISTICS_SQL),
    "scan_merged_schema": (storage.scan_merged_schema, sql.SCAN_MERGED_SCHEMA_SQL),
    "date_partitioned_derived": (storage.date_partitioned_derived, sql.DATE_PARTITIONED_DERIVED_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_sql(spark, data_root, dataset, name):
    plan, statement = CASES[name]
    data_dir = f"{data_root}/{dataset}"
    df = plan(spark, data_dir)
    con = duck(data_dir)
    expected = con.execute(statement)
    cols = [d[0] for d in expected.description]
    assert df.columns == cols
    same_rows(df.collect(), expected.fetchall())
