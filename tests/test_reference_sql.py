"""Every deterministic job against its reference SQL, run by DuckDB on the same tables."""

import os

import pytest

from lakecraft.plans import airports, cells, charts, landed, lines, pickup_days, pickups, profiles, streams
from tests.conftest import assert_matches_sql

CASES = [
    (airports.type_overview, airports.TYPE_OVERVIEW_SQL),
    (airports.pair_row_number, airports.PAIR_ROW_NUMBER_SQL),
    (airports.pair_running_count, airports.PAIR_RUNNING_COUNT_SQL),
    (airports.popular_pair, airports.POPULAR_PAIR_SQL),
    (airports.group_count_pairs, airports.GROUP_COUNT_PAIRS_SQL),
    (airports.total_count_window, airports.TOTAL_COUNT_WINDOW_SQL),
    (airports.partition_by_type, airports.PARTITION_BY_TYPE_SQL),
    (airports.partition_by_type_country, airports.PARTITION_BY_TYPE_COUNTRY_SQL),
    (airports.partition_audit, airports.PARTITION_AUDIT_SQL),
    (airports.filter_like, airports.FILTER_LIKE_SQL),
    (airports.partition_pruned_scan, airports.PARTITION_PRUNED_SCAN_SQL),
    (airports.partition_drop, airports.PARTITION_DROP_SQL),
    (airports.table_lifecycle, airports.TABLE_LIFECYCLE_SQL),
    (charts.region_orc_load, charts.REGION_ORC_LOAD_SQL),
    (charts.year_ranking, charts.YEAR_RANKING_SQL),
    (charts.year_leaders_by_trend, charts.YEAR_LEADERS_BY_TREND_SQL),
    (charts.trend_join, charts.TREND_JOIN_SQL),
    (charts.year_top_k, charts.YEAR_TOP_K_SQL),
    (charts.top_artists_by_year, charts.TOP_ARTISTS_BY_YEAR_SQL),
    (charts.year_slice, charts.YEAR_SLICE_SQL),
    (pickups.counts, pickups.COUNTS_SQL),
    (pickups.base_frequency, pickups.BASE_FREQUENCY_SQL),
    (pickups.dedup, pickups.DEDUP_SQL),
    (pickups.landing_lag, pickups.LANDING_LAG_SQL),
    (cells.undeclared_families, cells.UNDECLARED_FAMILIES_SQL),
    (pickups.format_text, pickups.ROUND_TRIP_SQL),
    (pickups.format_sequencefile, pickups.ROUND_TRIP_SQL),
    (pickups.format_parquet, pickups.ROUND_TRIP_SQL),
    (pickups.format_orc, pickups.ROUND_TRIP_SQL),
    (pickups.format_avro, pickups.ROUND_TRIP_SQL),
    (profiles.upsert_snapshot, profiles.SNAPSHOT_SQL),
    (profiles.lookup_keys, profiles.LOOKUP_KEYS_SQL),
    (profiles.lookup_filter, profiles.LOOKUP_FILTER_SQL),
    (profiles.snapshot_as_of, profiles.SNAPSHOT_AS_OF_SQL),
    (cells.scan_latest, cells.SCAN_LATEST_SQL),
    (cells.get_versions, cells.GET_VERSIONS_SQL),
    (cells.retain_versions, cells.RETAIN_VERSIONS_SQL),
    (cells.to_rows, cells.TO_ROWS_SQL),
    (cells.row_history, cells.ROW_HISTORY_SQL),
    (cells.put_from_profiles, cells.PUT_FROM_PROFILES_SQL),
    (lines.strip_letters_job, lines.STRIP_LETTERS_SQL),
    (lines.session_function, lines.STRIP_LETTERS_SQL),
    (lines.split_tokens, lines.SPLIT_TOKENS_SQL),
    (lines.scan_raw_lines, lines.SCAN_RAW_LINES_SQL),
    (streams.pickups_stream_base_counts, streams.BASE_COUNTS_SQL),
    (streams.profiles_stream_upsert, profiles.SNAPSHOT_SQL),
    (profiles.migration_check, profiles.MIGRATION_CHECK_SQL),
    (landed.pickups_clean_load, landed.PICKUPS_CLEAN_LOAD_SQL),
    (profiles.users_unified, profiles.USERS_UNIFIED_SQL),
    (airports.apply_corrections, airports.APPLY_CORRECTIONS_SQL),
    (airports.partition_recover, airports.PARTITION_RECOVER_SQL),
    (pickups.insert_overwrite, pickups.INSERT_OVERWRITE_SQL),
    (charts.zip_years, charts.ZIP_YEARS_SQL),
    (landed.airports_load, landed.AIRPORTS_LOAD_SQL),
    (landed.pickups_load, landed.PICKUPS_LOAD_SQL),
    (landed.file_validation, landed.LANDED_FILE_VALIDATION_SQL),
    (landed.file_sizes, landed.FILE_SIZES_SQL),
    (landed.dataset_sizes, landed.DATASET_SIZES_SQL),
    (landed.file_content_log, landed.FILE_CONTENT_LOG_SQL),
    (landed.file_manifest, landed.FILE_MANIFEST_SQL),
    (landed.script_transform_sum, landed.SCRIPT_TRANSFORM_SUM_SQL),
    (landed.append_rows, landed.APPEND_ROWS_SQL),
    (landed.pickups_stream_ingest, landed.PICKUPS_STREAM_INGEST_SQL),
    (streams.cells_stream_latest, cells.STREAM_LATEST_SQL),
    (streams.cells_stream_versions, cells.RETAIN_VERSIONS_SQL),
    (streams.pickups_stream_dedup, streams.STREAM_DEDUP_SQL),
    (pickup_days.daily_refresh, pickup_days.DAILY_REFRESH_SQL),
    (pickup_days.zone_demand, pickup_days.ZONE_DEMAND_SQL),
    (pickup_days.clustered_scan, pickup_days.CLUSTERED_SCAN_SQL),
    (profiles.history, profiles.HISTORY_SQL),
    (lines.word_index, lines.WORD_INDEX_SQL),
    (landed.duplicate_files, landed.DUPLICATE_FILES_SQL),
    (charts.song_runs, charts.SONG_RUNS_SQL),
]


IDS = [f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}" for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_reference_sql_on_small_tables(spark, data_root, job, sql):
    root = f"{data_root}/sf0.001"
    assert_matches_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_reference_sql_on_odd_tables(spark, data_root, job, sql):
    """The same on a copy of the tables with NULLs, repeated rows and repeated keys."""
    root = f"{data_root}/odd"
    if not os.path.isdir(root):
        pytest.skip("no odd tables next to the scale folders")
    assert_matches_sql(job(spark, root), sql, root)
