"""Pattern, manifest, per-file, statistics, settings, saved-report and batch jobs against their
reference SQL, on a small and on a deliberately odd table set."""

from __future__ import annotations

import pytest

from loglens.plans import analysis_jobs as A
from loglens.plans import analysis_sql as S
from loglens.plans import archives as C
from loglens.plans import batch_runs as B
from loglens.plans import daily_reports as D
from loglens.plans import file_jobs as J
from loglens.plans import file_sql as L
from loglens.plans import saved_reports as R
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, tables_dir

CASES = [
    (A.extract_pattern_instances_job, S.EXTRACT_PATTERN_INSTANCES_SQL),
    (A.pattern_instance_counts_job, S.PATTERN_INSTANCE_COUNTS_SQL),
    (A.longest_match_by_level_job, S.LONGEST_MATCH_BY_LEVEL_SQL),
    (A.event_dates_from_file_names_job, S.EVENT_DATES_FROM_FILE_NAMES_SQL),
    (A.level_counts_by_host_day_job, S.LEVEL_COUNTS_BY_HOST_DAY_SQL),
    (A.level_counts_by_service_job, S.LEVEL_COUNTS_BY_SERVICE_SQL),
    (A.manifest_gaps_job, S.MANIFEST_GAPS_SQL),
    (A.late_arrivals_job, S.LATE_ARRIVALS_SQL),
    (A.error_counts_by_day_bucket_job, S.ERROR_COUNTS_BY_DAY_BUCKET_SQL),
    (A.dedupe_resent_lines_job, S.DEDUPE_RESENT_LINES_SQL),
    (A.file_line_summary_job, S.FILE_LINE_SUMMARY_SQL),
    (A.repeated_timestamps_job, S.REPEATED_TIMESTAMPS_SQL),
    (A.error_bursts_job, S.ERROR_BURSTS_SQL),
    (A.group_multiline_errors_job, S.GROUP_MULTILINE_ERRORS_SQL),
    (A.message_length_stats_by_level_job, S.MESSAGE_LENGTH_STATS_BY_LEVEL_SQL),
    (A.busiest_seconds_top_k_job, S.BUSIEST_SECONDS_TOP_K_SQL),
    (A.top_error_messages_job, S.TOP_ERROR_MESSAGES_SQL),
    (A.malformed_share_by_host_job, S.MALFORMED_SHARE_BY_HOST_SQL),
    (A.noon_fold_differences_job, S.NOON_FOLD_DIFFERENCES_SQL),
    (A.error_counts_by_logger_job, S.ERROR_COUNTS_BY_LOGGER_SQL),
    (A.error_share_by_service_day_job, S.ERROR_SHARE_BY_SERVICE_DAY_SQL),
    (A.level_counts_for_all_settings_job, S.LEVEL_COUNTS_FOR_ALL_SETTINGS_SQL),
    (A.error_intervals_for_all_settings_job, S.ERROR_INTERVALS_FOR_ALL_SETTINGS_SQL),
    (A.read_interval_counts_job, S.READ_INTERVAL_COUNTS_SQL),
    (A.saved_report_line_check_job, S.SAVED_REPORT_LINE_CHECK_SQL),
    (A.reorder_saved_interval_counts, S.REORDER_SAVED_INTERVAL_COUNTS_SQL),
    (A.sort_report_by_key_job, S.SORT_REPORT_BY_KEY_SQL),
    (A.write_report_csv_job, S.WRITE_REPORT_CSV_SQL),
    (B.run_all_reports_job, S.RUN_ALL_REPORTS_SQL),
    (B.ingest_log_events_job, S.INGEST_LOG_EVENTS_SQL),
    (B.incremental_ingest_with_restart_job, S.INCREMENTAL_INGEST_WITH_RESTART_SQL),
    (B.upsert_late_lines_job, S.UPSERT_LATE_LINES_SQL),
    (D.refresh_daily_reports_job, L.DAILY_REPORTS_SQL),
    (J.merge_service_logs_job, L.MERGE_SERVICE_LOGS_SQL),
    (J.lines_around_errors_job, L.LINES_AROUND_ERRORS_SQL),
    (J.exception_report_job, L.EXCEPTION_REPORT_SQL),
    (J.error_kind_history_job, L.ERROR_KIND_HISTORY_SQL),
    (J.missing_byte_ranges_job, L.MISSING_BYTE_RANGES_SQL),
    (J.redact_shared_logs_job, L.REDACT_SHARED_LOGS_SQL),
    (C.compact_log_files_job, L.COMPACT_LOG_FILES_SQL),
    (R.verify_saved_reports_job, L.VERIFY_SAVED_REPORTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, sql):
    d = tables_dir(sf)
    actual = rows_of_spark(job(spark, d))
    expected = rows_of_duck(duck_for(d), sql)
    assert_same_rows(actual, expected)


def test_reordered_reports_are_written_busiest_first(spark):
    d = tables_dir("odd")
    rows = rows_of_spark(A.reorder_saved_interval_counts(spark, d))
    assert rows == sorted(rows, key=lambda r: (r[0], -r[1]))
