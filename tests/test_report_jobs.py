"""Each core report job against its reference SQL, on a small and on a deliberately odd table set."""

from __future__ import annotations

import pytest

from loglens.plans import report_jobs as J
from loglens.plans import report_sql as S
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, tables_dir

CASES = [
    (J.scan_log_lines_job, S.SCAN_LOG_LINES_SQL),
    (J.structure_log_lines_job, S.STRUCTURE_LOG_LINES_SQL),
    (J.with_time_of_day_job, S.WITH_TIME_OF_DAY_SQL),
    (J.with_time_of_day_fold_noon_job, S.WITH_TIME_OF_DAY_FOLD_NOON_SQL),
    (J.malformed_log_lines_job, S.MALFORMED_LOG_LINES_SQL),
    (J.with_time_buckets_job, S.WITH_TIME_BUCKETS_SQL),
    (J.message_lengths_job, S.MESSAGE_LENGTHS_SQL),
    (J.filter_time_range_job, S.FILTER_TIME_RANGE_SQL),
    (J.filter_message_contains_job, S.FILTER_MESSAGE_CONTAINS_SQL),
    (J.filter_level_job, S.FILTER_LEVEL_SQL),
    (J.filter_message_regex_job, S.FILTER_MESSAGE_REGEX_SQL),
    (J.level_counts_job, S.LEVEL_COUNTS_SQL),
    (J.level_counts_in_range_job, S.LEVEL_COUNTS_IN_RANGE_SQL),
    (J.error_counts_by_interval_job, S.ERROR_COUNTS_BY_INTERVAL_SQL),
    (J.one_interval_per_count_job, S.ONE_INTERVAL_PER_COUNT_SQL),
    (J.sort_by_count_desc_job, S.SORT_BY_COUNT_DESC_SQL),
    (J.cumulative_error_counts_job, S.CUMULATIVE_ERROR_COUNTS_SQL),
    (J.char_counts_by_timestamp_job, S.CHAR_COUNTS_BY_TIMESTAMP_SQL),
    (J.char_counts_by_file_timestamp_job, S.CHAR_COUNTS_BY_FILE_TIMESTAMP_SQL),
    (J.level_distribution_by_interval_job, S.LEVEL_DISTRIBUTION_BY_INTERVAL_SQL),
    (J.rank_error_intervals_job, S.RANK_ERROR_INTERVALS_SQL),
    (J.top_error_intervals_by_host_job, S.TOP_ERROR_INTERVALS_BY_HOST_SQL),
    (J.top_error_intervals_job, S.TOP_ERROR_INTERVALS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf, job, sql):
    d = tables_dir(sf)
    actual = rows_of_spark(job(spark, d))
    expected = rows_of_duck(duck_for(d), sql)
    assert_same_rows(actual, expected)


def test_ordered_reports_keep_their_order(spark):
    d = tables_dir("odd")
    con = duck_for(d)
    top = rows_of_spark(J.top_error_intervals_job(spark, d))
    assert_same_rows(top, rows_of_duck(con, S.TOP_ERROR_INTERVALS_SQL), ordered=True)
    ns = [r[0] for r in top]
    assert ns == sorted(ns, reverse=True) and len(set(ns)) == len(ns)
    host_rows = rows_of_spark(J.top_error_intervals_by_host_job(spark, d))
    assert host_rows == sorted(host_rows, key=lambda r: (r[0], -r[1]))
