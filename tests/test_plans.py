"""Plan shape: core reports stay in the JVM, combine before shuffling and prune the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from loglens.operators.ordering import in_order, with_group_offset
from loglens.plans import analysis_jobs as A
from loglens.plans import report_jobs as R
from loglens.plans import sketch_jobs as K
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JVM_ONLY = [
    R.level_counts_rows, R.level_counts_in_range_rows, R.error_counts_by_interval_rows, R.top_error_intervals_rows,
    R.char_counts_by_timestamp_rows, R.level_distribution_by_interval_job, R.rank_error_intervals_job,
    A.extract_pattern_instances_job, A.longest_match_by_level_job, A.dedupe_resent_lines_job,
    A.file_line_summary_job, A.error_bursts_job, A.group_multiline_errors_job, A.level_counts_by_service_job,
    A.error_counts_by_logger_job, A.error_share_by_service_day_job, A.level_counts_for_all_settings_job,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_the_plan(spark, job):
    text = plan_text(job(spark, tables_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [R.level_counts_rows, R.error_counts_by_interval_rows, R.char_counts_by_timestamp_rows,
                                 A.file_line_summary_job, A.level_counts_by_service_job])
def test_partial_aggregation_before_each_hash_exchange(spark, job):
    text = plan_text(job(spark, tables_dir("sf0.001")))
    assert "partial_" in text
    tree = text.split("\n\n")[0]
    lines = [ln.strip(" +-:") for ln in tree.splitlines()]
    for i, ln in enumerate(lines):
        if ln.startswith("Exchange"):
            # The child of every shuffle is the map-side (partial) aggregate.
            assert lines[i + 1].startswith(("HashAggregate", "SortAggregate", "ObjectHashAggregate")), lines


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(R.level_counts_rows(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in text
    text = plan_text(A.level_counts_by_service_job(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<file_path:string,line:string>" in text


def test_manifest_join_is_planned_as_broadcast_when_small(spark):
    text = plan_text(A.level_counts_by_service_job(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize("job", [A.error_share_by_service_day_job, K.delivery_delay_quantiles_by_service_job], ids=lambda j: j.__name__)
def test_dates_and_services_come_from_one_manifest_join(spark, job):
    tree = plan_text(job(spark, tables_dir("sf0.001"))).split("\n\n")[0]
    assert tree.count("Join") == 1 and tree.count("Scan parquet") == 2


def test_sums_within_groups_do_not_shuffle_the_rows_again(spark):
    rows = [((None, "a", "b")[i % 3], i, i % 7) for i in range(500)]
    ordered = in_order(spark.createDataFrame(rows, "g string, at int, size int"), ["g", "at"])
    placed = with_group_offset(ordered, ["g"], "size", "before")
    assert "SortMergeJoin" not in plan_text(placed)
    expected = {(g, at, size): sum(s for h, a, s in rows if h == g and a < at) for g, at, size in rows}
    assert {(r["g"], r["at"], r["size"]): r["before"] for r in placed.collect()} == expected
