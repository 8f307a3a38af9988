"""Properties: the parser against a plain statement of its rules on random lines, report
invariants, and independence from partitioning and the session time zone."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators.structure import structure_log_lines
from loglens.plans import analysis_jobs as A
from loglens.plans.common import parsed_log_lines
from loglens.plans import report_jobs as R
from tests.conftest import rows_of_spark, tables_dir

TIME_DIGITS = "0123456789"


def expected_fields(line: str):
    """The parsing rules written out in plain Python."""
    text = line[:-1] if line.endswith("\r") else line
    blank = text.rstrip(" ") == ""
    time_text = None if blank else text.split(" ", 1)[0]
    tokens = text.rstrip(" ").split(" ")
    level = tokens[2] if len(tokens) >= 3 else None
    if blank:
        message = None
    elif " - " in text:
        message = text[text.index(" - ") + 2:]
    else:
        message = text[1:]
    tod = None
    t = time_text
    if (
        t is not None and len(t) == 12 and t[2] == ":" and t[5] == ":" and t[8] == "."
        and all(t[i] in TIME_DIGITS for i in (0, 1, 3, 4, 6, 7, 9, 10, 11))
    ):
        h, m, s, ms = int(t[0:2]), int(t[3:5]), int(t[6:8]), int(t[9:12])
        if h < 24 and m < 60 and s < 60:
            tod = ((h * 60 + m) * 60 + s) * 1000 + ms
    return time_text, level, message, tod


PIECES = st.sampled_from([
    " ", "  ", " - ", "-", "\t", "\r", "ERROR", "error", "INFO ", "[t-1]", "[pool 1]", "a.B$",
    "10:00:00.000", "23:59:59.999", "24:00:00.000", "12:30:00", "9:00:00.000", "1O:00:00.000",
    "x", "é", "\U0001F600", "Caused by: ", "00:00:00.000\r", ",", "  -  ",
])
LINES = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=40, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_parser_matches_the_rules(spark, lines):
    # Made-up lines assembled from awkward pieces.
    rows = [("h", "/l/app.2026-03-02.0.log", i, ln, dt.datetime(2026, 3, 2)) for i, ln in enumerate(lines)]
    df = spark.createDataFrame(rows, "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz")
    got = {r["byte_offset"]: (r["time_text"], r["level"], r["message"], r["tod_ms"])
           for r in structure_log_lines(df).collect()}
    for i, ln in enumerate(lines):
        assert got[i] == expected_fields(ln), repr(ln)


def test_report_laws(spark):
    d = tables_dir("odd")
    logs = parsed_log_lines(spark, d)
    with_level = logs.where(F.col("level").isNotNull()).count()
    assert sum(r["n"] for r in R.level_counts_job(spark, d).collect()) == with_level
    in_range = {r["level"]: r["n"] for r in R.level_counts_in_range_job(spark, d).collect()}
    buckets = R.error_counts_by_interval_job(spark, d).collect()
    assert sum(r["n"] for r in buckets) == in_range.get("ERROR", 0)
    top = R.top_error_intervals_job(spark, d).collect()
    assert {r["n"] for r in top} == {r["n"] for r in buckets}
    by_service = A.level_counts_by_service_job(spark, d).groupBy("level").agg(F.sum("n").alias("n"))
    assert sorted(rows_of_spark(by_service)) == sorted(rows_of_spark(R.level_counts_job(spark, d)))


def test_results_do_not_depend_on_time_zone_or_partitioning(spark):
    d = tables_dir("sf0.001")
    jobs = [A.event_dates_from_file_names_job, A.error_counts_by_day_bucket_job, A.late_arrivals_job,
            R.level_counts_in_range_job, R.error_counts_by_interval_job]
    before = [sorted(rows_of_spark(j(spark, d)), key=repr) for j in jobs]
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = [sorted(rows_of_spark(j(spark, d)), key=repr) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert before == after


def _hms(ms: int) -> str:
    s = (ms % 86_400_000) // 1000
    return f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    start=st.integers(0, 86_399_999),
    width_s=st.sampled_from([1, 7, 20, 600, 3600, 86_400]),
    tods=st.lists(st.integers(0, 86_399_999), min_size=30, max_size=30),
)
def test_bucket_arithmetic_matches_plain_python(spark, start, width_s, tods):
    from loglens.functions.timeofday import format_hms_millis
    from loglens.operators.structure import with_time_buckets

    start_text = f"{_hms(start)}.{start % 1000:03d}"
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tods)], "i long, tod_ms long")
    got = {r["i"]: (r["bucket_start_ms"], r["interval_label"]) for r in with_time_buckets(df, start_text, width_s).collect()}
    w = width_s * 1000
    for i, t in enumerate(tods):
        b = t - (t - start) % w
        assert b <= t < b + w and (b - start) % w == 0
        assert got[i] == (b, f"{_hms(b)}-{_hms(b + w)}")
    back = spark.createDataFrame([(t,) for t in tods], "tod_ms long").select(format_hms_millis("tod_ms").alias("t"))
    assert [r["t"] for r in back.collect()] == [f"{_hms(t)}.{t % 1000:03d}" for t in tods]


def expected_report_line(line: str):
    """Saved report line rules in plain Python: (label, count) accepted, 'skipped' or 'missing'."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return "missing"
    second = fields[1]
    body = second[1:] if second[:1] in "+-" and second[:1] != "" else second
    if body and all(c in "0123456789" for c in body):
        n = int(second)
        if -(2**31) <= n < 2**31:
            return (fields[0], n)
    return "skipped"


REPORT_PIECES = st.sampled_from(["a-b", ",", "3", "+4", "-2", " 3", "3.0", "x", "", "99999999999", "2147483647",
                                 "-2147483648", "2147483648", "٣", "12:00:00-12:00:20", ",,"])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(REPORT_PIECES, max_size=5).map("".join), min_size=30, max_size=30))
def test_report_line_parsing_matches_the_rules(spark, lines):
    # Made-up saved report lines assembled from awkward pieces.
    from loglens.sources.report_text import classify_report_lines

    df = spark.createDataFrame([("r", i, ln) for i, ln in enumerate(lines)], "report_path string, line_no int, line string")
    got = {r["line_no"]: (r["status"], r["interval_label"], r["n"]) for r in classify_report_lines(df).collect()}
    for i, ln in enumerate(lines):
        exp = expected_report_line(ln)
        status, label, n = got[i]
        if exp in ("missing", "skipped"):
            assert status == exp, repr(ln)
        else:
            assert (status, label, n) == ("accepted", exp[0], exp[1]), repr(ln)
