"""Approximate reports checked against exact brute-force answers within their stated bounds."""

from __future__ import annotations

import math

import pytest

from loglens.plans import sketch_jobs as K
from loglens.plans.report_sql import PARSED_LINES_CTE, UTF16_LENGTH_SQL
from tests.conftest import duck_for, tables_dir

SFS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SFS)
def test_distinct_estimates_within_five_percent(spark, sf):
    d = tables_dir(sf)
    got = {r["level"]: r["distinct_estimate"] for r in K.approx_distinct_messages_by_level_job(spark, d).collect()}
    exact = dict(duck_for(d).execute(
        f"WITH {PARSED_LINES_CTE} SELECT level, count(DISTINCT body) FROM parsed "
        "WHERE level IS NOT NULL AND body IS NOT NULL GROUP BY level").fetchall())
    assert set(got) == set(exact)
    for level, n in exact.items():
        assert abs(got[level] - n) <= 0.05 * n, (level, got[level], n)


@pytest.mark.parametrize("sf", SFS)
def test_quantiles_have_ranks_within_one_percent(spark, sf):
    d = tables_dir(sf)
    con = duck_for(d)
    lengths = {}
    for level, c in con.execute(
        f"WITH {PARSED_LINES_CTE} SELECT level, {UTF16_LENGTH_SQL} FROM parsed "
        "WHERE level IS NOT NULL AND message IS NOT NULL").fetchall():
        lengths.setdefault(level, []).append(c)
    rows = K.approx_message_length_quantiles_job(spark, d).collect()
    assert {r["level"] for r in rows} == set(lengths)
    for r in rows:
        xs = sorted(lengths[r["level"]])
        n = len(xs)
        assert r["n"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = p * n
            # Some rank held by the value lies within 1% of n of the target rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["level"], p, v, lo, hi, target)


@pytest.mark.parametrize("sf", SFS)
def test_heavy_hitters_meet_their_guarantees(spark, sf):
    d = tables_dir(sf)
    exact = dict(duck_for(d).execute(
        f"WITH {PARSED_LINES_CTE} SELECT body, count(*) FROM parsed WHERE body IS NOT NULL GROUP BY body").fetchall())
    total = sum(exact.values())
    got = {r["body"]: r["est_n"] for r in K.heavy_hitter_messages_job(spark, d).collect()}
    for body, n in exact.items():
        if n >= 0.001 * total:
            assert body in got, body
    for body, est in got.items():
        n = exact[body]
        assert n >= 0.0005 * total
        assert n - 0.0005 * total <= est <= n


def test_heavy_hitter_summary_is_exact_when_small(spark):
    # Made-up bodies for the test: one hot value among many rare ones, in several partitions.
    from loglens.operators.sketches import heavy_hitter_messages

    rows = [(" hot",)] * 400 + [(f" rare {i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "message string").repartition(4)
    got = {r["body"]: r["est_n"] for r in heavy_hitter_messages(df, support=0.1, error=0.01).collect()}
    assert got == {"hot": 400}


@pytest.mark.parametrize("sf", SFS)
def test_sampled_shares_within_bound(spark, sf):
    d = tables_dir(sf)
    exact = dict(duck_for(d).execute(
        f"WITH {PARSED_LINES_CTE} SELECT level, count(*) FROM parsed WHERE level IS NOT NULL GROUP BY level").fetchall())
    n = sum(exact.values())
    got = {r["level"]: r["share_estimate"] for r in K.sampled_level_shares_job(spark, d).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for level, c in exact.items():
        share = c / n
        if share > 10 / math.sqrt(n):
            assert level in got
        assert abs(got.get(level, 0.0) - share) <= 5 / math.sqrt(n)
    again = {r["level"]: r["share_estimate"] for r in K.sampled_level_shares_job(spark, d).collect()}
    assert again == got


@pytest.mark.parametrize("sf", SFS)
def test_delivery_delay_quantiles_have_ranks_within_one_percent(spark, sf):
    from loglens.plans.analysis_sql import DATED_CTE

    d = tables_dir(sf)
    delays = {}
    for service, delay in duck_for(d).execute(
        f"WITH {DATED_CTE} SELECT service, CAST(floor((epoch_us(received_at) - epoch_us(CAST(log_date AS TIMESTAMP) "
        "+ to_milliseconds(tod_ms))) / 1000000.0) AS BIGINT) FROM dated WHERE tod_ms IS NOT NULL AND log_date IS NOT NULL"
    ).fetchall():
        delays.setdefault(service, []).append(delay)
    rows = K.delivery_delay_quantiles_by_service_job(spark, d).collect()
    assert {r["service"] for r in rows} == set(delays)
    for r in rows:
        xs = sorted(delays[r["service"]])
        n = len(xs)
        assert r["n_timed"] == n
        for p, v in ((0.5, r["p50_delay_s"]), (0.9, r["p90_delay_s"]), (0.99, r["p99_delay_s"])):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert v in xs and lo - 0.01 * n <= p * n <= hi + 0.01 * n, (r["service"], p, v)
