"""Approximate aggregates stay within their stated error of brute force."""

from __future__ import annotations

import math

import pytest

from ebbtide.plans import inputs, reports


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_contributors_within_bound(spark, dataset, sf001, odd):
    data_dir = sf001 if dataset == "sf0.01" else odd
    exact = {
        (r.repo_name, r.week_start): r.n_actors
        for r in reports.weekly_contributors(spark, data_dir).collect()
    }
    approx = {
        (r.repo_name, r.week_start): r.n_actors
        for r in reports.approx_weekly_contributors(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        assert abs(approx[key] - e) <= max(2, 0.1 * e), (key, approx[key], e)
        assert (approx[key] == 0) == (e == 0)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_score_percentiles_within_rank_bound(spark, dataset, sf001, odd):
    data_dir = sf001 if dataset == "sf0.01" else odd
    scores: dict = {}
    for r in inputs.gold(spark, data_dir).select("week_start", "activity_score").collect():
        if r.week_start is not None:
            scores.setdefault(r.week_start, []).append(r.activity_score)
    out = {r.week_start: r for r in reports.weekly_score_percentiles(spark, data_dir).collect()}
    assert out.keys() == scores.keys()
    for week, values in scores.items():
        values.sort()
        n = len(values)
        row = out[week]
        assert row.n_repos == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack, (week, q, got)
