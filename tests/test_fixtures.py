"""Golden tests of the batch job and dashboard reads on the archive fixture."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ebbtide.operators import events as ev
from ebbtide.operators import features as feat
from ebbtide.operators import reports as rep
from ebbtide.plans.batch_job import run_batch_job
from ebbtide.sources import archive as arc
from ebbtide.sources import tables as tb
from ebbtide.sources import watchlist as wl
from tests import fixtures as fx


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _gold_rows(df):
    rows = [tuple(r) for r in df.orderBy("repo_name", F.col("week_start").asc_nulls_first()).collect()]
    return rows


def test_batch_job_on_archive_fixture(spark, scratch):
    archive, watchlist = fx.write_archive(scratch)
    result = run_batch_job(spark, [archive], watchlist, f"{scratch}/out")
    assert result.layer_counts == {"allowlist": 5, "bronze": 18, "gold": 9}
    report = {r.layer: r.n_rows for r in spark.read.parquet(result.counts_path).collect()}
    assert report == result.layer_counts
    got = _gold_rows(result.gold)
    assert len(got) == len(fx.EXPECTED_GOLD)
    for g, e in zip(got, fx.EXPECTED_GOLD):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)


def test_rerun_replaces_earlier_output(spark, scratch):
    archive, watchlist = fx.write_archive(scratch)
    run_batch_job(spark, [archive], watchlist, f"{scratch}/out")
    second = run_batch_job(spark, archive, watchlist, f"{scratch}/out")
    assert second.gold.count() == 9
    assert spark.read.parquet(second.bronze_path).count() == 18


def test_keep_duplicates_doubles_listed_twice(spark, scratch):
    archive, watchlist = fx.write_archive(scratch)
    result = run_batch_job(spark, archive, watchlist, f"{scratch}/out", keep_duplicates=True)
    assert result.layer_counts["bronze"] == 19
    dup = result.gold.filter("repo_name = 'acme/dup'").first()
    assert (dup.push_count, dup.activity_score, dup.momentum_delta) == (2, 2, 2.0)


def _fixture_gold(spark, scratch):
    archive, watchlist = fx.write_archive(scratch)
    names = wl.watched_names(wl.read_watchlist(spark, watchlist))
    bronze = ev.to_bronze(arc.read_archive(spark, archive), names)
    return feat.weekly_features(bronze)


def test_top_repos_limit_before_sum_and_nulls_first(spark, scratch):
    gold = _fixture_gold(spark, scratch)
    all_rows = {r.repo_name: r.activity_score for r in rep.top_repos(gold, n=200).collect()}
    assert all_rows == {"acme/api": 10, "acme/pad": 3, "acme/dup": 1}
    newest_four = {r.repo_name: r.activity_score for r in rep.top_repos(gold, n=4).collect()}
    assert newest_four == {"acme/api": 3, "acme/pad": 1}


def test_latest_activity_puts_null_week_first(spark, scratch):
    first = rep.latest_activity(_fixture_gold(spark, scratch)).first()
    assert first.repo_name == "acme/pad" and first.week_start is None


def test_malformed_line_and_case_variant_are_dropped(spark, scratch):
    archive, watchlist = fx.write_archive(scratch)
    events = arc.read_archive(spark, archive)
    assert events.filter(F.col("type").isNull()).count() == 1
    names = wl.watched_names(wl.read_watchlist(spark, watchlist))
    bronze = ev.to_bronze(events, names)
    assert bronze.filter("repo_name = 'ACME/api'").count() == 0
    assert bronze.filter("type = 'DeleteEvent'").count() == 0


def test_watchlist_strips_tabs_and_carriage_returns(spark, scratch):
    _, watchlist = fx.write_archive(scratch)
    lines = wl.read_watchlist(spark, watchlist)
    assert sorted(r.repo_name for r in wl.listed_names(lines).collect()) == [
        "acme/api",
        "acme/dup",
        "acme/dup",
        "acme/pad",
        "acme/quiet",
    ]
    dups = wl.duplicate_names(lines).collect()
    assert [(r.repo_name, r.n_lines) for r in dups] == [("acme/dup", 2)]


def test_dense_weeks_show_silence_as_negative_momentum(spark, scratch):
    gold = _fixture_gold(spark, scratch)
    counts = gold.select("repo_name", "week_start", *[c for c in gold.columns if c.endswith("_count")])
    dense = feat.dense_weeks(counts, "2024-02-26T00:00:00Z").filter("repo_name = 'acme/api'")
    rows = dense.orderBy("week_start").collect()
    assert len(rows) == 8
    silent = [r for r in rows if r.activity_score == 0 and r.star_count == 0 and r.fork_count == 0]
    assert silent and all(r.momentum_delta <= 0 for r in silent)
    gap = [r for r in rows if r.week_start.month == 1 and r.week_start.day in (22, 29)]
    assert [r.push_count for r in gap] == [0, 0]


def test_bronze_by_date_prunes_the_history_window(spark, scratch):
    archive, watchlist = fx.write_archive(scratch)
    result = run_batch_job(spark, archive, watchlist, f"{scratch}/out", bronze_by_date=True)
    assert result.gold.count() == 9
    window = tb.read_bronze(spark, result.bronze_path, since="2024-02-01", until="2024-02-29")
    plan = window._sc._jvm.PythonSQLUtils.explainString(window._jdf.queryExecution(), "formatted")
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters")[1][:300]
    expected = feat.recent_history(tb.read_bronze(spark, result.bronze_path), "2024-02-29T23:59:59Z", 29)
    assert sorted(map(tuple, window.collect())) == sorted(map(tuple, expected.collect()))
    assert window.count() == 4
