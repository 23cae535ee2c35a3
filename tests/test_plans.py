"""Physical-plan checks: pushdown, pruning, broadcast, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from ebbtide.operators import events
from ebbtide.plans import batch, relay, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "fn",
    [
        batch.weekly_features,
        batch.bronze_events,
        reports.dense_weeks,
        reports.live_momentum,
        relay.forwarded_counts,
    ],
)
def test_no_python_evaluation_in_plans(spark, sf001, fn):
    text = _formatted(fn(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_type_filter_and_columns_reach_the_scan(spark, sf001):
    text = _formatted(batch.weekly_features(spark, sf001))
    assert "PushedFilters: [In(type, [CreateEvent,ForkEvent" in text
    assert "ReadSchema: struct<type:string,repo:struct<name:string>,created_at:string>" in text


def test_watchlist_is_broadcast(spark, sf001):
    text = _formatted(batch.weekly_features(spark, sf001))
    assert "BroadcastHashJoin LeftSemi" in text


def test_features_use_two_shuffles_and_partitioned_window(spark, sf001):
    text = _formatted(batch.weekly_features(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.MULTILINE)) == 2
    assert "Window" in text
    assert "SinglePartition" not in text


@pytest.mark.parametrize("fn,text", [(relay.forwarded_counts, "value")])
def test_first_per_id_carries_no_json_text(spark, sf001, fn, text):
    keys = [line for line in _plan(fn(spark, sf001)).splitlines() if "partial_min" in line]
    assert keys and not any(re.search(rf"\b{text}\b", line) for line in keys)


def test_top_k_is_take_ordered(spark, sf001):
    text = _plan(reports.latest_activity(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_bronze_read_prunes_type_partitions(spark, sf001):
    text = _formatted(batch.bronze_by_type(spark, sf001))
    assert re.search(r"PartitionFilters: \[type#\d+ IN \(PushEvent,PullRequestEvent\)\]", text)


@pytest.mark.parametrize(
    "fn,function",
    [
        (batch.weekly_features, "partial_count"),
        (batch.archive_dedup, "partial_first"),
        (batch.archive_repeats, "partial_count"),
        (relay.forwarded_counts, "partial_min"),
        (reports.weekly_contributors, "partial_count"),
    ],
)
def test_hot_keys_are_partially_aggregated_before_the_shuffle(spark, sf001, fn, function):
    text = _plan(fn(spark, sf001))
    assert function in text


def test_only_repeated_events_are_shuffled(spark, sf001):
    archive = spark.read.parquet(f"{sf001}/archive_events.parquet")
    found = events.drop_repeats(archive)
    text = _plan(found)
    once, repeated = text.split("LeftSemi")[0], text.split("LeftSemi")[1]
    assert "LeftAnti" in once
    # The part before the semi-join's own aggregate moves no rows.
    assert once.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning" not in repeated
    assert found.count() == archive.select("id").distinct().count()


def test_repeats_with_null_ids_and_too_many_to_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c")], "id int, x string")
    for most in (events.MAX_REPEATED_IDS, 0):
        monkeypatch.setattr(events, "MAX_REPEATED_IDS", most)
        assert sorted(r.x for r in events.drop_repeats(df).collect()) == ["a", "b", "c"]


def test_bronze_has_few_files_for_each_type(spark, sf001, scratch):
    batch.bronze_events(spark, sf001, f"{scratch}/bronze")
    files = spark.read.parquet(f"{scratch}/bronze").inputFiles()
    assert len(files) == 7
    again = batch.bronze_events(spark, sf001, f"{scratch}/bronze")
    assert len(spark.read.parquet(f"{scratch}/bronze").inputFiles()) == 7 and again.count() > 0
