"""Risk model tests on planted decline, plus metric arithmetic and split laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ebbtide.functions.schemas import COUNT_COLUMNS
from ebbtide.operators import features as feat
from ebbtide.operators import risk as rk
from ebbtide.plans import risk as plans

WEEKS = 26
START = dt.datetime(2024, 1, 1)


def _planted_counts(spark, n_repos: int = 200):
    """Made-up weekly counts: most repos steady; every fifth tapers over four
    weeks and then stops, at a week that varies by repository."""
    rows = []
    for i in range(n_repos):
        tapering = i % 5 == 0
        stop = 10 + (i * 7) % 12
        for w in range(WEEKS):
            base = 4 + (i * 3 + w * 5) % 5
            if tapering and w >= stop:
                push = 0
            elif tapering and w >= stop - 4:
                push = stop - w
            else:
                push = base
            pr = 1 if push and (i + w) % 3 == 0 else 0
            rows.append(
                (f"org/repo{i}", START + dt.timedelta(weeks=w), push, (i + w) % 2, 0, push % 2, pr, 0, 1 if push else 0)
            )
    return spark.createDataFrame(
        rows, ["repo_name", "week_start", *COUNT_COLUMNS]
    ).withColumn("week_start", F.col("week_start").cast("timestamp"))


@pytest.fixture(scope="module")
def planted(spark):
    counts = _planted_counts(spark)
    as_of = (START + dt.timedelta(weeks=WEEKS)).strftime("%Y-%m-%dT%H:%M:%SZ")
    dense = feat.dense_weeks(counts, as_of)
    return rk.training_rows(rk.label_abandonment(dense)).cache()


def test_planted_decline_is_ranked_above_steady(spark, planted):
    model = rk.train_risk_model(planted.filter(~F.col("is_test")))
    held = rk.score(model, planted.filter(F.col("is_test"))).withColumn(
        "label", F.col("label").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(held)
    assert auc >= 0.9
    risks = held.agg(F.min("risk"), F.max("risk")).first()
    assert 0.0 <= risks[0] <= risks[1] <= 1.0


def test_labels_look_forward_four_weeks(planted):
    rows = planted.filter("repo_name = 'org/repo0'").orderBy("week_start").collect()
    # repo0 stops at week 10: weeks 9.. are followed by four silent weeks.
    labels = [r.label for r in rows]
    assert len(rows) == WEEKS - 4
    assert labels[:9] == [0] * 9 and all(x == 1 for x in labels[9:])


def test_cross_validation_laws(spark, planted):
    cv = rk.cross_validate(planted.cache(), max_iter=10).collect()
    assert sorted(r.fold for r in cv) == [0, 1, 2, 3, 4]
    total = planted.filter(~F.col("is_test")).count()
    assert sum(r.n_rows for r in cv) == total
    for r in cv:
        for m in (r.accuracy, r.precision, r.recall, r.f1):
            assert m is None or 0.0 <= m <= 1.0
        if r.precision and r.recall:
            assert r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall))


def test_metrics_arithmetic(spark):
    # 15 true positives, 11 false positives, 2 false negatives, 61 true negatives.
    rows = [(1, 1)] * 15 + [(0, 1)] * 11 + [(1, 0)] * 2 + [(0, 0)] * 61
    m = rk.classification_metrics(spark.createDataFrame(rows, "label int, prediction int")).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (15, 11, 2, 61)
    assert round(m.accuracy, 3) == 0.854
    assert round(m.precision, 3) == 0.577
    assert round(m.recall, 3) == 0.882
    assert round(m.f1, 3) == 0.698


def test_metrics_null_on_zero_denominator(spark):
    m = rk.classification_metrics(spark.createDataFrame([(0, 0)], "label int, prediction int")).first()
    assert m.precision is None and m.recall is None and m.f1 is None and m.accuracy == 1.0


def test_fold_assignment_laws(spark):
    names = spark.createDataFrame([(f"owner{i}/name{i * 7}",) for i in range(137)], "repo_name string")
    a = {r.repo_name: (r.is_test, r.fold) for r in rk.assign_folds(names).collect()}
    b = {r.repo_name: (r.is_test, r.fold) for r in rk.assign_folds(names.repartition(5).orderBy(F.rand(3))).collect()}
    assert a == b
    n = len(a)
    test_share = sum(t for t, _ in a.values()) / n
    assert 0.1 <= test_share <= 0.3
    for fold in range(5):
        share = sum(1 for t, f in a.values() if f == fold) / n
        assert 0.08 <= share <= 0.24
    assert all((f is None) == t for t, f in a.values())


def test_repositories_that_join_one_by_one_keep_the_shares(spark):
    known = rk.assign_folds(spark.createDataFrame([(f"a/{i}",) for i in range(50)], "repo_name string"))
    first = {tuple(r) for r in known.collect()}
    rows = first
    for i in range(12):
        names = spark.createDataFrame([(r[0],) for r in rows] + [(f"new/{i}",)], "repo_name string")
        known = spark.createDataFrame(list(rows), "repo_name string, is_test boolean, fold int")
        rows = {tuple(r) for r in rk.assign_folds(names, known).collect()}
    assert first < rows and len(rows) == 62
    assert 2 <= sum(is_test for _, is_test, _ in rows - first) <= 3
    for fold in range(rk.N_FOLDS):
        assert 0.08 <= sum(r[2] == fold for r in rows) / len(rows) <= 0.24


def test_stored_folds_are_kept_by_later_runs(spark, sf0001, scratch):
    first = {tuple(r) for r in plans.fold_assignment(spark, sf0001, f"{scratch}/folds").collect()}
    again = {tuple(r) for r in plans.fold_assignment(spark, sf0001, f"{scratch}/folds").collect()}
    assert first == again and len(first) == len({r[0] for r in first})
    assert spark.read.parquet(f"{scratch}/folds").count() == len(first)
