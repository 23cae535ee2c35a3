"""Laws for queries whose result SQL cannot state: round trips, partitions,
brute-force comparisons and model-score properties."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from ebbtide.operators.risk import assign_folds
from ebbtide.plans import batch, inputs, risk
from ebbtide.plans.sql_fragments import DENSE_CTES, GOLD_CTES, LABELLED_CTE, with_ctes
from tests.compare import duck


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scan_and_rejects_partition_the_lines(spark, dataset, sf001, odd):
    data_dir = sf001 if dataset == "sf0.01" else odd
    scanned = {(r.file_name, r.line_no) for r in batch.archive_scan(spark, data_dir).collect()}
    rejected = {(r.file_name, r.line_no) for r in batch.archive_rejects(spark, data_dir).collect()}
    everything = {
        (r.file_name, r.line_no) for r in inputs.table(spark, data_dir, "archive_lines").collect()
    }
    assert not scanned & rejected
    assert scanned | rejected == everything


def _write_messages(path: str, rows: list[tuple]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    table = pa.table(
        {
            "msg_partition": pa.array([r[0] for r in rows], pa.int32()),
            "msg_offset": pa.array([r[1] for r in rows], pa.int64()),
            "msg_ts": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "value": pa.array([r[3] for r in rows], pa.binary()),
        }
    )
    pq.write_table(table, path)


def test_risk_scores_laws(spark, sf001):
    scores = risk.risk_scores(spark, sf001).collect()
    n = len(scores)
    assert sorted(r.risk_rank for r in scores) == list(range(1, n + 1))
    assert all(0.0 <= r.risk <= 1.0 and r.at_risk == (r.risk >= 0.5) for r in scores)
    dense = inputs.dense(spark, sf001)
    last4 = (
        dense.filter(F.col("week_start") >= F.lit(dt.datetime(2024, 6, 3)))
        .groupBy("repo_name")
        .agg(F.sum("activity_score").alias("s"), F.count("*").alias("n"))
        .collect()
    )
    silent = {r.repo_name for r in last4 if r.n == 4 and r.s == 0}
    risk_of = {r.repo_name: r.risk for r in scores}
    quiet = [risk_of[x] for x in silent]
    others = [v for k, v in risk_of.items() if k not in silent]
    assert quiet and others
    assert sum(quiet) / len(quiet) > sum(others) / len(others)


def test_saved_model_scores_and_keeps_folds(spark, sf0001, scratch):
    risk.risk_model_training(spark, sf0001, f"{scratch}/first")
    scores = risk.risk_scores(spark, sf0001, f"{scratch}/first")
    assert scores.count() > 0 and scores.filter("risk not between 0 and 1").count() == 0

    first = spark.read.parquet(f"{scratch}/first/folds")
    names = first.select("repo_name").unionByName(
        spark.range(30).selectExpr("concat('new/repo', id) as repo_name")
    )
    folds = {tuple(r) for r in assign_folds(names, first).collect()}
    assert {tuple(r) for r in first.collect()} <= folds
    assert len(folds) == names.count()


def test_second_batch_run_replaces_the_first(spark, sf0001, scratch):
    rows = [batch.batch_weekly_job(spark, sf0001, f"{scratch}/out").count() for _ in range(2)]
    assert rows[0] == rows[1] > 0


def test_live_risk_scores_are_ranked_probabilities(spark, sf001):
    scores = risk.live_risk_scores(spark, sf001).collect()
    assert sorted(r.risk_rank for r in scores) == list(range(1, len(scores) + 1))
    assert all(0.0 <= r.risk <= 1.0 for r in scores)


def test_hyperparameter_search_reports_one_best(spark, sf0001):
    out = risk.hyperparameter_search(spark, sf0001).collect()
    assert len(out) == 4 and sum(r.is_best for r in out) == 1
    best = [r for r in out if r.is_best][0]
    assert best.mean_f2 == max(r.mean_f2 for r in out)
    assert all(0.0 <= r.mean_f2 <= 1.0 for r in out)



def test_training_rows_match_labelled_dense_rows_and_split(spark, sf001):
    con = duck(sf001)
    labelled = con.sql(
        with_ctes(GOLD_CTES[:4] + DENSE_CTES + [LABELLED_CTE], "SELECT * FROM labelled")
    ).df()
    assert len(labelled) == len(con.sql(risk.ABANDONMENT_LABELS_SQL).df())
    split = {r.repo_name: (r.is_test, r.fold) for r in risk.fold_assignment(spark, sf001).collect()}
    rows = {(r.repo_name, r.week_start): r for r in risk.training_rows(spark, sf001).collect()}
    assert len(rows) == len(labelled)
    for rec in labelled.itertuples(index=False):
        got = rows[(rec.repo_name, rec.week_start.to_pydatetime())]
        assert got.push_count == rec.push_count and got.activity_score == rec.activity_score
        assert got.label == int(rec.future_score == 0)
        expected_avg = 0.0 if rec.push_count_4wk_avg != rec.push_count_4wk_avg else rec.push_count_4wk_avg
        assert got.push_count_4wk_avg == pytest.approx(expected_avg)
        assert (got.is_test, got.fold) == split[rec.repo_name]


def test_held_out_auc_law(spark, sf001):
    held = risk.risk_model_training(spark, sf001).withColumn("label", F.col("label").cast("double"))
    counts = {r.label: r["count"] for r in held.groupBy("label").count().collect()}
    assert all(0.0 <= r.risk <= 1.0 for r in held.select("risk").collect())
    assert min(counts.get(0.0, 0), counts.get(1.0, 0)) >= 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(held)
    assert auc >= 0.75
