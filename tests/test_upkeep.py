"""Growing histories, reasons for a risk and scores at past dates."""

from __future__ import annotations

import json

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ebbtide.functions.schemas import FEATURE_COLUMNS
from ebbtide.operators import history, upkeep
from ebbtide.plans import inputs as inp
from ebbtide.plans import risk
from ebbtide.sources.archive import reject_lines, scan_lines


def event_rows(spark, rows):
    """Made-up events: id, type, repository, login, minute and payload."""
    schema = "id string, type string, repo_name string, actor_login string, minute long, payload string"
    made = spark.createDataFrame(rows, schema)
    return made.withColumn("event_ts", F.timestamp_seconds(F.col("minute") * 60)).drop("minute")


def test_files_are_added_once_in_any_portions(spark, odd, scratch):
    lines, names = inp.table(spark, odd, "archive_lines"), inp.listed(spark, odd)
    first = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    for folder, portions in {"a": [lines], "b": [lines.where(~first), lines.where(first), lines]}.items():
        history.start_history(inp.bronze(spark, odd), f"{scratch}/{folder}")
        added = [history.add_files(part, names, f"{scratch}/{folder}") for part in portions]
        assert sum(added) == lines.select("file_name").distinct().count()
    assert added[-1] == 0
    one, many = (history.read_history(spark, f"{scratch}/{f}") for f in "ab")
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()
    rejected = spark.read.parquet(f"{scratch}/b/rejected_lines")
    assert rejected.count() == reject_lines(lines).count() > 0


def test_issues_are_answered_by_others_only(spark):
    def issue(number, action="created"):
        return json.dumps({"action": action, "issue": {"number": number}})

    events = event_rows(spark, [
        ("1", "IssuesEvent", "a/b", "ann", 0, issue(1, "opened")),
        ("2", "IssueCommentEvent", "a/b", "ann", 60, issue(1)),
        ("3", "IssueCommentEvent", "a/b", None, 90, issue(1)),
        ("4", "IssuesEvent", "a/b", "bob", 120, issue(1, "closed")),
        ("4", "IssuesEvent", "a/b", "bob", 120, issue(1, "closed")),
        ("5", "IssuesEvent", "a/b", "ann", 5, issue(2, "opened")),
        ("6", "IssueCommentEvent", "a/b", "bob", 5, issue(2)),
        ("7", "IssueCommentEvent", "a/c", "bob", 9, issue(2)),
        ("8", "IssuesEvent", "a/b", None, 5, issue(3, "opened")),
        ("9", "IssueCommentEvent", "a/b", "bob", 9, issue(3)),
        ("10", "IssuesEvent", "a/b", "bob", 9, issue("4", "opened")),
        ("11", "ReleaseEvent", "a/b", "bob", 9, None),
    ])
    names = spark.createDataFrame([("a/b",), ("a/none",)], "repo_name string")
    found = {r["repo_name"]: tuple(r)[1:] for r in upkeep.maintenance_signs(events, names).collect()}
    assert found["a/none"] == (None, None, 0, 0, None)
    assert found["a/b"][0] is None and found["a/b"][1] is not None and found["a/b"][2:] == (3, 2, 2.0)


def test_gaps_between_hourly_files(spark):
    files = ["2024-02-29-22.json.gz", "2024-03-01-1.json.gz", "2024-03-01-1.json.gz", "2024-03-01-2.json.gz",
             "2024-03-01-04.json.gz", "2024-02-30-5.json.gz", "2024-03-01-24.json.gz", "notes.txt", None]
    lines = spark.createDataFrame([(f,) for f in files], "file_name string")
    found = [(str(r[0]), str(r[1]), r[2]) for r in upkeep.archive_gaps(lines).collect()]
    assert found == [("2024-02-29 23:00:00", "2024-03-01 01:00:00", 2)]
    assert upkeep.archive_gaps(lines.limit(0)).isEmpty()


def test_reasons_add_up_to_the_risk_of_typical_features(spark, sf001):
    rows = risk.risk_reasons(spark, sf001).toPandas()
    assert len(rows) == rows.repo_name.nunique() * len(FEATURE_COLUMNS) > 0
    assert rows.risk.between(0, 1).all() and (rows.risk - rows.effect).between(0, 1).all()
    assert (rows.effect[rows.value == rows.typical] == 0).all() and (rows.effect != 0).any()
    assert (rows.groupby("feature").value.median() == rows.groupby("feature").typical.first()).all()
    ranked = rows.sort_values(["repo_name", "effect", "feature"], ascending=[True, False, True])
    assert (ranked.reason_rank == ranked.groupby("repo_name").cumcount() + 1).all()


def test_scores_at_past_dates_foresee_silence(spark, sf001):
    found = risk.risk_backtest(spark, sf001).cache()
    assert found.select("cutoff", "repo_name").distinct().count() == found.count()
    assert found.where("risk not between 0 and 1").isEmpty()
    area = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label")
    for cutoff in [r[0] for r in found.select("cutoff").distinct().collect()]:
        rows = found.where(F.col("cutoff") == cutoff)
        assert area.evaluate(rows) >= 0.75
