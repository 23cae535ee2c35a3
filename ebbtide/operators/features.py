"""Weekly per-repository activity features.

Gold is sparse: one row per repository and week that has at least one
bronze event, with trailing baselines over the previous four *rows*.  Dense
weeks are the calendar version: every week from a repository's first week
to an as-of date, zero-filled, so that silence shows up as negative
momentum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions import expressions as X
from ebbtide.functions.schemas import BASELINE_ROWS, COUNT_COLUMNS, GOLD_COLUMNS


def weekly_counts(bronze: DataFrame) -> DataFrame:
    """One row per (repo_name, week_start) with bronze rows; seven counts.

    `count_if` per type gives zeros for absent types without a pivot, and
    aggregates partially on the map side, so a repository holding a large
    share of the events never lands whole in one task.  A NULL event time
    forms one NULL week.
    """
    rows = bronze if "week_start" in bronze.columns else bronze.withColumn(
        "week_start", X.week_start("event_ts")
    )
    return rows.groupBy("repo_name", "week_start").agg(*X.type_counts("type"))


def baseline_window(n: int = BASELINE_ROWS):
    """The previous `n` rows of the same repository, current row excluded."""
    return (
        Window.partitionBy("repo_name")
        .orderBy(F.col("week_start").asc_nulls_first())
        .rowsBetween(-n, -1)
    )


def with_baselines(counts: DataFrame, n: int = BASELINE_ROWS) -> DataFrame:
    """Add trailing push and star averages over the previous `n` rows.

    Both averages share one window, so Spark sorts each repository's weekly
    rows once.  The first row of a repository has NULL averages.
    """
    w = baseline_window(n)
    return counts.withColumn("push_count_4wk_avg", F.avg("push_count").over(w)).withColumn(
        "star_count_4wk_avg", F.avg("star_count").over(w)
    )


def with_scores(df: DataFrame) -> DataFrame:
    """Add `activity_score` and `momentum_delta`."""
    return df.withColumn("activity_score", X.activity_score()).withColumn(
        "momentum_delta", X.momentum_delta()
    )


def features_from_counts(counts: DataFrame, n: int = BASELINE_ROWS) -> DataFrame:
    """Weekly counts -> the 13 gold columns in their fixed order."""
    return with_scores(with_baselines(counts, n)).select(*GOLD_COLUMNS)


def weekly_features(bronze: DataFrame, n: int = BASELINE_ROWS) -> DataFrame:
    """Bronze -> gold weekly features (sparse weeks)."""
    return features_from_counts(weekly_counts(bronze), n)


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for an as-of instant given as ISO text or datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%dT%H:%M:%S") + "Z"
    return X.parse_instant(F.lit(value))


def last_complete_week(as_of: str | dt.datetime) -> Column:
    """Monday of the last week that ends by `as_of` (week_start + 7 days <= as_of)."""
    return X.week_start(instant(as_of) - F.expr("INTERVAL 7 DAYS"))


def dense_counts(counts: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Zero-filled weekly counts from each repository's first week to `as_of`.

    The NULL week and weeks that do not end by `as_of` are dropped.  Each
    week's row also stands for the silent weeks up to the repository's next
    row, so the counts are read once and joined with nothing.
    """
    last_week = last_complete_week(as_of)
    sparse = counts.filter(F.col("week_start").isNotNull() & (F.col("week_start") <= last_week))
    week = F.expr("INTERVAL 7 DAYS")
    following = F.lead("week_start").over(Window.partitionBy("repo_name").orderBy("week_start"))
    last = F.coalesce(F.col("following") - week, last_week)
    filled = sparse.withColumn("following", following).withColumn(
        "week", F.explode(F.sequence(F.col("week_start"), last, week))
    )
    counted = F.col("week") == F.col("week_start")
    return filled.select(
        "repo_name",
        F.col("week").alias("week_start"),
        *[F.when(counted, F.col(c)).otherwise(0).cast("bigint").alias(c) for c in COUNT_COLUMNS],
    )


def dense_weeks(counts: DataFrame, as_of: str | dt.datetime, n: int = BASELINE_ROWS) -> DataFrame:
    """Dense calendar weeks with baselines, score and momentum recomputed."""
    return features_from_counts(dense_counts(counts, as_of), n)


def recent_history(bronze: DataFrame, as_of: str | dt.datetime, days: int = 60) -> DataFrame:
    """Bronze rows with `as_of - days < event_ts <= as_of`; NULL times drop."""
    end = instant(as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    return bronze.filter((F.col("event_ts") > start) & (F.col("event_ts") <= end))
