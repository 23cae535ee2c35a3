"""Data-quality reports over archived events and the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions import expressions as X


def unparsed_timestamps(archive: DataFrame) -> DataFrame:
    """Rows whose `created_at` is present but not a readable instant."""
    return archive.filter(X.is_unreadable_instant("created_at")).select(
        "id", F.col("repo.name").alias("repo_name"), "created_at"
    )


def repeated_ids(archive: DataFrame) -> DataFrame:
    """Ids on two or more rows with their row count (partial counts first)."""
    return (
        archive.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def case_variant_names(archive: DataFrame, watched: DataFrame) -> DataFrame:
    """Archive names that equal a watched name only after lower-casing.

    The archive is first cut to names whose lower-case form is watched (a
    broadcast semi-join on the small list), then counted per exact name, so
    only near-misses reach the aggregation shuffle.
    """
    lowered = watched.select(
        F.col("repo_name").alias("watched_name"), F.lower("repo_name").alias("lname")
    )
    names = archive.select(F.col("repo.name").alias("repo_name")).filter(
        F.col("repo_name").isNotNull()
    )
    near = names.withColumn("lname", F.lower("repo_name")).join(
        lowered.select("lname").distinct(), "lname", "left_semi"
    )
    counted = near.groupBy("repo_name", "lname").agg(F.count(F.lit(1)).alias("n_events"))
    exact = watched.select("repo_name")
    misses = counted.join(exact, "repo_name", "left_anti")
    return misses.join(lowered, "lname").select("repo_name", "watched_name", "n_events")
