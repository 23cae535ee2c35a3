"""Dashboard reads and per-repository reports over bronze, gold and the live table.

Top-k reads are `orderBy(...).limit(k)`, which Spark plans as a distributed
`TakeOrderedAndProject`: each task keeps its own top k and only those reach
the final merge.  Every sort names a unique tie-breaker so results are
deterministic; NULL weeks and times sort first under descending order, as
the dashboard's database does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions import expressions as X
from ebbtide.functions.schemas import EVENT_TYPES
from ebbtide.operators.features import instant, last_complete_week


def latest_activity(gold: DataFrame, n: int = 200) -> DataFrame:
    """The `n` newest weekly rows: week (NULL first), then score, then name."""
    return (
        gold.orderBy(
            F.col("week_start").desc_nulls_first(),
            F.col("activity_score").desc(),
            F.col("repo_name").asc(),
        )
        .limit(n)
        .select("repo_name", "week_start", "activity_score")
    )


def top_by_score(rows: DataFrame, k: int = 10) -> DataFrame:
    """Sum `activity_score` per repository and keep the `k` largest sums."""
    return (
        rows.groupBy("repo_name")
        .agg(F.sum("activity_score").cast("bigint").alias("activity_score"))
        .orderBy(F.col("activity_score").desc(), F.col("repo_name").asc())
        .limit(k)
    )


def top_repos(gold: DataFrame, k: int = 10, n: int = 200) -> DataFrame:
    """Top `k` repositories by score summed over only the `n` newest rows."""
    return top_by_score(latest_activity(gold, n), k)


def top_repos_all_weeks(gold: DataFrame, k: int = 10) -> DataFrame:
    """Top `k` repositories by score summed over every weekly row."""
    return top_by_score(gold, k)


def live_feed(live: DataFrame, n: int = 50) -> DataFrame:
    """The `n` most recent live events (NULL times first, then id descending)."""
    return (
        live.orderBy(F.col("created_at").desc_nulls_first(), F.col("id").desc())
        .limit(n)
        .select("id", "event_type", "repo_name", "created_at")
    )


def coverage(live: DataFrame, gold: DataFrame, watched: DataFrame) -> DataFrame:
    """One row: live events, gold rows, repositories with history, listed names.

    Each input is aggregated once; the labelled partial rows are folded by
    one global aggregate over a handful of rows, so no join of single-row
    frames is needed.
    """
    gold_parts = gold.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.count_distinct("repo_name").alias("repos_with_history"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("gold_rows").alias("k"), F.col("gold_rows").alias("v")),
                F.struct(F.lit("repos_with_history").alias("k"), F.col("repos_with_history").alias("v")),
            )
        ).alias("p")
    ).select("p.k", "p.v")
    parts = (
        live.agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("live_events").alias("k"), "v")
        .unionByName(gold_parts)
        .unionByName(
            watched.agg(F.count_distinct("repo_name").alias("v")).select(
                F.lit("listed_repos").alias("k"), "v"
            )
        )
    )
    keys = ["live_events", "gold_rows", "repos_with_history", "listed_repos"]
    return parts.agg(
        *[F.max(F.when(F.col("k") == key, F.col("v"))).cast("bigint").alias(key) for key in keys]
    )


def unseen_repos(watched: DataFrame, bronze: DataFrame) -> DataFrame:
    """Watched names with no bronze row at all."""
    seen = bronze.select("repo_name").distinct()
    return watched.select("repo_name").join(seen, "repo_name", "left_anti")


def repo_lifespans(bronze: DataFrame) -> DataFrame:
    """First and last event time, bronze rows and active weeks per repository."""
    return bronze.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct(X.week_start("event_ts")).alias("active_weeks"),
    )


def daily_activity(bronze: DataFrame) -> DataFrame:
    """Bronze rows per repository, UTC date and event type."""
    return bronze.groupBy("repo_name", "event_date", "type").agg(
        F.count(F.lit(1)).alias("n_events")
    )


def weekly_contributors(bronze: DataFrame) -> DataFrame:
    """Exact distinct actor logins per repository and week.

    Spark plans the distinct count as a first aggregation on
    (repo, week, login), so a busy repository is spread over its actors.
    """
    return (
        bronze.withColumn("week_start", X.week_start("event_ts"))
        .groupBy("repo_name", "week_start")
        .agg(F.count_distinct("actor_login").alias("n_actors"))
    )


def approx_weekly_contributors(bronze: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct actors per repository and week.

    A fixed-size sketch per group replaces the per-actor shuffle of the exact
    count; `rsd=0.02` keeps the error well inside 10% of the exact value.
    """
    return (
        bronze.withColumn("week_start", X.week_start("event_ts"))
        .groupBy("repo_name", "week_start")
        .agg(F.approx_count_distinct("actor_login", rsd).cast("bigint").alias("n_actors"))
    )


def weekly_score_percentiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of activity score per week."""
    q = F.percentile_approx("activity_score", [0.5, 0.9], accuracy)
    return (
        gold.filter(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("n_repos"), q.alias("q"))
        .select(
            "week_start",
            "n_repos",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def recent_activity(
    live: DataFrame, as_of: str | dt.datetime, hours: tuple[int, ...] = (24, 72)
) -> DataFrame:
    """Counts of the seven types per repository over the last `hours` windows.

    The live table is scanned once for the widest window; each row is then
    tagged with every window holding it, and one aggregation counts all
    windows together.
    """
    end = instant(as_of)
    widest = max(hours)
    rows = live.filter(
        F.col("repo_name").isNotNull()
        & F.col("event_type").isin(EVENT_TYPES)
        & (F.col("created_at") > end - F.expr(f"INTERVAL {widest} HOURS"))
        & (F.col("created_at") <= end)
    )
    windows = F.array(*[F.lit(int(h)) for h in sorted(hours)])
    tagged = rows.select(
        "repo_name",
        "event_type",
        F.explode(
            F.filter(
                windows,
                lambda h: F.col("created_at") > end - F.make_interval(hours=h),
            )
        ).alias("window_hours"),
    )
    return tagged.groupBy("repo_name", "window_hours").agg(*X.type_counts("event_type"))


def live_momentum(
    live: DataFrame, dense: DataFrame, as_of: str | dt.datetime, hours: int = 72, weeks: int = 4
) -> DataFrame:
    """Live push rate (per week) of the last `hours` against the calendar baseline.

    The baseline is the mean weekly push count of each repository's last
    `weeks` dense rows; dense rows are consecutive weeks ending at the last
    complete week, so those are the rows of the last `weeks` weeks.  Every
    repository with dense rows stays in, with rate 0 when it was silent.
    """
    end = instant(as_of)
    last_week = last_complete_week(as_of)
    start_week = last_week - F.make_interval(days=F.lit(7 * (weeks - 1)))
    baseline = (
        dense.filter(F.col("week_start") >= start_week)
        .groupBy("repo_name")
        .agg(F.avg("push_count").alias("baseline"))
    )
    pushes = (
        live.filter(
            (F.col("event_type") == "PushEvent")
            & (F.col("created_at") > end - F.expr(f"INTERVAL {int(hours)} HOURS"))
            & (F.col("created_at") <= end)
            & F.col("repo_name").isNotNull()
        )
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("n_push"))
    )
    scale = 168.0 / hours
    return (
        baseline.join(pushes, "repo_name", "left")
        .withColumn("live_rate", F.coalesce(F.col("n_push"), F.lit(0)).cast("double") * F.lit(scale))
        .select(
            "repo_name",
            "live_rate",
            "baseline",
            (F.col("live_rate") - F.col("baseline")).alias("delta"),
        )
    )


def declining_repos(dense: DataFrame, as_of: str | dt.datetime, k: int = 20) -> DataFrame:
    """The `k` most negative momentum values in the last complete week, ranked.

    The top k are chosen by a distributed take-ordered; the rank is then
    numbered over those k rows only.
    """
    top = (
        dense.filter(F.col("week_start") == last_complete_week(as_of))
        .orderBy(F.col("momentum_delta").asc(), F.col("repo_name").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("momentum_delta").asc(), F.col("repo_name").asc())
    return top.select(
        "repo_name",
        "push_count",
        "push_count_4wk_avg",
        "momentum_delta",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def silent_repos(bronze: DataFrame, as_of: str | dt.datetime, days: int = 28) -> DataFrame:
    """Repositories active before `as_of` with no event in its last `days` days."""
    end = instant(as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    past = bronze.filter(F.col("event_ts") <= end)
    per_repo = past.groupBy("repo_name").agg(
        F.max("event_ts").alias("last_event_ts"),
        F.count_if(F.col("event_ts") > start).alias("n_recent"),
    )
    return per_repo.filter(F.col("n_recent") == 0).select(
        "repo_name",
        "last_event_ts",
        F.floor(
            (F.unix_micros(end) - F.unix_micros("last_event_ts")) / F.lit(86_400_000_000)
        )
        .cast("int")
        .alias("silent_days"),
    )


def live_archive_reconciliation(
    live: DataFrame, bronze_ids: DataFrame, watched: DataFrame
) -> DataFrame:
    """Per repository, event ids only live, only archived, or in both.

    `bronze_ids` has `(repo_name, id)` with a bigint id.  Both sides are
    reduced to distinct pairs (partial aggregation first), fully outer
    joined on (repo, id), and counted per repository.
    """
    archive_pairs = bronze_ids.select("repo_name", "id").distinct().withColumn("a", F.lit(True))
    names = watched.select("repo_name")
    live_pairs = (
        live.filter(F.col("event_type").isin(EVENT_TYPES))
        .join(names, "repo_name", "left_semi")
        .select("repo_name", "id")
        .distinct()
        .withColumn("l", F.lit(True))
    )
    both = archive_pairs.join(live_pairs, ["repo_name", "id"], "full_outer")
    return both.groupBy("repo_name").agg(
        F.count_if(F.col("l") & F.col("a").isNull()).alias("live_only"),
        F.count_if(F.col("a") & F.col("l").isNull()).alias("archive_only"),
        F.count_if(F.col("a") & F.col("l")).alias("both"),
    )



def actor_concentration(bronze: DataFrame) -> DataFrame:
    """Per repository and week: events, actors, and the busiest actor's share.

    A high share flags activity driven by one account, such as a bot.  The
    per-actor counts are aggregated first (partially, map side), then
    reduced per week; the busiest actor is the one with most events, ties
    broken by the smallest login.  Events without an actor login count in
    `n_events` but never as the busiest actor.
    """
    weekly = bronze.withColumn("week_start", X.week_start("event_ts"))
    per_actor = weekly.groupBy("repo_name", "week_start", "actor_login").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The smallest (-count, login) is the busiest actor, smallest login first.
    busiest = F.min(
        F.when(
            F.col("actor_login").isNotNull(),
            F.struct((-F.col("n")).alias("neg_n"), F.col("actor_login")),
        )
    )
    return per_actor.groupBy("repo_name", "week_start").agg(
        F.sum("n").cast("bigint").alias("n_events"),
        F.count("actor_login").alias("n_actors"),
        busiest.alias("top"),
    ).select(
        "repo_name",
        "week_start",
        "n_events",
        "n_actors",
        F.col("top.actor_login").alias("top_actor"),
        F.coalesce(-F.col("top.neg_n"), F.lit(0)).cast("bigint").alias("top_actor_events"),
        (F.coalesce(-F.col("top.neg_n"), F.lit(0)) / F.col("n_events")).alias("top_actor_share"),
    )


def decline_streaks(dense: DataFrame) -> DataFrame:
    """Per repository: the longest and the current run of negative-momentum weeks.

    Dense weeks are consecutive, so a run is a gaps-and-islands problem: the
    difference between a week's position in the repository and its position
    among the repository's declining weeks is constant within a run.  The
    current run is the one ending at the repository's last dense week.
    """
    w_all = Window.partitionBy("repo_name").orderBy("week_start")
    declining = F.col("momentum_delta") < 0
    marked = dense.select(
        "repo_name",
        "week_start",
        declining.alias("down"),
        F.row_number().over(w_all).alias("pos"),
        F.max("week_start").over(Window.partitionBy("repo_name")).alias("last_week"),
    )
    w_down = Window.partitionBy("repo_name", "down").orderBy("week_start")
    runs = (
        marked.filter("down")
        .withColumn("island", F.col("pos") - F.row_number().over(w_down))
        .groupBy("repo_name", "island")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.max("week_start").alias("run_end"),
            F.max("last_week").alias("last_week"),
        )
    )
    per_repo = runs.groupBy("repo_name").agg(
        F.max("length").cast("bigint").alias("longest_streak"),
        F.max(F.when(F.col("run_end") == F.col("last_week"), F.col("length"))).alias("current"),
    )
    repos = dense.select("repo_name").distinct()
    return repos.join(per_repo, "repo_name", "left").select(
        "repo_name",
        F.coalesce("longest_streak", F.lit(0)).cast("bigint").alias("longest_streak"),
        F.coalesce("current", F.lit(0)).cast("bigint").alias("current_streak"),
    )


def repo_health(
    watched: DataFrame, bronze: DataFrame, dense: DataFrame, live: DataFrame, as_of: str | dt.datetime
) -> DataFrame:
    """One row per watched repository summarising whether it is fading.

    Lifespan figures come from bronze; the last complete week's score and
    momentum and the current run of declining weeks from dense weeks; the
    live push rate from the last 72 hours of the live table.  Every input is
    first reduced to one row per repository, so the joins are small.
    """
    spans = repo_lifespans(bronze)
    last = dense.filter(F.col("week_start") == last_complete_week(as_of)).select(
        "repo_name",
        F.col("activity_score").alias("last_week_score"),
        F.col("momentum_delta").alias("last_week_momentum"),
    )
    streaks = decline_streaks(dense).select(
        "repo_name", F.col("current_streak").alias("decline_streak")
    )
    rates = live_momentum(live, dense, as_of).select("repo_name", "live_rate")
    return (
        watched.select("repo_name")
        .join(spans, "repo_name", "left")
        .join(last, "repo_name", "left")
        .join(streaks, "repo_name", "left")
        .join(rates, "repo_name", "left")
        .select(
            "repo_name",
            F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
            "first_event_ts",
            "last_event_ts",
            F.coalesce("active_weeks", F.lit(0)).cast("bigint").alias("active_weeks"),
            "last_week_score",
            "last_week_momentum",
            F.coalesce("decline_streak", F.lit(0)).cast("bigint").alias("decline_streak"),
            "live_rate",
        )
    )
