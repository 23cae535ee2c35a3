"""Signs of upkeep and blind spots of the archive.

How quickly a repository's issues are answered says whether anybody still looks
after it.  Renames and missing archive files look like silence but aren't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions import expressions as X
from ebbtide.sources.archive import file_hour

_HOURLY_FILE = r"\A\d{4}-\d{2}-\d{2}-(\d|1\d|2[0-3])\.json\.gz\z"


def issue_answers(events: DataFrame) -> DataFrame:
    """One row per opened issue: `repo_name`, `number`, `opened_ts` and `answered_ts`.

    `events` has `id`, `type`, `repo_name`, `actor_login`, `event_ts` and
    `payload`.  An answer is the first later comment or closing by somebody
    other than the opener; where a login is missing, nobody can tell.
    """
    payload = F.from_json("payload", "action string, issue struct<number: bigint>")
    issues = (
        events.where(F.col("type").isin("IssuesEvent", "IssueCommentEvent"))
        .withColumn("parsed", payload)
        .select("id", "type", "repo_name", "actor_login", "event_ts",
                F.col("parsed.issue.number").alias("number"), F.col("parsed.action").alias("action"))
        .where("number is not null")
    )
    first = F.min(F.struct("event_ts", "id", "actor_login"))
    opened = (
        issues.where("type = 'IssuesEvent' and action = 'opened'")
        .groupBy("repo_name", "number").agg(first.alias("first"))
        .select("repo_name", "number", F.col("first.event_ts").alias("opened_ts"),
                F.col("first.actor_login").alias("opener"))
    )
    replies = issues.where("type = 'IssueCommentEvent' or action = 'closed'").select(
        "repo_name", "number", "actor_login", "event_ts"
    )
    answer = F.when(
        (F.col("event_ts") > F.col("opened_ts")) & (F.col("actor_login") != F.col("opener")),
        F.col("event_ts"),
    )
    return (
        opened.join(replies, ["repo_name", "number"], "left")
        .groupBy("repo_name", "number", "opened_ts").agg(F.min(answer).alias("answered_ts"))
    )


def maintenance_signs(events: DataFrame, names: DataFrame) -> DataFrame:
    """Per name: latest push and release, and how its issues were answered."""
    latest = (
        events.where(F.col("type").isin("PushEvent", "ReleaseEvent")).groupBy("repo_name").agg(
            F.max(F.when(F.col("type") == "PushEvent", F.col("event_ts"))).alias("last_push_ts"),
            F.max(F.when(F.col("type") == "ReleaseEvent", F.col("event_ts"))).alias("last_release_ts"),
        )
    )
    # Whole microseconds add up alike in any order.
    waited = F.unix_micros("answered_ts") - F.unix_micros("opened_ts")
    answers = issue_answers(events).groupBy("repo_name").agg(
        F.count("*").alias("n_opened"),
        F.count_if(F.col("answered_ts").isNull()).alias("n_unanswered"),
        (F.sum(waited) / F.count("answered_ts") / 3.6e9).alias("mean_answer_hours"),
    )
    return (
        names.select("repo_name").join(latest, "repo_name", "left").join(answers, "repo_name", "left")
        .fillna(0, ["n_opened", "n_unanswered"])
    )


def renamed_repos(events: DataFrame, names: DataFrame) -> DataFrame:
    """Repositories of `names` whose id also appears under another name.

    `events` has `id`, `repo_id`, `repo_name` and `event_ts`.  Events are only
    counted for the few names that the first pass finds.
    """
    known = events.where("repo_id is not null and repo_name is not null")
    seen = known.groupBy("repo_id", "repo_name").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts")
    )
    listed = seen.join(names.select("repo_name"), "repo_name", "left_semi").select(
        "repo_id", "repo_name", F.col("last_ts").alias("listed_last_ts")
    )
    other = seen.select(
        "repo_id", F.col("repo_name").alias("other_name"), F.col("first_ts").alias("other_first_ts"),
        F.col("last_ts").alias("other_last_ts"),
    )
    pairs = listed.join(other, "repo_id").where("repo_name != other_name")
    counts = (
        known.select("id", "repo_id", F.col("repo_name").alias("other_name"))
        .join(pairs.select("repo_id", "other_name"), ["repo_id", "other_name"], "left_semi")
        .groupBy("repo_id", "other_name").agg(F.count_distinct("id").alias("n_events"))
    )
    return pairs.join(counts, ["repo_id", "other_name"]).select(
        "repo_id", "repo_name", "other_name", "n_events",
        "listed_last_ts", "other_first_ts", "other_last_ts",
    )


def archive_gaps(lines: DataFrame) -> DataFrame:
    """Unbroken stretches of hours without an archive file, between the first and last file.

    Files are named like `2024-03-05-14.json.gz`; other names are ignored.
    """
    hours = (
        lines.select("file_name").distinct().where(F.col("file_name").rlike(_HOURLY_FILE))
        .select(file_hour().alias("hour")).where("hour is not null")
    )
    # One row per hour of the archive: ten years have 88,000.
    following = F.lead("hour").over(Window.orderBy("hour"))
    missing = (F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / 3600
    return (
        hours.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"), following.alias("gap_end"))
        .where("gap_start < gap_end")
        .withColumn("n_hours", missing.cast("bigint"))
    )
