"""Named queries on upkeep, renames, archive gaps and growing histories.

Like the other modules here: functions of `(spark, data_dir)`, each with the
DuckDB SQL that states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import events as ev
from ebbtide.operators import features as feat
from ebbtide.operators import history, upkeep
from ebbtide.plans import inputs as inp
from ebbtide.plans.batch_job import GOLD_TABLE
from ebbtide.plans.sql_fragments import (
    COUNTED_TYPES_SQL,
    LISTED_CTE,
    WATCHED_CTE,
    counts_cte,
    features_cte,
    instant_sql,
    with_ctes,
)
from ebbtide.session import work_dir
from ebbtide.sources import tables as tb


def _timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = inp.table(spark, data_dir, "archive_events")
    return ev.with_event_times(ev.flatten_events(archive))


MAINTENANCE_SIGNS_SQL = with_ctes(
    [
        LISTED_CTE,
        WATCHED_CTE,
        f"""timed AS (
  SELECT id, type, repo.name AS repo_name, actor.login AS login, {instant_sql('created_at')} AS ts,
    CASE WHEN json_type(payload, '$.issue.number') IN ('BIGINT', 'UBIGINT')
         THEN CAST(payload->>'$.issue.number' AS BIGINT) END AS number,
    payload->>'$.action' AS action
  FROM archive_events WHERE repo.name IN (SELECT repo_name FROM watched)
)""",
        "events AS (SELECT * FROM timed WHERE ts IS NOT NULL)",
        """opened AS (
  SELECT * FROM events WHERE type = 'IssuesEvent' AND action = 'opened' AND number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_name, number ORDER BY ts, id) = 1
)""",
        """issues AS (
  SELECT o.repo_name, o.number, o.ts, min(a.ts) AS answered
  FROM opened o LEFT JOIN events a ON a.repo_name = o.repo_name AND a.number = o.number
    AND a.ts > o.ts AND a.login <> o.login
    AND (a.type = 'IssueCommentEvent' OR a.type = 'IssuesEvent' AND a.action = 'closed')
  GROUP BY ALL
)""",
        """answers AS (
  SELECT repo_name, count(*) AS n_opened, count(*) FILTER (WHERE answered IS NULL) AS n_unanswered,
    avg(epoch_us(answered) - epoch_us(ts)) / 3.6e9 AS mean_answer_hours
  FROM issues GROUP BY repo_name
)""",
        """latest AS (
  SELECT repo_name, max(ts) FILTER (WHERE type = 'PushEvent') AS last_push_ts,
    max(ts) FILTER (WHERE type = 'ReleaseEvent') AS last_release_ts
  FROM events GROUP BY repo_name
)""",
    ],
    "SELECT repo_name, last_push_ts, last_release_ts, coalesce(n_opened, 0) AS n_opened, "
    "coalesce(n_unanswered, 0) AS n_unanswered, mean_answer_hours "
    "FROM watched LEFT JOIN latest USING (repo_name) LEFT JOIN answers USING (repo_name)",
)


def maintenance_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest push and release of each watched repository, and its unanswered issues."""
    names = inp.watched(spark, data_dir)
    events = ev.restrict_to(_timed_events(spark, data_dir), names).where("event_ts is not null")
    return upkeep.maintenance_signs(events, names)


RENAMED_REPOS_SQL = with_ctes(
    [
        LISTED_CTE,
        WATCHED_CTE,
        f"""seen AS (
  SELECT repo.id AS repo_id, repo.name AS name, count(DISTINCT id) AS n_events,
    min({instant_sql('created_at')}) AS first_ts, max({instant_sql('created_at')}) AS last_ts
  FROM archive_events WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL GROUP BY ALL
)""",
    ],
    "SELECT l.repo_id, l.name AS repo_name, o.name AS other_name, o.n_events, "
    "l.last_ts AS listed_last_ts, o.first_ts AS other_first_ts, o.last_ts AS other_last_ts "
    "FROM seen l JOIN seen o ON l.repo_id = o.repo_id AND l.name <> o.name "
    "WHERE l.name IN (SELECT repo_name FROM watched)",
)


def renamed_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched repositories whose id also appears under another name."""
    events = _timed_events(spark, data_dir).withColumn("repo_id", F.col("repo.id"))
    return upkeep.renamed_repos(events, inp.listed(spark, data_dir))


ARCHIVE_GAPS_SQL = r"""WITH hours AS (
  SELECT DISTINCT TRY_CAST(file_name[:10] AS TIMESTAMP)
    + CAST(regexp_extract(file_name, '-(\d+)\.json', 1) AS INTEGER) * INTERVAL 1 HOUR AS hour
  FROM archive_lines
  WHERE regexp_full_match(file_name, '\d{4}-\d{2}-\d{2}-(\d|1\d|2[0-3])\.json\.gz')
), gaps AS (
  SELECT hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER (ORDER BY hour) AS gap_end
  FROM hours WHERE hour IS NOT NULL
)
SELECT gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS n_hours
FROM gaps WHERE gap_start < gap_end"""


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of hours for which no archive file was loaded."""
    return upkeep.archive_gaps(inp.table(spark, data_dir, "archive_lines"))


def _write_gold(spark: SparkSession, bronze: DataFrame, folder: str) -> DataFrame:
    tb.write_parquet(feat.weekly_features(bronze), f"{folder}/{GOLD_TABLE}")
    return spark.read.parquet(f"{folder}/{GOLD_TABLE}")


ARCHIVE_UPDATE_JOB_SQL = with_ctes(
    [
        LISTED_CTE,
        WATCHED_CTE,
        """raw AS (
  SELECT line FROM archive_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)""",
        f"""both_sources AS (
  SELECT type, repo.name AS repo_name, {instant_sql('created_at')} AS event_ts FROM archive_events
  UNION ALL
  SELECT line->>'$.type', line->>'$.repo.name', {instant_sql("(line->>'$.created_at')")} FROM raw
)""",
        f"""bronze AS (
  SELECT * FROM both_sources
  WHERE type IN {COUNTED_TYPES_SQL} AND repo_name IN (SELECT repo_name FROM watched)
)""",
        counts_cte(),
        features_cte(),
    ],
    "SELECT * FROM gold",
)


def archive_update_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add new raw archive files to the stored history and refresh the weekly features."""
    folder = out_dir or work_dir(spark, "history")
    history.start_history(inp.bronze(spark, data_dir), folder)
    history.add_files(
        inp.table(spark, data_dir, "archive_lines"), inp.listed(spark, data_dir), folder
    )
    return _write_gold(spark, history.read_history(spark, folder), folder)


MERGED_HISTORY_JOB_SQL = with_ctes(
    [
        LISTED_CTE,
        WATCHED_CTE,
        f"""history AS (
  SELECT type, repo.name AS repo_name, {instant_sql('created_at')} AS event_ts FROM archive_events
  QUALIFY row_number() OVER (PARTITION BY id) = 1
  UNION ALL
  SELECT event_type, repo_name, created_at AT TIME ZONE 'UTC' FROM stored_events s
  WHERE NOT EXISTS (SELECT 1 FROM archive_events a WHERE a.id = CAST(s.id AS VARCHAR))
  QUALIFY row_number() OVER (PARTITION BY id) = 1
)""",
        f"""bronze AS (
  SELECT * FROM history
  WHERE type IN {COUNTED_TYPES_SQL} AND repo_name IN (SELECT repo_name FROM watched)
)""",
        counts_cte(),
        features_cte(),
    ],
    "SELECT * FROM gold",
)


def merged_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store archived and live events as one history; compute the weekly features over it."""
    folder = out_dir or work_dir(spark, "merged")
    merged = history.merge_sources(
        inp.table(spark, data_dir, "archive_events"), inp.table(spark, data_dir, "stored_events")
    )
    tb.write_bronze(merged, f"{folder}/events")
    events = ev.filter_event_types(tb.read_bronze(spark, f"{folder}/events"))
    return _write_gold(spark, ev.restrict_to(events, inp.listed(spark, data_dir)), folder)
