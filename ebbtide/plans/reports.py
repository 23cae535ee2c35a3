"""Named report queries: dashboard reads, coverage, history and momentum.

Each function takes `(spark, data_dir)`; the `*_SQL` constants state the
same result in DuckDB SQL over views named after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions import expressions as X
from ebbtide.operators import events as ev
from ebbtide.operators import features as feat
from ebbtide.operators import reports as rep
from ebbtide.plans import inputs as inp
from ebbtide.plans.inputs import AS_OF
from ebbtide.plans.sql_fragments import (
    AS_OF_SQL,
    BRONZE_CTE,
    COUNTED_TYPES_SQL,
    DENSE_CTES,
    GOLD_CTES,
    LISTED_CTE,
    WATCHED_CTE,
    with_ctes,
)

_BRONZE_CTES = [LISTED_CTE, WATCHED_CTE, BRONZE_CTE]
_DENSE_CTES = GOLD_CTES[:4] + DENSE_CTES

LATEST_ACTIVITY_SQL = with_ctes(
    GOLD_CTES,
    """SELECT repo_name, week_start, activity_score FROM gold
ORDER BY week_start DESC NULLS FIRST, activity_score DESC, repo_name ASC LIMIT 200""",
)


def latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: the 200 newest weekly rows."""
    return rep.latest_activity(inp.gold(spark, data_dir))


TOP_REPOS_SQL = with_ctes(
    GOLD_CTES,
    """SELECT repo_name, CAST(sum(activity_score) AS BIGINT) AS activity_score FROM (
  SELECT repo_name, week_start, activity_score FROM gold
  ORDER BY week_start DESC NULLS FIRST, activity_score DESC, repo_name ASC LIMIT 200)
GROUP BY repo_name ORDER BY activity_score DESC, repo_name ASC LIMIT 10""",
)


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard chart: top ten score sums within the 200 newest weekly rows."""
    return rep.top_repos(inp.gold(spark, data_dir))


TOP_REPOS_ALL_WEEKS_SQL = with_ctes(
    GOLD_CTES,
    """SELECT repo_name, CAST(sum(activity_score) AS BIGINT) AS activity_score FROM gold
GROUP BY repo_name ORDER BY activity_score DESC, repo_name ASC LIMIT 10""",
)


def top_repos_all_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten score sums over every weekly row."""
    return rep.top_repos_all_weeks(inp.gold(spark, data_dir))


LIVE_FEED_SQL = """SELECT id, event_type, repo_name, created_at AT TIME ZONE 'UTC' AS created_at
FROM stored_events ORDER BY stored_events.created_at DESC NULLS FIRST, id DESC LIMIT 50"""


def live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard live feed: the 50 most recent stored live events."""
    return rep.live_feed(inp.table(spark, data_dir, "stored_events"))


COVERAGE_SQL = with_ctes(
    GOLD_CTES,
    """SELECT (SELECT CAST(count(*) AS BIGINT) FROM stored_events) AS live_events,
  (SELECT CAST(count(*) AS BIGINT) FROM gold) AS gold_rows,
  (SELECT CAST(count(DISTINCT repo_name) AS BIGINT) FROM gold) AS repos_with_history,
  (SELECT CAST(count(*) AS BIGINT) FROM watched) AS listed_repos""",
)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data coverage summary."""
    return rep.coverage(
        inp.table(spark, data_dir, "stored_events"),
        inp.gold(spark, data_dir),
        inp.watched(spark, data_dir),
    )


UNSEEN_WATCHLIST_REPOS_SQL = with_ctes(
    _BRONZE_CTES,
    "SELECT repo_name FROM watched WHERE repo_name NOT IN (SELECT repo_name FROM bronze)",
)


def unseen_watchlist_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched repositories with no bronze event at all."""
    return rep.unseen_repos(inp.watched(spark, data_dir), inp.bronze(spark, data_dir))


REPO_LIFESPANS_SQL = with_ctes(
    _BRONZE_CTES,
    """SELECT repo_name, CAST(count(*) AS BIGINT) AS n_events, min(event_ts) AS first_event_ts,
  max(event_ts) AS last_event_ts,
  CAST(count(DISTINCT date_trunc('week', event_ts)) AS BIGINT) AS active_weeks
FROM bronze GROUP BY repo_name""",
)


def repo_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched repository: first and last event, events and active weeks."""
    return rep.repo_lifespans(inp.bronze(spark, data_dir))


DAILY_ACTIVITY_SQL = with_ctes(
    _BRONZE_CTES,
    """SELECT repo_name, CAST(event_ts AS DATE) AS event_date, type,
  CAST(count(*) AS BIGINT) AS n_events
FROM bronze GROUP BY repo_name, CAST(event_ts AS DATE), type""",
)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event counts per watched repository and event type."""
    return rep.daily_activity(inp.bronze(spark, data_dir))


WEEKLY_CONTRIBUTORS_SQL = with_ctes(
    _BRONZE_CTES,
    """SELECT repo_name, date_trunc('week', event_ts) AS week_start,
  CAST(count(DISTINCT actor_login) AS BIGINT) AS n_actors
FROM bronze GROUP BY repo_name, date_trunc('week', event_ts)""",
)


def weekly_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct actors per watched repository and week."""
    return rep.weekly_contributors(inp.bronze(spark, data_dir))


def approx_weekly_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct actors per watched repository and week."""
    return rep.approx_weekly_contributors(inp.bronze(spark, data_dir))


def weekly_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of activity score per week."""
    return rep.weekly_score_percentiles(inp.gold(spark, data_dir))


RECENT_HISTORY_SQL = with_ctes(
    _BRONZE_CTES,
    f"""SELECT repo_name, type, event_ts, CAST(event_ts AS DATE) AS event_date, actor_login, payload
FROM bronze WHERE event_ts > {AS_OF_SQL} - INTERVAL 60 DAY AND event_ts <= {AS_OF_SQL}""",
)


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze events of the 60 days before the as-of instant."""
    bronze = inp.bronze(spark, data_dir)
    return feat.recent_history(bronze, AS_OF, 60)


def _recent_counts_sql(hours: int) -> str:
    return f"""SELECT repo_name, {hours} AS window_hours,
  CAST(count(*) FILTER (WHERE event_type = 'PushEvent') AS BIGINT) AS push_count,
  CAST(count(*) FILTER (WHERE event_type = 'WatchEvent') AS BIGINT) AS star_count,
  CAST(count(*) FILTER (WHERE event_type = 'ForkEvent') AS BIGINT) AS fork_count,
  CAST(count(*) FILTER (WHERE event_type = 'IssuesEvent') AS BIGINT) AS issue_count,
  CAST(count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS BIGINT) AS pr_count,
  CAST(count(*) FILTER (WHERE event_type = 'CreateEvent') AS BIGINT) AS create_count,
  CAST(count(*) FILTER (WHERE event_type = 'IssueCommentEvent') AS BIGINT) AS comment_count
FROM stored_events
WHERE repo_name IS NOT NULL AND event_type IN {COUNTED_TYPES_SQL}
  AND created_at > {AS_OF_SQL} - INTERVAL {hours} HOUR AND created_at <= {AS_OF_SQL}
GROUP BY repo_name"""


RECENT_ACTIVITY_SQL = (
    "SELECT repo_name, CAST(window_hours AS INTEGER) AS window_hours, push_count, star_count, "
    "fork_count, issue_count, pr_count, create_count, comment_count FROM ("
    + _recent_counts_sql(24)
    + "\nUNION ALL\n"
    + _recent_counts_sql(72)
    + ")"
)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, counts of the seven types over the last 24 and 72 hours."""
    out = rep.recent_activity(inp.table(spark, data_dir, "stored_events"), AS_OF, (24, 72))
    return out.select(
        "repo_name",
        F.col("window_hours").cast("int").alias("window_hours"),
        *[c for c in out.columns if c.endswith("_count")],
    )


DENSE_WEEKS_SQL = with_ctes(_DENSE_CTES, "SELECT * FROM dense")


def dense_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar weekly features, silent weeks zero-filled, to the as-of date."""
    return inp.dense(spark, data_dir)


LIVE_MOMENTUM_SQL = with_ctes(
    _DENSE_CTES,
    f"""SELECT b.repo_name, CAST(coalesce(p.n, 0) AS DOUBLE) * 168 / 72 AS live_rate,
  CAST(b.baseline AS DOUBLE) AS baseline,
  CAST(coalesce(p.n, 0) AS DOUBLE) * 168 / 72 - b.baseline AS delta
FROM (SELECT repo_name, avg(push_count) AS baseline FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY week_start DESC) AS rn
        FROM dense) WHERE rn <= 4 GROUP BY repo_name) b
LEFT JOIN (SELECT repo_name, count(*) AS n FROM stored_events
           WHERE event_type = 'PushEvent' AND created_at > {AS_OF_SQL} - INTERVAL 72 HOUR
             AND created_at <= {AS_OF_SQL} GROUP BY repo_name) p USING (repo_name)""",
)


def live_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 72-hour push rate against the four-week calendar baseline."""
    return rep.live_momentum(
        inp.table(spark, data_dir, "stored_events"), inp.dense(spark, data_dir), AS_OF
    )


DECLINING_REPOS_SQL = with_ctes(
    _DENSE_CTES,
    """SELECT repo_name, push_count, push_count_4wk_avg, momentum_delta,
  CAST(row_number() OVER (ORDER BY momentum_delta ASC, repo_name ASC) AS INTEGER) AS rank
FROM dense WHERE week_start = TIMESTAMP '2024-06-24 00:00:00'
ORDER BY momentum_delta ASC, repo_name ASC LIMIT 20""",
)


def declining_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most negative momentum values in the last complete week."""
    return rep.declining_repos(inp.dense(spark, data_dir), AS_OF, 20)


SILENT_REPOS_SQL = with_ctes(
    _BRONZE_CTES,
    f"""SELECT repo_name, max(event_ts) AS last_event_ts,
  CAST(floor(epoch_us({AS_OF_SQL} - max(event_ts)) / 86400000000) AS INTEGER) AS silent_days
FROM bronze WHERE event_ts <= {AS_OF_SQL}
GROUP BY repo_name
HAVING count(*) FILTER (WHERE event_ts > {AS_OF_SQL} - INTERVAL 28 DAY) = 0""",
)


def silent_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched repositories active before but silent for the last 28 days."""
    return rep.silent_repos(inp.bronze(spark, data_dir), AS_OF, 28)


LIVE_ARCHIVE_RECONCILIATION_SQL = with_ctes(
    _BRONZE_CTES
    + [
        "a AS (SELECT DISTINCT repo_name, TRY_CAST(id AS BIGINT) AS id FROM ("
        "SELECT e.repo.name AS repo_name, e.id FROM archive_events e "
        f"WHERE e.type IN {COUNTED_TYPES_SQL} AND e.repo.name IN (SELECT repo_name FROM watched)))",
        "l AS (SELECT DISTINCT repo_name, id FROM stored_events "
        f"WHERE event_type IN {COUNTED_TYPES_SQL} AND repo_name IN (SELECT repo_name FROM watched))",
    ],
    """SELECT coalesce(a.repo_name, l.repo_name) AS repo_name,
  CAST(count(*) FILTER (WHERE a.repo_name IS NULL) AS BIGINT) AS live_only,
  CAST(count(*) FILTER (WHERE l.repo_name IS NULL) AS BIGINT) AS archive_only,
  CAST(count(*) FILTER (WHERE a.repo_name IS NOT NULL AND l.repo_name IS NOT NULL) AS BIGINT) AS both
FROM a FULL OUTER JOIN l ON a.repo_name = l.repo_name AND a.id = l.id
GROUP BY coalesce(a.repo_name, l.repo_name)""",
)


def live_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched repository, event ids only live, only archived, or both."""
    archive = inp.table(spark, data_dir, "archive_events")
    watched = inp.watched(spark, data_dir)
    kept = ev.restrict_to(ev.flatten_events(ev.filter_event_types(archive)), watched)
    ids = kept.select("repo_name", X.event_id("id").alias("id"))
    return rep.live_archive_reconciliation(
        inp.table(spark, data_dir, "stored_events"), ids, watched
    )


ACTOR_CONCENTRATION_SQL = with_ctes(
    _BRONZE_CTES
    + [
        """per_actor AS (
  SELECT repo_name, date_trunc('week', event_ts) AS week_start, actor_login, count(*) AS n
  FROM bronze GROUP BY ALL
)""",
        """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repo_name, week_start
                               ORDER BY (actor_login IS NULL), n DESC, actor_login) AS rk
  FROM per_actor
)""",
    ],
    """SELECT repo_name, week_start, CAST(sum(n) AS BIGINT) AS n_events,
  CAST(count(actor_login) AS BIGINT) AS n_actors,
  max(CASE WHEN rk = 1 AND actor_login IS NOT NULL THEN actor_login END) AS top_actor,
  CAST(coalesce(max(CASE WHEN rk = 1 AND actor_login IS NOT NULL THEN n END), 0) AS BIGINT)
    AS top_actor_events,
  coalesce(max(CASE WHEN rk = 1 AND actor_login IS NOT NULL THEN n END), 0) / sum(n)
    AS top_actor_share
FROM ranked GROUP BY repo_name, week_start""",
)


def actor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and week, the busiest actor's share of bronze events."""
    return rep.actor_concentration(inp.bronze(spark, data_dir))


DECLINE_STREAKS_SQL = with_ctes(
    _DENSE_CTES
    + [
        """marked AS (
  SELECT repo_name, week_start, momentum_delta < 0 AS down,
    row_number() OVER (PARTITION BY repo_name ORDER BY week_start) AS pos,
    max(week_start) OVER (PARTITION BY repo_name) AS last_week
  FROM dense
)""",
        """islands AS (
  SELECT repo_name, week_start, last_week,
    pos - row_number() OVER (PARTITION BY repo_name ORDER BY week_start) AS island
  FROM marked WHERE down
)""",
        """runs AS (
  SELECT repo_name, island, count(*) AS length, max(week_start) AS run_end,
    max(last_week) AS last_week
  FROM islands GROUP BY repo_name, island
)""",
    ],
    """SELECT d.repo_name, CAST(coalesce(max(r.length), 0) AS BIGINT) AS longest_streak,
  CAST(coalesce(max(CASE WHEN r.run_end = r.last_week THEN r.length END), 0) AS BIGINT)
    AS current_streak
FROM (SELECT DISTINCT repo_name FROM dense) d LEFT JOIN runs r USING (repo_name)
GROUP BY d.repo_name""",
)


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, the longest and current runs of declining calendar weeks."""
    return rep.decline_streaks(inp.dense(spark, data_dir))


REPO_HEALTH_SQL = with_ctes(
    _DENSE_CTES
    + [
        """spans AS (
  SELECT repo_name, count(*) AS n_events, min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts, count(DISTINCT date_trunc('week', event_ts)) AS active_weeks
  FROM bronze GROUP BY repo_name
)""",
        """last_week AS (
  SELECT repo_name, activity_score AS last_week_score, momentum_delta AS last_week_momentum
  FROM dense WHERE week_start = TIMESTAMP '2024-06-24 00:00:00'
)""",
        """marked AS (
  SELECT repo_name, week_start, momentum_delta < 0 AS down,
    row_number() OVER (PARTITION BY repo_name ORDER BY week_start) AS pos,
    max(week_start) OVER (PARTITION BY repo_name) AS last_week
  FROM dense
)""",
        """islands AS (
  SELECT repo_name, week_start, last_week,
    pos - row_number() OVER (PARTITION BY repo_name ORDER BY week_start) AS island
  FROM marked WHERE down
)""",
        """streaks AS (
  SELECT repo_name, max(CASE WHEN run_end = last_week THEN length END) AS decline_streak FROM (
    SELECT repo_name, island, count(*) AS length, max(week_start) AS run_end,
      max(last_week) AS last_week
    FROM islands GROUP BY repo_name, island) GROUP BY repo_name
)""",
        f"""rates AS (
  SELECT d.repo_name, CAST(coalesce(p.n, 0) AS DOUBLE) * 168 / 72 AS live_rate
  FROM (SELECT DISTINCT repo_name FROM dense) d
  LEFT JOIN (SELECT repo_name, count(*) AS n FROM stored_events
             WHERE event_type = 'PushEvent' AND repo_name IS NOT NULL
               AND created_at AT TIME ZONE 'UTC' > {AS_OF_SQL} - INTERVAL 72 HOUR
               AND created_at AT TIME ZONE 'UTC' <= {AS_OF_SQL}
             GROUP BY repo_name) p USING (repo_name)
)""",
    ],
    """SELECT w.repo_name, CAST(coalesce(s.n_events, 0) AS BIGINT) AS n_events,
  s.first_event_ts, s.last_event_ts, CAST(coalesce(s.active_weeks, 0) AS BIGINT) AS active_weeks,
  l.last_week_score, l.last_week_momentum,
  CAST(coalesce(k.decline_streak, 0) AS BIGINT) AS decline_streak, r.live_rate
FROM watched w
LEFT JOIN spans s USING (repo_name)
LEFT JOIN last_week l USING (repo_name)
LEFT JOIN streaks k USING (repo_name)
LEFT JOIN rates r USING (repo_name)""",
)


def repo_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per watched repository summarising whether it is fading."""
    bronze = inp.bronze(spark, data_dir)
    return rep.repo_health(
        inp.watched(spark, data_dir),
        bronze,
        inp.dense(spark, data_dir),
        inp.table(spark, data_dir, "stored_events"),
        AS_OF,
    )
