"""DuckDB SQL pieces used by the reference SQL of the named queries.

Each named query has a plain-SQL statement beside its Spark code stating
what it returns, over views named after the input tables.  The tests run
these statements with DuckDB and compare them with the Spark results.  The
common table expressions below are the layers those statements share.
"""

from __future__ import annotations

COUNTED_TYPES_SQL = (
    "('PushEvent', 'WatchEvent', 'ForkEvent', 'IssuesEvent', "
    "'PullRequestEvent', 'CreateEvent', 'IssueCommentEvent')"
)

ISO_PATTERN_SQL = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})'"


def instant_sql(text: str) -> str:
    """ISO-8601 text -> UTC timestamp, NULL for anything else."""
    return (
        f"CASE WHEN regexp_full_match({text}, {ISO_PATTERN_SQL}) "
        f"THEN (TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END"
    )


def strip_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


LISTED_CTE = f"""listed AS (
  SELECT line_no, {strip_sql('line')} AS repo_name FROM watchlist
  WHERE {strip_sql('line')} <> ''
)"""

WATCHED_CTE = """watched AS (SELECT DISTINCT repo_name FROM listed)"""

BRONZE_CTE = f"""bronze AS (
  SELECT e.repo.name AS repo_name, e.type AS type,
         {instant_sql('e.created_at')} AS event_ts,
         e.actor.login AS actor_login, e.payload AS payload
  FROM archive_events e
  WHERE e.type IN {COUNTED_TYPES_SQL}
    AND e.repo.name IN (SELECT repo_name FROM watched)
)"""


def counts_cte(name: str = "counts", source: str = "bronze") -> str:
    return f"""{name} AS (
  SELECT repo_name, date_trunc('week', event_ts) AS week_start,
    CAST(count(*) FILTER (WHERE type = 'PushEvent') AS BIGINT) AS push_count,
    CAST(count(*) FILTER (WHERE type = 'WatchEvent') AS BIGINT) AS star_count,
    CAST(count(*) FILTER (WHERE type = 'ForkEvent') AS BIGINT) AS fork_count,
    CAST(count(*) FILTER (WHERE type = 'IssuesEvent') AS BIGINT) AS issue_count,
    CAST(count(*) FILTER (WHERE type = 'PullRequestEvent') AS BIGINT) AS pr_count,
    CAST(count(*) FILTER (WHERE type = 'CreateEvent') AS BIGINT) AS create_count,
    CAST(count(*) FILTER (WHERE type = 'IssueCommentEvent') AS BIGINT) AS comment_count
  FROM {source} GROUP BY repo_name, date_trunc('week', event_ts)
)"""


def features_cte(name: str = "gold", source: str = "counts") -> str:
    return f"""{name} AS (
  SELECT repo_name, week_start, push_count, star_count, fork_count, issue_count,
         pr_count, create_count, comment_count, push_count_4wk_avg, star_count_4wk_avg,
         CAST(push_count + 2 * pr_count + issue_count AS BIGINT) AS activity_score,
         CAST(push_count - coalesce(push_count_4wk_avg, 0) AS DOUBLE) AS momentum_delta
  FROM (
    SELECT *, avg(push_count) OVER w AS push_count_4wk_avg,
              avg(star_count) OVER w AS star_count_4wk_avg
    FROM {source}
    WINDOW w AS (PARTITION BY repo_name ORDER BY week_start ASC NULLS FIRST
                 ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
  )
)"""


AS_OF_SQL = "TIMESTAMP '2024-07-01 00:00:00'"

DENSE_CTES = [
    f"""sparse AS (
  SELECT * FROM counts
  WHERE week_start IS NOT NULL AND week_start + INTERVAL 7 DAY <= {AS_OF_SQL}
)""",
    f"""calendar AS (
  SELECT repo_name, unnest(generate_series(min(week_start),
         date_trunc('week', {AS_OF_SQL} - INTERVAL 7 DAY), INTERVAL 7 DAY)) AS week_start
  FROM sparse GROUP BY repo_name
)""",
    """dense_counts AS (
  SELECT c.repo_name, c.week_start,
    coalesce(s.push_count, 0) AS push_count, coalesce(s.star_count, 0) AS star_count,
    coalesce(s.fork_count, 0) AS fork_count, coalesce(s.issue_count, 0) AS issue_count,
    coalesce(s.pr_count, 0) AS pr_count, coalesce(s.create_count, 0) AS create_count,
    coalesce(s.comment_count, 0) AS comment_count
  FROM calendar c LEFT JOIN sparse s USING (repo_name, week_start)
)""",
    features_cte("dense", "dense_counts"),
]

LABELLED_CTE = """labelled AS (
  SELECT * FROM (
    SELECT *, sum(activity_score) OVER f AS future_score, count(*) OVER f AS future_rows
    FROM dense
    WINDOW f AS (PARTITION BY repo_name ORDER BY week_start
                 ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING)
  ) WHERE future_rows = 4
)"""

GOLD_CTES = [LISTED_CTE, WATCHED_CTE, BRONZE_CTE, counts_cte(), features_cte()]


def with_ctes(ctes: list[str], final: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + final
