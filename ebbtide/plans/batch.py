"""Named queries over the archive: bronze, gold and their building blocks.

Each function takes `(spark, data_dir)` and returns a lazy DataFrame.  The
`*_SQL` constants state the same result in DuckDB SQL over views named after
the input tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.schemas import COUNT_COLUMNS
from ebbtide.operators import events as ev
from ebbtide.operators import features as feat
from ebbtide.operators import quality as qa
from ebbtide.plans import inputs as inp
from ebbtide.plans.batch_job import run_batch_job
from ebbtide.plans.sql_fragments import (
    BRONZE_CTE,
    COUNTED_TYPES_SQL,
    GOLD_CTES,
    LISTED_CTE,
    WATCHED_CTE,
    counts_cte,
    features_cte,
    instant_sql,
    with_ctes,
)
from ebbtide.session import work_dir
from ebbtide.sources import archive as arc
from ebbtide.sources import tables as tb
from ebbtide.sources import watchlist as wl

# --- gold ------------------------------------------------------------------

WEEKLY_FEATURES_SQL = with_ctes(GOLD_CTES, "SELECT * FROM gold")


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity features per watched repository from the archive."""
    return inp.gold(spark, data_dir)


WEEKLY_FEATURES_KEEP_DUPLICATES_SQL = with_ctes(
    [
        LISTED_CTE,
        BRONZE_CTE.replace(
            "FROM archive_events e",
            "FROM archive_events e JOIN listed l ON e.repo.name = l.repo_name",
        ).replace("\n    AND e.repo.name IN (SELECT repo_name FROM watched)", ""),
        counts_cte(),
        features_cte(),
    ],
    "SELECT * FROM gold",
)


def weekly_features_keep_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly features counting an event once per watchlist line naming it."""
    return feat.weekly_features(inp.bronze(spark, data_dir, keep_duplicates=True))


WEEKLY_FEATURES_DEDUP_SQL = with_ctes(
    [
        LISTED_CTE,
        WATCHED_CTE,
        "once AS (SELECT * FROM archive_events QUALIFY row_number() OVER (PARTITION BY id) = 1)",
        BRONZE_CTE.replace("FROM archive_events e", "FROM once e"),
        counts_cte(),
        features_cte(),
    ],
    "SELECT * FROM gold",
)


def weekly_features_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly features after removing repeated archive rows by event id."""
    return feat.weekly_features(inp.bronze(spark, data_dir, dedup=True))


WEEKLY_COUNTS_SQL = with_ctes(GOLD_CTES[:4], "SELECT * FROM counts")


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly per-repository counts of the seven event types."""
    return feat.weekly_counts(inp.bronze(spark, data_dir))


TRAILING_BASELINES_SQL = with_ctes(
    GOLD_CTES,
    "SELECT repo_name, week_start, push_count, star_count, push_count_4wk_avg, "
    "star_count_4wk_avg FROM gold",
)


def trailing_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing four-row push and star baselines over sparse weekly rows."""
    counts = feat.weekly_counts(inp.bronze(spark, data_dir))
    return feat.with_baselines(counts).select(
        "repo_name",
        "week_start",
        "push_count",
        "star_count",
        "push_count_4wk_avg",
        "star_count_4wk_avg",
    )


# --- bronze ----------------------------------------------------------------

BRONZE_EVENTS_SQL = with_ctes(
    [LISTED_CTE, WATCHED_CTE, BRONZE_CTE],
    "SELECT repo_name, type, event_ts, CAST(event_ts AS DATE) AS event_date, "
    "actor_login, payload FROM bronze",
)


def bronze_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze rows, written as Parquet partitioned by type and read back.

    A second run with the same `out_dir` replaces the rows of the first.
    """
    path = out_dir or work_dir(spark, "bronze")
    tb.write_bronze(inp.bronze(spark, data_dir), path)
    return tb.read_bronze(spark, path)


BRONZE_BY_TYPE_SQL = with_ctes(
    [LISTED_CTE, WATCHED_CTE, BRONZE_CTE],
    "SELECT repo_name, type, event_ts, CAST(event_ts AS DATE) AS event_date, "
    "actor_login, payload FROM bronze WHERE type IN ('PushEvent', 'PullRequestEvent')",
)


def bronze_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push and pull-request bronze rows read back through type partitions."""
    path = work_dir(spark, "bronze")
    tb.write_bronze(inp.bronze(spark, data_dir), path)
    return tb.read_bronze(spark, path, ["PushEvent", "PullRequestEvent"])


def batch_weekly_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch run: bronze by type, then the gold table; returns gold.

    A second run with the same `out_dir` replaces the tables of the first.
    """
    result = run_batch_job(
        spark,
        archive_paths=[tb.table_path(data_dir, "archive_events")],
        watchlist_path=tb.table_path(data_dir, "watchlist"),
        out_dir=out_dir or work_dir(spark, "batch"),
        archive_format="parquet",
        watchlist_format="parquet",
    )
    return result.gold


BATCH_WEEKLY_JOB_SQL = WEEKLY_FEATURES_SQL


# --- single operators ---------------------------------------------------------

EVENT_TYPE_FILTER_SQL = f"SELECT * FROM archive_events WHERE type IN {COUNTED_TYPES_SQL}"


def event_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows of the seven counted types, all columns unchanged."""
    return ev.filter_event_types(inp.table(spark, data_dir, "archive_events"))


FLATTEN_EVENTS_SQL = (
    "SELECT id, type, repo.name AS repo_name, actor.login AS actor_login, created_at, payload "
    "FROM archive_events"
)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows with repository name and actor login pulled out."""
    flat = ev.flatten_events(inp.table(spark, data_dir, "archive_events"))
    return flat.select("id", "type", "repo_name", "actor_login", "created_at", "payload")


EVENT_TIMES_SQL = f"""SELECT id, created_at, event_ts, CAST(event_ts AS DATE) AS event_date,
  date_trunc('week', event_ts) AS week_start
FROM (SELECT id, created_at, {instant_sql('created_at')} AS event_ts FROM archive_events)"""


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive event's creation text as a UTC instant, date and week."""
    timed = ev.with_event_times(inp.table(spark, data_dir, "archive_events"))
    return timed.select("id", "created_at", "event_ts", "event_date", "week_start")


ALLOWLIST_JOIN_SQL = with_ctes(
    [LISTED_CTE, WATCHED_CTE],
    "SELECT id, type, repo.name AS repo_name FROM archive_events "
    "WHERE repo.name IN (SELECT repo_name FROM watched)",
)


def allowlist_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events of watched repositories, each kept once."""
    flat = ev.flatten_events(inp.table(spark, data_dir, "archive_events"))
    return ev.restrict_to(flat, inp.watched(spark, data_dir)).select("id", "type", "repo_name")


ALLOWLIST_JOIN_DUPLICATES_SQL = with_ctes(
    [LISTED_CTE],
    "SELECT e.id, e.type, e.repo.name AS repo_name FROM archive_events e "
    "JOIN listed l ON e.repo.name = l.repo_name",
)


def allowlist_join_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events repeated once per watchlist line naming their repository."""
    flat = ev.flatten_events(inp.table(spark, data_dir, "archive_events"))
    kept = ev.restrict_to(flat, inp.listed(spark, data_dir), keep_duplicates=True)
    return kept.select("id", "type", "repo_name")


LAYER_COUNTS_SQL = with_ctes(
    GOLD_CTES,
    """SELECT 'allowlist' AS layer, CAST(count(*) AS BIGINT) AS n_rows FROM listed
UNION ALL SELECT 'bronze', CAST(count(*) AS BIGINT) FROM bronze
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM gold""",
)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the watchlist, bronze and gold layers.

    Bronze rows are the sum of the seven weekly counts, so bronze and gold
    are both counted from one scan of the archive.
    """
    listed = inp.listed(spark, data_dir)
    counts = feat.weekly_counts(inp.bronze(spark, data_dir))
    bronze_rows = sum((F.col(c) for c in COUNT_COLUMNS[1:]), F.col(COUNT_COLUMNS[0]))
    totals = counts.agg(
        F.coalesce(F.sum(bronze_rows), F.lit(0)).cast("bigint").alias("bronze"),
        F.count(F.lit(1)).alias("gold"),
    )
    layers = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("bronze").alias("layer"), F.col("bronze").alias("n_rows")),
                F.struct(F.lit("gold").alias("layer"), F.col("gold").alias("n_rows")),
            )
        ).alias("l")
    ).select("l.layer", "l.n_rows")
    allowlist = listed.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("allowlist").alias("layer"), "n_rows"
    )
    return allowlist.unionByName(layers)


# --- archive lines -------------------------------------------------------------

ARCHIVE_SCAN_SQL = """SELECT file_name, line_no,
  json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.type') AS type,
  json_extract_string(line, '$.repo.name') AS repo_name,
  json_extract_string(line, '$.actor.login') AS actor_login,
  json_extract_string(line, '$.created_at') AS created_at,
  CAST(json_extract(line, '$.payload') AS VARCHAR) AS payload
FROM archive_lines
WHERE CASE WHEN json_valid(line) AND NOT starts_with(line, chr(65279))
           THEN json_type(line) = 'OBJECT' ELSE false END"""


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw archive lines parsed with the envelope; one row per object line."""
    return arc.scan_lines(inp.table(spark, data_dir, "archive_lines"))


ARCHIVE_REJECTS_SQL = """SELECT file_name, line_no, line FROM archive_lines
WHERE NOT CASE WHEN json_valid(line) AND NOT starts_with(line, chr(65279))
               THEN json_type(line) = 'OBJECT' ELSE false END"""


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines that are not one JSON object, with file and line number."""
    return arc.reject_lines(inp.table(spark, data_dir, "archive_lines"))


_OBJECT_LINE = """CASE WHEN json_valid(line) AND NOT starts_with(line, chr(65279))
             THEN json_type(line) = 'OBJECT' ELSE false END"""
_FILE_HOUR_SQL = r"'^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json'"

ARCHIVE_LATENESS_SQL = f"""SELECT file_name, file_hour, CAST(count(*) AS BIGINT) AS n_events,
  CAST(count(*) FILTER (WHERE file_hour - event_ts > INTERVAL 1 HOUR) AS BIGINT) AS n_late,
  CAST(max(floor(epoch_us(file_hour - event_ts) / 3600000000)) AS BIGINT) AS max_delay_hours
FROM (
  SELECT file_name,
    try_strptime(regexp_extract(file_name, {_FILE_HOUR_SQL}, 1) || ' ' ||
                 lpad(regexp_extract(file_name, {_FILE_HOUR_SQL}, 2), 2, '0'), '%Y-%m-%d %H')
      AS file_hour,
    {instant_sql("created_at_text")} AS event_ts
  FROM (
    SELECT file_name, CASE WHEN {_OBJECT_LINE}
                           THEN json_extract_string(line, '$.created_at') END AS created_at_text
    FROM archive_lines
  )
) WHERE event_ts IS NOT NULL
GROUP BY file_name, file_hour"""


def archive_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw archive file: event lines filed more than an hour after creation."""
    return arc.line_lateness(inp.table(spark, data_dir, "archive_lines"))


WATCHLIST_SCAN_SQL = with_ctes([LISTED_CTE], "SELECT line_no, repo_name FROM listed")


def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watched-repository list: one cleaned name per non-blank line."""
    return inp.listed(spark, data_dir)


WATCHLIST_DUPLICATES_SQL = with_ctes(
    [LISTED_CTE],
    "SELECT repo_name, CAST(count(*) AS BIGINT) AS n_lines FROM listed "
    "GROUP BY repo_name HAVING count(*) > 1",
)


def watchlist_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names listed on more than one line after stripping white space."""
    return wl.duplicate_names(inp.watch_lines(spark, data_dir))


# --- archive quality -----------------------------------------------------------

UNPARSED_TIMESTAMPS_SQL = f"""SELECT id, repo.name AS repo_name, created_at FROM archive_events
WHERE created_at IS NOT NULL AND {instant_sql('created_at')} IS NULL"""


def unparsed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events whose creation text is present but unreadable."""
    return qa.unparsed_timestamps(inp.table(spark, data_dir, "archive_events"))


CASE_VARIANT_NAMES_SQL = with_ctes(
    [LISTED_CTE, WATCHED_CTE],
    """SELECT a.repo_name, w.repo_name AS watched_name, a.n_events
FROM (SELECT repo.name AS repo_name, CAST(count(*) AS BIGINT) AS n_events
      FROM archive_events WHERE repo.name IS NOT NULL GROUP BY repo.name) a
JOIN watched w ON lower(a.repo_name) = lower(w.repo_name)
WHERE a.repo_name NOT IN (SELECT repo_name FROM watched)""",
)


def case_variant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive names missing the watchlist only by letter case."""
    return qa.case_variant_names(
        inp.table(spark, data_dir, "archive_events"), inp.watched(spark, data_dir)
    )


ARCHIVE_REPEATS_SQL = """SELECT id, CAST(count(*) AS BIGINT) AS n_rows FROM archive_events
GROUP BY id HAVING count(*) > 1"""


def archive_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on more than one archive row, with the number of rows."""
    return qa.repeated_ids(inp.table(spark, data_dir, "archive_events"))


ARCHIVE_DEDUP_SQL = (
    "SELECT * FROM archive_events QUALIFY row_number() OVER (PARTITION BY id) = 1"
)


def archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events with repeated rows removed by event id."""
    return ev.drop_repeats(inp.table(spark, data_dir, "archive_events"))

