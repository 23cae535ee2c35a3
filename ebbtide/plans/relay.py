"""Named queries over polled response pages: expansion, relay and live path.

Each function takes `(spark, data_dir)`.  The `*_SQL` constants state the
deterministic results in DuckDB SQL over views named after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import messages as msg
from ebbtide.operators import relay as rl
from ebbtide.plans import inputs as inp
from ebbtide.plans.live import MESSAGE_CTES
from ebbtide.plans.sql_fragments import (
    COUNTED_TYPES_SQL,
    LISTED_CTE,
    WATCHED_CTE,
    instant_sql,
    with_ctes,
)
from ebbtide.session import use_utc, work_dir
from ebbtide.sources import stream as st
from ebbtide.sources.pages import expand_pages as expand
from ebbtide.streaming import counts as sc
from ebbtide.streaming import ingest as si
from ebbtide.streaming import relay as sr

PAGE_EVENTS_CTE = """page_events AS (
  SELECT repo_name, polled_at, CAST(position AS INTEGER) AS position,
         json_extract_string(elem, '$.id') AS id, json_extract_string(elem, '$.type') AS type,
         json_extract_string(elem, '$.repo.name') AS event_repo_name,
         json_extract_string(elem, '$.created_at') AS created_at, CAST(elem AS VARCHAR) AS value
  FROM (
    SELECT repo_name, polled_at, position, json_extract(body, '$[' || position || ']') AS elem
    FROM (
      SELECT repo_name, polled_at AT TIME ZONE 'UTC' AS polled_at, body,
             unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
      FROM poll_pages
      WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY'
                                  ELSE false END
    )
  )
)"""

FIRSTS_CTE = """page_firsts AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n_sightings FROM page_events WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, repo_name, position) = 1
)"""

PUBLISHED_CTE = f"""published AS (
  SELECT id, type, event_repo_name AS repo_name, created_at, value FROM page_firsts
  WHERE type IN {COUNTED_TYPES_SQL} AND event_repo_name IN (SELECT repo_name FROM watched)
)"""

_RELAY_CTES = [LISTED_CTE, WATCHED_CTE, PAGE_EVENTS_CTE, FIRSTS_CTE, PUBLISHED_CTE]


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inp.table(spark, data_dir, "poll_pages")


EXPAND_PAGES_SQL = with_ctes(
    [PAGE_EVENTS_CTE],
    "SELECT repo_name, polled_at, position, id, type, event_repo_name, created_at FROM page_events",
)


def expand_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event held by each successful response page."""
    return expand(_pages(spark, data_dir)).drop("value")


STREAM_DEDUP_SQL = with_ctes(
    [PAGE_EVENTS_CTE, FIRSTS_CTE],
    "SELECT id, type, event_repo_name AS repo_name, polled_at AS first_polled_at, "
    "CAST(n_sightings AS BIGINT) AS n_sightings FROM page_firsts",
)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page events deduplicated by id over the whole stream of polled pages.

    A streaming aggregation keeps, per id, the first sighting and the number
    of sightings in state; each trigger logs the ids it changed, and the
    result is the newest logged row per id.
    """
    use_utc(spark)
    base = work_dir(spark, "stream-dedup")
    pages = inp.stream_table(spark, data_dir, "poll_pages")
    firsts = rl.first_sightings(expand(pages).drop("value")).select(
        "id", "type", "repo_name", "first_polled_at", "n_sightings"
    )
    sc.start_update_log(firsts, f"{base}/log", f"{base}/checkpoint").awaitTermination()
    return sc.latest_rows(spark, f"{base}/log", firsts.schema, ["id"])


FORWARDED_COUNTS_SQL = with_ctes(
    _RELAY_CTES,
    "SELECT repo_name, CAST(count(*) AS BIGINT) AS n_sent FROM published GROUP BY repo_name",
)


def forwarded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched repository, the events the relay publishes."""
    firsts = rl.first_sightings(expand_pages(spark, data_dir))
    return rl.forwarded_counts(rl.publishable(firsts, inp.watched(spark, data_dir)))


POLL_FAILURES_SQL = """SELECT repo_name, status, CAST(count(*) AS BIGINT) AS n_pages,
  max(polled_at) AT TIME ZONE 'UTC' AS last_polled_at
FROM poll_pages WHERE status <> 200 GROUP BY repo_name, status"""


def poll_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed polls per repository and status, and the last failure time."""
    return rl.poll_failures(_pages(spark, data_dir))


POLL_REDUNDANCY_SQL = with_ctes(
    [PAGE_EVENTS_CTE],
    """SELECT p.repo_name, CAST(p.n_pages AS BIGINT) AS n_pages,
  CAST(coalesce(e.n_page_events, 0) AS BIGINT) AS n_page_events,
  CAST(coalesce(e.n_distinct_ids, 0) AS BIGINT) AS n_distinct_ids
FROM (SELECT repo_name, count(*) AS n_pages FROM poll_pages WHERE status = 200
      GROUP BY repo_name) p
LEFT JOIN (SELECT repo_name, count(*) AS n_page_events, count(DISTINCT id) AS n_distinct_ids
           FROM page_events GROUP BY repo_name) e USING (repo_name)""",
)


def poll_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per polled repository: events returned against distinct events held."""
    pages = _pages(spark, data_dir)
    return rl.poll_redundancy(pages, expand(pages))


def run_relay(spark: SparkSession, data_dir: str, base: str) -> str:
    """Stream the poll pages through the relay; returns the topic folder."""
    use_utc(spark)
    seen, topic, failures = f"{base}/seen_ids", f"{base}/topic", f"{base}/failures"
    sr.init_relay_tables(spark, seen, topic, failures)
    pages = inp.stream_table(spark, data_dir, "poll_pages")
    query = sr.start_relay(
        pages,
        inp.watched(spark, data_dir),
        seen,
        topic,
        failures,
        f"{base}/relay_checkpoint",
        metrics_path=f"{base}/relay_metrics",
    )
    query.awaitTermination()
    return topic


EVENT_RELAY_JOB_SQL = with_ctes(_RELAY_CTES, "SELECT * FROM published")


def event_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole streaming relay; returns every event published to the topic."""
    topic = run_relay(spark, data_dir, work_dir(spark, "relay"))
    decoded = msg.decode_messages(sr.read_topic(spark, topic))
    return decoded.select(
        "id_text",
        "type",
        "repo_name",
        "created_at_text",
        "text",
    ).toDF("id", "type", "repo_name", "created_at", "value")


LIVE_PATH_JOB_SQL = with_ctes(
    _RELAY_CTES
    + [
        MESSAGE_CTES[-1],
        f"""ingested AS (
  SELECT TRY_CAST(id AS BIGINT) AS id, type AS event_type, repo_name,
         {instant_sql('created_at')} AS created_at, value AS payload
  FROM published
  WHERE (regexp_full_match(id, '[0-9]+')
         OR (regexp_full_match(id, '-[0-9]+') AND json_type(value, '$.id') <> 'VARCHAR'))
    AND TRY_CAST(id AS BIGINT) IS NOT NULL
    AND (created_at IS NULL OR {instant_sql('created_at')} IS NOT NULL)
)""",
    ],
    """SELECT id, event_type, repo_name, created_at, payload FROM stored
UNION ALL
SELECT * FROM ingested WHERE id NOT IN (SELECT id FROM stored)""",
)


def live_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay pages to the topic, then ingest the topic into the live table."""
    base = work_dir(spark, "live-path")
    topic = run_relay(spark, data_dir, base)
    table = f"{base}/live_table"
    si.seed_live_table(inp.table(spark, data_dir, "stored_events"), table)
    messages = st.read_event_stream(spark, topic)
    query = si.start_ingest(
        messages,
        table,
        f"{base}/ingest_checkpoint",
        f"{base}/rejects",
    )
    query.awaitTermination()
    return si.read_live_table(spark, table)

