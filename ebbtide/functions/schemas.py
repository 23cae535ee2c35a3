"""Schemas and fixed vocabularies shared by the batch and streaming paths.

One explicit event envelope is used everywhere an event is parsed from JSON,
so no job ever pays for a schema-inference pass over its input.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven event types the jobs count, each with the name of its weekly
# count column, in the order the count columns appear in the feature tables.
COUNTED_TYPES: dict[str, str] = {
    "PushEvent": "push_count",
    "WatchEvent": "star_count",
    "ForkEvent": "fork_count",
    "IssuesEvent": "issue_count",
    "PullRequestEvent": "pr_count",
    "CreateEvent": "create_count",
    "IssueCommentEvent": "comment_count",
}
EVENT_TYPES: list[str] = list(COUNTED_TYPES)
COUNT_COLUMNS: list[str] = list(COUNTED_TYPES.values())

# Number of earlier weekly rows averaged into the trailing baselines.
BASELINE_ROWS = 4

# The event envelope: the members of an event object that the jobs read.
# `id` is a string so that both "12" and 12 are accepted; `payload` is a
# string so that any nested object is kept as its JSON text.
ENVELOPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("actor", T.StructType([T.StructField("login", T.StringType())])),
        T.StructField("repo", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("payload", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)

# The members the live path reads (no payload or actor), so the parser does
# not re-serialise large payload objects it would throw away.
ENVELOPE_KEYS = T.StructType(
    [
        f
        for f in ENVELOPE.fields
        if f.name in ("id", "type", "repo", "created_at")
    ]
)

# Archived events as stored after the envelope has been applied once.
ARCHIVE_EVENTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(
            "actor",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())]),
        ),
        T.StructField(
            "repo",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]),
        ),
        T.StructField("payload", T.StringType()),
        T.StructField("public", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
    ]
)

# Raw text lines of hourly archive files.
ARCHIVE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Messages of the live event topic, as a stream source delivers them.
MESSAGES = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Responses of the per-repository events endpoint.
POLL_PAGES = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The live event table, keyed by `id`.
LIVE_TABLE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The watched-repository list as a table of text lines.
WATCHLIST = T.StructType(
    [T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())]
)

BRONZE_COLUMNS = ["repo_name", "type", "event_ts", "event_date", "actor_login", "payload"]

GOLD_COLUMNS = (
    ["repo_name", "week_start"]
    + COUNT_COLUMNS
    + ["push_count_4wk_avg", "star_count_4wk_avg", "activity_score", "momentum_delta"]
)

# The numeric model features: every gold column except the two keys.
FEATURE_COLUMNS = GOLD_COLUMNS[2:]
