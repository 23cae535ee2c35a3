"""Live-event messages: decoding, validation, quarantine and insert-if-absent.

A message is valid when its value is UTF-8 text of one JSON object whose
`id` is an integer (JSON number or digit string) within signed 64 bits and
whose `created_at`, when present, is a readable ISO-8601 instant.  Missing
`type`, `repo`, `repo.name` or `created_at` are stored as NULL.  Invalid
messages are quarantined with the first failing reason and never claim an id.

"First" always means the earliest message by (msg_ts, msg_partition,
msg_offset).  It is found with a `min` over a struct led by those columns:
an aggregate with map-side partial aggregation, so an id delivered many times
is collapsed before the shuffle.  The struct carries all other columns, so
callers drop the JSON text first where they don't need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions import expressions as X
from ebbtide.functions.schemas import ENVELOPE_KEYS, LIVE_TABLE

ORDER_COLUMNS = ["msg_ts", "msg_partition", "msg_offset"]
LIVE_COLUMNS = [f.name for f in LIVE_TABLE.fields]

REASON_NOT_JSON = "not_json"
REASON_BAD_ID = "bad_id"
REASON_BAD_CREATED_AT = "bad_created_at"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode UTF-8 JSON values into event fields, marking non-objects.

    Keeps the message position columns and the JSON text (`text`); adds
    `is_object`, `id_text`, `type`, `repo_name` and `created_at` (text), all
    NULL when the value is not one JSON object.
    """
    text = F.col("value").cast("string")
    with_text = X.with_decoded(
        messages.withColumn("text", text), "text", schema=ENVELOPE_KEYS
    )
    ev = F.col("ev")
    obj = ev.isNotNull()
    return with_text.select(
        *[c for c in messages.columns if c not in ("value", "ev")],
        "text",
        obj.alias("is_object"),
        F.when(obj, ev["id"]).alias("id_text"),
        F.when(obj, ev["type"]).alias("type"),
        F.when(obj, ev["repo"]["name"]).alias("repo_name"),
        F.when(obj, ev["created_at"]).alias("created_at_text"),
    )


def with_validation(decoded: DataFrame) -> DataFrame:
    """Add the parsed `id`, `created_at` and the first failing `reject_reason`."""
    # A negative id is only valid as a JSON number, not as a digit string;
    # the numeric re-read runs only for the rare ids that start with "-".
    negative = F.col("id_text").startswith("-")
    as_number = F.from_json(F.col("text"), "id bigint")["id"]
    parsed_id = F.when(negative, as_number).otherwise(X.event_id("id_text"))
    parsed_ts = X.parse_instant("created_at_text")
    reason = (
        F.when(~F.col("is_object"), F.lit(REASON_NOT_JSON))
        .when(parsed_id.isNull(), F.lit(REASON_BAD_ID))
        .when(F.col("created_at_text").isNotNull() & parsed_ts.isNull(), F.lit(REASON_BAD_CREATED_AT))
    )
    return decoded.withColumn("id", parsed_id).withColumn("created_at", parsed_ts).withColumn(
        "reject_reason", reason
    )


def split_invalid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw messages -> (valid decoded rows, rejected rows with a reason)."""
    checked = with_validation(decode_messages(messages))
    valid = checked.filter(F.col("reject_reason").isNull())
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    return valid, rejected


def to_live_rows(valid: DataFrame) -> DataFrame:
    """Valid decoded messages -> live-table rows plus their position columns.

    The payload is the message's whole JSON text; no type or watchlist
    filter is applied.
    """
    positions = [c for c in ORDER_COLUMNS if c in valid.columns]
    return valid.select(
        *positions,
        "id",
        F.col("type").alias("event_type"),
        "repo_name",
        "created_at",
        F.col("text").alias("payload"),
    )


def first_per_id(rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The earliest row of each `id` by `order` (default: message order)."""
    order = order or ORDER_COLUMNS
    rest = [c for c in rows.columns if c != "id" and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("first")
    return rows.groupBy("id").agg(first).select("id", *[F.col(f"first.{c}") for c in order + rest])


def new_rows(firsts: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Rows whose id is not already stored (an anti-join on `id` alone)."""
    return firsts.join(existing_ids.select("id"), "id", "left_anti")


def live_additions(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """Live rows to insert: first valid message per new id, in live columns."""
    valid, _ = split_invalid(messages)
    firsts = first_per_id(to_live_rows(valid))
    return new_rows(firsts, existing).select(*LIVE_COLUMNS)


def merge_live(existing: DataFrame, messages: DataFrame) -> DataFrame:
    """The live table after inserting every new id once (insert-if-absent)."""
    return existing.select(*LIVE_COLUMNS).unionByName(live_additions(messages, existing))


def duplicate_deliveries(valid: DataFrame) -> DataFrame:
    """Ids carried by two or more valid messages, and whether copies disagree.

    Copies agree when their type, repository name and creation instant are
    equal, NULLs comparing equal; comparing the smallest and largest such
    triple per id needs no collection of the copies.
    """
    triple = F.struct(F.col("type"), F.col("repo_name"), F.col("created_at"))
    return (
        valid.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.min(triple).alias("lo"),
            F.max(triple).alias("hi"),
        )
        .filter(F.col("n_messages") > 1)
        .select("id", "n_messages", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting"))
    )


def ingest_lateness(valid: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per repository: messages, messages over `late_after_hours` late, max lag."""
    lag_us = F.unix_micros("msg_ts") - F.unix_micros("created_at")
    return valid.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(lag_us > F.lit(late_after_hours * 3_600_000_000)).alias("n_late"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds"),
    )


def encode_events(live: DataFrame) -> DataFrame:
    """Live rows -> event JSON text: id as digits, type, repo.name, created_at.

    The instant is written in UTC with microseconds and `Z`; members of NULL
    fields are left out.
    """
    event = F.struct(
        F.col("id").cast("string").alias("id"),
        F.col("event_type").alias("type"),
        F.when(F.col("repo_name").isNotNull(), F.struct(F.col("repo_name").alias("name"))).alias(
            "repo"
        ),
        X.iso_text("created_at").alias("created_at"),
    )
    return live.select("id", F.to_json(event).alias("value"))
