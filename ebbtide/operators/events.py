"""Event filters, flattening and the watched-repository restriction.

These build the bronze layer: archive rows of the counted event types for
watched repositories, with a parsed event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions import expressions as X
from ebbtide.functions.schemas import BRONZE_COLUMNS, EVENT_TYPES
from ebbtide.session import work_dir


def filter_event_types(events: DataFrame, types: list[str] | None = None) -> DataFrame:
    """Keep rows whose `type` is one of `types` exactly; NULL types drop.

    The `In` predicate reaches the Parquet scan as a pushed filter.
    """
    return events.filter(F.col("type").isin(types or EVENT_TYPES))


def flatten_events(events: DataFrame) -> DataFrame:
    """Add `repo_name` and `actor_login` from the nested structs."""
    return events.withColumn("repo_name", F.col("repo.name")).withColumn(
        "actor_login", F.col("actor.login")
    )


def restrict_to(
    events: DataFrame,
    names: DataFrame,
    keep_duplicates: bool = False,
    key: str = "repo_name",
) -> DataFrame:
    """Keep events whose `key` equals a listed name exactly.

    By default each event is kept once however often its name is listed (a
    semi-join).  `keep_duplicates=True` joins against every listed line, so
    an event repeats once per line naming it.  Spark broadcasts the
    name list while its size allows; it also works as the static side of a
    stream join.
    """
    listed = names.select(F.col("repo_name").alias(key))
    if keep_duplicates:
        return events.join(listed, key, "inner")
    return events.join(listed, key, "left_semi")


def with_event_times(events: DataFrame, text_col: str = "created_at") -> DataFrame:
    """Add `event_ts` (UTC instant), `event_date` and `week_start`."""
    ts = X.parse_instant(text_col)
    return (
        events.withColumn("event_ts", ts)
        .withColumn("event_date", F.to_date("event_ts"))
        .withColumn("week_start", X.week_start("event_ts"))
    )


def to_bronze(
    events: DataFrame,
    names: DataFrame,
    keep_duplicates: bool = False,
    types: list[str] | None = None,
    keep_id: bool = False,
) -> DataFrame:
    """Archive events -> bronze rows (no dedup: repeated rows stay).

    `keep_id=True` also keeps the event `id`, for a later dedup.
    """
    flat = flatten_events(filter_event_types(events, types))
    kept = restrict_to(flat, names, keep_duplicates)
    timed = with_event_times(kept)
    return timed.select(*(["id"] if keep_id else []), *BRONZE_COLUMNS)


def dedup_by_id(events: DataFrame) -> DataFrame:
    """One row per event id; rows sharing an id are copies of each other.

    Planned as a hash aggregate with map-side partial aggregation, so a hot
    repeated id is collapsed before the shuffle.
    """
    return events.dropDuplicates(["id"])


# So many repeated ids are broadcast: about 100 MB.
MAX_REPEATED_IDS = 4_000_000


def drop_repeats(events: DataFrame) -> DataFrame:
    """One row per event id, where few ids repeat: other rows stay where they are.

    A first pass over the ids alone finds the repeated ones.  Only their rows
    are shuffled, as long as these ids can be broadcast.
    """
    spark = events.sparkSession
    folder = work_dir(spark, "repeated-ids")
    events.groupBy("id").count().where("count > 1").select(F.col("id").alias("repeated")).write.parquet(folder)
    repeated = spark.read.parquet(folder)
    if repeated.count() > MAX_REPEATED_IDS:
        return dedup_by_id(events)
    same = F.col("id").eqNullSafe(F.col("repeated"))
    once = events.join(F.broadcast(repeated), same, "left_anti")
    return once.unionByName(dedup_by_id(events.join(F.broadcast(repeated), same, "left_semi")))
