"""The event relay: polled response pages -> deduplicated, filtered events.

Page events are ordered by the page's poll time, then repository, then the
event's position in the page.  Deduplication comes before the type and
watchlist filters, so an id first seen with an uncounted type is never
published even if a later page shows it with a counted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.schemas import EVENT_TYPES

PAGE_ORDER = ["polled_at", "repo_name", "position"]


def first_sightings(page_events: DataFrame) -> DataFrame:
    """The first page event of each id, with how often the id was seen.

    One aggregate with partial aggregation: the `min` of a struct led by the
    page order picks the first sighting.  `page_events` may lack `value`, the
    JSON text; then nothing has to carry it.
    """
    text = [c for c in ("value",) if c in page_events.columns]
    first = F.min(F.struct(*PAGE_ORDER, "type", "event_repo_name", "created_at", *text))
    return (
        page_events.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("n_sightings"))
        .select(
            "id",
            F.col("f.type").alias("type"),
            F.col("f.event_repo_name").alias("repo_name"),
            F.col("f.created_at").alias("created_at"),
            *(F.col(f"f.{c}") for c in text),
            F.col("f.polled_at").alias("first_polled_at"),
            F.col("f.repo_name").alias("page_repo_name"),
            F.col("f.position").alias("position"),
            "n_sightings",
        )
    )


def publishable(firsts: DataFrame, watched: DataFrame, types: list[str] | None = None) -> DataFrame:
    """First sightings of counted types whose repository is watched."""
    names = watched.select("repo_name")
    return firsts.filter(F.col("type").isin(types or EVENT_TYPES)).join(
        names, "repo_name", "left_semi"
    )


def forwarded_counts(published: DataFrame) -> DataFrame:
    """Published events per repository."""
    return published.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n_sent"))


def poll_failures(pages: DataFrame) -> DataFrame:
    """Failed polls per repository and status, with the latest failure time."""
    return (
        pages.filter(F.col("status") != 200)
        .groupBy("repo_name", "status")
        .agg(F.count(F.lit(1)).alias("n_pages"), F.max("polled_at").alias("last_polled_at"))
    )


def poll_redundancy(pages: DataFrame, page_events: DataFrame) -> DataFrame:
    """Per polled repository: successful pages, events returned, distinct ids."""
    ok_pages = (
        pages.filter(F.col("status") == 200)
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("n_pages"))
    )
    per_repo = page_events.groupBy("repo_name").agg(
        F.count(F.lit(1)).alias("n_page_events"),
        F.count_distinct("id").alias("n_distinct_ids"),
    )
    return ok_pages.join(per_repo, "repo_name", "left").select(
        "repo_name",
        "n_pages",
        F.coalesce("n_page_events", F.lit(0)).cast("bigint").alias("n_page_events"),
        F.coalesce("n_distinct_ids", F.lit(0)).cast("bigint").alias("n_distinct_ids"),
    )
