"""Responses of the per-repository events endpoint, expanded into events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ebbtide.functions import expressions as X
from ebbtide.functions.schemas import ENVELOPE_KEYS


def expand_pages(pages: DataFrame) -> DataFrame:
    """One row per event held by a successful (status 200) page.

    Each array element keeps its JSON text in `value`, so members the
    envelope does not name survive a relay.  Non-200 pages, NULL bodies and
    bodies that are not JSON arrays give no rows.  Works on streams too.
    """
    parsed = X.parse_sealed("body", ArrayType(StringType()), '["', '"]')
    arrays = F.when(F.col("body").rlike(r"\A\s*\["), parsed)
    seal = F.get(F.get("arrays", F.lit(1)), F.lit(0))
    exploded = (
        pages.filter(F.col("status") == 200)
        .select("repo_name", "polled_at", "body", F.explode(F.array(arrays)).alias("arrays"))
        .filter((F.size("arrays") == 2) & (seal == X.seal("body")))
        .select("repo_name", "polled_at", F.posexplode(F.col("arrays")[0]).alias("position", "value"))
    )
    decoded = X.with_decoded(exploded, "value", schema=ENVELOPE_KEYS)
    ev = F.col("ev")
    return decoded.select(
        "repo_name",
        "polled_at",
        F.col("position").cast("int").alias("position"),
        ev["id"].alias("id"),
        ev["type"].alias("type"),
        ev["repo"]["name"].alias("event_repo_name"),
        ev["created_at"].alias("created_at"),
        "value",
    )
