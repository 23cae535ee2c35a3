"""The whole batch run: archive -> bronze (by type) -> gold table.

The archive is read once with an explicit schema.  Bronze is written as
Parquet partitioned by event type, replacing earlier output; gold is built
from the written bronze (not from the archive again), written as the
`repo_weekly_features` table, and the row counts of each layer are taken
with observations during the writes instead of extra passes, then written
as a small `layer_counts` report beside the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import events as ev
from ebbtide.operators import features as feat
from ebbtide.session import use_utc
from ebbtide.sources import archive as arc
from ebbtide.sources import tables as tb
from ebbtide.sources import watchlist as wl

GOLD_TABLE = "repo_weekly_features"


@dataclass
class BatchResult:
    bronze_path: str
    gold_path: str
    gold: DataFrame
    layer_counts: dict[str, int]
    counts_path: str


def run_batch_job(
    spark: SparkSession,
    archive_paths: str | list[str],
    watchlist_path: str,
    out_dir: str,
    archive_format: str = "json",
    watchlist_format: str = "text",
    keep_duplicates: bool = False,
    bronze_by_date: bool = False,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
) -> BatchResult:
    """Run the batch job and return the written gold table and layer counts.

    `archive_paths` may be one path, a glob or a list of hourly files.
    `bronze_by_date` adds `event_date` directories under each type.  With
    `jdbc_url` the gold rows also replace the database table of the same
    name.
    """
    use_utc(spark)
    out = out_dir.rstrip("/")
    bronze_path = f"{out}/bronze"
    gold_path = f"{out}/{GOLD_TABLE}"

    lines = wl.read_watchlist(spark, watchlist_path, watchlist_format)
    listed = wl.listed_names(lines)
    archive = arc.read_archive(spark, archive_paths, archive_format)

    # The semi-join keeps an event once however often its name is listed, so
    # the listed lines are broadcast as they are; `keep_duplicates` joins
    # them as an inner join instead, repeating events per line.
    bronze_obs = Observation()
    bronze = ev.to_bronze(archive, listed, keep_duplicates=keep_duplicates).observe(
        bronze_obs, F.count(F.lit(1)).alias("n_rows")
    )
    tb.write_bronze(bronze, bronze_path, by_date=bronze_by_date)

    gold_obs = Observation()
    gold = feat.weekly_features(tb.read_bronze(spark, bronze_path)).observe(
        gold_obs, F.count(F.lit(1)).alias("n_rows")
    )
    tb.write_parquet(gold, gold_path)
    written = spark.read.parquet(gold_path)
    if jdbc_url:
        tb.write_table(written, jdbc_url, GOLD_TABLE, jdbc_properties)

    counts = {
        "allowlist": listed.count(),
        "bronze": int(bronze_obs.get["n_rows"]),
        "gold": int(gold_obs.get["n_rows"]),
    }
    counts_path = f"{out}/layer_counts"
    report = spark.createDataFrame(list(counts.items()), "layer string, n_rows bigint")
    tb.write_parquet(report.coalesce(1), counts_path)
    return BatchResult(bronze_path, gold_path, written, counts, counts_path)
