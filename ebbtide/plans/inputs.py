"""Loading a data folder's tables and building the shared layers from it.

A data folder holds `archive_events`, `archive_lines`, `event_messages`,
`stored_events`, `poll_pages` and `watchlist` as Parquet.  The named queries
in this package all take `(spark, data_dir)` and start here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import events as ev
from ebbtide.operators import features as feat
from ebbtide.session import use_utc
from ebbtide.sources import watchlist as wl
from ebbtide.sources.stream import read_stream
from ebbtide.sources.tables import TABLE_SCHEMAS, read_input

# The as-of instant of the reports and the risk model: the end of the
# 26-week observation period covered by the tables.
AS_OF = "2024-07-01T00:00:00Z"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of the folder, read with its declared schema."""
    use_utc(spark)
    return read_input(spark, data_dir, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay one input table as a file stream.

    The path is written as a glob (`name[.]parquet`), so the file source
    matches the table whether it is stored as one Parquet file or as a
    folder of them, on any Hadoop file system.
    """
    use_utc(spark)
    return read_stream(spark, f"{data_dir.rstrip('/')}/{name}[.]parquet", TABLE_SCHEMAS[name])


def watch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist's raw `(line_no, line)` rows."""
    return table(spark, data_dir, "watchlist")


def watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned watchlist names."""
    return wl.watched_names(watch_lines(spark, data_dir))


def listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned watchlist names, one per non-blank line, repeats kept."""
    return wl.listed_names(watch_lines(spark, data_dir))


def bronze(
    spark: SparkSession, data_dir: str, keep_duplicates: bool = False, dedup: bool = False
) -> DataFrame:
    """Bronze rows of the archive; optionally once per listed line or per id."""
    archive = table(spark, data_dir, "archive_events")
    # A semi-join keeps each event once however often a name is listed, so
    # the listed lines need no de-duplication (and no shuffle) before the
    # broadcast; the inner join of `keep_duplicates` repeats per line.
    if not dedup:
        return ev.to_bronze(archive, listed(spark, data_dir), keep_duplicates=keep_duplicates)
    # Rows sharing an id are copies, so filtering before removing repeats
    # gives the same rows while only bronze candidates (and only the columns
    # later steps use) reach the dedup shuffle.
    return ev.to_bronze(archive, listed(spark, data_dir), keep_duplicates, keep_id=True).transform(
        ev.dedup_by_id
    ).drop("id")


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly gold features (sparse weeks)."""
    return feat.weekly_features(bronze(spark, data_dir))


def dense(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Dense calendar weeks up to the last week ending by `as_of`."""
    return feat.dense_weeks(feat.weekly_counts(bronze(spark, data_dir)), as_of)
