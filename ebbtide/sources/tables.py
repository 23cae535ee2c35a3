"""Input tables of a data folder, and table sinks.

A data folder holds one Parquet file (or folder) per table, named after the
table.  Readers apply explicit schemas so that no inference pass is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.functions import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "archive_events": schemas.ARCHIVE_EVENTS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "event_messages": schemas.MESSAGES,
    "stored_events": schemas.LIVE_TABLE,
    "poll_pages": schemas.POLL_PAGES,
    "watchlist": schemas.WATCHLIST,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet dataset at `path` with `df`."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bronze(bronze: DataFrame, path: str, by_date: bool = False) -> None:
    """Replace the bronze dataset, one directory per event type.

    With `by_date`, each type directory is split again by `event_date`, so
    reads of a time window prune whole directories.  The mode is a full
    overwrite, so a rerun over a new archive replaces the old one.

    Rows are brought together by directory first, in tasks of about equal
    size: a rare type gets one file, and a common one is split.
    """
    directories = ["type", "event_date"] if by_date else ["type"]
    write_parquet(bronze.hint("rebalance", *directories), path, directories)


def read_bronze(
    spark: SparkSession,
    path: str,
    types: list[str] | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Read bronze back, pruning partitions by type and, when given, dates.

    `since` and `until` are inclusive `YYYY-MM-DD` bounds on `event_date`;
    they prune directories of bronze written with `by_date=True` and filter
    rows otherwise.
    """
    df = spark.read.schema(
        "repo_name string, event_ts timestamp, event_date date, actor_login string, "
        "payload string, type string"
    ).parquet(path)
    if types is not None:
        df = df.filter(df["type"].isin(types))
    if since is not None:
        df = df.filter(df["event_date"] >= F.lit(since).cast("date"))
    if until is not None:
        df = df.filter(df["event_date"] <= F.lit(until).cast("date"))
    return df.select(*schemas.BRONZE_COLUMNS)


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
) -> None:
    """Drop and recreate a database table over JDBC with the rows of `df`."""
    (
        df.write.mode("overwrite")
        .format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .options(**(properties or {}))
        .save()
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a database table over JDBC, split on a numeric column if given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    return reader.options(**(properties or {})).load()
