"""Streaming event counts over the message stream.

`start_hourly_counts` counts each event id once: it reads the first-sighting
table written by the ingest stream (which already keeps only the first valid
message of each id) as a second stream and stores counts per repository, hour
and ingest batch.  There is no watermark, so late events still update their
hour.  `start_recent_activity` is the sliding-window indicator
on event time, which does use a lateness bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ebbtide.functions import expressions as X
from ebbtide.functions.schemas import COUNT_COLUMNS, EVENT_TYPES, LIVE_TABLE
from ebbtide.operators import messages as msg
from ebbtide.session import shuffle_partitions
from ebbtide.streaming import batch_log as log

HOURLY = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("n_events", T.LongType()),
    ]
)


def hourly_counts(firsts: DataFrame) -> DataFrame:
    """Counted-type first sightings with a repository and time, per ingest batch and hour."""
    kept = firsts.filter(
        F.col("event_type").isin(EVENT_TYPES)
        & F.col("repo_name").isNotNull()
        & F.col("created_at").isNotNull()
    )
    hour = X.hour_start("created_at").alias("hour_start")
    return kept.groupBy(log.BATCH_COLUMN, "repo_name", hour).agg(
        F.count(F.lit(1)).alias("n_events")
    )


def start_hourly_counts(
    spark: SparkSession,
    firsts_path: str,
    counts_path: str,
    checkpoint: str,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep hourly counts over the first-sighting table as it grows.

    New files only say which ingest batches changed.  Those are counted as a
    whole, and their counts replace earlier ones of the same batch.  So a
    batch that was ingested again is not counted twice, and no state is kept.
    """
    schema = T.StructType(list(LIVE_TABLE.fields) + [T.StructField(log.BATCH_COLUMN, T.StringType())])
    firsts = (
        spark.readStream.schema(schema).option("basePath", firsts_path)
        # A batch that is ingested again replaces its files.
        .option("ignoreMissingFiles", "true").parquet(firsts_path)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(log.BATCH_COLUMN).distinct()
        rows = log.read_table(spark, firsts_path, LIVE_TABLE)
        counts = hourly_counts(rows.join(changed, log.BATCH_COLUMN, "left_semi"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            log.BATCH_COLUMN
        ).parquet(counts_path)

    writer = firsts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with shuffle_partitions(spark, partitions):
        return writer.start()


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The current total of every repository and hour."""
    counts = log.read_table(spark, counts_path, HOURLY)
    return counts.groupBy("repo_name", "hour_start").agg(F.sum("n_events").alias("n_events"))


def recent_activity_stream(
    messages: DataFrame,
    lateness: str = "2 days",
    window: str = "72 hours",
    slide: str = "24 hours",
) -> DataFrame:
    """Per repository and sliding event-time window, counts of the seven types.

    Events later than `lateness` behind the newest event time seen are
    dropped and their windows' state is evicted; redeliveries of an id
    within the lateness bound are counted once.
    """
    valid, _ = msg.split_invalid(messages)
    rows = msg.to_live_rows(valid).filter(
        F.col("event_type").isin(EVENT_TYPES)
        & F.col("repo_name").isNotNull()
        & F.col("created_at").isNotNull()
    )
    deduped = rows.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["id"])
    return (
        deduped.groupBy(F.window("created_at", window, slide).alias("w"), "repo_name")
        .agg(*X.type_counts("event_type"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "repo_name",
            *COUNT_COLUMNS,
        )
    )


def start_update_log(
    updates: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append each trigger's updated aggregate rows to a batch-partitioned log.

    `partitions` sets the number of state partitions of a new stream.
    """
    spark = updates.sparkSession
    token = log.run_token(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write_partition(batch, table_path, log.batch_key(token, batch_id))

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with shuffle_partitions(spark, partitions):
        return writer.start()


def latest_rows(
    spark: SparkSession, table_path: str, schema: T.StructType, keys: list[str]
) -> DataFrame:
    """The newest version of each keyed row in an update log."""
    return log.newest_rows(spark, table_path, schema, keys).drop(log.BATCH_COLUMN)
