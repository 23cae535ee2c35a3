"""The event relay as a stream: polled pages -> the event topic.

Pages are read as a stream in poll order.  Each micro-batch expands its
successful pages, counts failed polls per status, takes each id's first
page event, drops ids already seen in earlier batches (a table of seen ids,
of which each batch reads the pages that can hold its ids), remembers the new ids, and
publishes the new events of counted types for watched repositories.  The
published message keeps the event's whole JSON text.  Every table is
batch-partitioned, so a restart neither loses nor repeats events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ebbtide.functions.schemas import MESSAGES
from ebbtide.operators import relay as rl
from ebbtide.session import shuffle_partitions
from ebbtide.sources.pages import expand_pages
from ebbtide.streaming import batch_log as log

SEEN_IDS = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("first_polled_at", T.TimestampType())]
)
METRICS = T.StructType(
    [
        T.StructField("failed_polls", T.LongType()),
        T.StructField("new_ids", T.LongType()),
        T.StructField("published", T.LongType()),
    ]
)
FAILURES = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("n_pages", T.LongType()),
        T.StructField("last_polled_at", T.TimestampType()),
    ]
)

# Partitions of the file-backed event topic; events spread by id hash.
TOPIC_PARTITIONS = 8


def to_messages(published: DataFrame, batch_id: int, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Published events as topic messages: partition, offset, time and value.

    The partition is a hash of the id; offsets number each partition's
    events in page order after a per-batch base, so offsets grow within a
    partition across batches like those of a topic partition.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int")
    order = Window.partitionBy("msg_partition").orderBy("first_polled_at", "page_repo_name", "position")
    base = F.lit(int(batch_id) << 32)
    return (
        published.withColumn("msg_partition", part)
        .withColumn("msg_offset", (base + F.row_number().over(order) - 1).cast("bigint"))
        .select(
            "msg_partition",
            "msg_offset",
            F.col("first_polled_at").alias("msg_ts"),
            F.col("value").cast("binary").alias("value"),
        )
    )


def relay_batch(
    pages: DataFrame,
    batch_id: int,
    key: str,
    watched: DataFrame,
    seen_path: str,
    topic_path: str,
    failures_path: str,
    metrics_path: str | None = None,
    topic_partitions: int = TOPIC_PARTITIONS,
) -> None:
    """Relay one micro-batch of pages exactly once.

    With `metrics_path`, the batch's failed polls, new ids and published
    events are recorded too; they are observed during the writes the batch
    makes anyway, so no extra pass is needed.
    """
    spark = pages.sparkSession
    batch = pages.persist()
    failed_obs, new_obs, sent_obs = Observation(), Observation(), Observation()
    count = F.count(F.lit(1)).alias("n")
    try:
        failures = rl.poll_failures(batch).observe(failed_obs, F.sum("n_pages").alias("n"))
        log.write_partition(failures, failures_path, key)
        firsts = rl.first_sightings(expand_pages(batch)).persist()
        try:
            seen = log.read_other_batches(spark, seen_path, SEEN_IDS, key)
            with log.looked_up(seen, firsts) as known:
                new = firsts.join(known.select("id"), "id", "left_anti").persist()
                seen_rows = new.select("id", "first_polled_at").sortWithinPartitions("id")
                log.write_partition(seen_rows.observe(new_obs, count), seen_path, key)
            published = rl.publishable(new, watched)
            messages = to_messages(published, batch_id, topic_partitions).observe(sent_obs, count)
            log.write_partition(messages, topic_path, key)
            new.unpersist()
        finally:
            firsts.unpersist()
    finally:
        batch.unpersist()
    if metrics_path:
        row = [(int(failed_obs.get["n"] or 0), int(new_obs.get["n"]), int(sent_obs.get["n"]))]
        log.write_partition(spark.createDataFrame(row, METRICS), metrics_path, key)


def start_relay(
    pages: DataFrame,
    watched: DataFrame,
    seen_path: str,
    topic_path: str,
    failures_path: str,
    checkpoint: str,
    available_now: bool = True,
    metrics_path: str | None = None,
    partitions: int | None = None,
    topic_partitions: int = TOPIC_PARTITIONS,
) -> StreamingQuery:
    """Start the relay query over a stream of poll pages.

    `partitions` sets the shuffle partitions of the per-batch jobs, and
    `topic_partitions` over how many partitions the topic is published.
    """
    spark = pages.sparkSession
    token = log.run_token(spark, checkpoint)
    names = watched.select("repo_name")

    def handle(batch: DataFrame, batch_id: int) -> None:
        relay_batch(
            batch,
            batch_id,
            log.batch_key(token, batch_id),
            names,
            seen_path,
            topic_path,
            failures_path,
            metrics_path,
            topic_partitions,
        )

    writer = pages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with shuffle_partitions(spark, partitions):
        return writer.start()


def init_relay_tables(spark: SparkSession, seen_path: str, topic_path: str, failures_path: str) -> None:
    """Create the empty seen-id, topic and failure tables."""
    log.write_partition(spark.createDataFrame([], SEEN_IDS), seen_path, log.SEED_BATCH)
    log.write_partition(spark.createDataFrame([], MESSAGES), topic_path, log.SEED_BATCH)
    log.write_partition(spark.createDataFrame([], FAILURES), failures_path, log.SEED_BATCH)


def read_topic(spark: SparkSession, topic_path: str) -> DataFrame:
    return log.read_table(spark, topic_path, MESSAGES)


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Per micro-batch: failed polls, new ids and published events."""
    return log.read_table(spark, metrics_path, METRICS)


def read_failures(spark: SparkSession, failures_path: str) -> DataFrame:
    """Failed polls per repository and status over the whole run."""
    return (
        log.read_table(spark, failures_path, FAILURES)
        .groupBy("repo_name", "status")
        .agg(F.sum("n_pages").cast("bigint").alias("n_pages"), F.max("last_polled_at").alias("last_polled_at"))
    )
