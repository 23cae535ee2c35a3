"""One stored event history that grows by new archive files or live events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.functions.schemas import BRONZE_COLUMNS
from ebbtide.operators import events as ev
from ebbtide.sources import archive as arc
from ebbtide.streaming import batch_log

BRONZE = T.StructType([
    T.StructField("repo_name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("payload", T.StringType()),
])
FILES = T.StructType([T.StructField("file_name", T.StringType())])


def portion(number: int) -> str:
    return f"portion-{number:09d}"


def start_history(bronze: DataFrame, folder: str) -> None:
    """Store the bronze events that a history begins with."""
    batch_log.write_partition(bronze.select(*BRONZE_COLUMNS), f"{folder}/events", portion(0))
    none = bronze.sparkSession.createDataFrame([], FILES)
    batch_log.write_partition(none, f"{folder}/files", portion(0))


def add_files(lines: DataFrame, names: DataFrame, folder: str) -> int:
    """Add the events of those archive files that the history lacks; return their number.

    `lines` holds `file_name`, `line_no` and `line`.  Unreadable lines go to
    `rejected_lines`.  The list of files is written last and decides what
    counts, so a run that was cut off leaves no trace and can be repeated.
    """
    spark = lines.sparkSession
    known = batch_log.read_table(spark, f"{folder}/files", FILES)
    number = known.select(batch_log.BATCH_COLUMN).distinct().count() + 1
    added = known.select(F.col("file_name").alias("added"))
    new = lines.join(added, F.col("file_name").eqNullSafe(F.col("added")), "left_anti")
    files = new.select("file_name").distinct()
    found = files.count()
    if found:
        events = ev.with_event_times(
            ev.restrict_to(ev.filter_event_types(arc.scan_lines(new)), names)
        )
        batch_log.write_partition(events.select(*BRONZE_COLUMNS), f"{folder}/events", portion(number))
        batch_log.write_partition(arc.reject_lines(new), f"{folder}/rejected_lines", portion(number))
        batch_log.write_partition(files, f"{folder}/files", portion(number))
    return found


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze events of all completely added files."""
    files = batch_log.read_table(spark, f"{folder}/files", FILES)
    last = files.agg(F.max(batch_log.BATCH_COLUMN)).first()[0] or portion(0)
    events = batch_log.read_table(spark, f"{folder}/events", BRONZE)
    return events.where(F.col(batch_log.BATCH_COLUMN) <= last).drop(batch_log.BATCH_COLUMN)


def merge_sources(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Archived and live events as one history with an `id`, each event once.

    The archive's version of an event wins.  A live row keeps the whole event as
    JSON, of which login and payload are taken over.
    """
    archived = ev.with_event_times(ev.flatten_events(archive)).select("id", *BRONZE_COLUMNS)
    live = live.withColumn("id", F.col("id").cast("string"))
    only_live = live.join(archive.select("id"), "id", "left_anti").select(
        "id", "repo_name", F.col("event_type").alias("type"), F.col("created_at").alias("event_ts"),
        F.to_date("created_at").alias("event_date"),
        F.get_json_object("payload", "$.actor.login").alias("actor_login"),
        F.get_json_object("payload", "$.payload").alias("payload"),
    )
    return ev.drop_repeats(archived).unionByName(ev.dedup_by_id(only_live))
