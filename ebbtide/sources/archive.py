"""Archive sources: hourly event files and their raw text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions import expressions as X
from ebbtide.functions.schemas import ARCHIVE_EVENTS, ENVELOPE


def read_archive(
    spark: SparkSession,
    paths: str | list[str],
    fmt: str = "json",
    infer: bool = False,
) -> DataFrame:
    """Read archived events from one path, a glob or a list of paths.

    `fmt="json"` reads newline-delimited JSON, plain or gzipped, with the
    fixed envelope; a malformed line yields a row with a NULL `type`, which
    the type filter drops.  `fmt="parquet"` reads events already stored with
    the envelope.  `infer=True` pays for a schema-inference pass instead.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read
    if fmt == "json":
        if not infer:
            reader = reader.schema(ENVELOPE)
        return reader.json(path_list)
    return reader.schema(ARCHIVE_EVENTS).parquet(*path_list)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw archive lines with the envelope, keeping the object test.

    Adds `is_object` and the flattened event fields; `payload` keeps the
    payload member's JSON text and a JSON number `id` becomes its digits.
    """
    decoded = X.with_decoded(lines, "line")
    return decoded.select(
        "file_name",
        "line_no",
        "line",
        F.col("ev").isNotNull().alias("is_object"),
        "ev",
    )


def scan_lines(lines: DataFrame) -> DataFrame:
    """One flattened event row per line that is exactly one JSON object."""
    parsed = parse_lines(lines)
    return parsed.filter("is_object").select(
        "file_name",
        "line_no",
        F.col("ev.id").alias("id"),
        F.col("ev.type").alias("type"),
        F.col("ev.repo.name").alias("repo_name"),
        F.col("ev.actor.login").alias("actor_login"),
        F.col("ev.created_at").alias("created_at"),
        F.col("ev.payload").alias("payload"),
    )


def reject_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, kept whole for inspection.

    Together with `scan_lines` this partitions the input by
    (file_name, line_no).
    """
    parsed = parse_lines(lines)
    return parsed.filter(~F.col("is_object")).select("file_name", "line_no", "line")


# Hourly archive file names: `YYYY-MM-DD-H.json.gz`, hour without a leading zero.
_FILE_HOUR = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json"


def file_hour(file_name: str = "file_name") -> Column:
    """The UTC archive hour named by a file like `2024-03-05-14.json.gz`."""
    day = F.regexp_extract(F.col(file_name), _FILE_HOUR, 1)
    hour = F.regexp_extract(F.col(file_name), _FILE_HOUR, 2)
    stamp = F.concat(day, F.lit(" "), F.lpad(hour, 2, "0"))
    return F.when(day != "", F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH")))


def line_lateness(lines: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Per archive file: event lines, lines filed late, and the largest delay.

    An event is late when its creation instant is more than
    `late_after_hours` before the start of the hour its file covers; such
    events land in a later file than their own hour.  Lines that are not
    JSON objects or have no readable time are not counted.
    """
    scanned = scan_lines(lines).withColumn("event_ts", X.parse_instant("created_at"))
    hour = file_hour()
    delay_us = F.unix_micros(hour) - F.unix_micros("event_ts")
    return (
        scanned.filter(F.col("event_ts").isNotNull())
        .withColumn("file_hour", hour)
        .groupBy("file_name", "file_hour")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(delay_us > F.lit(late_after_hours * 3_600_000_000)).alias("n_late"),
            F.max(F.floor(delay_us / F.lit(3_600_000_000))).cast("bigint").alias("max_delay_hours"),
        )
    )
