"""The watched-repository list: one `owner/name` per text line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.functions import expressions as X
from ebbtide.functions.schemas import WATCHLIST


def read_watchlist(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read the list as `(line_no, line)` rows.

    A text file gives one row per line (line endings other than LF stay in
    the text and are stripped later); `fmt="parquet"` reads a stored table.
    """
    if fmt == "parquet":
        return spark.read.schema(WATCHLIST).parquet(path)
    text = spark.read.option("lineSep", "\n").text(path)
    # The list is a small curated file, so numbering its lines in one
    # ordered pass is bounded by the file, not by the event data.
    in_file_order = Window.orderBy(F.monotonically_increasing_id())
    return text.select(
        F.row_number().over(in_file_order).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def listed_names(lines: DataFrame) -> DataFrame:
    """One cleaned name per non-blank line, repeats kept: `(line_no, repo_name)`."""
    return (
        lines.select("line_no", X.strip_ws("line").alias("repo_name"))
        .filter(F.col("repo_name") != "")
    )


def watched_names(lines: DataFrame) -> DataFrame:
    """Distinct cleaned names: the set the event jobs restrict to."""
    return listed_names(lines).select("repo_name").distinct()


def duplicate_names(lines: DataFrame) -> DataFrame:
    """Names that occur on two or more lines after stripping."""
    return (
        listed_names(lines)
        .groupBy("repo_name")
        .agg(F.count("*").alias("n_lines"))
        .filter(F.col("n_lines") > 1)
    )
