"""Session settings and the shared working folder.

Jobs that write intermediate tables (bronze, gold, the live table, stream
checkpoints) put them under the folder the cluster names in
`spark.checkpoint.dir`, which must be shared storage on a real cluster.
A local temporary folder is only created when the setting is absent, as in
tests and single-machine runs.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: weeks start on Monday 00:00 UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local one if unset and Spark runs in one process."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have conf.
        sc = None
    root = sc.getCheckpointDir() if sc is not None else None
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc is None or not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ebbtide-")
    if sc is None:
        return root.rstrip("/")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change one of the session's settings for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Use `n` shuffle partitions while starting a streaming query.

    A stream copies the session's settings when it starts, and a stateful
    stream fixes its number of state partitions in its checkpoint on the
    first start, so this chooses the state partitioning of a new stream
    without changing the session for anything else.
    """
    if not n:
        yield
        return
    with setting(spark, "spark.sql.shuffle.partitions", str(int(n))):
        yield
