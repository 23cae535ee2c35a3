"""Merkle trees over the rows of a table, with a proof for every row.

A node is labelled with the interval of leaf ranks that it covers.  Levels are
built in buckets: a bucket is cut into blocks, and a block holds the families
(a parent's interval and its children) of all levels of the bucket.  A row
joins the block that its rank lies in.  The families whose interval contains
the row are its ancestors, and a family's children outside the row's own
interval are the siblings that its proof needs.  Only the top of each block
goes on to the next bucket, so rows are joined once, however tall the tree is.

Rows of one tree ascend by the order columns, nulls first, then by digest, so
repeated rows are leaves of their own.  A null tree is a tree like any other,
and comes first.  An empty table has no root.  Output columns replace input
columns of the same names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.session import work_dir

BUCKET_LEVELS = 6

OUTPUTS = ["subroot", "root", "path"]
PATH = "array<struct<left: string, right: string>>"


def joint_digest(digests: Column) -> Column:
    """The digest of several digests' hex texts, one after another."""
    return F.sha2(F.concat_ws("", digests), 256)


def row_digest(*values: Column) -> Column:
    """The digest of values, each written with its size in bytes so that borders are clear."""
    texts = [value.cast("string") for value in values]
    return joint_digest(F.array(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts
    )))


def folded_root(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(
        path, digest,
        lambda below, step: joint_digest(F.array(step["left"], below, step["right"])),
    )


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf up and from left to right."""
    return joint_digest(
        F.flatten(F.transform(path, lambda step: F.array(step["left"], step["right"])))
    )


def with_ranks(rows: DataFrame, folder: str) -> DataFrame:
    """Number the rows of each `tree` by `place`, from 0 as `low`, and count them as `leaves`.

    Rows are sorted across all tasks.  A row's rank follows from its position
    in its task and the number of rows in the tasks before.
    """
    rows.repartitionByRange("tree", "place").sortWithinPartitions("tree", "place").drop(
        "place"
    ).withColumn("task", F.spark_partition_id()).withColumn(
        "position", F.monotonically_increasing_id()
    ).write.parquet(folder)
    ordered = rows.sparkSession.read.parquet(folder)
    by_tree = Window.partitionBy("tree")
    earlier = by_tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each tree and task that holds a part of it.
    parts = (
        ordered.groupBy("tree", "task")
        .agg(F.min("position").alias("first"), F.count("*").alias("rows"))
        .select("tree", "task", F.sum("rows").over(by_tree).alias("leaves"),
                (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    return ordered.join(parts, ["tree", "task"]).withColumn(
        "low", F.col("position") + F.col("shift")
    ).drop("task", "position", "shift")


def block_of(width: int) -> Column:
    return F.expr(f"low div {width}L")


def families(children: Column, arity: int) -> Column:
    """The parents' intervals of one level, each with its children."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(children) - 1, F.lit(arity)),
        lambda start: F.slice(children, start + 1, arity),
    )
    return F.transform(runs, lambda run: F.struct(
        run[0]["low"].alias("low"), F.element_at(run, -1)["high"].alias("high"),
        run.alias("children"),
    ))


def blocks_of_nodes(nodes: DataFrame, below: int, arity: int) -> DataFrame:
    """Group the nodes that stand `below` levels above the leaves, and build the levels over them.

    Every block has at most `arity ** BUCKET_LEVELS` nodes.
    """
    level = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
    found = nodes.groupBy("tree", block_of(arity ** (below + BUCKET_LEVELS)).alias("block")).agg(
        level.alias("level0"), F.first("leaves").alias("leaves")
    )
    for height in range(BUCKET_LEVELS):
        # A tree ends where a single node is left.
        found = found.withColumn(f"families{height}", F.when(
            F.col("leaves") > F.lit(arity ** (below + height)),
            families(F.col(f"level{height}"), arity),
        )).withColumn(f"level{height + 1}", F.transform(
            f"families{height}",
            lambda family: F.struct(
                family["low"].alias("low"), family["high"].alias("high"),
                joint_digest(family["children"]["digest"]).alias("digest"),
            ),
        ))
    tops = F.coalesce(*(F.col(f"level{height}") for height in range(BUCKET_LEVELS, -1, -1)))
    grown = F.filter(
        F.array(*(F.col(f"families{height}") for height in range(BUCKET_LEVELS))), F.isnotnull
    )
    return found.select("tree", "block", "leaves", tops[0].alias("top"),
                        F.flatten(grown).alias("families"))


def with_paths(leaves: DataFrame, folder: str, arity: int) -> DataFrame:
    """Add each leaf's `path` of siblings and the `top` of its tree."""
    tallest = leaves.agg(F.max("leaves")).first()[0] or 0
    buckets, below = [], 0
    members = leaves.withColumn("high", F.col("low"))
    while True:
        blocks_of_nodes(members, below, arity).write.parquet(f"{folder}/{below}")
        blocks = leaves.sparkSession.read.parquet(f"{folder}/{below}")
        buckets.append((members, blocks, below))
        below += BUCKET_LEVELS
        if arity**below >= tallest:
            break
        members = blocks.select("tree", "leaves", "top.*")

    above = None
    for members, blocks, below in reversed(buckets):
        blocks = blocks.withColumn("top_low", F.col("top.low")).drop("leaves")
        if above is None:
            blocks = blocks.withColumn("above", F.array().cast(PATH)).withColumn(
                "top", F.col("top.digest")
            )
        else:
            blocks = blocks.drop("top").join(above.select(
                "tree", F.col("low").alias("top_low"), F.col("path").alias("above"), "top"
            ), ["tree", "top_low"])
        ancestors = F.filter("families", lambda family: (
            (family["low"] <= F.col("low")) & (family["high"] >= F.col("high"))
        ))
        siblings = F.transform(ancestors, lambda family: F.struct(
            F.concat_ws("", F.filter(family["children"], lambda c: c["high"] < F.col("low"))["digest"])
            .alias("left"),
            F.concat_ws("", F.filter(family["children"], lambda c: c["low"] > F.col("high"))["digest"])
            .alias("right"),
        ))
        above = members.withColumn("block", block_of(arity ** (below + BUCKET_LEVELS))).join(
            blocks, ["tree", "block"]
        ).withColumn("path", F.concat(siblings, "above")).drop(
            "block", "families", "top_low", "above", "high", "leaves"
        )
    return above


def with_merkle_proofs(
    df: DataFrame, digest: str, order: list[str], tree: str, arity: int = 2
) -> DataFrame:
    """Add the `subroot` of each row's tree, the `root` over all trees and the row's `path`.

    Each value of column `tree` has a tree of its own, whose leaves are the
    column `digest`; the roots of these trees, in ascending order, are the
    leaves of the last tree.  A path has one step for each level, with the
    digests of the siblings to the left and to the right.
    """
    folder = work_dir(df.sparkSession, "merkle")
    # As fields of a struct, nulls are equal and come first.  The number parts equal rows.
    df.select(
        F.struct(*(c for c in df.columns if c not in OUTPUTS)).alias("row"),
        F.struct(F.col(tree).alias("value")).alias("tree"), F.col(digest).alias("digest"),
        F.struct(*order, F.col(digest).alias("leaf"), F.monotonically_increasing_id().alias("number"))
        .alias("place"),
    ).write.parquet(f"{folder}/rows")
    rows = with_ranks(df.sparkSession.read.parquet(f"{folder}/rows"), f"{folder}/ranked")
    leaves = with_paths(rows, f"{folder}/trees", arity).withColumnRenamed("top", "subroot")

    subroots = leaves.where("low = 0").select(
        F.struct(F.lit(0).alias("value")).alias("tree"), F.col("tree").alias("place"),
        F.col("tree").alias("member"), F.col("subroot").alias("digest"),
    )
    roots = with_paths(
        with_ranks(subroots, f"{folder}/subroots"), f"{folder}/root", arity
    ).select(F.col("member").alias("tree"), F.col("top").alias("root"), F.col("path").alias("last"))
    return leaves.join(roots, "tree").select(
        "row.*", "subroot", "root", F.concat("path", "last").alias("path")
    )
