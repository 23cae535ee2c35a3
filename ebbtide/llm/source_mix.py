"""Mixing sources to target weights, down a tree such as domain, language, source.

A token budget is split among a node's children by weight.  A child that can't
fill its share, since its texts run out after so many epochs, leaves the rest
to its siblings; only what all of them can't fill goes back up.  Each leaf then
takes whole epochs of its texts, and from one more epoch the first texts, in an
order drawn by the seed, until its budget is filled.

A text is taken whole, so a leaf goes over its budget by less than one text.
Null values of a level are a node of their own.  Rows with equal keys have the
same place in the order and are taken together.  Texts without tokens are free,
and are taken with those around them.  Output columns replace input columns of
the same names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.session import work_dir

# The order is cut into so many equal parts; only the part in which a leaf's
# budget ends is sorted.
PARTS = 1024


def join_equal(
    left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same names, null to null, and keep them once."""
    own = {c: f"right_{i}_{c}" for i, c in enumerate(columns)}
    right = right.withColumnsRenamed(own)
    equal = [F.col(c).eqNullSafe(F.col(renamed)) for c, renamed in own.items()]
    return left.join(right, reduce(Column.__and__, equal, F.lit(True)), how).drop(*own.values())


def split_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Add `share`: each node's part of its parent's `budget`, at most its `capacity`.

    Children fill up in order of capacity by weight.  One is full if the budget
    suffices to raise all its siblings to its own level.
    """
    family = Window.partitionBy(*parents)
    filled = family.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    needed = F.sum("capacity").over(filled) + F.col("level") * (
        F.sum("weight").over(family) - F.sum("weight").over(filled)
    )
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0)).over(family)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    return (
        nodes.withColumn("level", F.col("capacity") / F.col("weight"))
        .withColumn("full", needed <= F.col("budget"))
        .withColumn("share", F.when(F.col("full"), F.col("capacity"))
                    .otherwise(left * F.col("weight") / open_weight))
        .drop("level", "full")
    )


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: float,
    max_epochs: int,
) -> DataFrame:
    """Add each leaf's `budget` to a table of leaves with their `tokens`.

    `weights` maps a path from the top, such as `("web", "en")`, to a weight
    above 0; other nodes weigh 1.
    """
    found = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    parents, budgets = [], None
    for depth, level in enumerate(levels, 1):
        path = levels[:depth]
        weight = F.lit(1.0)
        for names, value in weights.items():
            if len(names) == depth:
                here = [F.col(c).eqNullSafe(F.lit(n)) for c, n in zip(path, names, strict=True)]
                weight = F.when(reduce(Column.__and__, here), F.lit(float(value))).otherwise(weight)
        nodes = found.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", weight)
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = join_equal(nodes, budgets.withColumnRenamed("share", "budget"), parents)
        budgets = split_budget(nodes, parents).select(*path, "share")
        parents = path
    return join_equal(leaves, budgets.withColumnRenamed("share", "budget"), levels)


def mix_sources(
    df: DataFrame, levels: list[str], weights: dict[tuple, float], tokens: Column,
    budget: int | None = None, budget_share: float = 1.0, max_epochs: int = 4, seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows taken, with `epochs`: how many times each is to be used.

    The budget is `budget` tokens, or `budget_share` of all tokens there are.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "mix")
    sizes = df.select(*levels, F.col(key).alias("order_key"), tokens.cast("long").alias("tokens"))
    sizes.write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    leaves = sizes.groupBy(*levels).agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    if budget is None:
        budget = budget_share * (sizes.agg(F.sum("tokens")).first()[0] or 0)
    planned = leaf_budgets(leaves, levels, weights, budget, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1)
    planned = planned.withColumn("whole_epochs", whole.cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole_epochs") * F.col("tokens"))
    ).drop("tokens", "budget")
    planned.write.parquet(f"{folder}/planned")
    planned = spark.read.parquet(f"{folder}/planned")

    def place(row_key: Column, epoch: Column) -> Column:
        """Where a row stands in the order of its leaf's last epoch."""
        return F.xxhash64(F.lit(seed), epoch, row_key)

    placed = (
        join_equal(sizes, planned.where("rest > 0"), levels)
        .withColumn("place", place(F.col("order_key"), F.col("whole_epochs")))
        .withColumn("part", F.shiftright("place", 64 - PARTS.bit_length() + 1))
        .drop("order_key")
    )
    parts = placed.groupBy(*levels, "part").agg(F.sum("tokens").alias("part_tokens"))
    before = Window.partitionBy(*levels).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)))
    on_edge = join_equal(placed, parts, [*levels, "part"]).where(
        "before < rest and before + part_tokens >= rest"
    )
    in_part = Window.partitionBy(*levels).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        on_edge.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(in_part), F.lit(0)))
        .where("before < rest").groupBy(*levels).agg(F.max("place").alias("last_place"))
    )
    # One row for each leaf.
    join_equal(planned, last, levels, "left").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves").select(
        *(F.col(c).alias(f"leaf_{i}") for i, c in enumerate(levels)),
        F.col("whole_epochs").alias("leaf_epochs"), F.col("last_place").alias("leaf_last"),
    )
    rows = df.drop("epochs")
    own = [rows[c].eqNullSafe(leaves[f"leaf_{i}"]) for i, c in enumerate(levels)]
    taken = place(rows[key], leaves["leaf_epochs"]) <= leaves["leaf_last"]
    epochs = leaves["leaf_epochs"] + F.coalesce(taken.cast("int"), F.lit(0))
    return rows.join(leaves, reduce(Column.__and__, own)).select(
        *(rows[c] for c in rows.columns), epochs.alias("epochs")
    ).where("epochs > 0")
