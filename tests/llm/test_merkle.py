"""Merkle trees against a plain construction; all rows are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    level, members = leaves, [[i] for i in range(len(leaves))]
    siblings = [[] for _ in leaves]
    while len(level) > 1:
        parents, covered = [], []
        for start in range(0, len(level), arity):
            run = range(start, min(start + arity, len(level)))
            for node in run:
                for leaf in members[node]:
                    siblings[leaf] += [level[other] for other in run if other != node]
            parents.append(digest(*(level[node] for node in run)))
            covered.append([leaf for node in run for leaf in members[node]])
        level, members = parents, covered
    return level[0], siblings


@pytest.mark.parametrize("arity", [2, 3])
def test_roots_and_proofs_equal_a_plain_tree(spark, arity):
    draw = random.Random(arity)
    sizes = {None: 1, "": 5, "de": 64, "en": 300, "fr": 65, "é": 2}
    rows = [(i, lang) for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rows += [(None, "en"), (None, "en"), *[(7, "de")] * 40]
    draw.shuffle(rows)
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, lang string, root string, low int")
    df = df.repartition(7).withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("lang")))
    found = merkle.with_merkle_proofs(df, "leaf", ["doc_id"], "lang", arity).select(
        "doc_id", "lang", "low", "subroot", "root", merkle.proof_digest(F.col("path")),
        merkle.folded_root(F.col("leaf"), F.col("path")), merkle.folded_root(F.lit("other"), F.col("path")),
    ).collect()

    def part(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees, expected = [], []
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        ids = sorted((r[0] for r in rows if r[1] == lang), key=lambda x: (x is not None, x or 0))
        trees.append((lang, ids, *plain_tree([digest(part(i), part(lang)) for i in ids], arity)))
    root, last = plain_tree([t[2] for t in trees], arity)
    for (lang, ids, subroot, siblings), more in zip(trees, last, strict=True):
        expected += [(i, lang, 1, subroot, root, digest(*own, *more)) for i, own in zip(ids, siblings, strict=True)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:6]) for r in found)
    assert all(r[6] == root and r[7] != root for r in found)


def test_trees_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(1, None, "a")], "id int, tree string, leaf string")
    row = merkle.with_merkle_proofs(df, "leaf", ["id"], "tree").first()
    assert (row["subroot"], row["root"], row["path"]) == ("a", "a", [])
    assert merkle.with_merkle_proofs(df.limit(0), "leaf", ["id"], "tree").count() == 0
