"""Dual-tree search against scoring every pair; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from ebbtide.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERMS.findall(text or "")]


def score_every_pair(documents: list[tuple], items: list[tuple], count: int) -> list[tuple]:
    counted = [(key, Counter(terms(text))) for key, text in documents]
    counted = [(key, found) for key, found in counted if found]
    n, total = len(counted), sum(sum(found.values()) for _, found in counted)
    holders = Counter(term for _, found in counted for term in found)
    rows = []
    for item, text in items:
        scored = []
        for key, found in counted:
            m = 75 + 25 * sum(found.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                * (1000000000 * found[term] // (1000 * found[term] + 12 * m)) for term in terms(text)
            )
            if score > 0:
                scored.append((-score, key is not None, key or 0, key))
        rows += [(item, rank, best[3], -best[0]) for rank, best in enumerate(sorted(scored)[:count], 1)]
    return rows


def test_best_documents_equal_scoring_every_pair(spark, monkeypatch):
    draw = random.Random(3)
    words = ["".join(draw.choices("abCdÉ9", k=draw.randint(1, 3))) for _ in range(150)]

    def text(size: int) -> str:
        return "".join(word + draw.choice([" ", "-", "_\n", "\x00"]) for word in
                       (words[int(draw.paretovariate(0.7)) % len(words)] for _ in range(size)))

    documents = [(i, text(draw.choice([1, 5, 30, 400]))) for i in range(700)]
    documents += [(1000, None), (1001, ""), (1002, "...")] + [(5, documents[5][1])] * 40 + [(None, documents[9][1])]
    items = [(i, text(12)) for i in range(30)] + [(40, documents[5][1]), (41, None), (42, "zzzz"), (None, text(5)),
                                                  (0, "aa aa aa bb")]
    # Small batches and blocks, so that every border is crossed.
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 600)
    df = spark.createDataFrame([(*r, "clash") for r in documents], "doc_id long, text string, score string")
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, rank int")
    found = ranked_search.rank_documents(df.repartition(3), asked, 20).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, score_every_pair(documents, items, 20)))


def test_nodes_below_the_weakest_score_are_not_opened():
    # One document in a hundred holds the item's rare term; the other branches are never summed at the bottom.
    rare = np.arange(4096) // 41 == 0
    rows = ranked_search.Level(np.ones(4096, np.int64), np.where(rare, 0, 1), np.full(4096, 10))
    item = ranked_search.Level(np.array([2]), np.array([0, 1]), np.array([9, 1]))
    seen, sums = [], rows.sums
    rows.sums = lambda nodes, weights: seen.append(len(nodes)) or sums(nodes, weights)
    best = ranked_search.BestOf(1, 3)
    best.add(0, np.array([50, 50, 50]), np.array([9000, 9001, 9002]))
    ranked_search.search([item], ranked_search.tree(rows, 2), np.arange(4096), best, 2)
    assert best.keys[0].tolist() == [0, 1, 2] and sum(seen) <= 48


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(df, items).count() == 1
    assert ranked_search.rank_documents(df.limit(0), items).count() == 0
    assert ranked_search.rank_documents(df, items.limit(0)).count() == 0
