"""Near-duplicates and mixtures against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ebbtide.llm import simhash, source_mix, vector_neighbours
from ebbtide.llm.components import connected_components


def components(linked: np.ndarray, keys: list[int]) -> dict[int, int]:
    """The smallest key reachable from each row by brute force."""
    smallest = np.array(keys)
    while True:
        new = np.minimum(smallest, np.where(linked, smallest, np.iinfo(np.int64).max).min(1))
        if (new == smallest).all():
            return dict(zip(keys, smallest.tolist(), strict=True))
        smallest = new


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4), (900, 900)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 21)} | {(i, 100) for i in range(101, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_within_three_bits_are_linked(spark):
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(40)]
    prints = centres + [c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5)))
                        for c in centres for _ in range(6)]
    prints = np.array(sorted(set(prints)), np.uint64)
    df = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fingerprint long, node long")
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    for bits in (0, 2, 3):
        near = np.bitwise_count(prints[:, None] ^ prints) <= bits
        found = {r[0]: r[1] for r in connected_components(simhash.fingerprint_links(df, bits)).collect()}
        expected = components(near, list(range(len(prints))))
        assert {n: found.get(n, n) for n in expected} == expected


def test_simhash_of_whole_texts(spark):
    words = ["alpha", "beta", "gamma", "delta", "eps"] * 40
    changed = [*words[:150], "other", *words[150:]]
    rows = [(9, " ".join(words)), (3, " \n".join(words).upper()), (5, " ".join(changed)), (7, None), (2, " \t"),
            (8, "one two"), (8, "one two")]
    found = simhash.simhash_components(spark.createDataFrame(rows, "doc_id long, text string"))
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == len(rows)
    assert by_id[9]["component_id"] == by_id[3]["component_id"] == 3
    assert by_id[7]["component_id"] == by_id[2]["component_id"] == 2 and by_id[7]["fingerprint"] == 0
    assert by_id[8]["fingerprint"] % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_are_linked_like_by_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres + rng.normal(size=(60, 16)) * s for s in (0, 0.05, 0.1, 0.2)]).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[:5], np.tile(vectors[7], (30, 1))])
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i + 10, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(1, None, 0), (2, [], 0), (3, [0.0] * 16, 0), (4, [float("nan")] * 16, 0), (5, [None] * 16, 0),
           (6, vectors[0].tolist(), None), (7, [1.0, 0.0], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    expected = components(near, [r[0] for r in rows]) | {r[0]: r[0] for r in odd}
    found = {r["vec_id"]: r for r in vector_neighbours.vector_components(df).collect()}
    assert {k: r["component_id"] for k, r in found.items()} == expected
    assert [found[r[0]]["n_links"] for r in rows] == near.sum(1).tolist()
    assert all(found[r[0]]["n_links"] == 0 for r in odd)


def test_groups_that_fill_their_own_lists_are_still_joined(spark):
    rng = np.random.default_rng(3)
    centres = np.zeros((2, 64))
    centres[:, 0], centres[0, 1], centres[1, 1] = 1, 0.085, -0.085
    vectors = np.repeat(centres, 20, 0) + rng.normal(size=(40, 64)) * 0.004
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = units @ units.T
    assert cosines[:20, :20].min() > cosines[:20, 20:].max() and cosines.min() >= 0.98
    found = vector_neighbours.vector_components(df).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(39, 0)}


def test_a_large_group_does_not_hide_missed_pairs(spark, scratch):
    # One group of 300 whose links are all known, and 20 pairs of which none is.
    rng = np.random.default_rng(5)
    pairs = np.repeat(rng.normal(size=(20, 32)), 2, 0) + rng.normal(size=(40, 32)) * 0.001
    group = rng.normal(size=32) + rng.normal(size=(300, 32)) * 0.001
    rows = [(1, v.tobytes()) for v in np.concatenate([group, pairs])]
    df = spark.createDataFrame(rows, "family long, vector binary")
    graph = vector_neighbours.NeighbourGraph(df, scratch, True, 0.98)
    large = {v.tobytes() for v in group}
    nodes = [r["node"] for r in graph.vectors.collect() if bytes(r["vector"]) in large]
    linked = spark.createDataFrame([(n, 0, 299, 299) for n in nodes], "node long, component long, links long, near long")
    assert graph.recall(linked) == 0


def rare_pairs(n: int, pairs: int, size: int = 32) -> np.ndarray:
    """Unlinked random vectors, of which the last ones are each barely linked to one of the first."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(n, size))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    side = rng.normal(size=(pairs, size))
    side -= (side * vectors[:pairs]).sum(1, keepdims=True) * vectors[:pairs]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    vectors[-pairs:] = 0.982 * vectors[:pairs] + np.sqrt(1 - 0.982**2) * side
    return vectors


def test_rare_pairs_are_found(spark):
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rare_pairs(12_000, 50))],
                               "vec_id long, embedding array<double>, label int")
    found = vector_neighbours.vector_components(df).where("n_links > 0").collect()
    expected = {(i, 1, i) for i in range(50)} | {(11_950 + i, 1, i) for i in range(50)}
    assert {tuple(r) for r in found} == expected


def test_planted_vectors_show_that_rare_pairs_are_missed(spark, scratch, monkeypatch):
    # With tiny leaves and no further rounds, most pairs never meet.
    monkeypatch.setattr(vector_neighbours, "LEAF_ROWS", 4)
    monkeypatch.setattr(vector_neighbours, "ROUNDS", 0)
    df = spark.createDataFrame([(1, v.tobytes()) for v in rare_pairs(3000, 1)], "family long, vector binary")
    graph = vector_neighbours.NeighbourGraph(df, scratch, True, 0.98)
    assert len(graph.planted_links) == 1000 and graph.planted_recall() == 0
    graph.search(range(1))
    assert 0 < graph.planted_recall() < 0.9


def test_lists_full_of_links_are_enlarged(spark, scratch):
    vectors = np.ones(32) + np.random.default_rng(2).normal(size=(40, 32)) * 0.001
    df = spark.createDataFrame([(1, v.tobytes()) for v in vectors], "family long, vector binary")
    graph = vector_neighbours.NeighbourGraph(df, scratch, True, 0.98)
    links = graph.search(range(2)).groupBy("node").count().collect()
    assert len(links) == 40 and min(r["count"] for r in links) > vector_neighbours.NEIGHBOURS


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), (None, "x", 20)]
    df = spark.createDataFrame(leaves, "top string, low string, tokens long")
    found = source_mix.leaf_budgets(df, ["top", "low"], {("a",): 2, ("a", "x"): 3}, 400, 1)
    assert {(r["top"], r["low"]): round(r["budget"]) for r in found.collect()} == {
        ("a", "x"): 10, ("a", "y"): 243, ("b", "x"): 127, (None, "x"): 20}


def test_mixture_fills_each_budget_by_less_than_one_text(spark):
    rows = [(i, "big" if i % 10 else "small", i % 7 + 1, "clash") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int, epochs string")
    found = source_mix.mix_sources(df, ["source"], {}, F.col("size"), budget=6000, max_epochs=3)
    used = {r[0]: r[1] for r in found.groupBy("source").agg(F.sum(F.col("size") * F.col("epochs"))).collect()}
    assert 3000 <= used["big"] < 3007 and 3000 <= used["small"] < 3007
    again = source_mix.mix_sources(df.repartition(5), ["source"], {}, F.col("size"), budget=6000, max_epochs=3)
    assert sorted(found.collect()) == sorted(again.collect())
    assert source_mix.mix_sources(df.limit(0), ["source"], {}, F.col("size")).count() == 0
