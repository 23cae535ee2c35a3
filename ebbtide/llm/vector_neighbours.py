"""Near-duplicate vectors by NN-descent on a table of neighbour lists.

Every vector gets a short list of near neighbours: first among vectors that lie
next to it when sorted by the signs of random projections, then, round by
round, among the neighbours of its neighbours.  Entries above the threshold
are links.  A list that is full of links is too short: it is doubled, up to
MAX_NEIGHBOURS.  For groups that are larger still, the vectors that links
connect are compared with each other once more, in blocks, which completes all
their lists.  Then every vector looks for neighbours outside its own component
only, until no link joins two components any more.

Recall is measured in two ways, and more lists are drawn while either is too
low.  A sample of vectors is compared with all others.  As links may be too rare
for a sample to hold any, some vectors also get a planted neighbour, barely above
the threshold, and must find it.  Planted vectors are in no result.

Only vectors with equal labels are compared, by cosine in double precision.
Vectors with a null label, null, empty or zero vectors and those with null,
infinite or NaN components link with nothing, as do vectors of different
lengths.  Equal vectors count as one until the end, so copies cost nothing.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.llm.blocks import in_groups
from ebbtide.llm.components import connected_components
from ebbtide.session import work_dir

NEIGHBOURS, MAX_NEIGHBOURS = 12, 48
ORDERINGS = 4
ROUNDS = 2
LEAF_ROWS = 256
PROJECTIONS = 24
BLOCK_ROWS = 1024
AUDITED_ROWS = 256
PLANTED_ROWS = 1000
MIN_RECALL = 0.99
MAX_ORDERINGS = 32

GRAPH = "node long, near long, cosine double"


def to_matrix(column, double: bool) -> np.ndarray:
    """The packed vectors of a group, each scaled to length 1, in double precision."""
    parts = column.to_pylist()
    packed = np.frombuffer(b"".join(parts), np.float64 if double else np.float32)
    rows = packed.reshape(len(parts), -1).astype(np.float64)
    # Scaling by the largest component first keeps squares in range.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def nearest(
    nodes: np.ndarray, components: np.ndarray, cosines: np.ndarray, count: int
) -> pa.RecordBatch:
    """Each node's nearest others in a square of cosines; members of its component have -2."""
    cosines[components[:, None] == components] = -2
    count = min(count, len(nodes) - 1)
    best = np.argpartition(-cosines, count - 1, 1)[:, :count] if count else np.zeros((1, 0), int)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(nodes, count)), pa.array(nodes[best].ravel()),
         pa.array(np.take_along_axis(cosines, best, 1).ravel())],
        names=["node", "near", "cosine"],
    )


class NeighbourGraph:
    """The different vectors of a table and their neighbour lists, in the shared folder."""

    def __init__(self, rows: DataFrame, folder: str, double: bool, threshold: float) -> None:
        self.folder, self.double, self.threshold = folder, double, threshold
        self.spark, self.written = rows.sparkSession, 0
        self.vectors = self.written_table(
            rows.groupBy("family", "vector").agg(F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        self.planted = self.written_table(self.near_some_vectors())
        self.planted_links = dict.fromkeys(
            (row["node"] for row in self.planted.select("node").collect()), 0
        )
        self.members = self.vectors.withColumn("component", F.col("node")).unionByName(self.planted)

    def near_some_vectors(self) -> DataFrame:
        """For at most PLANTED_ROWS vectors, a new one just above the threshold, with a negative node."""
        double, cosine = self.double, 0.9 * self.threshold + 0.1

        def turn(batches):
            for batch in batches:
                moved = []
                for node, vector in zip(*(batch.column(c).to_pylist() for c in ("node", "vector")), strict=True):
                    unit = to_matrix(pa.array([vector]), double)[0]
                    side = np.random.default_rng(node).normal(size=len(unit))
                    side -= (side @ unit) * unit
                    side /= max(np.sqrt(side @ side), 1e-9)
                    turned = cosine * unit + np.sqrt(1 - cosine**2) * side
                    moved.append(turned.astype(np.float64 if double else np.float32).tobytes())
                yield batch.set_column(batch.schema.get_field_index("vector"), "vector", pa.array(moved, pa.binary()))

        some = self.vectors.orderBy(F.xxhash64("node")).limit(PLANTED_ROWS)
        return some.mapInArrow(turn, self.vectors.schema).withColumn(
            "node", -1 - F.col("node")
        ).withColumn("component", F.col("node"))

    def look_outside(self, linked: DataFrame) -> None:
        """From now on, only vectors of different components are neighbours."""
        self.members = self.written_table(
            self.vectors.join(linked.select("node", "component"), "node", "left")
            .withColumn("component", F.coalesce("component", "node")).unionByName(self.planted)
        )

    def search(self, seeds: range) -> DataFrame:
        """Links from the neighbours in some orderings and the neighbours of neighbours."""
        found = reduce(DataFrame.unionByName, map(self.neighbours_in_order, seeds))
        graph = self.written_table(self.best(found))
        for _ in range(ROUNDS):
            worst = graph.groupBy("node").agg(F.min("cosine").alias("worst"))
            more = self.neighbours_of_neighbours(graph, worst)
            graph = self.written_table(self.best(graph.unionByName(more)))
        graph = self.enlarge_full_lists(graph)
        links = graph.where(F.col("cosine") >= self.threshold)
        planted = links.where("node < 0 and near >= 0").groupBy("node").count()
        for node, count in planted.collect():
            self.planted_links[node] = max(count, self.planted_links[node])
        return links.where("node >= 0 and near >= 0")

    def enlarge_full_lists(self, graph: DataFrame) -> DataFrame:
        """Double the lists that hold nothing but links, and search for the additional entries."""
        length = NEIGHBOURS
        while length < MAX_NEIGHBOURS:
            full = (
                graph.groupBy("node").agg(F.count("*").alias("entries"), F.min("cosine").alias("worst"))
                .where((F.col("entries") >= length) & (F.col("worst") >= self.threshold))
                .select("node", F.lit(self.threshold - 1e-9).alias("worst"))
            )
            if full.isEmpty():
                break
            length *= 2
            more = self.neighbours_of_neighbours(graph, full, length)
            graph = self.written_table(self.best(graph.unionByName(more), length))
        return graph

    def written_table(self, df: DataFrame) -> DataFrame:
        """Write a step's result, so that a lost executor doesn't cost the steps before."""
        self.written += 1
        df.write.parquet(f"{self.folder}/{self.written}")
        return self.spark.read.parquet(f"{self.folder}/{self.written}")

    def neighbours_in_order(self, seed: int) -> DataFrame:
        """Neighbours among those that are close in the order of one set of projections."""
        double, columns = self.double, ["node", "component", "family", "vector"]

        def project(batches):
            for batch in batches:
                codes = np.zeros(batch.num_rows, np.int64)
                sizes = np.array([len(v) for v in batch.column("vector").to_pylist()])
                for size in np.unique(sizes):
                    here = np.flatnonzero(sizes == size)
                    units = to_matrix(batch.column("vector").take(pa.array(here)), double)
                    planes = np.random.default_rng(seed).normal(size=(units.shape[1], PROJECTIONS))
                    codes[here] = (units @ planes > 0) @ (1 << np.arange(PROJECTIONS))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.array(codes)],
                    names=[*columns, "code"],
                )

        def compare(batches):
            for family in in_groups(batches, ["family"]):
                for i in range(0, family.num_rows, LEAF_ROWS):
                    leaf = family.slice(i, LEAF_ROWS)
                    units = to_matrix(leaf.column("vector"), double)
                    nodes, own = (leaf.column(c).to_numpy() for c in ("node", "component"))
                    found = nearest(nodes, own, units @ units.T, NEIGHBOURS)
                    yield found.filter(pc.greater(found.column("cosine"), -1.5))

        order = ["family", "code", "node"]
        return (
            self.members.select(columns)
            .mapInArrow(project, "node long, component long, family long, vector binary, code long")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(compare, GRAPH)
        )

    def best(self, graph: DataFrame, length: int = NEIGHBOURS) -> DataFrame:
        """The nearest entries of each node's list."""
        by_cosine = Window.partitionBy("node").orderBy(F.desc("cosine"), "near")
        return (
            graph.distinct().withColumn("place", F.row_number().over(by_cosine))
            .where(F.col("place") <= length).drop("place")
        )

    def neighbours_of_neighbours(
        self, graph: DataFrame, worst: DataFrame, length: int = NEIGHBOURS
    ) -> DataFrame:
        """Compare the neighbours of every node, in both directions, with each other.

        Only nodes in `worst` get new entries: those with a higher cosine than it states.
        """
        double = self.double
        members = graph.select(F.col("node").alias("pivot"), F.col("near").alias("node")).unionByName(
            graph.select(F.col("near").alias("pivot"), "node")
        ).distinct()

        def compare(batches):
            for group in in_groups(batches, ["pivot"]):
                for i in range(0, group.num_rows, BLOCK_ROWS):
                    part = group.slice(i, BLOCK_ROWS)
                    asked = part.column("worst").to_numpy() < 1
                    if part.num_rows < 2 or not asked.any():
                        continue
                    units = to_matrix(part.column("vector"), double)
                    nodes, own = (part.column(c).to_numpy() for c in ("node", "component"))
                    found = nearest(nodes, own, units @ units.T, length)
                    floor = np.repeat(part.column("worst").to_numpy(), found.num_rows // len(units))
                    floor = np.maximum(floor, -1.5)
                    yield found.filter(pa.array(found.column("cosine").to_numpy() > floor))

        return (
            members.join(self.members.select("node", "component", "vector").join(worst, "node", "left"), "node")
            .withColumn("worst", F.coalesce("worst", F.lit(2.0)))
            .repartition("pivot").sortWithinPartitions("pivot")
            .select("pivot", "node", "component", "vector", "worst")
            .mapInArrow(compare, GRAPH)
        )

    def complete_links(self, links: DataFrame) -> DataFrame:
        """Every node with a link, its `component`, `links` with copies and `near` without.

        Large components are compared in blocks: a member goes to each pair of
        blocks that its own is part of.
        """
        double, threshold = self.double, self.threshold
        found = self.written_table(connected_components(links.select("node", "near")))
        members = found.select("node", "component").unionByName(
            found.select(F.col("component").alias("node"), "component").distinct()
        )
        blocks = members.groupBy("component").agg(
            F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")
        )
        own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
        spread = (
            members.join(blocks, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .join(self.vectors.select("node", "vector", "copies"), "node")
            .select("component", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), "own", "node", "vector", "copies")
        )
        keys = ["component", "low", "high"]

        def count(batches):
            for group in in_groups(batches, keys):
                units = to_matrix(group.column("vector"), double)
                copies, own = (group.column(c).to_numpy() for c in ("copies", "own"))
                linked = units @ units.T >= threshold
                np.fill_diagonal(linked, False)
                if group.column("low")[0] != group.column("high")[0]:
                    linked &= own[:, None] != own
                yield pa.RecordBatch.from_arrays(
                    [group.column("node").combine_chunks(), pa.array(linked @ copies), pa.array(linked.sum(1))],
                    names=["node", "links", "near"],
                )

        counts = (
            spread.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(count, "node long, links long, near long")
            .groupBy("node").agg(F.sum("links").alias("links"), F.sum("near").alias("near"))
        )
        return self.written_table(members.join(counts, "node"))

    def recall(self, linked: DataFrame) -> float:
        """Which part of its links a vector has on average, measured against all vectors.

        Crowded vectors and others are sampled apart, and the lower average
        counts, so that a large group can't hide that small ones were missed.
        """
        double, threshold = self.double, self.threshold
        crowded = F.coalesce(F.col("near") >= LEAF_ROWS, F.lit(False))
        known = self.vectors.join(linked.select("node", "near"), "node", "left").select(
            "node", "family", "vector", crowded.alias("crowded"), F.coalesce("near", F.lit(0)).alias("near")
        )
        # At most AUDITED_ROWS vectors of either kind are sent to the tasks.
        sample = pa.concat_tables([
            known.where(kind).orderBy(F.xxhash64("node")).limit(AUDITED_ROWS).toArrow()
            for kind in ("crowded", "not crowded")
        ]).combine_chunks()
        if not sample.num_rows:
            return 1.0

        def count(batches):
            for batch in batches:
                for family in np.unique(batch.column("family").to_numpy()):
                    asked = sample.filter(pc.equal(sample.column("family"), int(family)))
                    if not asked.num_rows:
                        continue
                    rows = batch.filter(pc.equal(batch.column("family"), int(family)))
                    units = to_matrix(rows.column("vector"), double)
                    links = to_matrix(asked.column("vector"), double) @ units.T >= threshold
                    links &= asked.column("node").to_numpy()[:, None] != rows.column("node").to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [asked.column("node").combine_chunks(),
                         pa.array(links.sum(1))],
                        names=["node", "expected"],
                    )

        expected = dict(
            self.vectors.mapInArrow(count, "node long, expected long")
            .groupBy("node").agg(F.sum("expected")).where("sum(expected) > 0").collect()
        )
        shares = {True: [], False: []}
        for row in sample.select(["node", "crowded", "near"]).to_pylist():
            if row["node"] in expected:
                shares[row["crowded"]].append(row["near"] / expected[row["node"]])
        return min((float(np.mean(found)) for found in shares.values() if found), default=1.0)

    def planted_recall(self) -> float:
        """Which part of the planted vectors was linked to another vector.

        Each weighs less the more links it has, so that those planted in a large
        group, which are easy to find, can't hide that single ones were missed.
        """
        weights = [1 / max(links, 1) for links in self.planted_links.values()]
        missed = sum(links == 0 for links in self.planted_links.values())
        # Without vectors there are no links to miss.
        return 1 - missed / sum(weights) if weights else 1.0


def vector_components(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    threshold: float = 0.98,
) -> DataFrame:
    """Return the key, `n_links` and `component_id`: the smallest key reachable by links.

    `n_links` counts the other rows whose vector has at least the threshold's
    cosine.  A row without links is its own component.
    """
    folder = work_dir(df.sparkSession, "vectors")
    double = df.schema[vector].dataType.elementType == T.DoubleType()
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    nonzero = F.exists(vector, lambda x: x != 0)
    family = F.when(F.col(label).isNotNull() & finite & nonzero, F.xxhash64(label, F.size(vector)))

    def pack(batches):
        for batch in batches:
            kind = np.float64 if double else np.float32
            packed = [None if f is None else np.array(v, kind).tobytes() for f, v in
                      zip(batch.column("family").to_pylist(), batch.column("vector").to_pylist(),
                          strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("family"), pa.array(packed, pa.binary())],
                names=[key, "family", "vector"],
            )

    schema = T.StructType([df.schema[key], T.StructField("family", T.LongType()),
                           T.StructField("vector", T.BinaryType())])
    df.select(key, family.alias("family"), F.col(vector).alias("vector")).mapInArrow(
        pack, schema
    ).write.parquet(f"{folder}/rows")
    rows = df.sparkSession.read.parquet(f"{folder}/rows")
    found = NeighbourGraph(rows.where("family is not null"), folder, double, threshold)

    orderings, links = 0, None
    while True:
        seeds = range(orderings, orderings + ORDERINGS)
        orderings += ORDERINGS
        more = found.search(seeds)
        while links is None or not more.isEmpty():
            links = more if links is None else links.unionByName(more)
            linked = found.complete_links(links)
            found.look_outside(linked)
            more = found.search(seeds)
        recall = min(found.planted_recall(), found.recall(linked))
        if recall >= MIN_RECALL:
            break
        if orderings >= MAX_ORDERINGS:
            raise RuntimeError(f"only {recall:.1%} of the links were found in {orderings} orderings")

    nodes = found.vectors.join(linked, "node", "left").select(
        "family", "vector", "copies", F.coalesce("component", "node").alias("component"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )
    joined = rows.join(nodes, ["family", "vector"], "left")
    first = joined.where("component is not null").groupBy("component").agg(
        F.min(key).alias("first_key")
    )
    return joined.join(first, "component", "left").select(
        key,
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("first_key", key).alias("component_id"),
    )
