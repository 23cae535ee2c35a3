"""Near-duplicate texts by SimHash fingerprints and Hamming balls that meet in the middle.

A text's fingerprint has a bit set where more than half of the hashes of its
word shingles have it set.  Two texts are linked when their fingerprints differ
in at most `max_bits` bits.  To find such pairs without comparing all, each
fingerprint is sent out under all variants within half that distance; two
linked fingerprints then share a variant.  For an odd distance, one group of
bits is blanked out first, once for every group: one of the blanked groups
hides a differing bit, and an even distance is left.  Fingerprints that meet
are compared in full.

Texts are compared by whole text.  Null texts and texts without words have
fingerprint zero and are linked like any other.  Equal fingerprints count as
one until the end, so copies cost nothing.  A row with a null id gets the
component of its fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.llm.blocks import in_blocks
from ebbtide.llm.components import connected_components
from ebbtide.session import work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Each fingerprint is sent out about (64 - 64 / groups) * groups times.
BLANKED_GROUPS = 3
SHINGLES_AT_ONCE = 100_000
ROWS_AT_ONCE = 500_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[i : i + SHINGLES_AT_ONCE], ends[i : i + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(
    df: DataFrame, key: str, text: str, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The key of each row and its fingerprint, as a signed long."""
    schema = T.StructType([df.schema[key], T.StructField("fingerprint", T.LongType())])

    def hashed(batches):
        for batch in in_blocks(batches, text):
            prints = [fingerprint(t or b"", shingle_words) for t in batch.column(text).to_pylist()]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(key), column], names=schema.names)

    return df.select(key, F.col(text).cast("binary").alias(text)).mapInArrow(hashed, schema)


def ball(max_bits: int, groups: int = BLANKED_GROUPS) -> tuple[np.ndarray, np.ndarray]:
    """The bits to keep and the bits to flip for each variant of a fingerprint."""
    kept = [(1 << 64) - 1]
    if max_bits % 2:
        edges = np.linspace(0, 64, groups + 1).round().astype(int).tolist()
        kept = [kept[0] ^ ((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    keeps, flips = [], []
    for mask in kept:
        # A bit in the blanked group keeps the groups' variants apart.
        mark = (~mask & (1 << 64) - 1) & -(~mask & (1 << 64) - 1)
        around, singles = {0}, [1 << bit for bit in range(64) if mask >> bit & 1]
        for _ in range(max_bits // 2):
            around |= {flip ^ single for flip in around for single in singles}
        keeps += [mask] * len(around)
        flips += [flip | mark for flip in sorted(around)]
    return np.array(keeps, np.uint64), np.array(flips, np.uint64)


def links_within(
    variants: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all fingerprints with equal variants, which lie next to each other.

    Returns each linked node with a smaller node, enough of them to connect all
    that are linked.
    """
    begins = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
    left = np.repeat(np.append(begins[1:], len(variants)), np.diff(begins, append=len(variants)))
    left -= np.arange(len(variants)) + 1
    here, step, pairs = np.flatnonzero(left), 1, []
    while len(here):
        close = np.bitwise_count(prints[here] ^ prints[here + step]) <= max_bits
        pairs.append(np.stack([here[close], here[close] + step]))
        step += 1
        here = here[left[here] >= step]
    if not pairs:
        return nodes[:0], nodes[:0]
    known, (a, b) = np.unique(nodes, return_inverse=True), np.hstack(pairs)
    a, b = known[1][a], known[1][b]
    smallest = np.arange(len(known[0]))
    while True:
        before = smallest.copy()
        low = np.minimum(smallest[a], smallest[b])
        np.minimum.at(smallest, a, low)
        np.minimum.at(smallest, b, low)
        smallest = smallest[smallest]
        if (before == smallest).all():
            break
    linked = np.flatnonzero(smallest != np.arange(len(smallest)))
    return known[0][linked], known[0][smallest[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Link the nodes whose fingerprints differ in at most `max_bits` bits.

    `prints` has a row for each different fingerprint, with its `node`.
    """
    keeps, flips = ball(max_bits)

    def spread(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                own = part.column("fingerprint").to_numpy().view(np.uint64)
                variants = (own[:, None] & keeps) ^ flips
                yield pa.RecordBatch.from_arrays(
                    [pa.array(variants.ravel().view(np.int64)),
                     *(pa.array(np.repeat(part.column(c).to_numpy(), len(keeps)))
                       for c in ("fingerprint", "node"))],
                    names=["variant", "fingerprint", "node"],
                )

    def compare(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            rows += batch.num_rows
            if rows < ROWS_AT_ONCE:
                continue
            block = np.hstack(held)
            # The last variant may go on in the next batch.
            end = np.searchsorted(block[0], block[0, -1])
            yield linked(block[:, :end])
            held, rows = [block[:, end:]], 0
        if held:
            yield linked(np.hstack(held))

    def linked(block: np.ndarray) -> pa.RecordBatch:
        found = links_within(block[0], block[1].view(np.uint64), block[2], max_bits)
        return pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["node", "near"])

    return (
        prints.select("fingerprint", "node")
        .mapInArrow(spread, "variant long, fingerprint long, node long")
        .repartition("variant")
        .sortWithinPartitions("variant")
        .mapInArrow(compare, "node long, near long")
    )


def simhash_components(
    df: DataFrame, key: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Return the key, `fingerprint` and `component_id`: the smallest key reachable by links."""
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "simhash")
    with_fingerprints(df, key, text, shingle_words).write.parquet(folder)
    rows = spark.read.parquet(folder)
    prints = rows.groupBy("fingerprint").agg(F.min(key).alias("node"))
    links = fingerprint_links(prints.where("node is not null"), max_bits)
    classes = prints.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(classes, "fingerprint").select(key, "fingerprint", "component_id")
