"""The best-matching documents of every search item, found by dual-tree search.

Documents and items are rows of numbers, one for each term: how much a document
gives for the term, and how much the item asks for it.  A score is the sum of
their products.  Both sides are held as trees whose nodes have the largest
number of their members for each term, so the same sum over two nodes bounds
the scores of all their pairs.  A pair of nodes is left out when its bound is
below the weakest of the best scores that the node's items already have, so no
document is missed.  At the bottom of both trees the bound is the score itself.

Terms are runs of ASCII letters and digits and all other characters beyond
ASCII; only A-Z are lower-cased.  A null text has no terms and matches nothing.
Repeated rows each take a place, as do repeated items.  Of equal scores, the
smaller key ranks higher, a null key first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.llm.blocks import MAX_WORDS, Numbering, gather, in_blocks, texts_of
from ebbtide.session import work_dir

# Items are searched in blocks whose text fits into every task.
ITEM_BYTES = 16 << 20
FANOUT = 8
# Terms of the documents that a task searches at once.
BATCH_TERMS = 2_000_000
# Stands for a null key inside a task, and ranks before all others.
NULL_KEY = -(1 << 63)

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
LOWER = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
LOWER = LOWER.translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(LOWER).split()


def totals(groups: np.ndarray, values: np.ndarray, how: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """The different groups in ascending order, each with its values combined."""
    order = np.argsort(groups, kind="stable")
    groups, values = groups[order], values[order]
    starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[: len(groups)])
    return groups[starts], how.reduceat(values, starts) if len(starts) else values


class Level:
    """The nodes of one level of a tree: their terms end to end, with a number for each."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, numbers: np.ndarray) -> None:
        self.lengths, self.terms, self.numbers = lengths, terms, numbers
        self.starts = np.cumsum(lengths) - lengths

    def parents(self, vocabulary: int) -> Level:
        """Every few nodes in a row as one, with the largest number for each term."""
        owners = np.repeat(np.arange(len(self.lengths)) // FANOUT, self.lengths)
        found, numbers = totals(owners * vocabulary + self.terms, self.numbers, np.maximum)
        count = -(-len(self.lengths) // FANOUT)
        return Level(np.bincount(found // vocabulary, minlength=count), found % vocabulary, numbers)

    def sums(self, nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The sum of products of each node with the weights of all terms."""
        lengths = self.lengths[nodes]
        places = gather(np.arange(len(self.terms)), self.starts[nodes], lengths)
        ends = np.append(0, np.cumsum(weights[self.terms[places]] * self.numbers[places]))
        stops = np.cumsum(lengths)
        return ends[stops] - ends[stops - lengths]


def tree(level: Level, vocabulary: int) -> list[Level]:
    """All levels, from the rows themselves up to a single node."""
    levels = [level]
    while len(levels[-1].lengths) > 1:
        levels.append(levels[-1].parents(vocabulary))
    return levels


class Items:
    """A block of items, and what is known of the corpus about their terms."""

    def __init__(self, keys: list, texts: list[bytes]) -> None:
        words = Numbering()
        numbered = [words.numbers(terms_of(text)) for text in texts]
        self.words = dict(words)
        counted = [np.unique(numbers, return_counts=True) for numbers in numbered]
        self.keys = keys
        self.lengths = np.array([len(terms) for terms, _ in counted], np.int64)
        self.terms = np.concatenate([np.zeros(0, np.int64), *(terms for terms, _ in counted)])
        self.counts = np.concatenate([np.zeros(0, np.int64), *(counts for _, counts in counted)])
        self.documents = self.all_terms = 0
        self.weights = np.zeros(len(words), np.int64)

    def learn(self, documents: int, all_terms: int, frequencies: dict[int, int]) -> None:
        """Take the number of documents and of all their terms, and each term's documents."""
        self.documents, self.all_terms = documents, all_terms
        for term in range(len(self.weights)):
            share = (2 * documents + 2) / (2 * frequencies.get(term, 0) + 1)
            self.weights[term] = math.floor(1000 * math.log(share))

    def levels(self) -> list[Level]:
        numbers = self.counts * self.weights[self.terms]
        return tree(Level(self.lengths, self.terms, numbers), max(1, len(self.weights)))


def document_numbers(counts: np.ndarray, sizes: np.ndarray, items: Items) -> np.ndarray:
    """What a document of the given size gives for a term that occurs so often in it."""
    length = 75 + 25 * sizes * items.documents // items.all_terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


class BestOf:
    """The best documents of each item so far."""

    def __init__(self, items: int, count: int) -> None:
        self.count = count
        self.scores = [np.zeros(0, np.int64)] * items
        self.keys = [np.zeros(0, np.int64)] * items
        # A document must reach this score to matter.
        self.weakest = np.ones(items, np.int64)

    def add(self, item: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores = np.concatenate([self.scores[item], scores])
        keys = np.concatenate([self.keys[item], keys])
        best = np.lexsort((keys, -scores))[: self.count]
        self.scores[item], self.keys[item] = scores[best], keys[best]
        if len(best) == self.count:
            self.weakest[item] = scores[best[-1]]


def search(
    items: list[Level], documents: list[Level], keys: np.ndarray, best: BestOf, vocabulary: int
) -> None:
    """Go down both trees at once, from their single top nodes to pairs of item and document."""
    weights = np.zeros(vocabulary, np.int64)

    def descend(item_height: int, item: int, height: int, nodes: np.ndarray) -> None:
        level = items[item_height]
        own = slice(level.starts[item], level.starts[item] + level.lengths[item])
        weights[level.terms[own]] = level.numbers[own]
        bounds = documents[height].sums(nodes, weights)
        weights[level.terms[own]] = 0
        below = FANOUT**item_height
        alive = bounds >= best.weakest[item * below : (item + 1) * below].min()
        nodes, bounds = nodes[alive], bounds[alive]
        if not len(nodes):
            return
        if height == item_height == 0:
            best.add(item, bounds, keys[nodes])
            return
        if height:
            children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes, height = children[children < len(documents[height - 1].lengths)], height - 1
        if item_height:
            for child in range(item * FANOUT, min((item + 1) * FANOUT, len(items[item_height - 1].lengths))):
                descend(item_height - 1, child, height, nodes)
        else:
            descend(0, item, height, nodes)

    descend(len(items) - 1, 0, len(documents) - 1, np.zeros(1, np.int64))


def count_terms(df: DataFrame, key: str, text: str, items: Items) -> DataFrame:
    """Each document's number of terms, and how often each of the items' terms occurs in it."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        words = None
        for batch in in_blocks(batches, text):
            if words is None or len(words) > len(items.words) + MAX_WORDS:
                # The items' terms keep their numbers, and others get higher ones.
                words = Numbering()
                words.update(items.words)
            numbers = [words.numbers(terms_of(body)) for body in texts_of(batch.column(text))]
            sizes = np.array([len(n) for n in numbers], np.int64)
            words.new = []
            flat, owners = np.concatenate(numbers), np.repeat(np.arange(len(numbers)), sizes)
            asked = flat < len(items.words)
            found, counts = np.unique(
                owners[asked] * len(items.words) + flat[asked], return_counts=True
            )
            owners = found // max(1, len(items.words))
            ends = np.searchsorted(owners, np.arange(len(numbers) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(sizes),
                 *(pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                   for values in (found % max(1, len(items.words)), counts))],
                names=["key", "n_terms", "terms", "counts"],
            )

    return df.select(key, text).mapInArrow(count, T.StructType([
        T.StructField("key", df.schema[key].dataType), T.StructField("n_terms", T.LongType()),
        T.StructField("terms", T.ArrayType(T.IntegerType())),
        T.StructField("counts", T.ArrayType(T.IntegerType())),
    ]))


def best_of_tasks(counted: DataFrame, items: Items, count: int) -> DataFrame:
    """Each task's best documents for every item."""
    item_levels = items.levels()
    vocabulary = max(1, len(items.weights))

    def in_batches(batches) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BATCH_TERMS:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def find(batches) -> Iterator[pa.RecordBatch]:
        best = BestOf(len(items.keys), count)
        for part in in_batches(batches):
            keys = part.column("key").cast(pa.int64()).fill_null(NULL_KEY).to_numpy()
            lists = part.column("terms").combine_chunks()
            lengths = np.diff(lists.offsets.to_numpy())
            terms = lists.flatten().to_numpy().astype(np.int64)
            counts = part.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            numbers = document_numbers(counts, np.repeat(part.column("n_terms").to_numpy(), lengths), items)
            # Documents lie together by their weightiest term, which keeps the others' maxima low.
            owners = np.repeat(np.arange(len(keys)), lengths)
            ranked = np.lexsort((numbers * items.weights[terms], owners))
            main = np.zeros(len(keys), np.int64)
            main[owners[ranked]] = terms[ranked]
            order = np.argsort(main, kind="stable")
            starts = np.cumsum(lengths) - lengths
            level = Level(lengths[order], *(gather(values, starts[order], lengths[order])
                                            for values in (terms, numbers)))
            search(item_levels, tree(level, vocabulary), keys[order], best, vocabulary)
        sizes = [len(scores) for scores in best.scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(np.concatenate(best.keys)),
             pa.array(np.concatenate(best.scores))], names=["item", "key", "score"],
        )

    return counted.where("size(terms) > 0").mapInArrow(find, "item long, key long, score long")


def item_blocks(items: DataFrame, key: str, text: str) -> Iterator[list]:
    """The items in blocks of bounded text, in the order of their numbers."""
    block, size = [], 0
    for row in items.select(key, F.col(text).cast("binary").alias("text")).toLocalIterator():
        body = bytes(row["text"] or b"")
        if block and size + len(body) > ITEM_BYTES:
            yield block
            block, size = [], 0
        block.append((row[key], body))
        size += len(body)
    if block:
        yield block


def rank_documents(
    documents: DataFrame, items: DataFrame, count: int = 20, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Return the item key, `rank`, document key and `score` of each item's best documents.

    Documents are read once for each block of items.  Keys of documents are
    whole numbers.
    """
    spark, folder = documents.sparkSession, work_dir(documents.sparkSession, "search")
    schema = T.StructType([items.schema[item_key], T.StructField("rank", T.IntegerType()),
                           documents.schema[key], T.StructField("score", T.LongType())])
    found = spark.createDataFrame([], schema)
    for number, block in enumerate(item_blocks(items, item_key, item_text)):
        asked = Items(*map(list, zip(*block, strict=True)))
        count_terms(documents, key, text, asked).where("n_terms > 0").write.parquet(f"{folder}/{number}")
        counted = spark.read.parquet(f"{folder}/{number}")
        total = counted.agg(F.count("*"), F.sum("n_terms")).first()
        if not total[0]:
            break
        # One row for each term of a block of items.
        asked.learn(*total, dict(
            counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        ))
        # A task has at most `count` rows for an item.
        best = Window.partitionBy("item").orderBy(F.desc("score"), "key")
        names = spark.createDataFrame(list(enumerate(asked.keys)), T.StructType([
            T.StructField("item", T.LongType()), T.StructField("name", schema[item_key].dataType),
        ]))
        known = F.when(F.col("key") != NULL_KEY, F.col("key")).cast(documents.schema[key].dataType)
        found = found.unionByName(
            best_of_tasks(counted, asked, count).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= count).join(names, "item")
            .select(F.col("name").alias(item_key), "rank", known.alias(key), "score")
        )
    return found
