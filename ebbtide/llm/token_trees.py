"""Token counts that follow edits, by a segment tree over each text's pre-tokens.

A tree's leaves are stretches of whole pre-tokens, cut where a space follows
other text, since tokens on both sides don't depend on each other there.  Every
node holds the number of characters and tokens below it.  An edit finds its
leaves by their characters; only they are encoded again, with a neighbour whose
border the edit touches, and the sums above them change.

Null texts count as empty, and null edits as none.  An edit beyond the end of
its text is cut off there.  Output columns replace input columns of the same
names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ebbtide.llm.blocks import in_blocks
from ebbtide.llm.byte_bpe import ByteBpe, load_bpe

LEAF_CHARS = 256
# More text at once means fewer passes over the merges.
BLOCK_BYTES = 16 << 20

COUNTS = T.ArrayType(T.IntegerType(), False)
TREE = T.StructType([T.StructField("chars", COUNTS), T.StructField("tokens", COUNTS)])


def leaves_of(text: str) -> list[str]:
    """Cut a text where tokens on both sides are independent; an empty one has one leaf."""
    leaves, start = [], 0
    while True:
        cut = text.find(" ", start + LEAF_CHARS)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            return [*leaves, text[start:]]
        leaves.append(text[start:cut])
        start = cut


def token_counts(bpe: ByteBpe, texts: list[str]) -> list[int]:
    """How many tokens each text has."""
    found = bpe.numbers(texts)
    pieces = np.concatenate([np.zeros(0, np.int32), *found])
    sums = np.concatenate([[0], np.cumsum(bpe.ids.lengths[pieces])])
    stops = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
    return np.diff(sums[stops], prepend=0).tolist()


class TokenTree:
    """Character and token sums; node 1 is the root and node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens
        self.width = len(chars) // 2

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        """Build the tree over leaves."""
        width = 1 << (len(chars) - 1).bit_length()
        both = []
        for leaves in (chars, tokens):
            sums = [0] * width + leaves + [0] * (width - len(leaves))
            for node in range(width - 1, 0, -1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
            both.append(sums)
        return cls(*both)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        position = max(0, min(position, self.chars[1] - 1))
        while node < self.width:
            node *= 2
            if position - start >= self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> TokenTree:
        """Put new leaves in the place of `first` to `last`."""
        if len(chars) != last - first + 1:
            kept = range(self.width, 2 * self.width)
            filled = [n for n in kept if self.chars[n] or first <= n - self.width <= last]
            head = [n for n in filled if n - self.width < first]
            tail = [n for n in filled if n - self.width > last]
            return TokenTree.over(
                [self.chars[n] for n in head] + chars + [self.chars[n] for n in tail],
                [self.tokens[n] for n in head] + tokens + [self.tokens[n] for n in tail],
            )
        changed = range(self.width + first, self.width + last + 1)
        for node, c, t in zip(changed, chars, tokens, strict=True):
            self.chars[node], self.tokens[node] = c, t
        low, high = changed[0] // 2, changed[-1] // 2
        while low:
            for node in range(low, high + 1):
                for sums in (self.chars, self.tokens):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
            low, high = low // 2, high // 2
        return self


def with_token_trees(
    df: DataFrame, vocabulary: str, text: str = "text", output: str = "token_tree"
) -> DataFrame:
    """Encode each text once and add its tree; the root's sums are the second of each array."""
    fields = [f for f in df.schema.fields if f.name != output]
    schema = T.StructType([*fields, T.StructField(output, TREE)])

    def build(batches):
        bpe = load_bpe(vocabulary)
        for batch in in_blocks(batches, text, BLOCK_BYTES):
            leaves = [leaves_of(t or "") for t in batch.column(text).to_pylist()]
            counts = iter(token_counts(bpe, [leaf for own in leaves for leaf in own]))
            trees = [TokenTree.over([len(leaf) for leaf in own], [next(counts) for _ in own])
                     for own in leaves]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in fields), tree_column(trees)], names=schema.names
            )
        bpe.forget()

    return df.mapInArrow(build, schema)


def tree_column(trees: list[TokenTree]) -> pa.Array:
    kind = pa.list_(pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array([t.chars for t in trees], kind), pa.array([t.tokens for t in trees], kind)],
        names=["chars", "tokens"],
    )


def apply_edits(
    df: DataFrame, vocabulary: str, edits: str = "edits", text: str = "text",
    tree: str = "token_tree", output: str = "recounted_chars",
) -> DataFrame:
    """Apply each row's edits to its text and tree, and add how many characters were encoded.

    `edits` is an array of structs: `start`, `length` and `text` replace so
    many characters from a position, counted from 0 in the text as it is after
    the edits before.
    """
    kept = [f for f in df.schema.fields if f.name not in (edits, output)]
    schema = T.StructType([*kept, T.StructField(output, T.LongType())])

    def edit(batches):
        bpe = load_bpe(vocabulary)
        for batch in in_blocks(batches, text, BLOCK_BYTES):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            trees = [TokenTree(t["chars"], t["tokens"]) for t in batch.column(tree).to_pylist()]
            todo = [e or [] for e in batch.column(edits).to_pylist()]
            recounted = np.zeros(len(texts), np.int64)
            for turn in range(max(map(len, todo), default=0)):
                # The next edit of every text, so that their leaves are encoded together.
                spots, regions = [], []
                for row in (r for r, own in enumerate(todo) if len(own) > turn):
                    own, size = todo[row][turn], len(texts[row])
                    start = min(max(own["start"], 0), size)
                    end = min(start + max(own["length"], 0), size)
                    first, begin = trees[row].leaf_at(start - 1)
                    last, last_begin = trees[row].leaf_at(end)
                    stop = last_begin + trees[row].chars[trees[row].width + last]
                    new = own["text"] or ""
                    regions.append(leaves_of(texts[row][begin:start] + new + texts[row][end:stop]))
                    texts[row] = texts[row][:start] + new + texts[row][end:]
                    spots.append((row, first, last))
                counts = iter(token_counts(bpe, [leaf for own in regions for leaf in own]))
                for (row, first, last), own in zip(spots, regions, strict=True):
                    chars = [len(leaf) for leaf in own]
                    trees[row] = trees[row].replace(first, last, chars, [next(counts) for _ in own])
                    recounted[row] += sum(chars)
            new = {text: pa.array(texts, pa.string()), tree: tree_column(trees)}
            yield pa.RecordBatch.from_arrays(
                [*(new.get(f.name, batch.column(f.name)) for f in kept), pa.array(recounted)],
                names=schema.names,
            )
        bpe.forget()

    return df.mapInArrow(edit, schema)
