"""Byte-level BPE encoding and decoding with an index of pair occurrences.

The distinct pre-tokens of a block are laid end to end.  An index maps the rank
of each adjacent pair to all its positions; the ranks in use are applied in
ascending order, each at all its positions at once, and only the lists of the
pairs that a merge touches are updated.  This gives the tokens that merging
each pre-token by itself gives, since a merge never crosses a pre-token.

A space after a character that is not white space always starts a pre-token,
so texts are cut there and equal pieces are encoded once.

Texts may be null (as empty: no tokens), of any length and in any script.
Repeated rows are encoded each on their own.  Output columns replace input
columns of the same names.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ebbtide.llm.blocks import MAX_WORDS, Numbering, Slices, in_blocks

# The pre-token pattern that belongs to byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Each batch of pieces is a pass over the merges, so few large ones are faster.
PIECES_AT_ONCE = 200_000
NO_RANK = np.iinfo(np.int32).max


def byte_alphabet() -> dict[str, int]:
    """The printable character by which a vocabulary file writes each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Positions(dict):
    """Positions by rank; a rank that gets its first position joins the heap of active ranks."""

    def __init__(self, heap: list[int]) -> None:
        super().__init__()
        self.heap = heap

    def __missing__(self, rank: int) -> list[int]:
        heapq.heappush(self.heap, rank)
        found = self[rank] = []
        return found


class ByteBpe:
    """A vocabulary file's merges and tokens, with the pieces encoded so far."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items()
                  if token not in self.special}
        tokens |= {i: token.encode() for token, i in self.special.items()}
        self.token_bytes = Slices(np.uint8)
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes.add(
            np.frombuffer(b"".join(ordered), np.uint8), np.array([len(t) for t in ordered])
        )
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = self.left << 32 | self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.pair_keys = keys[self.rank_order]
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocab[char]
        self.special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.forget()

    def forget(self) -> None:
        """Start with no piece but the special tokens, which are not split or merged."""
        self.pieces = Numbering()
        self.ids = Slices(np.uint32)
        self.ends_in_space = np.zeros(len(self.special), bool)
        self.pieces.numbers([" " + token for token in self.special])
        self.pieces.new = []
        self.ids.add(np.array(list(self.special.values())), np.ones(len(self.special), np.int64))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, NO_RANK if they never merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.rank_order[at], NO_RANK)

    def merge(self, pre_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pre-tokens end to end, and how many each has."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        size = int(lengths.sum())
        if not size:
            return np.zeros(0, np.int64), lengths
        # One more position, behind the last, stands for "no neighbour".
        symbols = np.full(size + 1, -1, np.int32)
        symbols[:-1] = self.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        following = np.arange(1, size + 2, dtype=np.int32)
        preceding = np.arange(-1, size, dtype=np.int32)
        ends = np.cumsum(lengths[lengths > 0])
        following[ends - 1] = size
        preceding[np.concatenate([[0], ends[:-1]])] = size

        ranks = self.ranks(symbols[:-1], symbols[following[:-1]])
        first = np.flatnonzero(ranks != NO_RANK)
        first = first[np.argsort(ranks[first], kind="stable")]
        active, cuts = np.unique(ranks[first], return_index=True)
        initial = dict(zip(active.tolist(), np.split(first, cuts[1:]), strict=True)) if len(
            first) else {}
        heap = active.tolist()
        later = Positions(heap)
        just_merged = np.zeros(size + 1, bool)
        while heap:
            rank = heapq.heappop(heap)
            at = initial.pop(rank, None)
            if (more := later.pop(rank, None)) is not None:
                more = np.array(more, np.int64)
                at = more if at is None else np.concatenate([at, more])
            elif at is None:
                continue
            left, right, token = self.left[rank], self.right[rank], self.merged[rank]
            after = following[at]
            current = (symbols[at] == left) & (symbols[after] == right)
            at, after = at[current], after[current]
            if left == right and len(at) > 1:
                # Of a run such as "aaaa", every second pair merges, from the left.
                order = np.argsort(at)
                at, after = at[order], after[order]
                count = np.arange(len(at))
                begins = np.concatenate([[True], after[:-1] != at[1:]])
                run = np.maximum.accumulate(np.where(begins, count, 0))
                odd = (count - run) % 2 == 0
                at, after = at[odd], after[odd]
            if not len(at):
                continue
            behind = following[after]
            symbols[at] = token
            symbols[after] = -1
            following[at] = behind
            preceding[behind] = at
            just_merged[at] = True
            before = preceding[at]
            touched = np.concatenate([before[(before != size) & ~just_merged[before]], at])
            just_merged[at] = False
            ranks = self.ranks(symbols[touched], symbols[following[touched]])
            merges = ranks != NO_RANK
            for r, p in zip(ranks[merges].tolist(), touched[merges].tolist(), strict=True):
                later[r].append(p)
        alive = symbols[:-1] >= 0
        counts = np.zeros(len(lengths), np.int64)
        filled = np.flatnonzero(lengths)
        counts[filled] = np.add.reduceat(alive, np.cumsum(lengths)[filled] - lengths[filled])
        return symbols[:-1][alive], counts

    def cut(self, text: str) -> list[str]:
        """Cut a text at its spaces and around special tokens.

        A piece is written without the space it was cut at; one that had none
        is written with a space before it.
        """
        if self.special_split is not None and any(s in text for s in self.special):
            return [piece for part in self.special_split.split(text) if part
                    for piece in ([" " + part] if part in self.special else self.cut(part))]
        if not text:
            return []
        first, *pieces = text.split(" ")
        return [" " + first, *pieces] if first else pieces

    def cut_at_pre_tokens(self, text: str) -> list[str]:
        """Cut a text into single pre-tokens and special tokens."""
        parts = self.special_split.split(text) if self.special_split is not None else [text]
        return [" " + piece for part in parts if part
                for piece in ([part] if part in self.special else PRE_TOKEN.findall(part))]

    def numbers(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Each text as numbers of pieces, whose token ids are in `ids` afterwards."""
        if len(self.pieces) > MAX_WORDS:
            self.forget()
        texts = list(texts)
        found = [self.pieces.numbers(self.cut(text)) for text in texts]
        self.describe()
        # A space behind white space need not start a pre-token.
        for i, pieces in enumerate(found):
            if self.ends_in_space[pieces[:-1]].any():
                found[i] = self.pieces.numbers(self.cut_at_pre_tokens(texts[i]))
        self.describe()
        return found

    def describe(self) -> None:
        """Encode the pieces that are new."""
        for i in range(0, len(self.pieces.new), PIECES_AT_ONCE):
            self.describe_some(self.pieces.new[i : i + PIECES_AT_ONCE])
        self.pieces.new = []

    def describe_some(self, new: list[str]) -> None:
        # One list for all, as the garbage collector looks through many small ones again and again.
        split, stops = [], []
        for key in new:
            split += PRE_TOKEN.findall(key[1:] if key[:1] == " " else " " + key)
            stops.append(len(split))
        pre_tokens = Numbering()
        numbers = pre_tokens.numbers(split)
        flat, counts = self.merge([token.encode() for token in pre_tokens])
        encoded = Slices(np.uint32)
        encoded.add(flat, counts)
        ends = np.concatenate([[0], np.cumsum(counts[numbers])])[stops]
        self.ids.add(encoded.take(numbers), np.diff(ends, prepend=0))
        in_space = np.fromiter((not key or key[-1].isspace() for key in new), bool, len(new))
        self.ends_in_space = np.concatenate([self.ends_in_space, in_space])

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The token ids of each text, as unsigned 32-bit integers."""
        # Numbering may forget all pieces and start new ids.
        numbers = self.numbers(texts)
        return map(self.ids.take, numbers)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return self.token_bytes.take(ids).tobytes().decode("utf-8", "replace")


@cache
def load_bpe(path: str) -> ByteBpe:
    """One vocabulary for each worker process, kept between tasks without the pieces."""
    return ByteBpe(path)


def with_token_ids(
    df: DataFrame, vocabulary: str, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add the token ids of each text as an array of longs."""
    fields = [f for f in df.schema.fields if f.name != output]
    schema = T.StructType([*fields, T.StructField(output, T.ArrayType(T.LongType(), False), False)])

    def encode(batches):
        bpe = load_bpe(vocabulary)
        for batch in in_blocks(batches, text):
            ids = list(bpe.encode(t or "" for t in batch.column(text).to_pylist()))
            offsets = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in fields),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                names=schema.names,
            )
        bpe.forget()

    return df.mapInArrow(encode, schema)


def with_text(
    df: DataFrame, vocabulary: str, token_ids: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Add the text that each row's token ids stand for; null ids give an empty text."""
    fields = [f for f in df.schema.fields if f.name != output]
    schema = T.StructType([*fields, T.StructField(output, T.StringType(), False)])

    def decode(batches):
        bpe = load_bpe(vocabulary)
        for batch in batches:
            ids = (np.array(i or [], np.int64) for i in batch.column(token_ids).to_pylist())
            texts = pa.array([bpe.decode(i) for i in ids], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in fields), texts], names=schema.names
            )

    return df.mapInArrow(decode, schema)


def round_trip_digests(
    df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode and decode each text, and return digests of both results.

    `n_tokens` counts the token ids, `ids_sha256` is the SHA-256 of the ids as
    little-endian unsigned 32-bit integers and `decoded_sha256` that of the
    decoded text in UTF-8.  The long id lists never leave the task.
    """
    schema = T.StructType([
        df.schema[key],
        T.StructField("n_tokens", T.LongType(), False),
        T.StructField("ids_sha256", T.StringType(), False),
        T.StructField("decoded_sha256", T.StringType(), False),
    ])

    def digest(batches):
        bpe = load_bpe(vocabulary)
        for batch in in_blocks(batches, text):
            counts, ids_digests, text_digests = [], [], []
            for ids in bpe.encode(t or "" for t in batch.column(text).to_pylist()):
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(counts, pa.int64()),
                 pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=schema.names,
            )
        bpe.forget()

    return df.select(key, text).mapInArrow(digest, schema)
