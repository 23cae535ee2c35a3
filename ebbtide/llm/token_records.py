"""Token sequences as length-delimited binary records with an offset index.

Each record file holds records in ascending key order.  A record is framed as
in TFRecord files: its length (unsigned 64-bit), the masked CRC-32C of that
length, the data, and the masked CRC-32C of the data, all little-endian.  The
data are the token ids as unsigned integers of 16 bits, or of 32 if the
vocabulary needs them.  Beside the record files
lies `index`, a Parquet table that says where each record is, so a reader can
fetch records in any order, such as a shuffled one.

A retried task writes a new file; only files named in the index count.  Null
and empty texts hold just the end token.  Rows with equal keys get a record
each; a null key sorts first.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.llm.blocks import MAX_WORDS, Numbering, Slices, in_blocks
from ebbtide.llm.byte_bpe import byte_alphabet
from ebbtide.llm.crc32c import crc32c, masked
from ebbtide.llm.files import create_file, open_file
WORDS_AT_ONCE = 50_000
FRAME = np.dtype([("length", "<u8"), ("crc", "<u4")])


class WordTokenizer:
    """Encodes texts with a tokenizers file that drops white space between words.

    Words between white space are independent of each other there, so each
    different word is encoded once and looked up afterwards.  So is each part
    of a word, as many words differ only in their case or punctuation.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, byte_level = spec["pre_tokenizer"]["pretokenizers"]
        suffix = spec["model"]["end_of_word_suffix"]
        if split["type"] != "Split" or byte_level["type"] != "ByteLevel" or not suffix:
            raise ValueError(f"{path} doesn't split words by a pattern and mark their ends")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.pattern = regex.compile(split["pattern"]["Regex"] + "| ")
        self.by_space = Tokenizer(self.tokenizer.model)
        self.by_space.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.alphabet = {byte: char for char, byte in byte_alphabet().items() if byte != 0x20}
        vocab = spec["model"]["vocab"]
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self.words, self.ids = Numbering(), Slices(np.uint32)
        # Part 0 is the space between words, which has no ids.
        self.parts, self.part_ids = Numbering(), Slices(np.uint32)
        self.parts.numbers([" "])
        self.parts.new = []
        self.part_ids.add(np.zeros(0), np.zeros(1, np.int64))

    def forget(self) -> None:
        """Make room for new words and parts, once there are too many."""
        for known, ids in ((self.words, self.ids), (self.parts, self.part_ids)):
            if len(known) > MAX_WORDS:
                known.keep(MAX_WORDS // 4 + 1)
                ids.keep(MAX_WORDS // 4 + 1)

    def normalize(self, words: list[str]) -> str:
        """The normalized words with a space between them and none inside."""
        # A character that is no white space is passed over faster.
        text = self.tokenizer.normalizer.normalize_str("\0".join(words))
        if text.count("\0") == len(words) - 1 and " " not in text:
            return text.replace("\0", " ")
        parts = map(self.tokenizer.normalizer.normalize_str, words)
        return " ".join(part.replace(" ", "\t") for part in parts)

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of word parts end to end, and how many each part has."""
        found = [np.zeros(0, np.uint32)]
        for i in range(0, len(parts), WORDS_AT_ONCE):
            text = " ".join(parts[i : i + WORDS_AT_ONCE]).encode().decode("latin-1")
            encoded = self.by_space.encode_batch_fast([text.translate(self.alphabet)])
            found.append(np.array(encoded[0].ids, np.uint32))
        ids = np.concatenate(found)
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def describe(self) -> None:
        """Encode the words that are new."""
        if not (new := self.words.new):
            return
        words = b"\n".join(new).decode().split("\n")
        numbers = self.parts.numbers(self.pattern.findall(self.normalize(words)))
        self.part_ids.add(*self.encode_parts(self.parts.new))
        self.parts.new = []
        ends = np.cumsum(self.part_ids.lengths[numbers])
        ends = np.append(ends[numbers == 0], ends[-1:] if len(ends) else 0)
        self.ids.add(self.part_ids.take(numbers), np.diff(ends, prepend=0))
        for special in self.special:
            for i in [i for i, word in enumerate(words) if special in word]:
                ids = self.tokenizer.encode(words[i], add_special_tokens=False).ids
                self.ids.replace(i - len(words), np.array(ids))
        self.words.new = []

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each UTF-8 text."""
        self.forget()
        numbers = [self.words.numbers(text.split()) for text in texts]
        self.describe()
        return self.ids.take_each(numbers)


@cache
def load_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, kept between tasks."""
    return WordTokenizer(path)


def frames(records: list[bytes]) -> list[bytes]:
    """Each record with its length and checksums around it."""
    heads = np.zeros(len(records), FRAME)
    heads["length"] = [len(r) for r in records]
    heads["crc"] = masked(crc32c([h.tobytes() for h in heads["length"]]))
    feet = masked(crc32c(records)).astype("<u4")
    return [head.tobytes() + record + foot.tobytes()
            for head, record, foot in zip(heads, records, feet, strict=True)]


def write_token_records(
    df: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, add `end_id`, and write record files and their index to `folder`.

    The index has the key, the record file with its number in key order, the
    offset and size of the record's data, its number of tokens and how many
    tokens come before it in the file.
    """
    schema = T.StructType([
        T.StructField(key, df.schema[key].dataType),
        T.StructField("file_no", T.IntegerType()),
        T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("tokens_before", T.LongType()),
    ])

    def write(batches):
        encoder = load_tokenizer(tokenizer)
        number = TaskContext.get().partitionId()
        name = f"part-{number:05d}-{uuid.uuid4().hex}.tfrecord"
        kind = np.dtype("<u2" if max(end_id, len(encoder.ends_word) - 1) < 1 << 16 else "<u4")
        end, offset, tokens, out = np.array([end_id], kind).tobytes(), 0, 0, None
        try:
            for batch in in_blocks(batches, text):
                out = out or create_file(f"{folder}/{name}")
                texts = [t or b"" for t in batch.column(text).to_pylist()]
                records = [ids.astype(kind).tobytes() + end for ids in encoder.encode(texts)]
                for framed in frames(records):
                    out.write(framed)
                sizes = np.fromiter(map(len, records), np.int64, len(records))
                starts = offset + np.cumsum(sizes + 16) - sizes - 4
                counts = sizes // kind.itemsize
                before = tokens + np.cumsum(counts) - counts
                offset, tokens = int(starts[-1] + sizes[-1]) + 4, tokens + int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key), pa.array([number] * len(sizes), pa.int32()),
                     pa.array([name] * len(sizes)), pa.array(starts), pa.array(sizes),
                     pa.array(counts), pa.array(before)],
                    names=schema.names,
                )
        finally:
            if out:
                out.close()

    (
        df.select(key, F.col(text).cast("binary").alias(text))
        .repartitionByRange(key)
        .sortWithinPartitions(key)
        .mapInArrow(write, schema)
        .write.parquet(f"{folder}/index")
    )


def read_index(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The offset index, with `start`: the number of tokens in all records before.

    Its partitions follow the record files, so that each task reads one stretch.
    """
    index = spark.read.parquet(f"{folder}/index")
    # One row for each record file.
    files = index.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("file_no", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    return index.join(first, "file_no").select(
        key, (F.col("first") + F.col("tokens_before")).alias("start"), "n_tokens",
        "file", "offset", "size",
    ).repartitionByRange(max(1, len(index.inputFiles())), "start")


def read_token_records(index: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Fetch the records that rows of the index point to, in the rows' order.

    Returns the key, `start`, `n_tokens` and `ids`: the token ids as
    little-endian unsigned 32-bit integers.  A record whose frame or checksums
    don't fit raises an error.
    """
    schema = T.StructType([
        *(index.schema[c] for c in (key, "start", "n_tokens")), T.StructField("ids", T.BinaryType())
    ])

    def read(batches):
        name, file = None, None
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                heads, records, feet = [], [], []
                columns = (part.column(c).to_pylist() for c in ("file", "offset", "size"))
                for wanted, offset, size in zip(*columns, strict=True):
                    if wanted != name:
                        name, file = wanted, open_file(f"{folder}/{wanted}")
                    file.seek(offset - 12)
                    framed = file.read(size + 16)
                    heads.append(framed[:12])
                    records.append(framed[12:-4])
                    feet.append(framed[-4:])
                found = np.frombuffer(b"".join(heads), FRAME)
                if not (
                    (found["length"] == [len(r) for r in records]).all()
                    and (found["crc"] == masked(crc32c([h[:8] for h in heads]))).all()
                    and (np.frombuffer(b"".join(feet), "<u4") == masked(crc32c(records))).all()
                ):
                    raise ValueError(f"{folder}/{name} holds a damaged record")
                ids = [np.frombuffer(r, f"<u{len(r) // n}").astype("<u4").tobytes() for r, n in
                       zip(records, part.column("n_tokens").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in (key, "start", "n_tokens")), pa.array(ids)],
                    names=schema.names,
                )

    return index.mapInArrow(read, schema)
