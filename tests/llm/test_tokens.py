"""Token ids against the tokenizers library; texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ebbtide.llm import byte_bpe, token_records, token_trees
from ebbtide.llm.blocks import Numbering
from ebbtide.llm.crc32c import crc32c

TEXTS = [
    None, "", "   ", "a", "  a  b   c\n\n d \n e", "aaaa aaaaaaa", "don't we'll 'RE it''s",
    "foo<|endoftext|> Bar<|endoftext|>x", "日本語 のテキスト 🙂🙂", " lead", "trail  ", "a\tb \t c",
    "x\x1c y \x1f z", "a\0b \0 c", "\x85 a\xa0b", "!!!! ---- ====", "ΣΑΣ İstanbul é", "word " * 3000, "x" * 50_000,
]


def vocabulary(name: str) -> str:
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture()
def documents(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS + TEXTS[3:5])]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


def test_bpe_encodes_and_decodes_like_the_library(documents):
    path = vocabulary("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    encoded = byte_bpe.with_token_ids(documents, path)
    decoded = byte_bpe.with_text(encoded.withColumnRenamed("text", "original"), path)
    rows = decoded.collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row["token_ids"] == known.encode(row["original"] or "", add_special_tokens=False).ids
        assert row["text"] == (row["original"] or "")
    assert byte_bpe.round_trip_digests(documents.limit(0), path).count() == 0


def test_bpe_ids_stay_right_when_pieces_are_forgotten(monkeypatch):
    path = vocabulary("byte_bpe_50k.json")
    known, bpe = Tokenizer.from_file(path), byte_bpe.ByteBpe(path)
    monkeypatch.setattr(byte_bpe, "MAX_WORDS", 3)
    for text in ["one two three four", "five six", "seven <|endoftext|> eight  nine", "ten one"]:
        (ids,) = bpe.encode([text])
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids) == text


def test_new_words_take_one_pass_over_the_merges(monkeypatch):
    path = vocabulary("byte_bpe_50k.json")
    known, bpe, passes = Tokenizer.from_file(path), byte_bpe.ByteBpe(path), []
    merge = bpe.merge
    monkeypatch.setattr(bpe, "merge", lambda words: passes.append(len(words)) or merge(words))
    texts = [" ".join(f"w{i}x" for i in range(n, n + 1000)) for n in range(0, 120_000, 1000)]
    counts = token_trees.token_counts(bpe, texts)
    assert counts == [len(e.ids) for e in known.encode_batch(texts, add_special_tokens=False)]
    assert len(passes) == 1


def test_records_hold_the_library_s_ids_in_key_order(spark, documents, scratch):
    path = vocabulary("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    token_records.write_token_records(documents.repartition(3), scratch, path, 1)
    index = token_records.read_index(spark, scratch)
    rows = token_records.read_token_records(index.orderBy(F.desc("doc_id")), scratch).collect()
    start = 0
    for row, text in zip(sorted(rows), TEXTS + TEXTS[3:5], strict=True):
        ids = known.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_parts_of_words_are_encoded_once_and_stay_right_when_forgotten(monkeypatch):
    path = vocabulary("word_bpe_49k.json")
    known, words, encoded = Tokenizer.from_file(path), token_records.WordTokenizer(path), []
    encode = words.encode_parts
    monkeypatch.setattr(words, "encode_parts", lambda parts: encoded.extend(parts) or encode(parts))

    def check(text: str) -> None:
        (ids,) = words.encode([text.encode()])
        assert ids.tolist() == known.encode(text, add_special_tokens=False).ids

    for text in ["one, two.", "One two, (one)", "TWO. one."]:
        check(text)
    assert encoded == ["one", ",", "two", ".", "(", ")"]
    monkeypatch.setattr(token_records, "MAX_WORDS", 3)
    for text in ["three four five", "six one, <|endoftext|> x", "two. Three", "one's six"]:
        check(text)


def test_numbers_go_on_after_known_keys():
    words = Numbering()
    words.update({"a": 0, "b": 1})
    assert words.numbers(["c", "a", "d", "c"]).tolist() == [2, 0, 3, 2]
    assert words.new == ["c", "d"]
    words.keep(3)
    assert words.numbers(["d", "c", "e"]).tolist() == [3, 2, 4]


def test_damaged_records_are_noticed(spark, documents, scratch):
    token_records.write_token_records(documents, scratch, vocabulary("word_bpe_49k.json"), 1)
    index = token_records.read_index(spark, scratch).withColumn("offset", F.col("offset") + 1)
    with pytest.raises(Exception, match="damaged"):
        token_records.read_token_records(index, scratch).collect()


def test_crc32c_is_the_standard_one():
    assert crc32c([b"123456789", b"\0" * 32]).tolist() == [0xE3069283, 0x8A9136AA]
    assert crc32c([b"", b"a", b"abc"]).tolist() == [0, 0xC1D04330, 0x364B3FB7]
    records = [bytes(i * n % 251 for i in range(n)) for n in (0, 63, 64, 65, 129, 320, 1000)]
    for record, found in zip(records, crc32c(records).tolist(), strict=True):
        crc = 0xFFFFFFFF
        for bit in (byte >> i & 1 for byte in record for i in range(8)):
            crc = crc >> 1 ^ (0x82F63B78 if (crc ^ bit) & 1 else 0)
        assert found == crc ^ 0xFFFFFFFF


def test_edited_trees_count_like_a_new_encoding(spark):
    path = vocabulary("byte_bpe_50k.json")
    known, draw = Tokenizer.from_file(path), random.Random(3)
    parts = [" ", "  ", "\n", "a", "word", "'s", "1", "é", "!!", " x"]

    def text(size: int) -> str:
        return "".join(draw.choice(parts) for _ in range(size))

    rows = [
        (i, text(draw.choice([0, 1, 5, 300, 900])),
         [(draw.randint(-1, 1500), draw.choice([0, 1, 400]), text(draw.choice([0, 1, 500])))
          for _ in range(draw.randint(0, 4))])
        for i in range(200)
    ]
    kind = "doc_id long, text string, edits array<struct<start:int,length:int,text:string>>"
    df = spark.createDataFrame([*rows, (-1, None, None)], kind)
    edited = token_trees.apply_edits(token_trees.with_token_trees(df, path), path).collect()
    found = {row["doc_id"]: row for row in edited}
    for number, expected, edits in rows:
        for start, length, new in edits:
            start = min(max(start, 0), len(expected))
            expected = expected[:start] + new + expected[start + length :]
        row = found[number]
        assert row["text"] == expected
        ids = known.encode(expected, add_special_tokens=False).ids
        assert row["token_tree"]["tokens"][1] == len(ids)
    assert found[-1]["token_tree"]["tokens"][1] == 0
