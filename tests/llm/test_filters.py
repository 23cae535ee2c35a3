"""Toxicity, quality rules, URL rules and WARC archives; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from ebbtide.llm import quality_rules, toxicity, url_rules, warc

SYLLABLES = ["an", "the", "ri", "mo", "sel", "ta", "ver", "lin", "do", "ka"]
INSULTS = ["blargface", "snotwaffle", "grumblefool"]


def prose(draw: random.Random, words: int) -> list[str]:
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]


def examples(draw: random.Random, count: int, spoil=lambda word: word) -> tuple[list, list]:
    texts, labels = [], []
    for i in range(count):
        words = prose(draw, 80)
        for _ in range(4 if i % 3 == 0 else 0):
            words.insert(draw.randrange(len(words)), spoil(draw.choice(INSULTS)))
        texts.append((" ".join(words[:40]) + ". " + " ".join(words[40:])).encode())
        labels.append(int(i % 3 == 0))
    return texts, labels


def test_insults_are_known_with_letters_inserted_and_spaced_apart(spark):
    draw = random.Random(1)
    model = toxicity.train_toxicity(*examples(draw, 240))
    for spoil in (str, lambda w: w[:3] + "x" + w[3:], lambda w: " ".join(w), lambda w: ".".join(w)):
        texts, labels = examples(draw, 60, spoil)
        df = spark.createDataFrame(
            [(t.decode(), n, "clash") for t, n in zip(texts, labels, strict=True)],
            "text string, label int, toxicity string",
        )
        rows = toxicity.with_toxicity(df, model).collect()
        right = np.mean([(r["toxicity"] >= 0.5) == bool(r["label"]) for r in rows])
        assert right >= 0.9


def test_texts_without_words_score_lowest_and_one_kind_of_label_gives_its_share(spark):
    model = toxicity.train_toxicity(*examples(random.Random(2), 90))
    df = spark.createDataFrame([(None,), ("",), (" \n",), ("blargface " * 3,)], "text string")
    scores = [r["toxicity"] for r in toxicity.with_toxicity(df, model).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3]
    assert toxicity.train_toxicity([b"a"], [0]).score(np.zeros(1))[0] < 1e-9
    assert toxicity.train_toxicity([], []).score(np.zeros(1))[0] < 1e-9


def test_quality_counts_and_perplexity(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(prose(draw, 120)), "en", "clash") for i in range(300)]
    junk = " ".join("".join(draw.choices("qxzjwvk7", k=7)) for _ in range(120))
    odd = "a b # c\na b # c\n \n \nd\x0ce"
    rows += [(1000, junk, "en", ""), (1001, odd, None, ""), (1002, None, "en", None),
             (1003, "same five words again now " * 20, "en", ""), (1004, "", "", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    model = quality_rules.fit_quality_model(df)
    found = {r["doc_id"]: r for r in quality_rules.with_quality(df, model).collect()}
    assert all(found[i]["kept"] for i in range(300))
    assert not found[1000]["kept"] and not found[1000]["base_failed"]
    row = found[1001]
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"]) == (10, 10, 2, 1)
    assert row["n_repeat_words"] == 0
    assert found[1003]["n_repeat_words"] == 100 and found[1003]["base_failed"]
    assert found[1002]["n_words"] == found[1004]["n_words"] == 0
    assert quality_rules.with_quality(df.limit(0), quality_rules.fit_quality_model(df.limit(0))).count() == 0


def test_a_text_found_everywhere_does_not_set_what_is_usual(spark):
    draw = random.Random(8)
    clean = [" ".join(prose(draw, 120)) for _ in range(90)]
    common = prose(draw, 120)
    near = [" ".join([*common[:i], "other", *common[i + 1 :]]) for i in range(100)]
    rows = [(i, t, "en") for i, t in enumerate([*clean, *near, *[" ".join(common)] * 300])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality_rules.with_quality(df, quality_rules.fit_quality_model(df))
    assert found.where("not kept").count() == 0


def test_gibberish_is_rejected_at_any_length_and_in_rare_languages(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(prose(draw, draw.choice([60, 120, 240]))), "en") for i in range(300)]
    junk = [" ".join("".join(draw.choices("qxzjwvk7", k=7)) for _ in range(n)) for n in (100, 3000)]
    rows += [(1000, junk[0], "xx"), (1001, junk[1], "en"), (1002, " ".join(prose(draw, 3000)), "en"),
             (1003, " ".join(prose(draw, 100)), "yy")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality_rules.with_quality(df, quality_rules.fit_quality_model(df))
    assert {r["doc_id"] for r in found.where("not kept").collect()} == {1000, 1001}


def test_words_are_judged_by_sequences_of_more_than_four_characters(spark, monkeypatch):
    draw = random.Random(14)
    syllables = [a + "a" for a in "bdfgklmnpt"]
    # Any two syllables in a row are usual, but not which ones come next.
    usual = ["".join(draw.choices(syllables, k=8)) for _ in range(600)]
    rows = [(i, " ".join(draw.choices(usual, k=150)), "en") for i in range(300)]
    rows += [(1000 + i, " ".join("".join(draw.choices(syllables, k=8)) for _ in range(150)), "en") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = []
    # Whether tasks know the sequences or not, they count the same.
    for frequent in (quality_rules.FREQUENT, 3000):
        monkeypatch.setattr(quality_rules, "FREQUENT", frequent)
        judged = quality_rules.judge_texts(df).collect()
        found.append({r["doc_id"]: r["perplexity"] for r in judged})
        assert {r["doc_id"] for r in judged if not r["kept"]} == set(range(1000, 1005))
    assert np.allclose([found[0][i] for i in found[0]], [found[1][i] for i in found[0]])


def test_a_task_that_meets_many_different_words_needs_little_memory():
    draw = random.Random(15)
    empty = quality_rules.KneserNey(np.array([quality_rules.WORD_END]), np.array([1]))
    tracemalloc.start()
    try:
        facts = quality_rules.WordFacts(empty, empty, (np.array([-1]), np.array([0], np.int32)))
        for _ in range(8):
            text = " ".join(f"{draw.getrandbits(40):x}" for _ in range(60_000)).encode()
            facts.log_perplexities(facts.numbers([text]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 150 << 20


def test_globs_match_whole_urls_over_many_words():
    filler = [f"*.site{i}.example**" for i in range(40)]
    globs = [*filler, "*.com/**", "*casino**", "*.a.com/x**"]
    urls = [b".a.com/x/y", b".com/", b".evil.net/x.com/", b".my-casino.net", b".net/casino", b"", b".a.com",
            b".site39.example/" + b"p" * 5000]
    found = url_rules.GlobAutomaton(globs).matches(urls)
    assert [[globs[g] for g in np.flatnonzero(row)] for row in found] == [
        ["*.com/**", "*.a.com/x**"], ["*.com/**"], [], ["*casino**"], [], [], [], ["*.site39.example**"]]


def test_the_longest_url_rule_decides(spark):
    rules = [url_rules.UrlRule("com", "/", "allow"), url_rules.UrlRule("a.com", "/x/", "block")]
    urls = ["http://B.A.com/x/1?q#f", "https://a.com/y", "//a.com/x/", None, "x://casino.net?/x", "s://ba.com/x/"]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "n int, url string, rule string")
    rows = url_rules.judge_urls(df, rules, ["*casino**"]).orderBy("n").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("b.a.com", "/x/1", "a.com/x/", "block"), ("a.com", "/y", "com/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("casino.net", "", None, "block"), ("ba.com", "/x/", "com/", "allow")]


def test_warc_payloads_come_back_in_chunks(spark, scratch):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(3, "u\nv", page), (1, None, page), (2, "x", None), (4, "y", ""), (5, "z", "small"), (6, "z", "small"),
            (7, "long", "x" * 10_000), (1, None, page)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_warc(df, scratch)
    chunks = warc.read_warc(spark, scratch, chunk_bytes=1000)
    found = sorted((int(r["record_id"]), r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"])
                   for r in chunks.where("is_last").collect())
    expected = []
    for number, _, html in rows:
        body = (html or "").encode()
        first = number == 3
        expected.append((number, "revisit" if first else "response", "1" if first else None, len(body),
                         hashlib.sha256(body).hexdigest()))
    assert found == sorted(expected)
    parts = chunks.where(F.col("record_id") == "7").orderBy("chunk_no").collect()
    assert len(parts) == 10 and b"".join(bytes(p["chunk"]) for p in parts) == b"x" * 10_000


def test_every_warc_record_is_a_gzip_member(spark, scratch):
    draw = random.Random(6)
    long = "".join(draw.choices("abcdefgh <>é", k=3_000_000))
    rows = [(i, f"u{i}", long if i % 3 else "é" * i) for i in range(9)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    warc.write_warc(df, scratch)
    found = warc.read_warc(spark, scratch).orderBy("record_id", "chunk_no").collect()
    bodies = {}
    for row in found:
        bodies[row["record_id"]] = bodies.get(row["record_id"], b"") + bytes(row["chunk"] or b"")
    assert bodies["1"] == long.encode() and sum(r["record_id"] == "1" for r in found) > 2
    assert {r["record_id"]: r["refers_to"] for r in found if r["record_type"] == "revisit"} == dict.fromkeys("24578", "1")
    heads = []
    for archive in Path(scratch).glob("*.warc.gz"):
        rest = archive.read_bytes()
        while rest:
            member = zlib.decompressobj(wbits=31)
            heads.append(member.decompress(rest)[:9])
            rest = member.unused_data
    assert heads == [b"WARC/1.1\r"] * len(rows)


def sentences(draw: random.Random, count: int) -> str:
    return " ".join(" ".join(prose(draw, 8)).capitalize() + "." for _ in range(count))


def test_words_out_of_order_are_rejected_however_the_input_is_split(spark):
    draw = random.Random(12)
    rows = [(i, sentences(draw, draw.choice([20, 40, 60])), "en") for i in range(400)]
    for i in range(20):
        words = rows[i][1].split()
        draw.shuffle(words)
        rows.append((1000 + i, " ".join(words), "en"))
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = []
    for parts in (1, 5):
        some = df.repartition(parts)
        found = quality_rules.with_quality(some, quality_rules.fit_quality_model(some)).where("kept")
        kept.append({r["doc_id"] for r in found.collect()})
    kept.append({r["doc_id"] for r in quality_rules.judge_texts(df).where("kept").collect()})
    assert kept[0] == kept[1] == kept[2] == set(range(400))


def test_quality_counts_equal_a_plain_count(spark):
    draw = random.Random(13)
    parts = ["a", "b", "é#", "$", "c\x0b", "\n", " ", "\t", "\x1c", " ", "<|>", "a b a b a b\n"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randrange(60))), "en") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = quality_rules.with_quality(df, quality_rules.fit_quality_model(df))
    expected = []
    for key, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        expected.append((key, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                         len(lines) - len(set(lines)), len(covered),
                         len(words) < 10 or 100 * len(covered) > 20 * len(words)))
    assert sorted(map(tuple, found.select("doc_id", *names).collect())) == expected
