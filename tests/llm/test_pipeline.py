"""Every pipeline stage on odd rows; all texts and labels are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tests.llm.test_filters import INSULTS, sentences

CLASHES = ["first_id", "toxicity", "kept", "n_words", "perplexity", "domain", "epochs", "component_id", "rest", "a.b"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(21)
    rows = [(i, sentences(draw, 20), "en", f"src{i % 3}") for i in range(150)]
    for i in range(60):
        words = sentences(draw, 18).split()
        for _ in range(4):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        rows.append((200 + i, " ".join(words), "en", "src1"))
    rows += [(300, rows[0][1], "en", "src0"), (300, rows[0][1], "en", "src0"), (301, None, None, None),
             (302, "", "", ""), (303, "word " * 50_000, "en", "src2"), (None, sentences(draw, 20), None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in CLASHES:
        df = df.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i >= 200)) for i in [*range(150), *range(200, 260)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    df.write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet"), folder


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_return_their_input_columns_unchanged(spark, corpus, stage):
    docs, folder = corpus
    found = stage(spark, docs, folder)
    assert found.schema.simpleString() == docs.schema.simpleString()
    kept, given = ({tuple(r) for r in df.collect()} for df in (found, docs))
    assert kept and kept <= given
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_decisions_take_effect(spark, corpus):
    docs, folder = corpus

    def ids(stage) -> set:
        return {r["doc_id"] for r in stage(spark, docs, folder).collect()}

    clean = ids(corpus_pipeline.drop_toxic)
    assert len(clean & set(range(150))) >= 145 and len(clean & set(range(200, 260))) <= 6
    good = ids(corpus_pipeline.drop_low_quality)
    assert not good & {301, 302, 303} and len(good & set(range(150))) >= 145
    assert 300 not in ids(corpus_pipeline.drop_near_duplicates)


def test_token_ids_of_every_row(spark, corpus):
    docs, folder = corpus
    found = corpus_pipeline.encode(spark, docs, folder).collect()
    assert len(found) == docs.count()
    assert {r["doc_id"]: r["n_tokens"] for r in found if r["doc_id"] in (301, 302)} == {301: 0, 302: 0}
