"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes `(spark, docs, sf_dir)` and returns a DataFrame, which is
written and read again before the next one.  All but the last return the
columns of their input unchanged, whatever their names, and only fewer rows.
Null and empty texts fail the quality rules.  Rows that share an id are kept or
dropped together as near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import byte_bpe, quality_rules, queries, simhash, source_mix, toxicity
from ebbtide.session import work_dir

# The part of all words that the mixture takes.  Documents are used once, so
# sources that are short of their target leave their share to others.
MIX_SHARE = 0.9


# What the stages read of a document.
READ = ["doc_id", "text", "lang", "source"]


def apart(docs: DataFrame) -> DataFrame:
    """Put all columns that no stage reads into one, so that no stage's own columns replace them."""
    rest = [F.col(f"`{name}`") for name in docs.columns if name not in READ]
    return docs.select(*READ, (F.struct(*rest) if rest else F.lit(0)).alias("rest"))


def together(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo `apart`: the columns of `docs`, in their order."""
    return found.select(*(
        F.col(name if name in READ else f"rest.`{name}`") for name in docs.columns
    ))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return together(toxicity.with_toxicity(apart(docs), model).where("toxicity < 0.5"), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on length, repetition and perplexity."""
    model = quality_rules.fit_quality_model(docs)
    return together(quality_rules.with_quality(apart(docs), model).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows that share an id count as one document.
    """
    groups = simhash.simhash_components(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("first_id")
    )
    same = F.col("doc_id").eqNullSafe(F.col("first_id"))
    return together(apart(docs).join(first, same, "left_semi"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken by the target weights of domains, languages and sources."""
    return together(source_mix.mix_sources(
        queries.with_domain(apart(docs)), queries.MIX_LEVELS, queries.MIX_WEIGHTS,
        queries.word_count("text"), budget_share=MIX_SHARE, max_epochs=1, seed=queries.MIX_SEED,
    ), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    vocabulary = queries.tokenizer_file("byte_bpe_50k.json")
    return byte_bpe.with_token_ids(apart(docs), vocabulary).select(
        "doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    folder = work_dir(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
