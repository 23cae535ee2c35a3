"""Named queries over a folder of tables, one for each operator of this package.

Each takes `(spark, data_dir)` and applies its operator to all rows of
`documents`, `pages` or `embeddings`.  Tokenizer files are looked for in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import (
    byte_bpe,
    license_rules,
    merkle,
    quality_rules,
    ranked_search,
    simhash,
    source_mix,
    token_records,
    toxicity,
    url_rules,
    vector_neighbours,
    warc,
)
from ebbtide.session import work_dir

RECORD_END_ID = 1

URL_RULES = [
    url_rules.UrlRule("com", "/", "allow"),
    url_rules.UrlRule("example.com", "/en/", "block"),
    url_rules.UrlRule("www.example.com", "/en/", "allow"),
    url_rules.UrlRule("net", "/es/", "block"),
    url_rules.UrlRule("net", "/fr/", "block"),
]
# Gambling and pill shops, wherever the words stand in the host.
BLOCKED_HOSTS = ["*casino**", "*free-bets**", "*betting**", "*cheap-pills**", "*pharmacy**"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens to record files, and describe what the files hold."""
    folder = work_dir(spark, "token-records")
    token_records.write_token_records(
        table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"),
        RECORD_END_ID,
    )
    index = token_records.read_index(spark, folder)
    return token_records.read_token_records(index, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(
        table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, and describe the records read back."""
    folder = work_dir(spark, "warc")
    warc.write_warc(table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder).where("is_last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that says so."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES, BLOCKED_HOSTS).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and the first document of its near-duplicates."""
    found = simhash.simhash_components(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train on labelled documents, leaving out every fifth by a hash of its id."""
    labels = table(spark, data_dir, "labels").where(~held_out())
    return toxicity.train_toxicity(
        *toxicity.labelled_texts(documents, labels, "doc_id", "text", "toxic")
    )


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, and whether its label was kept from training."""
    documents = table(spark, data_dir, "documents")
    model = toxicity_model(spark, documents, data_dir)
    return toxicity.with_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality counts, and whether it is good enough to train on."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_texts(documents).drop("lang")


# Which sources make up a domain, and what domains and languages should weigh.
DOMAINS = {
    "reference": ["src0", "src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
    "forums": ["src10", "src11", "src12", "src13", "src14"],
}
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {
    ("reference",): 3, ("news",): 2,
    **{(domain, "en"): 3 for domain in (*DOMAINS, "other")},
}
MIX_SEED = 7


def with_domain(documents: DataFrame) -> DataFrame:
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return documents.withColumn("domain", domain)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents to train on, and how often, so that sources have their target weights."""
    documents = with_domain(table(spark, data_dir, "documents")).select(
        "doc_id", *MIX_LEVELS, word_count("text").alias("n_words")
    )
    return source_mix.mix_sources(
        documents, MIX_LEVELS, MIX_WEIGHTS, F.col("n_words"), max_epochs=4, seed=MIX_SEED
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates, and whether it is the one to keep."""
    found = vector_neighbours.vector_components(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a Merkle tree, and whether its present content fits the root.

    To show what a check finds, one document in seven is checked with its
    length off by one.
    """
    documents = table(spark, data_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = documents.select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
        F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed_leaf"),
    )
    checked = F.coalesce("changed_leaf", "leaf")
    return merkle.with_merkle_proofs(leaves, "leaf", ["doc_id"], "lang").select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"),
        merkle.folded_root(checked, F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, to find leaked passages."""
    return ranked_search.rank_documents(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return license_rules.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
