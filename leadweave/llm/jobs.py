"""Jobs over the corpus tables in ``data_dir``, each stored as ``<table>.parquet``."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadweave.llm.chat_trees import build_chat_trees
from leadweave.llm.decontamination import with_leaks
from leadweave.llm.embedding_dedup import group_similar_embeddings
from leadweave.llm.fixity import audit_archives
from leadweave.llm.jaccard_join import group_near_duplicates
from leadweave.llm.licenses import find_licenses
from leadweave.llm.mixing import Corpus
from leadweave.llm.pseudonyms import pseudonymize
from leadweave.llm.recipe import (
    MIN_QUALITY,
    read_benchmark_items,
    is_held_out,
    compute_mix_targets,
    fit_quality_model,
    read_corpus_table,
    write_and_checksum_tokens,
)
from leadweave.llm.token_store import sort_by_doc_id
from leadweave.llm.warc import read_warc, write_warc
from leadweave.sources.scratch import materialize

log = logging.getLogger("leadweave")

SECRET_SETTING = "spark.leadweave.pseudonyms.secret"
_PUBLIC_SECRET = "for trying things out"


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and mark one per group to keep."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents using an exact Jaccard join on word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, threshold
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str, archived_at: datetime
) -> DataFrame:
    """Write the pages as WARC files and return the file listing."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return materialize(write_warc(pages, output_dir, archived_at))


def audit_replicas(spark: SparkSession, folders: str) -> DataFrame:
    """Find corrupt records in replicas of a WARC archive, given as comma-separated folders."""
    paths = folders.split(",")
    return audit_archives(
        {path: read_warc(spark, path, with_content=False) for path in paths}
    )


def export_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as binary token ids in ``doc_id`` order and summarize the output."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return write_and_checksum_tokens(sort_by_doc_id(docs), output_dir)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license notices and clauses that the documents contain."""
    return find_licenses(read_corpus_table(spark, data_dir, "documents"))


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in the documents with consistent, format-preserving pseudonyms.

    The key is read from the Spark setting ``spark.leadweave.pseudonyms.secret``.
    """
    secret = spark.conf.get(SECRET_SETTING, _PUBLIC_SECRET)
    if secret == _PUBLIC_SECRET:
        log.warning(
            "%s is not set, so anybody can reverse these pseudonyms.", SECRET_SETTING
        )
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), secret.encode()
    )
    return pseudonymized.select("doc_id", "text", F.size("pii").alias("n_pii"), "pii")


def pack_conversations(
    spark: SparkSession, data_dir: str, tree_tokens: int = 8_192
) -> DataFrame:
    """Pack the conversations into training sequences, deduplicating shared prefixes."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return build_chat_trees(turns, tree_tokens=tree_tokens)


def mix_sources(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources to their target weights and report how much of each document is sampled."""
    corpus = Corpus(read_corpus_table(spark, data_dir, "documents"))
    targets = compute_mix_targets(corpus)
    return corpus.account(corpus.draw(targets, seed=seed), targets)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document and flag those held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = fit_quality_model(docs, data_dir).score(F.col("text"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, with the evidence for each item."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    checked = with_leaks(docs, read_benchmark_items(spark, data_dir))
    return checked.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )
