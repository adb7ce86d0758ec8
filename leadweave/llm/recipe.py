"""Default settings and helpers shared by the corpus jobs and the corpus pipeline."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadweave.llm.compression_classifier import CompressionClassifier, fit_classifier
from leadweave.llm.decontamination import split_question_and_answer
from leadweave.llm.mixing import Corpus, Source, allocate_by_weight
from leadweave.llm.token_store import read_token_store, write_token_store
from leadweave.sources.scratch import temporary_folder

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5
MAX_EPOCHS = 2
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Train a classifier on the ``quality`` labels, excluding the held-out set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return fit_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table and split each text into a question and an answer."""
    items = read_corpus_table(spark, data_dir, "benchmark").select("item_id", "text")
    return items.withColumns(split_question_and_answer(F.col("text")))


def compute_mix_targets(corpus: Corpus) -> dict[Source, float]:
    """Compute the target word count per source, assigning weights round-robin in name order."""
    sizes = corpus.source_sizes
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    return allocate_by_weight(
        sizes, weights, MIX_SIZE * sum(sizes.values()), MAX_EPOCHS
    )


def write_and_checksum_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write a token store, and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Without ``output_dir``, the store is temporary and lasts until the application ends.
    """
    folder = output_dir or temporary_folder(docs.sparkSession)
    write_token_store(docs, folder, END_OF_DOCUMENT)
    tokens_df = read_token_store(docs.sparkSession, folder, as_bytes=True)
    return tokens_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
