"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return complete document rows, preserving any extra columns regardless of name. No
stage truncates text, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from leadweave.llm.decontamination import drop_contaminated
from leadweave.llm.jaccard_join import drop_near_duplicates
from leadweave.llm.mixing import Corpus
from leadweave.llm.recipe import (
    MIN_QUALITY,
    read_benchmark_items,
    compute_mix_targets,
    fit_quality_model,
    read_corpus_table,
    write_and_checksum_tokens,
)
from leadweave.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those the compression classifier rejects. Keep duplicates."""
    return fit_quality_model(docs, sf_dir).keep_good(docs, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Texts with no words never match and are kept. Rows with a null id are dropped. For duplicate
    ids, the row whose text sorts last is kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that leak a benchmark item. Null or empty texts and duplicates are kept."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, each at most twice, to match the source weights, and shuffle them.

    A null source is treated as its own source. Texts with no words and rows with a null id are
    never sampled. For duplicate ids, the row whose text sorts last is used.
    """
    corpus = Corpus(docs)
    return corpus.fetch(corpus.draw(compute_mix_targets(corpus), whole_documents=True))


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row's token ids in the mix's shuffled order and list the written contents.

    Duplicate rows are written once per occurrence. A null or empty text yields only the EOS token.
    """
    return write_and_checksum_tokens(docs, output_dir)


STAGES = [
    ("filter_quality", filter_quality),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing results between stages.

    Tokens are written to ``output_dir`` if given; otherwise they last until the application ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *document_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in document_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, output_dir)
