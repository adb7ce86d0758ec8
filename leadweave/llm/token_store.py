"""Store a corpus as binary token ids, with Elias-Fano encoded document boundaries.

A store is a directory of shards and a Parquet ``manifest`` that lists them in order::

    <shard>.tokens   concatenated token ids, little-endian, 2 or 4 bytes each; can be memory-mapped
    <shard>.bounds   document start offsets and the final end offset, see :mod:`elias_fano`
    <shard>.docs     document ids, as Parquet

The manifest is written last and lists only the shards from successful task attempts.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadweave.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    slices_by_weight,
    rebatch_by_text_size,
)
from leadweave.llm.elias_fano import EliasFano, encode_sequence
from leadweave.llm.storage import qualify_path, new_file, open_file
from leadweave.llm.tokenizing import TextEncoder, read_tokenizer
from leadweave.operators.ordered import SplitWindow
from leadweave.sources.files import HadoopPath
from leadweave.sources.scratch import Scratch

_TOKENS_PER_READ = 1 << 24
_TOKENS_PER_BATCH = 1 << 20


def sort_by_doc_id(docs: DataFrame, partition_bytes: int = 80 << 20) -> DataFrame:
    """Return ``doc_id`` and ``text`` sorted by ascending id, in partitions of similar row counts.

    Null ids sort last. Ties are broken by a hash of the text.
    """
    docs = docs.select("doc_id", "text")
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    # The last sort key lets even identical rows spread across multiple partitions.
    keyed_df = docs.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "origin"]
    partitioned_df = keyed_df.repartitionByRange(
        max(math.ceil(total_bytes / partition_bytes), parallelism), *sort_keys
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the documents in input order.

    Documents are not shuffled, so a mixed corpus keeps its order; use :func:`sort_by_doc_id` for id
    order. A shard is closed soon after it reaches ``shard_tokens``. ``folder`` must not already
    contain a store.

    Every row becomes a document, including duplicates and rows with a null ``doc_id``. Null or
    empty text is stored as just the end id, and no text is truncated. Other columns are ignored.
    Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if HadoopPath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} holds a token store already.")
    write_partition = partial(
        _write_shards,
        folder=folder,
        definition=read_tokenizer(tokenizer_file),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    shards_df = texts_df.mapInArrow(
        write_partition, "shard string, documents bigint, tokens bigint"
    )
    with Scratch(spark) as scratch:
        window = SplitWindow(keys=[], order=["shard"])
        manifest_df = window.with_running_sum(
            window.cut(scratch.keep(shards_df)), "end", F.col("tokens")
        )
        first_token = (F.col("end") - F.col("tokens")).alias("first_token")
        manifest_df.select(*shards_df.columns, first_token).write.parquet(
            f"{folder}/manifest"
        )


def read_token_store(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, with ``as_bytes``, a binary column of little-endian 32-bit integers.
    """
    folder = qualify_path(spark, folder)
    num_splits = F.ceil(F.col("tokens") / _TOKENS_PER_READ)
    docs_per_split = F.ceil(F.col("documents") / num_splits)
    splits_df = (
        spark.read.parquet(f"{folder}/manifest")
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), F.col("documents") - 1, docs_per_split)),
        )
        .withColumn("stop", F.least(F.col("first") + docs_per_split, "documents"))
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return splits_df.repartitionByRange(
        max(splits_df.count(), 1), "shard", "first"
    ).mapInArrow(
        partial(_read_shards, folder=folder, as_bytes=as_bytes),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


class Shard:
    """Random-access shard reader, usable outside Spark. ``path`` is a URI without the extension."""

    def __init__(self, path: str):
        self._path = path
        with open_file(f"{path}.bounds") as stream:
            self.bounds = EliasFano(stream.read())

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def doc_ids(self) -> pa.Array:
        """Return all document ids in stored order."""
        with open_file(f"{self._path}.docs") as stream:
            return (
                pq.ParquetFile(stream)
                .read(use_threads=False)["doc_id"]
                .combine_chunks()
            )

    def documents(self, start: int, stop: int) -> Ragged:
        """Return the token ids of the documents at positions ``start`` through ``stop - 1``."""
        offsets = self.bounds.between(start, stop + 1)
        (total_tokens,) = self.bounds.between(len(self), len(self) + 1)
        with open_file(f"{self._path}.tokens") as stream:
            byte_width = stream.size() // total_tokens
            data = stream.read_at(
                byte_width * (offsets[-1] - offsets[0]), byte_width * offsets[0]
            )
        return Ragged(
            np.frombuffer(data, f"<u{byte_width}").astype("<i4"), offsets - offsets[0]
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    batch_iter = rebatch_by_text_size(batches)
    encoder = None
    for shard_idx, first_batch in zip(count(), batch_iter):
        encoder = encoder or TextEncoder(definition)
        fits_uint16 = max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
        shard = f"{task.partitionId():08d}-{shard_idx:05d}-{uuid4().hex[:12]}"
        doc_ids, lengths, num_tokens = [], [], 0
        with new_file(f"{folder}/{shard}.tokens") as stream:
            for batch in chain([first_batch], batch_iter):
                ids = encoder.encode(batch["text"])
                terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                stream.write(terminated_ids.astype("<u2" if fits_uint16 else "<u4"))
                # Copy the column, because a view would keep the batch's texts in memory.
                doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
                lengths.append(ids.lengths + 1)
                num_tokens += len(terminated_ids)
                if num_tokens >= shard_tokens:
                    break
        _write_index(
            f"{folder}/{shard}", pa.concat_arrays(doc_ids), np.concatenate(lengths)
        )
        num_docs = sum(map(len, lengths))
        yield pa.record_batch(
            {"shard": [shard], "documents": [num_docs], "tokens": [num_tokens]}
        )


def _write_index(path: str, doc_ids: pa.Array, lengths: np.ndarray) -> None:
    with new_file(f"{path}.bounds") as stream:
        stream.write(encode_sequence(lengths_to_offsets(lengths)))
    with new_file(f"{path}.docs") as stream:
        table = pa.table({"doc_id": doc_ids})
        pq.write_table(
            table, stream, use_dictionary=False, column_encoding="DELTA_BINARY_PACKED"
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        shard = Shard(f"{folder}/{split['shard']}")
        start = split["first"]
        doc_ids = shard.doc_ids()[start:]
        offsets = shard.bounds.between(start, split["stop"] + 1)
        for row_slice in slices_by_weight(np.diff(offsets), _TOKENS_PER_BATCH):
            ids = shard.documents(start + row_slice.start, start + row_slice.stop)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": split["first_token"] + offsets[row_slice],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binaries() if as_bytes else ids.to_lists(),
                }
            )
