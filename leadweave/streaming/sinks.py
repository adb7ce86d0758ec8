"""Exactly-once streaming sinks. Each stores its checkpoint in the warehouse it writes to."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from leadweave.operators.rows import literal_rows
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction, Warehouse

BatchHandler = Callable[[Transaction, Scratch, DataFrame], None]


def file_sink(stream: DataFrame, warehouse: Warehouse, name: str) -> DataStreamWriter:
    """Append Parquet files to ``<root>/<name>``. The sink's metadata log hides partial batches."""
    writer = _checkpointed_writer(stream, warehouse, name)
    return writer.format("parquet").option("path", f"{warehouse.root}/{name}")


def transactional_sink(
    stream: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Run ``handler`` on each batch and commit its warehouse changes atomically.

    Spark replays the last batch after a crash. Each commit records its batch id, so a batch that
    was already committed is detected and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = warehouse.draft()
        with Scratch(warehouse.spark) as scratch:
            # Materialize even a skipped batch, or the streaming state would not advance.
            materialized_df = scratch.keep(batch_df)
            if txn.last_batches.get(name) != batch_id:
                handler(txn, scratch, materialized_df)
                txn.last_batches[name] = batch_id
                txn.commit(f"{name}-{batch_id}")

    return _checkpointed_writer(stream, warehouse, name).foreachBatch(process_batch)


def append_table_sink(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    schema: str,
    transform: Callable[[Transaction, Scratch, DataFrame], DataFrame],
) -> DataStreamWriter:
    """Apply ``transform`` to each batch and append it to a table, created empty if missing."""
    if name not in warehouse.snapshot():
        warehouse.store(**{name: literal_rows(warehouse.spark, [], schema)})

    def append_batch(txn: Transaction, scratch: Scratch, batch_df: DataFrame) -> None:
        txn.append(name, transform(txn, scratch, batch_df))

    return transactional_sink(stream, warehouse, name, append_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _checkpointed_writer(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_checkpoints/{name}"
    )
