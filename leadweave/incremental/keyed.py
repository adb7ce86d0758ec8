"""Bucketed tables that support updates by key, at a cost proportional to the batch size.

A table consists of a large base and small delta layers, all partitioned by a hash of the key. A
batch reads only the buckets containing its keys. A large batch is written as a new delta layer, up
to a layer limit; other batches are merged with the existing deltas. Merged deltas are compacted
into the base once they exceed an eighth of the table's capacity. No step shuffles the base rows of
unaffected keys. The bucket count is recomputed only when the cumulative compacted changes exceed
the full capacity. Key comparisons are null-safe.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadweave.operators.joins import is_within_broadcast_limit, lookup_join
from leadweave.operators.rows import literal_rows, union_by_name
from leadweave.operators.sieve import split_by_bloom_filter
from leadweave.session import run_concurrently
from leadweave.sources.scratch import Scratch
from leadweave.sources.warehouse import Transaction, Snapshot

_FEWEST_BUCKETS = 32
_MAX_LAYERS = 8
# Minimum average rows per bucket for an additional delta layer, to avoid small files.
_FEWEST_LAYER_ROWS = 100


@dataclass(frozen=True)
class _BucketedTable(ABC):
    name: str
    keys: Sequence[str]
    bucket_rows: int = field(default=1_000_000, kw_only=True)

    def exists(self, snapshot: Snapshot) -> bool:
        """Return whether the table has been created."""
        return self.name in snapshot.layouts

    def create(
        self, txn: Transaction, rows: DataFrame, size: int | None = None
    ) -> None:
        """Write ``rows`` as the full table. An estimated ``size`` avoids materializing them for a count."""
        if size is not None:
            self._settle(txn, rows, size)
            return
        with Scratch(txn.spark) as scratch:
            materialized = scratch.keep(rows)
            self._settle(txn, materialized, materialized.count())

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current rows, with all deltas applied."""
        if not self._layers(snapshot):
            return snapshot[self._settled]
        return union_by_name(self._revise(snapshot))

    def read_keys(self, snapshot: Snapshot, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_keys``."""
        return self._fetch(snapshot, lookup_keys, is_exact=True)

    def read_around(self, snapshot: Snapshot, lookup_keys: DataFrame) -> DataFrame:
        """Like :meth:`read_keys`, but saves a shuffle and may also return all rows of some other keys."""
        return self._fetch(snapshot, lookup_keys, is_exact=False)

    @abstractmethod
    def _resolve(self, rows: DataFrame) -> DataFrame:
        """Resolve layers combined by :func:`_union_with_age` into the current rows."""

    def _resolve_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Apply :meth:`_resolve` to the given distinct keys only."""
        return self._resolve(self._among(rows, keys))

    def _merge(self, changes: DataFrame) -> DataFrame:
        """Merge delta layers combined by :func:`_union_with_age` into one equivalent layer."""
        return self._resolve(changes)

    def _fetch(
        self, snapshot: Snapshot, lookup_keys: DataFrame, is_exact: bool
    ) -> DataFrame:
        buckets = self._bucket_sizes(snapshot, lookup_keys)
        keys = lookup_keys.select(*self.keys).distinct()
        layers = self._layers(snapshot)
        can_broadcast = is_within_broadcast_limit(keys)
        rows = _union_with_age(
            [snapshot.read_parts(table, buckets) for table in (self._settled, *layers)]
        )
        if not can_broadcast:
            rows = split_by_bloom_filter(
                rows, lookup_keys, self.keys, sum(buckets.values())
            ).possible
            if is_exact and layers:
                return self._resolve_keys(rows, keys)
        if can_broadcast or is_exact:
            rows = self._among(rows, keys)
        return self._resolve(rows) if layers else rows.drop("_age")

    def _revise(self, snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
        """Return the resolved rows for keys that may have deltas, and the remaining base rows."""
        layers = [snapshot[layer] for layer in self._layers(snapshot)]
        change_count = snapshot.layouts[self.name]["changes"]
        candidates, unchanged = split_by_bloom_filter(
            snapshot[self._settled], union_by_name(layers), self.keys, change_count
        )
        return self._resolve(_union_with_age([candidates, *layers])), unchanged

    def _settle(self, txn: Transaction, rows: DataFrame, size: int) -> None:
        num_buckets = max(size // self.bucket_rows, _FEWEST_BUCKETS)
        txn.layouts[self.name] = {"buckets": num_buckets, "changes": 0}
        txn.replace_parts(self._settled, rows, self._bucket(txn))
        txn.forget(*self._layers(txn))

    def _fold(self, txn: Transaction) -> None:
        layout = txn.layouts[self.name]
        compacted_count = layout.get("folded", 0) + layout["changes"]
        if compacted_count > layout["buckets"] * self.bucket_rows:
            self.create(txn, self.read(txn))
            return
        resolved, unchanged = self._revise(txn)
        txn.replace_parts(self._settled, resolved, self._bucket(txn), unmoved=unchanged)
        txn.forget(*self._layers(txn))
        layout.update(changes=0, folded=compacted_count)

    def _change(self, txn: Transaction, new: DataFrame) -> None:
        """Write ``new`` changes as an additional delta layer, or merge them with the existing layers."""
        bucket_sizes = self._bucket_sizes(txn, new)
        if not bucket_sizes:
            return
        layout = txn.layouts[self.name]
        layers = self._layers(txn)
        batch_size = sum(bucket_sizes.values())
        layout["changes"] += batch_size
        is_large = batch_size >= _FEWEST_LAYER_ROWS * layout["buckets"]
        if not layers or (is_large and len(layers) < _MAX_LAYERS):
            txn.replace_parts(self._layer(len(layers)), new, self._bucket(txn))
            return

        oldest_layer, *newer_layers = layers
        buckets = (
            set(map(str, range(layout["buckets"]))) if newer_layers else bucket_sizes
        )
        existing_deltas = [txn.read_parts(layer, buckets) for layer in layers]
        merged = self._merge(_union_with_age([*existing_deltas, new]))
        txn.replace_parts(oldest_layer, merged, self._bucket(txn), buckets)
        txn.forget(*newer_layers)
        # Compaction avoids repeatedly rewriting earlier deltas, which only happens when merging.
        if 8 * layout["changes"] > layout["buckets"] * self.bucket_rows:
            self._fold(txn)

    @property
    def _settled(self) -> str:
        return f"{self.name}_settled"

    def _layer(self, index: int) -> str:
        return f"{self.name}_changes_{index}" if index else f"{self.name}_changes"

    def _layers(self, snapshot: Snapshot) -> list[str]:
        return [
            layer for layer in map(self._layer, range(_MAX_LAYERS)) if layer in snapshot
        ]

    def _bucket(self, snapshot: Snapshot) -> Column:
        num_buckets = snapshot.layouts[self.name]["buckets"]
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets)).cast("string")

    def _bucket_sizes(self, snapshot: Snapshot, rows: DataFrame) -> dict[str, int]:
        return dict(rows.groupBy(self._bucket(snapshot)).count().collect())

    def _among(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return lookup_join(rows, keys, self.keys, "semi", nulls_match=True)


def _union_with_age(layers: Sequence[DataFrame]) -> DataFrame:
    """Union layers ordered oldest first, adding an ``_age`` column that is 0 for the newest."""
    return union_by_name(
        df.withColumn("_age", F.lit(len(layers) - n)) for n, df in enumerate(layers, 1)
    )


class KeyedTable(_BucketedTable):
    """A table that supports upserts and deletes by key."""

    def replace_keys(
        self,
        txn: Transaction,
        scratch: Scratch,
        affected_keys: DataFrame,
        rows: DataFrame,
    ) -> DataFrame:
        """Replace all rows for ``affected_keys`` with ``rows``, and return the materialized new rows."""
        tombstones = (
            affected_keys.select(*self.keys)
            .distinct()
            .withColumn("_replaced", F.lit(True))
        )
        delta = scratch.keep(union_by_name([rows, tombstones]))
        self._change(txn, delta)
        return _drop_tombstones(delta)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        tombstones = (
            rows.filter("_replaced")
            .groupBy(*self.keys)
            .agg(F.min("_age").alias("_newest"))
        )
        data_rows = _drop_tombstones(rows)
        older_rows = lookup_join(
            data_rows.filter("_age > 0"), tombstones, self.keys, nulls_match=True
        )
        return union_by_name(
            [
                _drop_superseded_rows(older_rows),
                data_rows.filter("_age = 0").drop("_age"),
            ]
        )

    def _resolve_keys(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Resolve ``keys``, using one join to both filter rows and look up each key's latest tombstone."""
        by_key = union_by_name([rows.filter("_replaced"), keys]).groupBy(*self.keys)
        is_requested = F.bool_or(F.isnull("_age")).alias("_is_wanted")
        key_status = by_key.agg(F.min("_age").alias("_newest"), is_requested)
        requested_keys = key_status.filter("_is_wanted").drop("_is_wanted")
        return _drop_superseded_rows(
            lookup_join(
                _drop_tombstones(rows),
                requested_keys,
                self.keys,
                "inner",
                nulls_match=True,
            )
        )

    def _merge(self, changes: DataFrame) -> DataFrame:
        tombstones = (
            changes.filter("_replaced").select(*self.keys, "_replaced").distinct()
        )
        return union_by_name([self._resolve(changes), tombstones])


def _drop_superseded_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("_newest IS NULL OR _age <= _newest").drop("_age", "_newest")


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(F.isnull("_replaced")).drop("_replaced")


def net(*entries: DataFrame) -> DataFrame:
    """Sum the signed ``count`` of otherwise identical rows, and drop those that sum to zero."""
    rows = union_by_name(entries)
    grouped = rows.groupBy(*[name for name in rows.columns if name != "count"])
    return grouped.agg(F.sum("count").alias("count")).filter(F.col("count") != 0)


def negate_counts(entries: DataFrame) -> DataFrame:
    """Negate ``count`` to produce retractions of the given entries."""
    return entries.withColumn("count", -F.col("count"))


@dataclass(frozen=True)
class AggregateTable(_BucketedTable):
    """An append-only table that starts empty and aggregates its entries incrementally.

    ``combine`` reduces entries to rows of the same ``schema``, regardless of how they are batched.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame] = net

    def create(
        self, txn: Transaction, rows: DataFrame, size: int | None = None
    ) -> None:
        """Create the table from pre-aggregated entries."""
        super().create(txn, union_by_name([self._nothing(txn), rows]), size)

    def create_beside(
        self,
        txn: Transaction,
        source_table: KeyedTable,
        source_rows: DataFrame,
        other_rows: DataFrame,
    ) -> None:
        """Create the table co-partitioned with ``source_table``, so ``source_rows`` need no shuffle.

        Both tables must have the same keys, and the union of both DataFrames must be pre-aggregated.
        """
        source_rows, other_rows = (
            union_by_name([self._nothing(txn), df]) for df in (source_rows, other_rows)
        )
        txn.layouts[self.name] = {
            "buckets": txn.layouts[source_table.name]["buckets"],
            "changes": 0,
        }
        txn.replace_parts(
            self._settled, other_rows, self._bucket(txn), unmoved=source_rows
        )

    def add(self, txn: Transaction, entries: DataFrame) -> None:
        """Append entries that are already materialized and pre-aggregated."""
        entries = union_by_name([self._nothing(txn), entries])
        if self.exists(txn):
            self._change(txn, entries)
        else:
            self._settle(txn, entries, entries.count())

    def _fetch(
        self, snapshot: Snapshot, lookup_keys: DataFrame, is_exact: bool
    ) -> DataFrame:
        if not self.exists(snapshot):
            return self._nothing(snapshot)
        return super()._fetch(snapshot, lookup_keys, is_exact)

    def _resolve(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows.drop("_age"))

    def _nothing(self, snapshot: Snapshot) -> DataFrame:
        return literal_rows(snapshot.spark, [], self.schema).limit(0)


def create_aggregate_tables(
    txn: Transaction, *table_specs: tuple[AggregateTable, DataFrame, int]
) -> None:
    """Run :meth:`AggregateTable.create` for several tables concurrently."""
    run_concurrently(
        txn.spark, [partial(table.create, txn, *args) for table, *args in table_specs]
    )


def append_to_aggregate_tables(
    txn: Transaction, *updates: tuple[AggregateTable, DataFrame]
) -> None:
    """Run :meth:`AggregateTable.add` for several tables concurrently."""
    run_concurrently(
        txn.spark, [partial(table.add, txn, rows) for table, rows in updates]
    )
