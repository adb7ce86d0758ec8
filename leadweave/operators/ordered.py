"""Ordered window functions for keys with too many rows for a single task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadweave.functions.numbers import coalesce_zero
from leadweave.operators.joins import lookup_join
from leadweave.sources.scratch import materialize


@dataclass(frozen=True)
class SplitWindow:
    """``Window.partitionBy(keys).orderBy(order)``, evaluated in balanced blocks.

    :meth:`cut` range-partitions the rows into blocks of similar size, splitting large keys as
    needed. Each function then runs within the blocks, and one summary per block carries its state
    across block boundaries. ``order`` must be unique within a key, and keys must not be null. Rows
    may be filtered out between steps.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows into blocks, materializing to keep the sampled boundaries stable."""
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn("_block", F.spark_partition_id()))

    def with_previous(self, blocks: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for the first row of a key."""
        return self._with_neighbour(blocks, name, value, step=1)

    def with_next(self, blocks: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for the last row of a key."""
        return self._with_neighbour(blocks, name, value, step=-1)

    def with_running_sum(
        self, blocks: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add the running sum of a non-null ``value`` per key, including the current row."""
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        with_carry = self._carry(
            blocks, F.sum(value), F.sum("_summary").over(preceding_blocks)
        )
        local_sum = F.sum(value).over(
            self._inside_block().rowsBetween(Window.unboundedPreceding, 0)
        )
        return with_carry.withColumn(name, local_sum + coalesce_zero("_carry")).drop(
            "_carry"
        )

    def _with_neighbour(
        self, blocks: DataFrame, name: str, value: Column, step: int
    ) -> DataFrame:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = F.struct(value.alias("value"))
        boundary_value = (F.max_by if step > 0 else F.min_by)(
            wrapped, F.struct(*self.order)
        )
        with_carry = self._carry(
            blocks, boundary_value, F.lag("_summary", step).over(self._across_blocks())
        )
        neighbour = F.coalesce(
            F.lag(wrapped, step).over(self._inside_block()), "_carry"
        )
        return with_carry.withColumn(name, neighbour["value"]).drop("_carry")

    def _carry(self, blocks: DataFrame, summary: Column, carry: Column) -> DataFrame:
        block_keys = [*self.keys, "_block"]
        carries = (
            blocks.groupBy(*block_keys)
            .agg(summary.alias("_summary"))
            .select(*block_keys, carry.alias("_carry"))
            .filter(F.col("_carry").isNotNull())
        )
        # At most one key spans each boundary, so the broadcast has fewer rows than there are blocks.
        return blocks.join(F.broadcast(carries), block_keys, "left")

    def _inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")


def exact_quantiles(rows: DataFrame, column: str, **fractions: float) -> DataFrame:
    """Return one row with the named, linearly interpolated quantiles of the non-null values.

    Spark's ``percentile`` collects all distinct values in one task. This range-partitions them
    instead, locates each required position from the block sizes, and scans only those blocks.
    """
    histogram = rows.dropna(subset=[column]).groupBy(column).count()
    blocks = SplitWindow(keys=[], order=[column]).cut(histogram)
    block_sizes = sorted(blocks.groupBy("_block").sum("count").collect())
    last_index = sum(size for _, size in block_sizes) - 1
    blocks_to_scan = set()

    def value_at(index: int) -> Column:
        for block, size in block_sizes:
            if index < size:
                blocks_to_scan.add(block)
                reaches_index = (F.col("_block") == block) & (F.col("_seen") > index)
                return F.min(F.when(reaches_index, F.col(column)))
            index -= size
        return F.lit(None).cast("double")

    quantiles = []
    for name, fraction in fractions.items():
        position = fraction * last_index
        lower = value_at(math.floor(position))
        upper = value_at(math.ceil(position))
        quantiles.append((lower + (upper - lower) * (position % 1)).alias(name))
    running_count = F.sum("count").over(Window.partitionBy("_block").orderBy(column))
    return (
        blocks.filter(F.col("_block").isin(blocks_to_scan))
        .withColumn("_seen", running_count)
        .agg(*quantiles)
    )


def exact_medians(rows: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Return the median per ``key`` as ``name``, ignoring null keys and values. Handles skew."""
    window = SplitWindow(keys=[key], order=[column])
    blocks = window.cut(rows.dropna(subset=[key, column]).groupBy(key, column).count())
    totals = blocks.groupBy(key).agg(F.sum("count").alias("_total"))
    cumulative = lookup_join(
        window.with_running_sum(blocks, "_seen", F.col("count")), totals, [key]
    )
    is_middle = (F.col("_total") / 2).between(
        F.col("_seen") - F.col("count"), F.col("_seen")
    )
    return cumulative.filter(is_middle).groupBy(key).agg(F.avg(column).alias(name))
