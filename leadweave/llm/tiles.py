"""Tile pairwise comparisons within a group, so task size is bounded regardless of group size."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from leadweave.operators.joins import lookup_join
from leadweave.sources.scratch import Scratch

NO_PARTY = 0


def group_by_block_pairs(
    df: DataFrame, group_col: str, key_col: str, weight: Column, scratch: Scratch
) -> GroupedData:
    """Replicate rows into tiles so that each pair sharing ``group_col`` is compared exactly once.

    Each group is hash-partitioned on ``key_col`` into blocks whose ``weight`` sums to about 1. A
    tile holds one block, with ``side`` 0, or two, with sides -1 and 1; rows are paired if their
    sides sum to 0. Rows with the same positive ``party`` need no comparison and are never paired,
    so a party of any size is replicated only once per block outside that party.
    """
    layouts_df = scratch.keep(
        df.groupBy(group_col, "party")
        .agg(F.ceil(F.sum(weight)).alias("blocks"))
        .groupBy(group_col)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("party", "blocks"))).alias(
                "_layout"
            ),
            F.bool_or((F.col("party") != NO_PARTY) | (F.col("blocks") > 1)).alias(
                "is_crowded"
            ),
        )
        .filter("is_crowded")
        .select(group_col, "_layout")
    )

    def get_first_block_id(party: Column) -> Column:
        return F.shiftleft(party.cast("bigint"), 32)

    def get_block_ids(party: Column, count: Column) -> Column:
        return F.sequence(
            get_first_block_id(party), get_first_block_id(party) + count - 1
        )

    row_party = F.col("party")
    block_count = F.coalesce(F.col("_layout")[row_party], F.lit(1))
    row_block = get_first_block_id(row_party) + F.pmod(F.xxhash64(key_col), block_count)
    paired_layout = F.map_filter(
        "_layout", lambda party, _: (party != row_party) | (party == NO_PARTY)
    )
    paired_blocks = F.coalesce(
        F.flatten(F.map_values(F.transform_values(paired_layout, get_block_ids))),
        F.array(row_block),
    )
    return (
        lookup_join(df, layouts_df, [group_col])
        .select(
            *df.columns,
            row_block.alias("_own"),
            F.explode(paired_blocks).alias("_other"),
        )
        .select(
            *df.columns,
            F.signum(F.col("_own") - F.col("_other")).cast("int").alias("side"),
            F.least("_own", "_other").alias("_low"),
            F.greatest("_own", "_other").alias("_high"),
        )
        .groupBy(group_col, "_low", "_high")
    )
