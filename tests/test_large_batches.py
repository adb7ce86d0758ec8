"""Tests that the code paths for large batches and skewed email keys do not change results."""

import pytest

from leadweave.incremental import cohorts, jobs, keyed, marts, timelines
from leadweave.incremental.keyed import KeyedTable, AggregateTable
from leadweave.plain_sql import plain_sql
from leadweave.sources.scratch import Scratch
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    rows_of,
    write_tables,
)


def test_large_batches_do_not_rewrite_existing_files_until_compaction(
    spark, configure, warehouse, monkeypatch
):
    def to_df(keys, count):
        return make_df(spark, "id long, count long", [(key, count) for key in keys])

    def get_folders():
        return {folder for name in txn for folder in txn.folders(name)}

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(keyed, "_FEWEST_BUCKETS", 2)
    keyed_table = KeyedTable("things", ["id"])
    aggregate_table = AggregateTable("counts", ["id"], "id bigint, count bigint")
    txn, values = warehouse.draft(), dict.fromkeys([None, *range(600)], 1)
    sums = dict(values)
    for table in (keyed_table, aggregate_table):
        table.create(txn, to_df(values, 1), len(values))

    batches = [
        ([None, *range(300)], 2),
        (range(200, 700), -1),
        ([None, 250, 251, 651], 5),
    ]
    for keys, count in batches:
        before = get_folders()
        upsert_keys = [key for key in keys if key not in (7, 252 + count)]
        keyed_table.replace_keys(
            txn, Scratch(spark), to_df(keys, 0), to_df(upsert_keys, count)
        )
        aggregate_table.add(txn, to_df(keys, count))
        assert (before <= get_folders()) == (len(keys) > 200)

        values = {key: value for key, value in values.items() if key not in keys}
        values |= dict.fromkeys(upsert_keys, count)
        sums |= {key: sums.get(key, 0) + count for key in keys}
        lookup_keys = [None, 7, 251, 254, 400]
        for table, expected in ((keyed_table, values), (aggregate_table, sums)):
            expected_rows = [row for row in expected.items() if row[1]]
            assert_same_rows(table.read(txn).collect(), expected_rows)
            actual = table.read_keys(txn, to_df(lookup_keys, 0)).collect()
            assert_same_rows(
                actual, [row for row in expected_rows if row[0] in lookup_keys]
            )


def test_only_skewed_emails_have_overflow_leads(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    leads = spark.range(1_200).selectExpr(
        "id AS lead_id",
        "IF(id < 2, 'ada@example.com', 'desk@example.com') AS email_normalized",
        "DATE '2024-01-10' AS day",
        "1L AS count",
    )
    timeline, overflow = timelines.build_initial_timelines(Scratch(spark), leads)
    assert rows_of(timeline, "lead_id", "count") == [(0, 1), (1, 1), (1_199, 1)]
    assert rows_of(overflow, "lead_id", "count") == [(n, 1) for n in range(2, 1_199)]

    retractions = keyed.negate_counts(leads.filter("lead_id IN (1, 5, 1199)"))
    updates = timelines.compute_timeline_updates(
        Scratch(spark), retractions, timeline, overflow
    )
    assert [rows_of(df, "lead_id", "count") for df in updates] == [
        [(1, -1), (1_198, 1), (1_199, -1)],
        [(5, -1), (1_198, -1)],
    ]


@pytest.mark.parametrize("lacks_a_tally", [False, True])
def test_layered_batches_with_skewed_emails_match_full_rebuild(
    spark, configure, warehouse, odd_rows, odd_dir, tmp_path, monkeypatch, lacks_a_tally
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(keyed, "_FEWEST_BUCKETS", 2)
    monkeypatch.setattr(keyed, "_FEWEST_LAYER_ROWS", 1)
    monkeypatch.setattr(timelines, "CROWDED", 4)
    partial_feeds = {
        name: odd_rows[name][::2] for name in ("lead_feed", "conversion_feed")
    }
    jobs.refresh_monthly_kpi(
        spark, write_tables(tmp_path, **odd_rows | partial_feeds), warehouse.root
    )
    if lacks_a_tally:
        txn = warehouse.draft()
        del txn.layouts[cohorts.CREDITS.name]
        txn.commit()

    jobs.refresh_monthly_kpi(spark, odd_dir, warehouse.root)
    mart = warehouse.snapshot()[marts.MONTHLY_MART]
    assert_matches_sql(mart, plain_sql("current_monthly_kpi"), odd_dir)
