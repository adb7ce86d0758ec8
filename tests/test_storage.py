"""Test input schema validation, scratch storage and warehouse transactions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadweave.sources import warehouse as storage
from leadweave.sources.jobs import compact_table, list_tables
from leadweave.sources.scratch import Scratch, shared_folder
from leadweave.sources.tables import SchemaMismatch, read_table
from tests.support import rows_of


def test_read_table_rejects_schema_mismatch(spark, tmp_path):
    spark.range(1).selectExpr("'7' AS lead_id").write.parquet(
        f"{tmp_path}/leads.parquet"
    )
    error_pattern = "lead_id should be bigint but is string; email .* missing"
    with pytest.raises(SchemaMismatch, match=error_pattern):
        read_table(spark, str(tmp_path), "leads")


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "someone else's").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with Scratch(session) as scratch:
        df = scratch.keep(session.range(3))
        assert all(
            tmp_path in Path(urlparse(file).path).parents for file in df.inputFiles()
        )
        assert df.count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_commit_is_atomic_with_snapshot_isolation(spark, warehouse):
    warehouse.store(one=spark.range(1), other=spark.range(1))
    before = warehouse.snapshot()
    txn = warehouse.draft()
    txn.replace(one=spark.range(5))
    txn.append("other", spark.range(2))
    assert [warehouse.snapshot()[name].count() for name in ("one", "other")] == [1, 1]

    txn.commit("second")
    after = warehouse.snapshot()
    assert (after.label, after["one"].count(), after["other"].count()) == (
        "second",
        5,
        3,
    )
    assert before["one"].count() == 1
    assert spark.read.parquet(*after.folders("other")).count() == 3


def test_failed_write_leaves_tables_unchanged(spark, warehouse):
    warehouse.store(one=spark.range(1))
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        warehouse.store(one=spark.range(5), other=failing_df)
    assert warehouse.snapshot()["one"].count() == 1
    assert "other" not in warehouse.snapshot()


def test_commit_from_stale_snapshot_is_rejected(spark, warehouse):
    stale_txn = warehouse.draft()
    warehouse.store(one=spark.range(1))
    with pytest.raises(FileExistsError):
        stale_txn.commit()
    assert "one" in warehouse.snapshot()


def test_partitions_are_overwritten_and_dropped_independently(spark, warehouse):
    partition_key = F.floor(F.col("id") / 10).cast("string")
    txn = warehouse.draft()
    txn.replace_parts("numbers", spark.range(0, 30, 10), partition_key, ["0", "1", "2"])
    unchanged_folders = [
        folder for folder in txn.folders("numbers") if folder.endswith("=0")
    ]
    txn.replace_parts("numbers", spark.range(5, 20, 10), partition_key, ["1", "2"])
    assert rows_of(txn["numbers"]) == [(0,), (15,)]
    txn.compact("numbers")
    assert txn.folders("numbers")[:1] == unchanged_folders


def test_partition_overwrite_rejects_unpartitioned_table(spark, warehouse):
    warehouse.store(numbers=spark.range(3))
    with pytest.raises(ValueError, match="not stored in parts"):
        warehouse.draft().replace_parts("numbers", spark.range(3), F.lit("0"), ["0"])


def test_compaction_preserves_rows_and_stream_progress(spark, warehouse):
    txn = warehouse.draft()
    txn.append("numbers", spark.range(1))
    txn.append("numbers", spark.range(2))
    txn.last_batches["numbers"] = 7
    txn.commit()
    assert rows_of(compact_table(spark, warehouse.root, "numbers")) == [
        (0,),
        (0,),
        (1,),
    ]
    assert rows_of(list_tables(spark, warehouse.root), "table_name") == [("numbers",)]
    assert warehouse.snapshot().last_batches == {"numbers": 7}


def test_appends_use_tiered_compaction_and_start_from_latest_commit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "_FOLDERS_PER_TIER", 3)
    for version in range(11):
        txn = warehouse.draft()
        assert txn.version == version
        txn.append("numbers", spark.range(version, version + 1, numPartitions=1))
        txn.commit()
    assert len(warehouse.snapshot().folders("numbers")) == 3
    assert rows_of(warehouse.snapshot()["numbers"]) == list(zip(range(11)))
