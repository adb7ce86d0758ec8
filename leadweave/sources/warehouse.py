"""A warehouse of Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder makes it unreadable during the write, and loses the data on failure.
Instead, every write goes to a new folder, and a commit file written last lists the current ones::

    <root>/<table>/<unique id>/part-*.parquet
    <root>/_commits/0000000007.json

Files are never deleted, so readers of an older commit are unaffected. Each root supports one writer
at a time; a commit based on a stale snapshot is rejected. Commit files are numbered consecutively
and the latest is found by binary search, so none may be removed.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadweave.session import run_concurrently
from leadweave.sources.files import HadoopPath
from leadweave.sources.scratch import COMPRESSION, temporary_folder

_FOLDERS_PER_TIER = 32


class _TableMetadata(NamedTuple):
    schema: dict
    folders: list[str]


class Snapshot:
    """A view of the tables as of one commit. Use ``snapshot[name]`` to read a table.

    ``last_batches`` maps each stream to the id of its last committed batch.
    ``layouts`` holds the partitioning metadata of partitioned tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = self._latest_version()
        commit = (
            json.loads(self._commit_file(self.version).read()) if self.version else {}
        )
        self.label: str | None = commit.get("label")
        self.last_batches: dict[str, int] = commit.get("last_batches", {})
        self.layouts: dict[str, dict] = commit.get("layouts", {})
        self._tables = {
            name: _TableMetadata(
                entry["schema"], [f"{root}/{folder}" for folder in entry["folders"]]
            )
            for name, entry in commit.get("tables", {}).items()
        }

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._tables[name].folders)

    def read_parts(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a partitioned table without listing any other folder."""
        return self._read(
            name,
            [
                folder
                for folder in self.folders(name)
                if _partition_value(folder) in partitions
            ],
        )

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet folders, for readers that don't use this library."""
        return list(self._tables[name].folders) if name in self else []

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name].schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def _latest_version(self) -> int:
        def is_unused(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return bisect_left(range(1, upper_bound), True, key=is_unused)


class Transaction(Snapshot):
    """Pending changes to the latest commit, visible only to this transaction until committed."""

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite each named table with the given DataFrame."""
        writes = [partial(self._write, name, rows, []) for name, rows in tables.items()]
        run_concurrently(self.spark, writes)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the written rows.

        Once a tier has 32 folders, they are compacted into one folder of the next tier. This keeps
        the folder count low even when a stream appends to the table for years.
        """
        written_df = self._write(name, rows, self.folders(name))
        for tier in count():
            tier_folders = [
                folder for folder in self.folders(name) if folder.endswith(f"-{tier}")
            ]
            if len(tier_folders) < _FOLDERS_PER_TIER:
                return written_df
            other_folders = [
                folder for folder in self.folders(name) if folder not in tier_folders
            ]
            self._write(name, self._read(name, tier_folders), other_folders, tier + 1)

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        partitions: Collection[str] | None = None,
        unmoved: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` (default: all) of a table partitioned by ``partition_expr``.

        Partition values must be safe as folder names. Empty partitions are removed. ``unmoved``
        holds additional rows that were read from such partitions and so need no shuffle.
        """
        if partitions is not None and not self._is_in_parts(name):
            raise ValueError(f"{name} is not stored in parts.")
        folder = self._new_folder(name)
        partitioned_df = rows.withColumn("part", partition_expr)
        partitioned_df = partitioned_df.hint("rebalance", "part")
        if unmoved is not None:
            partitioned_df = partitioned_df.unionByName(
                unmoved.withColumn("part", partition_expr)
            )
        partitioned_df.write.partitionBy("part").parquet(
            folder, compression=COMPRESSION
        )
        files = (
            self.spark.read.schema(partitioned_df.schema).parquet(folder).inputFiles()
        )
        nonempty_partitions = sorted(
            {_partition_value(file.rpartition("/")[0]) for file in files}
        )

        def is_replaced(value: str) -> bool:
            return partitions is None or value in partitions

        retained_folders = [
            path
            for path in self.folders(name)
            if not is_replaced(_partition_value(path))
        ]
        new_folders = [
            f"{folder}/part={value}"
            for value in nonempty_partitions
            if is_replaced(value)
        ]
        self._tables[name] = _TableMetadata(
            rows.schema.jsonValue(), retained_folders + new_folders
        )

    def replace_part(self, name: str, rows: DataFrame, partition: str) -> None:
        """Overwrite one partition. All ``rows`` go to one folder, so no shuffle or sort is needed."""
        if not self._is_in_parts(name):
            raise ValueError(f"{name} is not stored in parts.")
        folder = f"{self._new_folder(name)}/part={partition}"
        rows.write.parquet(folder, compression=COMPRESSION)
        retained_folders = [
            path for path in self.folders(name) if _partition_value(path) != partition
        ]
        self._tables[name] = _TableMetadata(
            rows.schema.jsonValue(), [*retained_folders, folder]
        )

    def compact(self, name: str) -> None:
        """Compact a table into one folder. Partitioned tables are left unchanged."""
        if not self._is_in_parts(name):
            self.replace(**{name: self[name]})

    def adopt(self, source: Snapshot, names: Iterable[str]) -> None:
        """Register tables from one of this warehouse's staging areas without copying their data."""
        self._tables.update({name: source._tables[name] for name in names})

    def forget(self, *names: str) -> None:
        """Drop tables from the next commit without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def commit(self, label: str | None = None) -> None:
        """Publish all changes atomically. ``label`` identifies the run or batch that made them."""
        tables = {
            name: {
                "schema": schema,
                "folders": [f.removeprefix(f"{self.root}/") for f in folders],
            }
            for name, (schema, folders) in self._tables.items()
        }
        version = self.version + 1
        header = {
            "label": label,
            "last_batches": self.last_batches,
            "layouts": self.layouts,
        }
        self._commit_file(version).create(json.dumps({**header, "tables": tables}))
        self.version, self.label = version, label

    def _write(
        self, name: str, rows: DataFrame, retained_folders: list[str], tier: int = 0
    ) -> DataFrame:
        folder = f"{self._new_folder(name)}-{tier}"
        rows.write.parquet(folder, compression=COMPRESSION)
        self._tables[name] = _TableMetadata(
            rows.schema.jsonValue(), [*retained_folders, folder]
        )
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _is_in_parts(self, name: str) -> bool:
        return all(
            folder.rpartition("/")[2].startswith("part=")
            for folder in self.folders(name)
        )

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid4().hex}"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Warehouse:
    """Tables stored under ``root``, or by default in shared storage until the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else temporary_folder(spark)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Tables read from one snapshot are mutually consistent."""
        return Snapshot(self.spark, self.root)

    def draft(self) -> Transaction:
        """Begin a transaction."""
        return Transaction(self.spark, self.root)

    def store(self, **tables: DataFrame) -> Snapshot:
        """Overwrite the named tables in a single commit."""
        txn = self.draft()
        txn.replace(**tables)
        txn.commit()
        return txn

    def area(self, name: str) -> "Warehouse":
        """Return a staging area: a subfolder with its own commit log, hidden from readers."""
        return Warehouse(self.spark, f"{self.root}/{name}")
