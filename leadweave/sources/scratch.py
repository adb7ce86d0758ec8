"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadweave.session import run_concurrently
from leadweave.sources.files import ManagedTempFolder

# Emails and ids make up most of every table, and Snappy compresses them poorly.
COMPRESSION = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_temp_folder().name


def temporary_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    return ManagedTempFolder(spark, shared_folder(spark)).path


class Scratch:
    """Storage for intermediate tables, deleted when the ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedTempFolder(spark, shared_folder(spark))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage."""
        path = f"{self._folder.path}/{uuid4().hex}"
        df.write.parquet(path, compression=COMPRESSION)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize independent DataFrames concurrently with :meth:`keep`."""
        return run_concurrently(self._spark, [partial(self.keep, df) for df in dfs])


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to scratch storage that stays readable until the application exits."""
    return Scratch(df.sparkSession).keep(df)


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="leadweave-", ignore_cleanup_errors=True)
