"""Read and write binary files on shared storage from Spark tasks, using Arrow's file systems.

Spark has no writer for arbitrary binary formats. Arrow supports mounted directories, HDFS, S3, GCS
and Azure, using the executors' own credentials.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default scheme and working directory, for use in tasks."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, given a path from :func:`qualify_path`."""
    fs, file_path = _resolve(path)
    return fs.open_input_file(file_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success, so a failed task never leaves ``path`` partial."""
    fs, file_path = _resolve(path)
    parent_dir = file_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid4().hex}.tmp"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, file_path)


def _resolve(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe=":/@"))
