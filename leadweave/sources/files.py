"""Small-file I/O on any file system Spark is configured for: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._path) or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path)

    def read(self) -> str:
        """Return the file's contents as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedTempFolder(HadoopPath):
    """A uniquely named temporary folder, deleted on process exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
