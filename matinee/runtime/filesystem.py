"""Basic file operations on any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Hadoop's default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by writing and renaming a temporary file. Fails if it already exists."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: "SharedPath") -> None:
        """Rename the file. Fails if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class TemporaryFolder(SharedPath):
    """A new, uniquely named folder that is deleted on application exit. No other path is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/matinee-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
