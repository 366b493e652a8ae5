"""File and folder utilities for the Spark session's configured file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A folder accessed through the Hadoop FileSystem API. Intended for metadata, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename or move a file or subfolder within this folder."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri}")

    def expire_on_exit(self) -> None:
        """Delete the folder when the application exits. Use only for scratch folders created by this run."""
        self._files.deleteOnExit(self._path)

    def _child(self, name: str):
        return self._new_path(self._path, name)
