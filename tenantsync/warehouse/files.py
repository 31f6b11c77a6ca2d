"""Directory listing and small-file I/O through the Hadoop FileSystem that Spark uses for a path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def holds(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        directory = self._at(name)
        if not self._system.exists(directory):
            return []
        statuses = self._system.listStatus(directory)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def measure(self, name: str) -> tuple[int, int]:
        """Return a subdirectory's file count and total size in bytes."""
        summary = self._system.getContentSummary(self._at(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        target = self._at(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            raise FileExistsError(
                f"Could not create {self.path}/{new_name}; is another writer at work?"
            )
