"""Read and write small metadata files through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. File names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._locate(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob pattern, in sorted order."""
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the last result of ``matches``, if any, without fetching the rest from the JVM."""
        statuses = self._system.globStatus(self._locate(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._locate(name)
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")

    def _locate(self, name: str):
        return self._new_path(f"{self.path}/{name}")
