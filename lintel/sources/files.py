"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def get_file_status(spark: SparkSession, uri: str) -> dict:
    """Return the unescaped ``path`` and the ``modified`` time (epoch milliseconds) of the file at ``uri``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    status = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(
        hadoop_path
    )
    return {
        "path": status.getPath().toString(),
        "modified": status.getModificationTime(),
    }


class Folder:
    """A folder on local disk, HDFS or an object store. Its ``path`` is fully qualified."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._hadoop_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._at())

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the entry ``name`` in it, exists."""
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at())
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder, recursively."""
        return self._fs.getContentSummary(self._at()).getLength()

    def read_json(self, name: str) -> dict:
        """Read a JSON file written by ``write_json``."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content).encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted when the application exits.

    This is the only kind of path that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/lintel-{purpose}-{uuid.uuid4().hex}"
        )
        self.create()
        self._fs.deleteOnExit(self._at())

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._at(), True)
        self._fs.cancelDeleteOnExit(self._at())
