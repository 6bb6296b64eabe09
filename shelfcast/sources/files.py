"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

import copy
import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a local disk. For metadata only, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        """Return the location of `name` under this path."""
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, for use with other libraries."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the fully qualified path in the form that Spark expects."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def entries(self) -> list[str]:
        """List the entry names in this directory, or return `[]` if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def matching(self, pattern: str) -> list[str]:
        """List the entry names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern, without fetching their names."""
        return len(self._glob(pattern))

    def _glob(self, pattern: str):
        return self._system.globStatus(self._path.suffix(f"/{pattern}"))

    def read_json(self) -> dict | None:
        """Parse the file as JSON. Return None if it is missing or a failed writer left it empty."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            content = bytes(stream.readAllBytes())
        finally:
            stream.close()
        return json.loads(content) if content else None

    def write_json(self, content: dict | None) -> None:
        self.write_bytes(json.dumps(content).encode())

    def publish_json(self, content: dict) -> bool:
        """Atomically create a JSON file. Return False if it already exists."""
        temp_file = copy.copy(self)
        temp_file._path = self._path.suffix(f".{uuid.uuid4().hex}")
        temp_file.write_json(content)
        return temp_file.publish_as(self)

    def publish_as(self, target: "Location") -> bool:
        """Rename a completed file to `target`. Return False without overwriting if that exists."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_if_absent(self) -> bool:
        """Create an empty file if none exists, and return whether this call created it."""
        try:
            self._system.create(self._path, False).close()
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def modified_at(self) -> float | None:
        """Return the modification time in epoch seconds, or None if the file does not exist."""
        if not self.exists():
            return None
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def touch(self, epoch_seconds: float) -> None:
        self._system.setTimes(self._path, int(epoch_seconds * 1000), -1)

    def remove(self) -> None:
        """Delete a file or directory recursively. Only use on paths the caller has just created."""
        self._system.delete(self._path, True)
