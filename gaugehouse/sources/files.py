"""Utilities for small metadata files, using the same file system that Spark resolves for the path."""

import json
import threading
import uuid
from collections.abc import Iterable
from typing import Any, Self

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. A local file system overwrites it, so guard the rename with a lock.
_naming_lock = threading.Lock()


def get_total_file_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size in bytes of the files at `uris`, in the format returned by `DataFrame.inputFiles`."""
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri_cls = getattr(spark._jvm, "java.net.URI")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    paths = (path_cls(uri_cls(uri)) for uri in uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class Folder:
    """A directory on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str) -> Any:
        return self._path_of(f"{self.path}/{name}")

    def _relative(self, status: Any) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path_of(self.path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [
            self._relative(status)
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path that matches a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._child(pattern))
        return self._relative(matches[len(matches) - 1]) if matches else None

    def move(self, name: str, destination: Self) -> None:
        """Move a file or subdirectory to another directory on the same file system."""
        if not self._files.rename(self._child(name), destination._child(name)):
            raise OSError(f"Could not move {self.path}/{name} to {destination.path}.")

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a single-line JSON file. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(f"{json.dumps(content)}\n".encode())
        finally:
            stream.close()
        with _naming_lock:
            if self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise (FileExistsError if self._files.exists(target_path) else OSError)(
                    f"{self.path}/{name}"
                )
