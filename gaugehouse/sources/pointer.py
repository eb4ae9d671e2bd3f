"""Atomic replacement of output using versioned manifests.

Overwriting a path in Spark deletes the old files before the new ones exist, so a failed job loses
the data. Instead, every write goes to a new directory, and a versioned JSON manifest then records which
directories are current. Readers, including later sessions, see either the old state or the new one.
"""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from gaugehouse.sources.files import Folder

RELEASES = "_releases"


class ConcurrentPublishError(RuntimeError):
    """Raised when another job committed first. Nothing was changed, so the job is safe to retry."""


class ReleasePointer:
    """The versioned manifests under `<path>/_releases`. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, f"{path}/{RELEASES}")

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the current version and manifest, or `(0, {})` before the first commit."""
        file_name = self._folder.last_matching("[0-9]*.json")
        return (
            (int(file_name.removesuffix(".json")), self._folder.read_json(file_name))
            if file_name
            else (0, {})
        )

    def switch(self, expected_version: int, manifest: dict[str, Any]) -> None:
        """Commit `manifest` as the next version, provided that `expected_version` is still current."""
        try:
            self._folder.create_json(f"{expected_version + 1:012d}.json", manifest)
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"Another job has already published {error}."
            ) from error


class OutputFolder:
    """A directory for output that is replaced atomically, such as an export or a saved model."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = Folder(spark, path).path
        self._pointer = ReleasePointer(spark, self.path)

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with a new directory, commit it as the current version and return its path."""
        version, _ = self._pointer.latest()
        dir_name = uuid.uuid4().hex
        write_fn(f"{self.path}/{dir_name}")
        self._pointer.switch(version, {"folder": dir_name})
        return f"{self.path}/{dir_name}"

    def current(self) -> str:
        """Return the directory of the last committed write."""
        version, manifest = self._pointer.latest()
        if not version:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return f"{self.path}/{manifest['folder']}"
