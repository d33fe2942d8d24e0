"""Lightweight file operations on any Hadoop-compatible file system."""

import json
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name(prefix: str) -> str:
    """Append a random UUID to `prefix` to avoid name collisions between runs."""
    return f"{prefix}-{uuid4().hex}"


@dataclass(frozen=True)
class SharedPath:
    """A file or directory path accessible to all executors."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> Any:
        """The Hadoop `Path` for this URI."""
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def files(self) -> Any:
        """The Hadoop `FileSystem` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> "SharedPath":
        """Return the fully qualified path, suitable for storing in metadata."""
        return SharedPath(
            self.spark, self.files.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.files.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        return sorted(
            status.getPath().getName()
            for status in self.files.listStatus(self.hadoop_path)
        )

    def move_to(self, target: "SharedPath") -> None:
        """Move to `target` in a single rename. Raise `FileExistsError` rather than overwrite it."""
        self.files.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.files.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(target.uri)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self.files.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file. The path must not already exist."""
        stream = self.files.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_json(self, content: Any) -> None:
        """Write a small JSON file atomically via a temporary file. The path must not already exist."""
        temp_path = SharedPath(self.spark, generate_unique_name(f"{self.uri}.draft"))
        temp_path.write_bytes(json.dumps(content).encode())
        temp_path.move_to(self)


class ScratchFolder:
    """A new temporary directory, deleted on exit at the latest. This is the only kind of directory we ever delete."""

    def __init__(self, parent: SharedPath):
        self.path = parent / generate_unique_name("scratch")
        self.path.files.mkdirs(self.path.hadoop_path)
        self.path.files.deleteOnExit(self.path.hadoop_path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self.path.files.delete(self.path.hadoop_path, True)
        self.path.files.cancelDeleteOnExit(self.path.hadoop_path)
