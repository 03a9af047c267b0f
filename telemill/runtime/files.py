"""Path operations on Spark's configured file system (HDFS, an object store or local disk)."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm, self._methods = spark._jvm, {}
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = str(location).rstrip("/")
        self._path = self._new_path(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return self._extended(f"/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil.stat2Paths")(self._entries())
        # Fetch all paths as a single `{a,b}` string to avoid several Py4J calls per entry.
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils.toString")(
            paths
        )[1:-1]
        if not joined_paths:
            return []
        parent_dir = paths[0].getParent().toString().rstrip("/")
        return sorted(f",{joined_paths}".split(f",{parent_dir}/")[1:])

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each file in the directory."""
        return [entry.getLen() for entry in self._entries()]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write the file atomically via a temporary file. The destination must not exist."""
        temp_path = self._extended(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, destination: SharedPath) -> None:
        """Rename this path, raising `FileExistsError` if `destination` already exists."""
        if destination.exists():
            raise FileExistsError(str(destination))
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not move {self} to {destination}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths that this process named and created."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until Spark shuts down."""
        self._fs.deleteOnExit(self._path)

    def _entries(self):
        return self._fs.listStatus(self._path)

    def _java(self, static_method: str):
        if static_method not in self._methods:
            class_name, _, name = static_method.rpartition(".")
            self._methods[static_method] = getattr(getattr(self._jvm, class_name), name)
        return self._methods[static_method]

    def _extended(self, suffix: str) -> SharedPath:
        extended_path = copy.copy(self)
        extended_path._location = self._location + suffix
        extended_path._path = self._new_path(extended_path._location)
        return extended_path
