"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(self._to_path(path))
        self.uri: str = self._root.toString()

    def resolve(self, name: str) -> str:
        """Resolve ``name`` to a full URI under this directory. Full URIs are returned unchanged."""
        return name if ":/" in name else f"{self.uri}/{name}"

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._root)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically by renaming a temp file. Return False if it exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def new_scratch(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"scratch-{uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return self.resolve(name)

    def remove_if_scratch(self) -> None:
        """Delete the directory now if :meth:`new_scratch` created it in this application."""
        if self._files.cancelDeleteOnExit(self._root):
            self._files.delete(self._root, True)

    def _child(self, name: str):
        return self._to_path(self._root, name)
