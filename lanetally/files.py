"""Directory listing and small-file I/O on any file system that Spark is configured for."""

import re
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the Hadoop FileSystem API, on HDFS or an object store alike."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        # Use the fully qualified name: with chained access, Py4J first tries each package as a class.
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers unaware of Hadoop's default file system."""
        return (
            self._fs.makeQualified(self._child("")).toUri().toASCIIString().rstrip("/")
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entries under ``name``, excluding marker and in-progress files."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )
        return sorted(
            entry
            for entry in entries
            if "=" in entry or not entry.startswith(("_", "."))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted entries in this directory that match the glob ``pattern``."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
        )
        return sorted(status.getPath().getName() for status in statuses or ())

    def create(self) -> None:
        self._fs.mkdirs(self._child(""))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        staging_path = self._child(f"_{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(
            staging_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def publish_folder(self, staging_name: str, name: str) -> None:
        """Rename the directory ``staging_name`` to ``name``, failing if the target exists."""
        renamed = not self.exists(name) and self._fs.rename(
            self._child(staging_name), self._child(name)
        )
        # If a concurrent writer creates the target first, rename moves the staging directory into it.
        if not renamed or self.exists(f"{name}/{staging_name}"):
            raise FileExistsError(f"{self.path}/{name}")

    def make_temporary(self, prefix: str, until: ExitStack | None = None) -> str:
        """Create a temporary subdirectory that is deleted when ``until`` closes or the
        application exits, whichever comes first."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        if until:
            until.callback(self._fs.delete, self._child(name), True)
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
