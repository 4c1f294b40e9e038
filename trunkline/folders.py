"""Directory listing, renames and small-file I/O on any file system that Spark can write to."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _make_temp_name() -> str:
    """Generate a unique temporary name that Spark readers ignore."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A directory accessed through the Hadoop FileSystem API using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def qualified_path(self) -> str:
        """Return the fully qualified path, including its scheme, so every process resolves it the same way."""
        return self._files.makeQualified(self._root).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        directory = (
            self._hadoop_path(self._root, subfolder) if subfolder else self._root
        )
        if not self._files.exists(directory):
            return []
        statuses = self._files.listStatus(directory)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Concatenate the paths in the JVM, since a Py4J call per entry is slow for large folders.
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(self._root, name)
        ).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_name = _make_temp_name()
        stream = self._files.create(self._hadoop_path(self._root, temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(f"{self.path}/{temp_name}", name)

    def publish_folder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Populate a staging folder with ``write_fn`` and publish it atomically; fail if the target exists."""
        staging_path = f"{self.path}/{_make_temp_name()}"
        write_fn(staging_path)
        self.move_in(staging_path, name)

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` to the relative path ``name`` under this folder; fail if the target exists."""
        target = self._hadoop_path(self._root, name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        if "/" in name:
            self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(source), target):
            raise OSError(f"cannot rename {source} to {self.path}/{name}")
