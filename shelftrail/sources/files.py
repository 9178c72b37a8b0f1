"""Small-file utilities for any file system Spark supports: HDFS, object stores or local disk."""

import re
import uuid
from collections.abc import Iterator
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# File names that Spark's file sources ignore, as a path regex and as a glob.
HIDDEN_NAME_PATTERN = re.compile(r"(/(?!\.\.?\Z)[_.][^/]*|\._COPYING_)\Z")
HIDDEN_GLOB = "{[_.]*,*._COPYING_}"


def literal_path(path: str) -> str:
    """Escape glob characters in `path` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        hadoop_path = self._as_path(location)
        self._file_system = hadoop_path.getFileSystem(self._settings)
        self._path = self._file_system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._path.toString()

    def resolve(self, path: str) -> str:
        """Return the full URI of `path`, resolving relative paths against this folder."""
        return self._as_path(self._path, path).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the named entry exists, or the folder itself if no name is given."""
        return self._file_system.exists(self._as_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of this folder's files and subfolders, without recursing."""
        if not self.exists():
            return []
        return sorted(
            s.getPath().getName() for s in self._file_system.listStatus(self._path)
        )

    def last_name(self, glob: str) -> str | None:
        """Return the last sorted name matching `glob`, without fetching the others from the JVM."""
        matches = self._file_system.globStatus(
            self._as_path(literal_path(self.uri), glob)
        )
        return matches[-1].getPath().getName() if matches else None

    def hidden_files(self) -> Iterator[tuple[str, int, int]]:
        """Yield the path, size and modification time of each file that Spark ignores as hidden.

        The location may also be a single file. Only hidden entries are fetched from the JVM.
        """
        if HIDDEN_NAME_PATTERN.search(self.uri):
            if not self.exists():
                raise LookupError(f"there is no {self.uri}")
            yield from self._files(self._file_system.getFileStatus(self._path))
        elif self._file_system.isDirectory(self._path):
            for prefix in (
                f"{literal_path(self.uri)}/{'*/' * depth}" for depth in count()
            ):
                if not self._file_system.globStatus(self._as_path(f"{prefix}*")):
                    return
                for status in self._file_system.globStatus(
                    self._as_path(prefix + HIDDEN_GLOB)
                ):
                    yield from self._files(status)

    def copy_in(self, source: str, name: str) -> None:
        """Copy a file from any file system into this folder. The destination must not exist."""
        src_path = self._as_path(source)
        dst_path = self._as_path(self._path, name)
        src_fs = src_path.getFileSystem(self._settings)
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            src_fs, src_path, self._file_system, dst_path, False, False, self._settings
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._as_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Encode `text` as UTF-8 and write it with `create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. The file must not already exist."""
        temp_path = self._as_path(self._path, f".draft-{uuid.uuid4().hex}")
        dst_path = self._as_path(self._path, name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(dst_path) or not self._file_system.rename(
            temp_path, dst_path
        ):
            raise FileExistsError(dst_path.toString())

    def _files(self, status: JavaObject) -> Iterator[tuple[str, int, int]]:
        if status.isDirectory():
            for child in self._file_system.listStatus(status.getPath()):
                yield from self._files(child)
        else:
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()
