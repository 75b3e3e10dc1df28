"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_CHECKSUM_FILE_SYSTEM = "org.apache.hadoop.fs.ChecksumFileSystem"

# Directories created by this run. The library never deletes any other directory.
_OWN_FOLDERS: set[str] = set()


def task_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI or absolute local path with PyArrow, as Python tasks have no Hadoop client."""
    uri = f"file:{path}" if path.startswith("/") else path.replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(quote(uri, safe=":/@"))


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically for every reader."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def age_seconds(self) -> float:
        return (
            time.time()
            - self._fs.getFileStatus(self._path).getModificationTime() / 1000
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def subfolder_names(self) -> list[str]:
        children = self._fs.listStatus(self._path)
        return sorted(
            child.getPath().getName() for child in children if child.isDirectory()
        )

    def glob(self, pattern: str) -> Iterator[str]:
        """Return the matching qualified paths under this directory, in descending order."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return (match.getPath().toString() for match in reversed(matches))

    def names_descending(self, pattern: str) -> Iterator[str]:
        return map(posixpath.basename, self.glob(pattern))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def starts_with(self, prefix: bytes) -> bool:
        """Check the file's leading bytes, bypassing local checksums. Return False if unreadable."""
        is_checksum_fs = is_instance_of(
            self.spark.sparkContext._gateway, self._fs, _CHECKSUM_FILE_SYSTEM
        )
        filesystem = self._fs.getRawFileSystem() if is_checksum_fs else self._fs
        try:
            with closing(filesystem.open(self._path)) as stream:
                return bytes(stream.readNBytes(len(prefix))) == prefix
        except Py4JJavaError:
            return False

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically; raise FileExistsError if it already exists."""
        parent_dir = Location(self.spark, posixpath.dirname(self.qualified()))
        temp_file = parent_dir / f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self)

    def remember(self, text: str) -> str:
        """Write `text` if this file does not exist, and return the file's contents."""
        if self.exists():
            return self.read_text()
        self.create_text(text)
        return text

    def rename(self, target: Location) -> None:
        """Rename without overwriting; raise FileExistsError if the target exists."""
        if not target.exists() and self._fs.rename(self._path, target._path):
            return
        if target.exists():
            raise FileExistsError(target.path)
        raise OSError(f"could not rename {self.path} to {target.path}")

    def own_subfolder(self, prefix: str) -> str:
        """Register a unique subdirectory for this run to create, and return its qualified path."""
        path = (self / f"{prefix}-{uuid.uuid4().hex}").qualified()
        _OWN_FOLDERS.add(path)
        return path

    def remove_if_own(self) -> bool:
        """Delete this directory if `own_subfolder` registered it; return whether it was deleted."""
        if self.path not in _OWN_FOLDERS:
            return False
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
        _OWN_FOLDERS.discard(self.path)
        return True


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted on application exit or earlier on request."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, Location(spark, parent).own_subfolder(prefix))
        self.make_folder()
        self._fs.deleteOnExit(self._path)
