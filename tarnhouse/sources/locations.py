"""Path utilities for any file system Spark is configured for. Handles paths and small metadata files, not row data."""

from __future__ import annotations

import copy
import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through Spark's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(self._path.suffix(f"/{name}"))

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self._path.getParent())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def count(self, pattern: str) -> int:
        """Count the entries under this directory that match a glob pattern."""
        return len(self._matches(pattern))

    def glob(self, pattern: str) -> list[Location]:
        """List the entries under this directory that match a glob pattern, sorted by name."""
        return [self._at(status.getPath()) for status in self._matches(pattern)]

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            temp_file.publish_as(self)
        except FileExistsError:
            self._files.delete(temp_file._path, False)
            raise

    def publish_as(self, target: Location) -> None:
        """Rename a fully written file or directory to `target`. An existing target is never overwritten."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or ()

    def _at(self, hadoop_path) -> Location:
        location = copy.copy(self)
        location._path, location.path = hadoop_path, hadoop_path.toString()
        return location


class Journal:
    """An append-only log, stored as a directory of small JSON entries numbered from 0."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._seen = 0

    def __len__(self) -> int:
        """Return the entry count. The directory is listed once; later calls only check for newer entries."""
        entry_count = self._seen or self.folder.count("*.json")
        while self._file(entry_count).exists():
            entry_count += 1
        self._seen = entry_count
        return entry_count

    def read(self, index: int) -> dict:
        return json.loads(self._file(index).read_text())

    def latest(self) -> dict | None:
        entry_count = len(self)
        return self.read(entry_count - 1) if entry_count else None

    def add(self, entry: dict, index: int | None = None) -> int:
        """Append an entry and return its index. Raises `FileExistsError` if `index` is already in use."""
        index = len(self) if index is None else index
        self._file(index).publish_text(json.dumps(entry))
        return index

    def _file(self, index: int) -> Location:
        return self.folder / f"{index:012d}.json"


class ScopedDirectoryManager:
    """Allocates unique directories under a parent, and can only delete the ones it allocated."""

    def __init__(self, parent: Location):
        self._parent = parent
        self._names: set[str] = set()

    def new(self) -> str:
        """Allocate and return a unique directory name."""
        name = uuid.uuid4().hex
        self._names.add(name)
        return name

    def new_temporary(self) -> Location:
        """Create a unique temporary directory that is deleted when the Spark application exits."""
        temp_dir = self._parent / self.new()
        temp_dir.create_folder()
        temp_dir._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def remove(self, name: str) -> bool:
        """Delete a directory allocated by this manager. For any other path, do nothing and return False."""
        if name not in self._names:
            return False
        target = self._parent / name
        return target._files.delete(target._path, True)
