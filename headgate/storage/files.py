"""Read and write small files on any file system Spark supports: local, HDFS or an object store."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory whose contents are accessed by relative path. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(location)
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._file_system.makeQualified(path).toString()

    def exists(self, name: str = ".") -> bool:
        return self._file_system.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return self._file_system.getFileStatus(self._path(name)).isFile()

    def names(self, name: str = ".") -> list[str]:
        """List the entries in directory `name` in sorted order, excluding hidden and marker files."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each file in directory `name`, excluding hidden and marker files."""
        statuses = self._file_system.listStatus(self._path(name))
        return [
            status.getLen()
            for status in statuses
            if not status.getPath().getName().startswith((".", "_"))
        ]

    def remove(self, name: str) -> None:
        """Recursively delete a directory. Use only on directories the caller created in the current run."""
        self._file_system.delete(self._path(name), True)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        self._file_system.mkdirs(self._path(name))

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid4().hex}.pending"
        stream = self._file_system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising `FileExistsError` rather than overwriting the target."""
        target = self._path(new_name)
        if not self._file_system.exists(target.getParent()):
            self._file_system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._file_system.rename(
            self._path(name), target
        ):
            raise FileExistsError(
                f"{self.uri}/{new_name} was created by another writer"
            )

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")


class Journal:
    """An append-only log with one JSON file per entry, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        self._known_length = 0
        self.location = self._folder.uri

    def length(self) -> int:
        """Return the latest sequence number, using exponential search to avoid listing a large directory."""
        step = 1
        while step:
            if self._folder.exists(self._name(self._known_length + step)):
                self._known_length += step
                step *= 2
            else:
                step //= 2
        return self._known_length

    def entry(self, sequence_no: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._name(sequence_no)))

    def entries(self) -> list[dict[str, Any]]:
        return [self.entry(sequence_no) for sequence_no in range(1, self.length() + 1)]

    def append(self, entry: dict[str, Any], after: int | None = None) -> int:
        """Append an entry and return its sequence number. With `after`, fail if that entry is no longer the latest."""
        sequence_no = (self.length() if after is None else after) + 1
        self._folder.create_text(
            self._name(sequence_no), json.dumps(entry, default=str)
        )
        return sequence_no

    @staticmethod
    def _name(sequence_no: int) -> str:
        return f"{sequence_no:010d}.json"
