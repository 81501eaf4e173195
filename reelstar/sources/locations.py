"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._files.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def new_child(self, label: str) -> OwnedLocation:
        """Return a unique child path whose name is prefixed with ``label``."""
        return OwnedLocation(self, label)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory by renaming a temporary file.

        Raises ``FileExistsError`` if the target already exists.
        """
        temp_file = self.new_child("_draft")
        target = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._files.rename(temp_file._path, target._path):
            temp_file.remove()
            raise FileExistsError(target.uri)


class OwnedLocation(Location):
    """A unique path generated by this process. Only these locations can be deleted."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        """Recursively delete this path."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark this path for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
