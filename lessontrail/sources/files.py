"""Hadoop FileSystem helpers for directories and small control files."""

import uuid
from functools import cached_property
from posixpath import basename

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


class Location:
    """A file or directory, addressed by a path or URI. Constructing one makes no JVM call."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._path)
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as a single string to avoid several Py4J calls per entry.
        listing = self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = map(basename, listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(_HIDDEN_PREFIXES)
        )

    def file_names(self) -> list[str]:
        """Recursively list the names of non-hidden files at this path, which may be a glob."""
        names = []
        stack = list(self._system.globStatus(self._path) or [])
        while stack:
            status = stack.pop()
            if status.isFile():
                names.append(status.getPath().getName())
                continue
            children = self._system.listStatus(status.getPath())
            stack += [
                child
                for child in children
                if not child.getPath().getName().startswith(_HIDDEN_PREFIXES)
            ]
        return names

    def is_partitioned_by(self, column: str) -> bool:
        """Return whether this directory has Hive-style partitions for the column."""
        return any(name.startswith(f"{column}=") for name in self.names())

    def make_folder(self) -> None:
        """Create the directory and its parents."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Like ``publish``, for UTF-8 text."""
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Atomically create a small file; fail if it already exists."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.path)

    @cached_property
    def _path(self) -> JavaObject:
        return self._class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _class(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)


class OwnedLocation(Location):
    """A location that did not exist when this run claimed it. Only these can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def holds(self, location: Location) -> bool:
        """Return whether ``location`` is under this directory, and so also owned by this run."""
        return location.uri.startswith(f"{self.uri}/")

    def remove_part(self, location: Location) -> None:
        """Delete a file or directory that this run created under this location."""
        if not self.holds(location):
            raise PermissionError(f"{location.path} was not made by this run")
        self._system.delete(location._path, True)

    def remove(self) -> None:
        """Recursively delete this location."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this location for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._path)
