"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def __str__(self) -> str:
        return self._location

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self) -> str | None:
        """Return the last entry name in sort order. Only that name is fetched from the JVM, as listings can be large."""
        sorted_statuses = self._system.globStatus((self / "*")._path)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to this file, which must not already exist."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Rename this file to `target`, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self} to {target}")

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._path, epoch_millis, -1)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and delete it when the application exits."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(f"cannot create {self}")
        self._system.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create this directory, which must not already exist, and delete it when the context exits."""
        self.make_temporary_folder()
        try:
            yield self._location
        finally:
            self._system.delete(self._path, True)
            self._system.cancelDeleteOnExit(self._path)
