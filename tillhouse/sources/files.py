"""Basic file operations on any file system that Spark can access."""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder, addressed like any Spark input: a plain path, hdfs://, and so on."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def absolute(self) -> str:
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it doesn't exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file. An existing file is never overwritten."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Publish a fully written file or folder with a single rename. `target` must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")


class NewFolder(Location):
    """A uniquely named folder owned by this run. It is the only kind of path that the library deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")

    def __enter__(self) -> "NewFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_partition(self, name: str) -> None:
        """Delete one `column=value` partition, and the folder itself if no partitions remain."""
        self._file_system.delete((self / name)._hadoop_path, True)
        if not any("=" in child_name for child_name in self.names()):
            self.remove()

    def remove_at_exit(self) -> None:
        """Create the folder now and delete it when the Spark application ends."""
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)
