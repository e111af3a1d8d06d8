"""Folder operations on any file system accessible to the Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessed through the Hadoop FileSystem API with the session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        filesystem, path = self._hadoop()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        """Check whether a file or folder exists at this path."""
        filesystem, path = self._hadoop()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, excluding those Spark treats as hidden."""
        filesystem, path = self._hadoop()
        if not filesystem.exists(path):
            return []
        names = (status.getPath().getName() for status in filesystem.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under this path."""
        filesystem, path = self._hadoop()
        summary = filesystem.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this folder. Fails if the file already exists."""
        filesystem, path = (self / name)._hadoop()
        stream = filesystem.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        filesystem, path = (self / name)._hadoop()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this file or folder. Raises `FileExistsError` if the target already exists."""
        filesystem, path = self._hadoop()
        if target.exists():
            raise FileExistsError(target.path)
        if not filesystem.rename(path, target._hadoop()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")
        # If a concurrent writer created the target first, Hadoop nests the source inside it.
        if (target / path.getName()).exists():
            raise FileExistsError(target.path)

    @contextmanager
    def temporary(self) -> Iterator["Folder"]:
        """Create a hidden temporary subfolder and delete it on exit.

        This is the only place where the library deletes a folder.
        """
        temp_folder = self / f"_tmp-{uuid4().hex}"
        filesystem, path = temp_folder._hadoop()
        filesystem.mkdirs(path)
        try:
            yield temp_folder
        finally:
            filesystem.delete(path, True)

    @contextmanager
    def publish(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder and rename it to `name` only on success."""
        with self.temporary() as parent:
            staging_folder = parent / f"draft-{uuid4().hex}"
            yield staging_folder
            staging_folder.move_to(self / name)

    def _hadoop(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
