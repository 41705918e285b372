"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a Spark-compatible path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path)

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, posixpath.dirname(self.path))

    @property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _call(self, method: str, *args):
        path = self._hadoop_path
        file_system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return getattr(file_system, method)(path, *args)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._call("exists")

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._call("isFile")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._call("getContentSummary").getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._call("mkdirs")

    def glob(self, pattern: str) -> list[Location]:
        """Return the entries under this directory that match the pattern, sorted by path."""
        escaped = Location(self.spark, re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path))
        statuses = (escaped / pattern)._call("globStatus") or []
        return [
            Location(self.spark, path)
            for path in sorted(status.getPath().toString() for status in statuses)
        ]

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite this file with ``content``. Intended for small files."""
        with closing(self._call("create", True)) as stream:
            stream.write(content)

    def replace_bytes(self, content: bytes) -> None:
        """Write a temporary file and rename it to this path, so an interruption never leaves a partial file."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        try:
            temp_file.write_bytes(content)
            context = hadoop.FileContext.getFileContext(
                self.spark._jsc.hadoopConfiguration()
            )
            context.rename(temp_file._hadoop_path, self._hadoop_path, options)
        finally:
            temp_file._call("delete", False)

    def read_bytes(self) -> bytes:
        """Return the contents of this file. Intended for small files."""
        with closing(self._call("open")) as stream:
            return bytes(stream.readAllBytes())

    @contextmanager
    def committed(self, may_exist: bool = False) -> Iterator[Location]:
        """Yield a hidden staging directory and rename it to this location once the block succeeds.

        The commit is atomic for readers. With ``may_exist``, an existing commit is kept and
        the staged output is discarded, which makes batch replays idempotent.
        """
        staging_dir = self.parent / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
            if self.exists():
                if not may_exist:
                    raise FileExistsError(f"another writer has committed {self.path}")
            elif not staging_dir._call("rename", self._hadoop_path):
                raise OSError(f"could not commit {self.path}")
        finally:
            staging_dir._call("delete", True)
