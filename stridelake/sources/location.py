"""Hadoop FileSystem path wrapper for directory listings and small marker files."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONCURRENT_MOVES = 32


class Location:
    """A fully qualified path. ``str()`` returns a form accepted by Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._hadoop_path(path)
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> "Location":
        """Resolve ``child`` against this path. An absolute ``child`` is used as is."""
        return Location(self._spark, self._hadoop_path(self._path, child).toString())

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbered(self, sequence_number: int) -> "Location":
        """Return the child path named by a zero-padded sequence number."""
        return self / f"{sequence_number:06d}"

    def last_number(self) -> int:
        """Return the highest sequence number in this directory, or 0 if there is none."""
        return max(map(int, self.names()), default=0)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_files_to(self, target_dir: "Location") -> None:
        """Move this directory's data files to ``target_dir`` on the same file system.

        Moves run concurrently because each rename is a copy on object stores.
        """

        def move_file(name: str) -> None:
            source_path = self._hadoop_path(self._path, name)
            if not self._fs.rename(
                source_path, self._hadoop_path(target_dir._path, name)
            ):
                raise OSError(f"could not move {name} from {self} to {target_dir}")

        with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
            list(pool.map(move_file, self.names()))

    def new_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory."""
        subdir = self / f"{prefix}_{uuid.uuid4().hex}"
        subdir.make_folder()
        return subdir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Yield a temporary directory that is deleted on success and left in place on failure."""
        temp_dir = self.new_folder(prefix)
        yield temp_dir
        self._fs.delete(temp_dir._path, True)
