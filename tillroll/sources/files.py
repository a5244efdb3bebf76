"""File utilities for any file system available to the session: HDFS, an object store or local disk."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that resolves string paths with the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, so it resolves identically in every process."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, pattern: str) -> Iterator[str]:
        """Return the basenames of the paths that match a glob pattern, in descending order."""
        fs, hadoop_path = self._resolve(pattern)
        return (
            status.getPath().getName()
            for status in reversed(fs.globStatus(hadoop_path) or ())
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        fs, hadoop_path = self._resolve(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
