"""Lightweight driver-side file and folder operations on any path that the Spark session can write to.

Tasks have no access to the JVM; they use ``recordflow.sources.files``.
"""

from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A Hadoop path resolved with the Spark session's default file system and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, creating its parent folder if needed."""
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode())

    def remove(self) -> None:
        """Delete a folder recursively. Only use on uniquely named folders that the caller created in this run."""
        self._system.delete(self._path, True)


def find_last_path_number(
    get_path: Callable[[int], HadoopPath], lower_bound: int = 0
) -> int:
    """Return the highest existing path number, or 0 if there are no paths.

    Paths must be numbered consecutively from 1, and at least ``lower_bound`` of them must exist. Exponential search
    needs only a few existence checks, whereas the cost of a listing grows linearly with the number of paths.
    """
    step = 1
    while get_path(lower_bound + step).exists():
        lower_bound, step = lower_bound + step, step * 2
    while step := step // 2:
        if get_path(lower_bound + step).exists():
            lower_bound += step
    return lower_bound
