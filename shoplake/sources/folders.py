"""Driver-side metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace


class HadoopFolder:
    """A folder on a Hadoop file system, used for marker files, small logs and existence checks."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self.file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self.file_system.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self.location.toString()

    def relative(self, uri: Column) -> Column:
        """Convert a file URI to a path relative to this folder."""
        prefix_pattern = rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{self.location.depth()}}}/"
        return regexp_replace(uri, prefix_pattern, "")

    def create(self) -> None:
        self.file_system.mkdirs(self.location)

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def holds(self, name: str) -> bool:
        return self.file_system.exists(self._path_class(self.location, name))

    def holds_any(self, prefix: str) -> bool:
        """Return whether any child's name starts with `prefix`, stopping at the first match."""
        if not self.exists():
            return False
        children = self.file_system.listStatusIterator(self.location)
        while children.hasNext():
            if children.next().getPath().getName().startswith(prefix):
                return True
        return False

    def child_count(self) -> int:
        return len(self.file_system.listStatus(self.location)) if self.exists() else 0

    def names(self) -> list[str]:
        """Return the sorted child names; intended for folders with few entries."""
        if not self.exists():
            return []
        children = self.file_system.listStatus(self.location)
        return sorted(child.getPath().getName() for child in children)

    def read(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.holds(name):
            return ""
        stream = self.file_system.open(self._path_class(self.location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str = "") -> None:
        stream = self.file_system.create(self._path_class(self.location, name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
