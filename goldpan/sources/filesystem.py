"""Directory listings and marker files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed with the session's credentials and Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """List a directory's sorted entry names, or a file's own name. Return an empty list for a missing path."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def create(self, text: str = "") -> None:
        """Create a small text file. Fail if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path} to {target._path}")
