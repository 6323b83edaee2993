"""Small-file operations on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession

from wardhouse.errors import ConflictError


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def is_file_within(self, name: str, max_bytes: int) -> bool:
        """Return whether ``name`` is a non-empty regular file of at most ``max_bytes``."""
        status = self._files.getFileStatus(self._locate(name))
        return status.isFile() and 0 < status.getLen() <= max_bytes

    def names(self, pattern: str) -> list[str]:
        """List the file names that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._locate(pattern)) or []
        ]

    def count(self, pattern: str) -> int:
        """Count the files that match a glob pattern."""
        return len(self._files.globStatus(self._locate(pattern)) or [])

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or ``None``."""
        statuses = self._files.globStatus(self._locate(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._locate(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_{uuid.uuid4().hex}.pending"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConflictError(f"{self.path(name)} was written by another run")

    def temporary_subfolder(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"wardhouse-scratch-{uuid.uuid4().hex}"
        temp_dir = self._locate(name)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return self.path(name)

    def delete(self, name: str) -> None:
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
