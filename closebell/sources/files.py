"""Small-file I/O and directory listing through Spark's configured Hadoop file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self.file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.handle = self.file_system.makeQualified(hadoop_path)
        self.uri = self.handle.toString()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate files and subdirectories."""
        if not self.file_system.exists(self.handle):
            return []
        entries = self.file_system.listStatus(self.handle)
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, glob: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        entries = (
            self.file_system.globStatus(self._path_class(f"{escaped_uri}/{glob}")) or []
        )
        return [entry.getPath().toString() for entry in entries]

    def holds(self, name: str) -> bool:
        return self.file_system.exists(self._path_class(self.handle, name))

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._path_class(self.handle, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path_class(self.handle, f"_draft-{uuid4().hex}")
        target_path = self._path_class(self.handle, name)
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self.file_system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name} was created by another writer")
