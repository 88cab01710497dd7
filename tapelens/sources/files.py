"""Small-file I/O and directory listing on any file system that Spark supports."""

import os
import uuid
from bisect import bisect_left

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. File names are relative to this path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def is_file(self) -> bool:
        return self._system.isFile(self._root)

    def location(self) -> tuple[str, str, str]:
        """Return the scheme, authority and absolute path of the fully qualified URI."""
        uri = self._system.makeQualified(self._root).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def is_on_disk(self) -> bool:
        return self.location()[0] == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files under the path, or 0 if it is missing."""
        return (
            self._system.getContentSummary(self._root).getLength()
            if self.exists()
            else 0
        )

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``day=*/hour=*``."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def count_numbered(self) -> int:
        """Count the consecutively numbered files ``0``, ``1``, ... without listing them."""
        bound = 1
        while self.has(str(bound - 1)):
            bound *= 2
        return bisect_left(
            range(bound), True, bound // 2, key=lambda n: not self.has(str(n))
        )

    def move_once(self, name: str, new_name: str) -> None:
        """Rename a file or directory, unless an earlier or concurrent call already did."""
        try:
            if not self.has(new_name):
                self._system.rename(self._child(name), self._child(new_name))
        except Py4JJavaError:
            if not self.has(new_name):
                raise
        if not self.has(new_name):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, data: bytes, overwrite: bool = False) -> None:
        stream = self._system.create(self._child(name), overwrite)
        try:
            stream.write(data)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file if absent. Only one concurrent caller gets True.

        This guarantee holds on local and network disks and on HDFS, but not on object stores.
        """
        self.write_bytes(temp_name := f"_draft-{uuid.uuid4().hex}", text.encode())
        temp_path = self._child(temp_name)
        try:
            created = self._claim(temp_path, name)
        finally:
            self._system.delete(temp_path, False)
        if not (created or self.has(name)):
            raise OSError(f"could not create {self.path}/{name}")
        return created

    def _claim(self, temp_path, name: str) -> bool:
        temp_uri = self._system.resolvePath(temp_path).toUri()
        if temp_uri.getScheme() != "file":
            return not self.has(name) and self._system.rename(
                temp_path, self._child(name)
            )
        # A local rename overwrites an existing target, whereas a hard link fails.
        try:
            os.link(
                temp_uri.getPath(),
                os.path.join(os.path.dirname(temp_uri.getPath()), name),
            )
        except FileExistsError:
            return False
        return True
