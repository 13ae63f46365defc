"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaClass
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop-compatible file system, accessed with the session's credentials.

    If ``pinned`` is set, glob results are cached so that each pattern is listed only once.
    """

    def __init__(self, spark: SparkSession, path: str, pinned: bool = False):
        self._pinned = pinned
        self._matches: dict[str, list[str]] = {}
        self._gateway = spark.sparkContext._gateway
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(self._path(path))
        self.uri = self._root.toString()

    @property
    def depth(self) -> int:
        """The depth of the directory below the file system root."""
        return self._root.depth()

    def holds(self, path: str) -> bool:
        """Return whether ``path`` exists, relative to the directory."""
        return self._fs.exists(self._path(f"{self.uri}/{path}"))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to the directory."""
        if not self._pinned:
            return self._list(pattern)
        if pattern not in self._matches:
            self._matches[pattern] = self._list(pattern)
        return list(self._matches[pattern])

    def note(self, pattern: str, path: str) -> None:
        """Append a newly written path to the cached results for ``pattern``, if any. The path must sort last."""
        if pattern in self._matches:
            self._matches[pattern].append(path)

    def arrow_uri(self) -> str | None:
        """Return a URI that Python tasks can open with PyArrow, or None if only Hadoop can access the directory."""
        uri = re.sub(
            "^s3[an]:", "s3:", self._fs.resolvePath(self._root).toUri().toASCIIString()
        )
        try:
            fs, path = FileSystem.from_uri(uri)
            return uri if fs.get_file_info(path).type == FileType.Directory else None
        except (OSError, ArrowException):
            return None

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size in bytes and modification time in epoch milliseconds."""
        statuses = self._fs.listFiles(self._root, True)
        while statuses.hasNext():
            status = statuses.next()
            path = status.getPath()
            path_parts = path.toString().split("/")[self._root.depth() - path.depth() :]
            yield "/".join(path_parts), status.getLen(), status.getModificationTime()

    def read_text(self, file_name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(self._root, file_name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, file_name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, file_name)

    def rename(self, src_path: str, dst_path: str) -> None:
        """Move a temporary file to its final path, creating parent directories as needed."""
        if "/" in dst_path:
            self._fs.mkdirs(self._path(self._root, dst_path).getParent())
        if not self._fs.rename(
            self._path(self._root, src_path), self._path(self._root, dst_path)
        ):
            raise OSError(f"could not write {self.uri}/{dst_path}")

    def _list(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(self._path(f"{escape_glob(self.uri)}/{pattern}"))
        if not statuses:
            return []
        # Concatenate the paths in the JVM, because fetching thousands of them one Py4J call at a time is slow.
        object_array = self._gateway.new_array(
            self._class("java.lang.Object"), len(statuses)
        )
        hadoop_paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        self._class("java.lang.System").arraycopy(
            hadoop_paths, 0, object_array, 0, len(statuses)
        )
        paths = (
            self._class("org.apache.commons.lang3.StringUtils")
            .joinWith("\n", object_array)
            .split("\n")
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def _class(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, class_name)
