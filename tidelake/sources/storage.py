"""File and directory operations on any file system that Spark can access."""

from __future__ import annotations

import copy
import re
from urllib.parse import quote

from pyspark.sql import SparkSession

# Reader options for including all files under a directory. By default, a streaming read ignores
# files more than a week older than the newest one it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

SUPERSEDED_DIR = "_superseded"


def escape_path(path: str) -> str:
    """Escape a relative path derived from data to prevent path traversal and glob expansion.

    Ordinary names are unchanged. A leading dot or underscore is escaped because Spark would treat
    the name as hidden.
    """
    segments = [quote(segment, safe="=") or "%" for segment in path.split("/")]
    return "/".join(
        re.sub(r"^[._]", lambda match: f"%{ord(match[0]):X}", name) for name in segments
    )


class HadoopPath:
    """A file or directory path backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._path_class(str(path))
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._uri = self._files.makeQualified(jvm_path).toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, relative_path: str) -> HadoopPath:
        return self._at(f"{self._uri}/{relative_path}")

    def _at(self, uri: str) -> HadoopPath:
        new_path = copy.copy(self)
        new_path._uri = uri
        return new_path

    @property
    def _handle(self):
        return self._path_class(self._uri)

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def depth(self) -> int:
        """The number of path segments below the file system root."""
        return self._handle.depth()

    @property
    def mounted_path(self) -> str | None:
        """The local OS path for a `file:` URI, or `None` for any other file system."""
        return self._handle.toUri().getPath() if self._uri.startswith("file:") else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._handle).getLength()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def glob(self, pattern: str) -> list[HadoopPath]:
        """Return the paths under this directory that match `pattern`, sorted by name."""
        statuses = self._files.globStatus((self / pattern)._handle) or []
        return [self._at(status.getPath().toString()) for status in statuses]

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Raises if the file already exists."""
        stream = self._files.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to `target`."""
        destination = target._handle
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._handle, destination):
            raise OSError(f"could not move {self} to {target}")

    def set_aside(self, root: HadoopPath, label: str) -> None:
        """Archive superseded data in `_superseded`, where it is hidden from readers of `root`.

        Its relative path is preserved under `label`. Cleanup is left to the directory's owner.
        """
        self.move_to(root / SUPERSEDED_DIR / label / self._uri.removeprefix(f"{root}/"))

    def discard(self) -> None:
        """Recursively delete a temporary directory. Only use on ones this run created and named."""
        self._files.delete(self._handle, True)
