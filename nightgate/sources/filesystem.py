"""File metadata access through Spark's Hadoop FileSystem API, so any cluster path works."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timedelta
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_READ_CHUNK_BYTES = 4096
_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class FileInfo:
    file_name: str
    size_bytes: int
    arrived_at: datetime


def escape_glob_path(path: str) -> str:
    """Escape glob characters in `path` so Spark readers don't expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and path, for tasks that stream file contents."""
    scheme, _, location = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


class Folder:
    """A directory on any Hadoop file system, used only for metadata. Names are relative to the directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._invented: set[str] = set()
        self.path = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in `subfolder`, or an empty list if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )

    def files(self) -> list[FileInfo]:
        """List files non-recursively, including the empty files that Spark readers skip."""
        return [
            _describe(status)
            for status in self._files.listStatus(self._at(""))
            if status.isFile()
        ]

    def size_bytes(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def escaped(self, name: str) -> str:
        """Return the URI-encoded file name, as reported by `_metadata.file_name` in a scan."""
        return self._at(name).toUri().getRawPath().rpartition("/")[2]

    def read_text(self, name: str = "") -> str:
        """Read a small text file, such as a config file, into memory."""
        with closing(self._files.open(self._at(name))) as stream:
            return stream.readAllBytes().decode()

    def first_line(self, name: str, max_bytes: int) -> str:
        """Return the text before a file's first line feed, reading at most `max_bytes`."""
        buffer = b""
        with closing(self._files.open(self._at(name))) as stream:
            while b"\n" not in buffer and (
                chunk := stream.readNBytes(
                    min(_READ_CHUNK_BYTES, max_bytes - len(buffer))
                )
            ):
                buffer += chunk
        return buffer.partition(b"\n")[0].decode(errors="replace")

    def publish(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising `FileExistsError` if it already exists."""
        temp_name = self.new_name(f"{name}.draft-")
        with closing(self._files.create(self._at(temp_name), False)) as stream:
            stream.write(content)
        if self.exists(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(self.path_of(name))

    def put_in_place(self, temp_name: str, name: str) -> None:
        """Rename `temp_name` to `name`, overwriting any existing file. Atomic where the file system supports it."""
        if not self.exists(name) and self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            return
        hadoop = self._jvm.org.apache.hadoop.fs
        file_context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        # The enum values are NONE, which has no effect, and OVERWRITE.
        file_context.rename(
            self._at(temp_name),
            self._at(name),
            getattr(hadoop, "Options$Rename").values(),
        )

    def new_name(self, prefix: str) -> str:
        """Generate a unique name that starts with `prefix`."""
        name = prefix + uuid.uuid4().hex
        self._invented.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a path at or below a name from this instance's `new_name`. Other paths raise `PermissionError`."""
        parts = name.split("/")
        if parts[0] not in self._invented or ".." in parts:
            raise PermissionError(f"{self.path_of(name)} was not made by this job.")
        self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._path_class(self.path_of(name))


def _describe(status) -> FileInfo:
    modified_at = _EPOCH + timedelta(milliseconds=status.getModificationTime())
    return FileInfo(status.getPath().getName(), status.getLen(), modified_at)
