"""List and read a bucket's files from within Spark tasks.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``. User and device
IDs may start with any character, so uploads are accessed through ``pyarrow.fs`` instead. This
module imports nothing else from the library because it is pickled by value for the workers.
"""

import io
import posixpath
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem

# The size is null for folders.
ENTRY_SCHEMA = "object_path STRING, micros BIGINT, size BIGINT"

Entry = tuple[str, int | None, int | None]


class Bucket:
    """Access to the files under a root URI, addressed by relative path."""

    def __init__(self, uri: str):
        normalized_uri = quote(uri, safe=":/@").replace("s3a://", "s3://")
        self._store, self._root = FileSystem.from_uri(normalized_uri)

    def entries(self, folder: str, recursive: bool = False) -> Iterator[Entry]:
        """List a folder, truncating modification times to milliseconds to match Spark listings."""
        path = f"{self._root}/{folder}".rstrip("/")
        selector = FileSelector(path, allow_not_found=True, recursive=recursive)
        for entry in self._store.get_file_info(selector):
            metadata = (
                (entry.mtime_ns // 10**6 * 1000, entry.size)
                if entry.is_file
                else (None, None)
            )
            yield entry.path[len(self._root) + 1 :], *metadata

    def lines(self, path: str, start: int, end: int) -> Iterator[str]:
        """Yield the lines that begin in byte range ``[start, end)``, without their line feeds."""
        with io.BufferedReader(
            self._store.open_input_file(f"{self._root}/{path}"), 2**16
        ) as file:
            if start:
                file.seek(start - 1)
                start += len(file.readline()) - 1
            while start < end and (line := file.readline()):
                start += len(line)
                yield line.removesuffix(b"\n").decode(errors="replace")

    def write(self, path: str, content: bytes) -> None:
        with self._store.open_output_stream(
            self._new_file(path), compression=None
        ) as file:
            file.write(content)

    def copy(self, source: str, target: str) -> None:
        self._store.copy_file(f"{self._root}/{source}", self._new_file(target))

    def _new_file(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"{path} leaves the bucket")
        self._store.create_dir(posixpath.dirname(f"{self._root}/{path}"))
        return f"{self._root}/{path}"
