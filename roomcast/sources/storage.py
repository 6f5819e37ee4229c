"""Small-file I/O through the Hadoop FileSystem API that Spark itself uses."""

import hashlib
import uuid
from contextlib import ExitStack
from functools import partial

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system the session supports. Names are relative to the directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = partial(getattr, spark._jvm)
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    @property
    def digest(self) -> str:
        """A short hash of the directory's URI."""
        return hashlib.sha256(self.uri.encode()).hexdigest()[:12]

    def _at(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_empty(self, name: str) -> bool:
        return not self._fs.listStatusIterator(self._at(name)).hasNext()

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths of the entries matching a glob pattern."""
        if not (statuses := self._fs.globStatus(self._at(pattern))):
            return []
        # Fetch all paths as one string, since a Py4J round trip costs more than listing an entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{self.uri}/")[1:]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_whole(self, name: str, text: str) -> None:
        """Write a file atomically, unless it already exists."""
        if not self.exists(name):
            temp_name = f"{name}.{uuid.uuid4().hex}.draft"
            self.write_bytes(temp_name, text.encode())
            self._fs.rename(self._at(temp_name), self._at(name))

    def make_temporary(self, name: str, exit_stack: ExitStack | None = None) -> str:
        """Create a temporary subdirectory and return its URI.

        It is deleted when ``exit_stack`` closes or, at the latest, when the application exits.
        """
        if self.exists(name):
            raise FileExistsError(f"{self.uri}/{name}")
        self.make(name)
        self._fs.deleteOnExit(self._at(name))
        if exit_stack is not None:
            exit_stack.callback(self._fs.cancelDeleteOnExit, self._at(name))
            exit_stack.callback(self._fs.delete, self._at(name), True)
        return f"{self.uri}/{name}"
