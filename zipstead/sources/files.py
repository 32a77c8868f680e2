"""Opening single files of the shared storage inside tasks.

Spark's readers list and split files, but some formats need an open file in
which a task can seek.  Any URI that Arrow's file systems know works: local
paths, ``hdfs://``, ``s3://``, ``gs://`` and, through the Hadoop client
library, other Hadoop file systems.
"""

from __future__ import annotations

import io
import sys
from urllib.parse import unquote

from pyarrow import fs
from pyspark import cloudpickle

# Tasks that open files need only pyarrow on their machines.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Names that Hadoop gives to stores which Arrow knows under another one.
ALIASES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs"}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it.

    Spark names local files ``file:/...`` and escapes their special characters.
    """
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), unquote("/" + rest.lstrip("/"))
    scheme = ALIASES.get(scheme, scheme)
    if scheme in ("s3", "gs", "gcs", "abfs", "hdfs"):
        return fs.FileSystem.from_uri(f"{scheme}:{rest}")
    host = "/".join(uri.split("/", 3)[:3])
    return fs.HadoopFileSystem.from_uri(host), unquote("/" + uri.split("/", 3)[3])


class SeekableFile(io.RawIOBase):
    """An open file for libraries that expect Python's own kind of file, such as ``zipfile``."""

    def __init__(self, uri: str):
        store, path = locate(uri)
        self.file = store.open_input_file(path)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        start = {io.SEEK_SET: 0, io.SEEK_CUR: self.file.tell(), io.SEEK_END: self.file.size()}[whence]
        if start + offset < 0:
            raise OSError("a position before the start of the file")
        return self.file.seek(start + offset)

    def tell(self) -> int:
        return self.file.tell()

    def close(self) -> None:
        self.file.close()
        super().close()


def open_seekable(uri: str) -> io.BufferedReader:
    """The file at ``uri``, opened for reading at any place."""
    return io.BufferedReader(SeekableFile(uri), 1 << 20)
