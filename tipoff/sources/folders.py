"""Path operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Folder:
    """A path and the Spark session whose Hadoop configuration resolves it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is an existing file."""
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match ``pattern``."""
        fs, path = (Folder(self.spark, escape_glob(self.path)) / pattern)._resolve()
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )

    def touch(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        fs, path = self._resolve()
        fs.create(path, False).close()

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file at this path."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content)
        if not fs.rename(temp_path, path):
            raise OSError(f"Could not create {self.path}")

    def read_bytes(self) -> bytes:
        """Read the contents of the small file at this path."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def first_line(self) -> str | None:
        """Return the first non-empty line of this text file, which may be compressed."""
        (fs, path), jvm = self._resolve(), self.spark._jvm
        codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            fs.getConf()
        )
        codec = codec_factory.getCodec(path)
        stream = fs.open(path)
        stream_reader = jvm.java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream
        )
        with closing(jvm.java.io.BufferedReader(stream_reader)) as reader:
            return next(filter(None, iter(reader.readLine, None)), None)

    def create_temporary(self) -> None:
        """Create this folder, which must not exist, and register it for deletion on exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove_temporary(self) -> None:
        """Delete this folder now, but only if it was created by ``create_temporary``."""
        fs, path = self._resolve()
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
