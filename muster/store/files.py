"""File operations used by the store, for any file system that Spark supports."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._hadoop.isFile(self._path(path))

    def names(self, path: str) -> list[str]:
        """List the names of the entries in a directory."""
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(path))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_lines(self, path: str, skip: int) -> list[str]:
        """Read the lines of a UTF-8 file after the first ``skip``, which stay in the JVM."""
        stream = self._hadoop.open(self._path(path))
        try:
            lines = getattr(self._jvm, "org.apache.commons.io.IOUtils").readLines(
                stream, "UTF-8"
            )
        finally:
            stream.close()
        return [lines.get(index) for index in range(skip, lines.size())]

    def read_start(self, path: str, size: int) -> bytes:
        """Read up to ``size`` bytes from the start of a file, decompressing it if needed."""
        factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = factory(self._hadoop.getConf()).getCodec(self._path(path))
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )
        finally:
            stream.close()

    def replace(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target`` in a single operation, overwriting any existing file."""
        context = getattr(self._jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._hadoop.getUri(), self._hadoop.getConf()
        )
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context.rename(
            self._path(self.qualify(source)), self._path(self.qualify(target)), options
        )

    def empty(self, path: str) -> None:
        """Truncate a file to zero bytes."""
        self._hadoop.create(self._path(path), True).close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, or raise ``FileExistsError`` if the path exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            self._hadoop.delete(temp_path, False)
            raise FileExistsError(path)

    def folder_for_application(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted on application exit."""
        temp_dir = self._new_folder(parent)
        self._hadoop.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def folder_for_block(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` that is deleted when the context exits."""
        temp_dir = self._new_folder(parent)
        try:
            yield temp_dir
        finally:
            self._hadoop.delete(self._path(temp_dir), True)

    def _path(self, path: str) -> JavaObject:
        return self._path_class(os.fspath(path))

    def _new_folder(self, parent: str) -> str:
        path = f"{self.qualify(parent)}/muster-{uuid4().hex}"
        self._hadoop.mkdirs(self._path(path))
        return path
