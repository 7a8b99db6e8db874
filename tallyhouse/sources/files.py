"""Read and write small state files through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches ``path``, which may be a glob."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Write a small binary file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(contents)
    finally:
        stream.close()


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has already written the same journal entry."""


class Journal:
    """An append-only log of versioned JSON entries in a directory. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._spark = spark
        self._folder = directory.rstrip("/")

    def last_number(self) -> int:
        """Return the latest version number, or 0 if the journal is empty.

        Versions are contiguous, so an exponential search finds the latest in O(log n) existence checks.
        """
        latest, step = 0, 1
        while exists(self._spark, self._path(latest + step)):
            latest, step = latest + step, step * 2
        while step > 1:
            step //= 2
            if exists(self._spark, self._path(latest + step)):
                latest += step
        return latest

    def read(self, version: int) -> Any:
        """Read and parse the entry for ``version``."""
        return json.loads(read_text(self._spark, self._path(version)))

    def write(self, version: int, contents: Any) -> None:
        """Write an entry, raising ``ConcurrentWriteError`` if ``version`` already exists."""
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        write_text(self._spark, temp_path, json.dumps(contents, indent=1))
        file_system, target = resolve_hadoop_path(self._spark, self._path(version))
        if file_system.exists(target) or not file_system.rename(
            resolve_hadoop_path(self._spark, temp_path)[1], target
        ):
            raise ConcurrentWriteError(
                f"{self._path(version)} was written by another run"
            )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
