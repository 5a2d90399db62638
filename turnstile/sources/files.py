"""Utilities for folders and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class UniqueFolder:
    """A newly created, randomly named folder under `parent`. Only folders created this way are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)


class TemporaryFolder(UniqueFolder):
    """A unique folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._file_system.deleteOnExit(self._location)


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a metadata hash that changes when any of the paths is created, changes size or is rewritten."""
    digest = hashlib.sha256()
    for path in paths:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        if file_system.exists(hadoop_path):
            summary = file_system.getContentSummary(hadoop_path)
            modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
            digest.update(
                f"{path}|{summary.getFileCount()}|{summary.getLength()}|{modified_at}\n".encode()
            )
    return digest.hexdigest()
