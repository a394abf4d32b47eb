"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on executors."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents unless they exist."""
    file_system, hadoop_path = _open(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories."""
    file_system, hadoop_path = _open(spark, path)
    file_system.createNewFile(hadoop_path)


def write_hint(spark: SparkSession, path: str, number: int) -> None:
    """Write a number to a hint file, overwriting any previous value."""
    file_system, hadoop_path = _open(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.writeLong(number)


def read_hint(spark: SparkSession, path: str) -> int | None:
    """Return the number written by :func:`write_hint`, or None if the file is missing or incomplete."""
    file_system, hadoop_path = _open(spark, path)
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return stream.readLong()
    except Py4JJavaError:
        return None


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, glob_path = _open(
        spark, re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder) + "/" + pattern
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )


def list_subdirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``folder``, which must exist."""
    file_system, hadoop_path = _open(spark, folder)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )


def _create_unique_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    if exists(spark, path):
        raise FileExistsError(path)
    make_dirs(spark, path)
    return path


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    path = _create_unique_dir(spark, parent, prefix)
    file_system, hadoop_path = _open(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` that is deleted when the context exits."""
    path = _create_unique_dir(spark, parent, prefix)
    file_system, hadoop_path = _open(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
