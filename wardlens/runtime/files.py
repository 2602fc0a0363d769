"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def child_path(directory: str, name: str) -> str:
    """Return the path of ``name`` directly under ``directory``.

    Names can come from data, so they are escaped to prevent path traversal.
    """
    escaped = quote(name, safe="=")
    if not escaped.strip("."):
        escaped = "%00" + escaped
    return f"{str(directory).rstrip('/')}/{escaped}"


def unique_child_path(directory: str, label: str) -> str:
    """Return a unique path under ``directory``, with ``label`` as the name prefix."""
    return child_path(directory, f"{label}-{uuid.uuid4().hex}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_same_location(spark: SparkSession, left: str, right: str) -> bool:
    """Return whether two paths, such as a relative path and a URI, are equal once fully qualified."""
    resolved = [_get_fs_and_path(spark, location) for location in (left, right)]
    qualified_left, qualified_right = (fs.makeQualified(path) for fs, path in resolved)
    return qualified_left.equals(qualified_right)


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(path, glob_filter)
    )


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small UTF-8 text file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it when the context exits."""
    temp_dir = unique_child_path(parent, label)
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
