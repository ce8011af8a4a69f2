"""File utilities built on the Hadoop FileSystem API, using Spark's Hadoop configuration."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_empty_directory(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an empty directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return False
    return not fs.listStatusIterator(hadoop_path).hasNext()


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a percent-encoded URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def get_file_signature(spark: SparkSession, path: str) -> str | None:
    """Return a file's size and modification time as a string, or None for a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getLen()} {status.getModificationTime()}" if status.isFile() else None
    )


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    staging_path = hadoop_path.suffix(".draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(staging_path, hadoop_path):
        raise OSError(f"Could not publish {path}")


@contextmanager
def published_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory path and rename it to `path` if the block succeeds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    staging_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    yield staging_path.toString()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise OSError(f"Could not publish {path}")


@contextmanager
def replacing_folder(spark: SparkSession, path: str, archive: str) -> Iterator[str]:
    """Yield a staging directory path that replaces `path` if the block succeeds.

    Any existing directory at `path` is moved into `archive` under a unique name.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    unique_name = f"{hadoop_path.getName()}-{uuid.uuid4().hex}"
    _, staging_path = _get_filesystem_and_path(
        spark, join_path(archive, f"{unique_name}.draft")
    )
    _, backup_path = _get_filesystem_and_path(spark, join_path(archive, unique_name))
    yield staging_path.toString()
    is_target_free = not fs.exists(hadoop_path) or fs.rename(hadoop_path, backup_path)
    if not (is_target_free and fs.rename(staging_path, hadoop_path)):
        raise OSError(f"Could not publish {path}")


def create_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted on application exit."""
    path = join_path(parent, uuid.uuid4().hex)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named directory under `parent` that is deleted when the block exits."""
    path = create_temp_directory(spark, parent)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def short_hash(text: str) -> str:
    """Return the first 16 hex digits of a string's SHA-256 digest."""
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
