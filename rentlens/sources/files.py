"""Small-file and metadata operations using the Hadoop FileSystem API, for any path Spark can read.

These helpers only ever delete paths created by the current run, whatever path they are given.
"""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Qualified paths that this run created and is allowed to delete.
_owned_paths: set[str] = set()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark's file sources report it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the same path as ``qualify_path``, but as a percent-encoded URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the mtime in milliseconds. A folder's changes when an entry is added or removed."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_unique_path(spark: SparkSession, stem: str) -> str:
    """Generate a unique path from ``stem`` and mark it as owned by this run."""
    return mark_owned(spark, f"{stem}-{uuid.uuid4().hex}")


def mark_owned(spark: SparkSession, path: str) -> str:
    """Record a path as created by this run and return it."""
    _owned_paths.add(qualify_path(spark, path))
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder only if this run created it. Return whether it was deleted."""
    if (qualified_path := qualify_path(spark, path)) not in _owned_paths:
        return False
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    removed = fs.delete(hadoop_path, True)
    _owned_paths.discard(qualified_path)
    return removed


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (fs, src_path), (_, dst_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, target)
    if fs.exists(dst_path):
        raise FileExistsError(target)
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise OSError(f"Could not rename {path} to {target}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]
