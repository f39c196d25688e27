"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> JavaObject:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the folder's direct children."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return {
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    }


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    return _qualify_path(spark, path).toUri().getPath()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark would resolve it, for code that opens the path outside Spark."""
    return _qualify_path(spark, path).toUri().toASCIIString()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (
            f"{_qualify_path(spark, path).toString().rstrip('/')}/"
            for path in (first, second)
        ),
        key=len,
    )
    return longer.startswith(shorter)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted on application exit. The parent is left in place."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the context exits. The parent is left in place."""
    folder = make_temporary_folder(spark, parent, prefix)
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
