"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of a directory, including subdirectories."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def make_marker(spark: SparkSession, marker_path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = resolve_hadoop_path(spark, marker_path)
    fs.create(path, False).close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to an unused path on the same file system."""
    fs, path = resolve_hadoop_path(spark, source)
    if not fs.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
