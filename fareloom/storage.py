"""Path and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([base_path.rstrip("/"), *segments])


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location, using the session's configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def filter_existing(spark: SparkSession, locations: Sequence[str]) -> list[str]:
    """Return the ``locations`` that exist. All must be on the same file system."""
    if not locations:
        return []
    file_system, _ = hadoop_path(spark, locations[0])
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [
        location for location in locations if file_system.exists(path_class(location))
    ]


def list_entry_names(spark: SparkSession, directory: str) -> set[str]:
    """Return the names of a directory's direct children, or an empty set if it does not exist."""
    file_system, path = hadoop_path(spark, directory)
    if not file_system.exists(path):
        return set()
    return {entry.getPath().getName() for entry in file_system.listStatus(path)}


def find_overlapping_paths(
    spark: SparkSession, location: str, candidates: Iterable[str]
) -> list[str]:
    """Return ``candidates`` that equal, contain or are under ``location`` once fully qualified."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_class = spark._jvm.org.apache.hadoop.fs.Path

    def qualify_path(raw_path: str) -> str:
        path = path_class(raw_path)
        return join_path(
            path.getFileSystem(hadoop_conf).makeQualified(path).toString(), ""
        )

    target_uri = qualify_path(location)
    qualified = ((candidate, qualify_path(candidate)) for candidate in candidates)
    return [
        candidate
        for candidate, uri in qualified
        if uri.startswith(target_uri) or target_uri.startswith(uri)
    ]


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    file_system, path = hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())
