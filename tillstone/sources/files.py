"""File system helpers built on the Hadoop FileSystem API, so tables work on any shared storage."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    return _resolve_hadoop_path(spark, qualify_path(spark, path))[1].depth()


def list_ignored_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the non-empty files and directories under ``pattern`` that Spark ignores due to a leading underscore."""
    file_system, ignored_paths = _resolve_hadoop_path(spark, pattern)[0], []
    while file_system.globStatus(_resolve_hadoop_path(spark, f"{pattern}/*")[1]):
        hidden_paths = [
            status.getPath()
            for status in file_system.globStatus(
                _resolve_hadoop_path(spark, f"{pattern}/_*")[1]
            )
        ]
        ignored_paths += [
            path.toString() for path in hidden_paths if "=" not in path.getName()
        ]
        pattern += "/[^_.]*"
    return [
        path
        for path in ignored_paths
        if not path.endswith("/_SUCCESS") and size_of(spark, path)
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, because Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_partition_values(spark: SparkSession, folder: str, column: str) -> set[str]:
    """Return the values of the ``column=value`` partition directories in ``folder``, using a single listing."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{column}=*"
    )
    return {
        status.getPath().getName().removeprefix(f"{column}=")
        for status in file_system.globStatus(pattern) or ()
    }


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, relative to ``folder``."""
    file_system, full_pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    split_paths = [
        status.getPath().toString().split("/")
        for status in file_system.globStatus(full_pattern) or ()
    ]
    return [
        "/".join(components[-1 - pattern.count("/") :]) for components in split_paths
    ]


def find_first_file(spark: SparkSession, folder: str, name_pattern: str) -> str | None:
    """Return the first file name in ``folder`` that matches a glob pattern, or None if nothing matches."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{name_pattern}"
    )
    matches = file_system.globStatus(pattern)
    return matches[0].getPath().getName() if matches else None


def size_of(spark: SparkSession, folder: str) -> int:
    """Return the total size of ``folder`` in bytes."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, marker = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(marker)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted when the application exits. It must not already exist."""
    path = f"{parent}/{name}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a directory created by :func:`make_temporary_folder`. Raise ValueError for any other path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.cancelDeleteOnExit(hadoop_path):
        raise ValueError(f"{path} is not a temporary folder of this application")
    file_system.delete(hadoop_path, True)
