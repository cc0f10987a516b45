"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

# Spark creates this marker file when a write commits; the option ensures that the marker is enabled.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(
            hadoop_path
        )
        or []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder. They are fetched as one string to avoid a slow Py4J call per entry."""
    apache = spark._jvm.org.apache
    statuses = _glob_statuses(spark, f"{folder}/*")
    if not statuses:
        return []
    joined_paths = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return f",{joined_paths[1:-1]}".split(f",{statuses[0].getPath().getParent()}/")[1:]


def is_incomplete_write(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a non-empty folder without a `_SUCCESS` marker."""
    return not glob_paths(spark, f"{path}/{SUCCESS_MARKER}") and bool(
        glob_paths(spark, f"{path}/*")
    )


def get_stream_path(folder: str, name: str) -> str:
    """Return `<folder>/<name>` as a glob pattern, since a streaming source accepts a single file only as a glob."""
    return f"{folder}/{{{name}}}"
