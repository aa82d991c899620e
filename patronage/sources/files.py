"""File utilities for any Hadoop-compatible file system available to Spark."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def write_with_success_marker(df: DataFrame, directory: str) -> None:
    """Overwrite a Parquet directory, adding ``SUCCESS_MARKER`` only after all rows are written."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.mode("overwrite").parquet(directory)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under ``directory`` that match a glob pattern."""
    fs, glob = _get_filesystem_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob) or ()]


def list_paths_recursively(spark: SparkSession, root: str) -> list[str]:
    """List the root and every file and directory under it, including hidden and empty ones."""
    jvm = spark._jvm
    pattern = escape_glob(root.rstrip("/"))
    all_paths = []
    while True:
        fs, glob = _get_filesystem_and_path(spark, pattern)
        if not (statuses := fs.globStatus(glob)):
            return all_paths
        # Join the paths in the JVM to fetch each directory level in a single Py4J call.
        hadoop_paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        all_paths += (
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(hadoop_paths)
            .mkString("\0")
            .split("\0")
        )
        pattern += "/*"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file. Return an empty string if it is missing or its write was interrupted."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path. The catalog resolves relative paths against its warehouse, not the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
