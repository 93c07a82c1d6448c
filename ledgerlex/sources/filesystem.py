"""Folder operations using the Hadoop FileSystem API, which supports every scheme Spark reads."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


class ManagedFolders:
    """Tracks the folders it creates and restricts deletion to those folders."""

    def __init__(self):
        self._paths: set[str] = set()

    def make(self, spark: SparkSession, path: str) -> None:
        """Create and track a folder if it does not already exist."""
        file_system, hadoop_path = _resolve(spark, path)
        if not file_system.exists(hadoop_path):
            file_system.mkdirs(hadoop_path)
            self._paths.add(path)

    def remove(self, spark: SparkSession, path: str) -> None:
        """Remove a folder if ``make`` created it."""
        if path in self._paths:
            file_system, hadoop_path = _resolve(spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.remove(path)
