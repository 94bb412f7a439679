"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    return _file_system(spark, path).exists(_hadoop_path(spark, path))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches at least one file or directory."""
    return bool(_file_system(spark, pattern).globStatus(_hadoop_path(spark, pattern)))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    if not exists(spark, path):
        return []
    return [
        status.getPath().getName()
        for status in _file_system(spark, path).listStatus(_hadoop_path(spark, path))
    ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, creating the target's parents as needed. If `target` exists, Hadoop moves `source` into it."""
    file_system = _file_system(spark, source)
    target_path = _hadoop_path(spark, target)
    if not file_system.exists(target_path.getParent()):
        file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended for temporary directories created by the current run."""
    _file_system(spark, path).delete(_hadoop_path(spark, path), True)


def _hadoop_path(spark: SparkSession, path: str):
    # Looking up the fully qualified class name avoids a slow Py4J round trip for each package level.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str):
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
