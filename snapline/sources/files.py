"""Look at files through Hadoop's file systems, wherever the tables lie."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _at(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _at(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    fs, jpath = _at(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def file_states(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and change time of a file, or of all files below a folder. Starts no Spark job."""
    fs, jpath = _at(spark, path)
    if not fs.exists(jpath):
        return ()
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))
