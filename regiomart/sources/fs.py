"""Small Hadoop FileSystem helpers, so paths work on any storage Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def changed_at(spark: SparkSession, path: str) -> int:
    """When a file, or the list of a folder's files, last changed."""
    fs, jpath = _fs_and_path(spark, path)
    return fs.getFileStatus(jpath).getModificationTime()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def visible(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder that Spark's readers would look at; empty when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return [n for n in names if not n.startswith(("_", "."))]


def move_into(spark: SparkSession, folder: str, names: list[str], target: str) -> None:
    """Move entries of ``folder`` into the folder ``target``, which is made if needed."""
    fs, jpath = _fs_and_path(spark, target)
    fs.mkdirs(jpath)
    for name in names:
        if not fs.rename(_fs_and_path(spark, f"{folder}/{name}")[1], jpath):
            raise OSError(f"could not move {folder}/{name} to {target}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and what is in it. Only for folders that the same run has written."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)
