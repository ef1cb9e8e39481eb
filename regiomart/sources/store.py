"""Stored derived tables (the national fact, the state marts).

A stored table lives under ``<work root>/tables/<name>/``. Each build writes a
new version folder with Spark's commit protocol, which adds a ``_SUCCESS``
marker only once every task has committed. Readers take the newest version
that carries the marker, so a build that stops half way never shows a
partial or doubled table: the previous complete version stays current until
the next build commits. Older versions are kept for the data team's own
retention policy; a build never deletes those of earlier ones.

The work root is the cluster's shared ``spark.checkpoint.dir`` unless the
caller names another shared folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regiomart.sources import fs

SUCCESS_MARKER = "_SUCCESS"


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder for stored tables: ``root`` if given, else ``spark.checkpoint.dir``."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("no work folder: pass root= or set spark.checkpoint.dir "
                           "to a folder every executor can reach")
    return configured.rstrip("/") + "/regiomart"


def table_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{work_root(spark, root)}/tables/{name}"


def new_version() -> str:
    # Sortable by time; the random part keeps concurrent builds apart.
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Newest committed version folder under ``path``, or None."""
    for v in sorted(fs.list_dirs(spark, path), reverse=True):
        if v.startswith("v") and fs.exists(spark, f"{path}/{v}/{SUCCESS_MARKER}"):
            return f"{path}/{v}"
    return None


def store_table(df: DataFrame, name: str, root: str | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of table ``name``; returns its folder."""
    spark = df.sparkSession
    path = f"{table_dir(spark, name, root)}/{new_version()}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_stored(spark: SparkSession, name: str, schema: T.StructType | None = None,
                root: str | None = None) -> DataFrame:
    """The current version of stored table ``name``; raises if none was committed."""
    path = latest_version(spark, table_dir(spark, name, root))
    if path is None:
        raise FileNotFoundError(f"stored table {name} not found; build it first")
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])
    return df
