"""Tables stored in buckets of a key, so that joins and groupings on it need no shuffle.

Spark knows of buckets through its catalog only. The number of buckets is part
of the version's folder name, so that any session can enter the table there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiomart.sources.store import latest_version, new_version, table_dir


def store_arranged(df: DataFrame, name: str, key: str, buckets: int | None = None, root: str | None = None) -> None:
    """Write ``df`` as a new version of table ``name``, dealt to ``buckets`` by ``key`` and sorted within each.

    By default there are as many buckets as shuffles have partitions. Tables
    that are to be joined need the same number.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = f"{new_version()}-b{buckets}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet")
     .option("path", f"{table_dir(spark, name, root)}/{version}").saveAsTable(_entry(version)))


def read_arranged(spark: SparkSession, name: str, key: str, root: str | None = None) -> DataFrame:
    """The current version of table ``name``; raises if there is none."""
    path = latest_version(spark, table_dir(spark, name, root))
    if path is None:
        raise FileNotFoundError(f"stored table {name} not found; build it first")
    version = path.rsplit("/", 1)[1]
    if not spark.catalog.tableExists(_entry(version)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {_entry(version)} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {version.rsplit('-b', 1)[1]} BUCKETS LOCATION '{path}'")
    return spark.table(_entry(version))


def _entry(version: str) -> str:
    return "regiomart_" + version.replace("-", "_")
