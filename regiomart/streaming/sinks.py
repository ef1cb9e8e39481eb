"""Sinks: complete snapshots of running aggregates, and an exactly-once append table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from regiomart.sources import fs
from regiomart.sources.store import latest_version, new_version, table_dir

KEPT_SNAPSHOTS = 20


def run_snapshots(stream: DataFrame, name: str, checkpoint: str, root: str | None = None,
                  available_now: bool = True, processing_time: str | None = None,
                  finish: Callable[[DataFrame], DataFrame] | None = None, keep: int = KEPT_SNAPSHOTS):
    """Keep table ``name`` current: each micro-batch writes the whole result as a
    version named by the time of writing, so that a later run follows an earlier
    one even if its batches are numbered from zero again. Readers take the
    newest committed version. ``finish`` turns the running aggregates into the
    stored result.

    Of the versions that this run writes, the newest ``keep`` stay, so a reader
    has that many triggers to finish. Those of earlier runs are left alone.
    Returns the started query."""
    if keep < 1:
        raise ValueError("keep must be at least 1")
    spark = stream.sparkSession
    base = table_dir(spark, name, root)
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{base}/{new_version()}"
        (finish(batch) if finish else batch).write.mode("errorifexists").parquet(version)
        written.append(version)
        while len(written) > keep:
            fs.delete_folder(spark, written.pop(0))

    writer = (stream.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def run_merged(stream: DataFrame, name: str, merge: Callable[[DataFrame], DataFrame], checkpoint: str, root: str | None = None,
               available_now: bool = True, processing_time: str | None = None, keep: int = KEPT_SNAPSHOTS):
    """Keep table ``name`` current from arriving rows of the same columns.

    Each micro-batch writes what ``merge`` makes of the newest version's rows
    and the arriving ones. Rows that come again must change nothing, as a batch
    is repeated after a stop. Versions are named and dropped as in
    ``run_snapshots``."""
    spark = stream.sparkSession
    base = table_dir(spark, name, root)
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        before = latest_version(spark, base)
        if before:
            batch = spark.read.schema(stream.schema).parquet(before).unionByName(batch)
        version = f"{base}/{new_version()}"
        merge(batch).write.mode("errorifexists").parquet(version)
        written.append(version)
        while len(written) > keep:
            fs.delete_folder(spark, written.pop(0))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def run_append(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Append rows to a parquet table at ``path``. The file sink's commit log lists
    only files of committed batches, so readers never see a partial batch."""
    writer = (stream.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def appended(spark: SparkSession, path: str) -> DataFrame:
    if not fs.exists(spark, f"{path}/_spark_metadata"):
        raise FileNotFoundError(f"no streamed table at {path}")
    return spark.read.parquet(path)
