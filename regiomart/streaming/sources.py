"""Typed file streams of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regiomart.schemas import RAW_SCHEMAS
from regiomart.sources.tables import _conform


def read_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Stream the files that land in ``folder`` as table ``table`` (declared schema).

    Text files are read as text and then parsed and checked like the batch
    CSV reader does, so missing tokens become null and malformed values raise.
    A stream cannot discover columns file by file, so CSV files must carry the
    declared columns in the declared order; the header is checked against
    them and a file that differs fails instead of being read misaligned.
    """
    schema = RAW_SCHEMAS[table]
    if fmt == "csv":
        schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("enforceSchema", False)
    return _conform(reader.load(folder), table, from_text=(fmt == "csv"))
