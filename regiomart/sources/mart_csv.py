"""CSV exchange of the mart with BI tools.

The export writes headered UTF-8 part files in the mart's column order. Nulls
are empty fields; fields with commas, quotes or line breaks are quoted with
doubled inner quotes; timestamps are ``yyyy-MM-dd HH:mm:ss``; surrounding
spaces are kept. An export's part files lie in the folder itself, so that any
reader of the folder sees one mart. What an earlier export left there moves to
a folder beside it, named like it with ``-earlier-...`` added; nothing is
deleted. The loader binds columns by name and types them with the mart schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiomart.schemas import MART_SCHEMA
from regiomart.sources import fs
from regiomart.sources.store import new_version
from regiomart.sources.tables import _checked_cast

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_mart_csv(mart: DataFrame, path: str) -> str:
    """Write the mart as headered CSV to the folder ``path``, in place of what readers found there.

    The files are moved there once all are written, so a failed export leaves
    the previous one. ``emptyValue`` writes an empty string as ``""`` so that it
    stays apart from a null, which is written as an empty field.
    """
    spark, path = mart.sparkSession, path.rstrip("/")
    out = mart.select(*[F.col(f.name).cast(f.dataType) for f in MART_SCHEMA])
    version = new_version()
    written = f"{path}-written-{version}"
    (out.write.mode("errorifexists").options(**_CSV_OPTIONS)
     .option("quoteAll", "false").option("emptyValue", '""').option("nullValue", "")
     .csv(written))
    earlier = fs.visible(spark, path)
    if earlier:
        fs.move_into(spark, path, earlier, f"{path}-earlier-{version}")
    fs.move_into(spark, written, fs.visible(spark, written), path)
    fs.delete_folder(spark, written)
    return path


def read_mart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored mart CSV folder with the mart schema; a missing or empty folder raises."""
    if not fs.visible(spark, path):
        raise FileNotFoundError(f"stored mart not found at {path}")
    raw = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
           .option("mode", "FAILFAST").option("inferSchema", "false")
           .option("nullValue", None).csv(path))
    missing = [f.name for f in MART_SCHEMA if f.name not in raw.columns]
    if missing:
        raise ValueError(f"stored mart at {path} lacks columns {missing}")
    cols = []
    for f in MART_SCHEMA:
        c = F.col(f"`{f.name}`")
        cols.append(_checked_cast(c, f.name, f.dataType).alias(f.name))
    return raw.select(*cols)
