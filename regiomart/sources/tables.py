"""The six raw marketplace tables.

Each table is read from ``<root>/<name>.parquet``, ``<root>/<name>.csv`` or a
folder ``<root>/<name>``. Columns are chosen and typed by name, so extra
columns and any column order are fine. A missing table raises.

CSV inputs follow the dialect of common data-frame exports: a header line,
``"`` as quote and escape, quoted fields that may hold commas, doubled quotes
and line breaks, and the tokens ``NA``, ``NULL``, ``nan`` and empty fields as
missing. Casts are checked: a malformed timestamp or number raises instead of
becoming null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiomart.schemas import OPTIONAL_COLUMNS, RAW_SCHEMAS, TABLE_NAMES
from regiomart.sources import fs

NULL_TOKENS = ("", "NA", "NULL", "nan")

@dataclass(frozen=True)
class MarketplaceTables:
    """The six raw tables, typed by the declared schemas."""

    sellers: DataFrame
    customers: DataFrame
    products: DataFrame
    order_headers: DataFrame
    order_items: DataFrame
    order_reviews: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def _checked_cast(c: Column, name: str, dtype: T.DataType) -> Column:
    """Cast text to ``dtype``; a non-null value that does not parse raises."""
    if isinstance(dtype, T.StringType):
        return c
    parsed = c.try_cast(dtype)
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(
        F.lit(f"malformed value for {name} ({dtype.simpleString()}): "), c))).otherwise(parsed)


def _all_parse(df: DataFrame, schema: T.StructType, null_tokens: tuple[str, ...]) -> Column:
    """True for a row whose typed text values all parse; raises on the first that
    does not. As a filter it is kept even when no typed column is used later."""
    text = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    messages = []
    for f in schema:
        if f.name not in text or isinstance(f.dataType, T.StringType):
            continue
        c = F.col(f"`{f.name}`")
        c = F.when(~c.isin(*null_tokens), c) if null_tokens else c
        messages.append(F.when(c.isNotNull() & c.try_cast(f.dataType).isNull(), F.concat(
            F.lit(f"malformed value for {f.name} ({f.dataType.simpleString()}): "), c)))
    if not messages:
        return F.lit(True)
    message = F.coalesce(*messages)
    return F.when(message.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))


def _conform(df: DataFrame, table: str, from_text: bool) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    present = set(df.columns)
    optional = OPTIONAL_COLUMNS.get(table, frozenset())
    missing = [f.name for f in schema if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"table {table} lacks columns {missing}")
    df = df.where(_all_parse(df, schema, NULL_TOKENS if from_text else ()))
    cols = []
    for f in schema:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if from_text:
            c = F.when(~c.isin(*NULL_TOKENS), c)
            c = _checked_cast(c, f.name, f.dataType)
        elif isinstance(df.schema[f.name].dataType, T.StringType):
            c = _checked_cast(c, f.name, f.dataType)
        elif df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _locate(spark: SparkSession, root: str, name: str, fmt: str | None) -> tuple[str, str]:
    """``<root>/<name>.<fmt>`` (file or folder), else a folder ``<root>/<name>``."""
    root = root.rstrip("/")
    formats = [fmt] if fmt else ["parquet", "csv"]
    for f in formats:
        if fs.exists(spark, f"{root}/{name}.{f}"):
            return f"{root}/{name}.{f}", f
    if fs.exists(spark, f"{root}/{name}"):
        return f"{root}/{name}", "csv" if name.endswith(".csv") else formats[0]
    raise FileNotFoundError(f"table {name} not found under {root}")


#: Schemas of Parquet tables by path and time of change: finding one out takes a Spark job.
_SCHEMAS: dict[tuple[str, int], T.StructType] = {}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    key = path, fs.changed_at(spark, path)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return spark.read.schema(_SCHEMAS[key]).parquet(path)


def read_table(spark: SparkSession, root: str, name: str, fmt: str | None = None, stored_as: str | None = None, line_breaks: bool = True) -> DataFrame:
    """Read one raw table, typed by its declared schema, from the file or folder ``stored_as`` or its own name.

    Quoted CSV fields may hold line breaks, even in columns that no job uses, so
    each CSV file is read by one task. Pass ``line_breaks=False`` for large files
    known to have none: they are split among tasks.
    """
    path, f = _locate(spark, root, stored_as or name, fmt)
    if f == "csv":
        raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
               .option("multiLine", line_breaks).option("mode", "FAILFAST")
               .option("inferSchema", False).option("nullValue", None)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
        return _conform(raw, name, from_text=True)
    return _conform(_read_parquet(spark, path), name, from_text=False)


def read_tables(spark: SparkSession, root: str, fmt: str | None = None, names: dict[str, str] | None = None, line_breaks: bool = True) -> MarketplaceTables:
    """Read all six tables under ``root``; a missing one raises ``FileNotFoundError``.

    ``names`` maps table names to file names, with or without their ending, for exports that are named differently;
    ``line_breaks`` is explained at ``read_table``.
    """
    return MarketplaceTables(**{n: read_table(spark, root, n, fmt, (names or {}).get(n), line_breaks) for n in TABLE_NAMES})


def ingest_counts(tables: MarketplaceTables) -> DataFrame:
    """Rows read per table, repeats included: ``(table, row_count)``.

    Text inputs are validated row by row while they are read (see
    ``_conform``), so the count raises on a malformed value even though it
    uses no column.
    """
    parts = [tables.get(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table"), "row_count") for n in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
