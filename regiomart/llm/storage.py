"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from regiomart.sources.store import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a new folder and read back.

    Later steps read the files instead of computing ``df`` again, and Spark
    then knows the table's real size when it picks a join.
    """
    return stored_parts([df], name)


def stored_parts(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """One or more tables of the same columns, computed and written one after another and read back as one.

    The plan of the result stays the same however many parts there are.
    """
    path = None
    for df in parts:
        path = path or f"{work_root(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}"
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
