"""From raw documents to packed training sequences.

``run`` drops toxic texts, exact copies and near copies, weighs the sources
and packs what is left. Each stage's result is written as Parquet in the
cluster's shared work folder and read by the next, so a failed run repeats at
most one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiomart.llm.exact_dedup import find_copies
from regiomart.llm.membership import keep_chosen
from regiomart.llm.mixing import mix_sources
from regiomart.llm.packing import pack_documents
from regiomart.llm.simhash import near_copies
from regiomart.llm.storage import stored
from regiomart.llm.toxicity import fit_toxicity, toxicity_score

#: Whole texts are long, and executors and their Python workers hold a batch of them several times over.
ROWS_AT_ONCE, TEXTS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch", 500

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def few_at_once(stage: Stage) -> Stage:
    """``stage``, in a session that sends at most ``TEXTS_AT_ONCE`` rows at a time to Python.

    The session keeps the setting: a stage's result is computed when it is
    written, and only then does Spark look at it.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(ROWS_AT_ONCE)) <= TEXTS_AT_ONCE:
            spark.conf.set(ROWS_AT_ONCE, TEXTS_AT_ONCE)
        return stage(spark, docs, tables_dir)

    return run_stage


@few_at_once
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the table ``labels``, doesn't reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


@few_at_once
def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_chosen(docs, find_copies(docs))


@few_at_once
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return keep_chosen(docs, near_copies(docs).select("doc_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


@few_at_once
def weigh_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return mix_sources(docs)


@few_at_once
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences, each window filled with related documents."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source weights", weigh_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences made from the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
