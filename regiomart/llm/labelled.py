"""Labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiomart.llm.membership import mark_members
from regiomart.llm.storage import stored

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """0 to 4, from the CRC-32 of the id as text; fold 0 is held out of all training."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``fold`` of the labelled documents outside fold 0, or of at most ``most`` of them.

    Which ones is settled by a hash of the id. Rows with a null label or id
    are left out; a document labelled twice counts once, with the greater
    label. Documents without a label are not shuffled.
    """
    known = (labels.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("label")).dropna()
             .where(fold(F.col("_labelled")) != 0).groupBy("_labelled").agg(F.max("label").alias("label")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if most is None:
        known = stored(known, "known-labels")
        texts = mark_members(texts, F.col("doc_id"), known, F.col("_labelled"), "_wanted").where("_wanted")
    else:
        known = F.broadcast(known.orderBy(F.xxhash64("_labelled"), "_labelled").limit(most))
    return texts.join(known, F.col("doc_id") == F.col("_labelled")).select("doc_id", "text", "label", fold(F.col("doc_id")).alias("fold"))


def one_each(rows: DataFrame, value: str) -> DataFrame:
    """``doc_id``, ``label``, ``fold`` and the least ``value`` of each document, so that rows sharing an id can't swell a sample."""
    return rows.groupBy("doc_id", "label", "fold").agg(F.min(value).alias(value))
