"""Fetching few rows of a large table by key without shuffling the rest.

The wanted keys set bits in one bitmap of fixed size, which is broadcast. Rows
whose bit is clear are certainly not wanted and stay where they are; only the
others, the wanted ones and a few that share a bit, go on to an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiomart.llm.storage import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PAGE_BITS = 32_768  # bits that bitmap_construct_agg packs into one value
BITMAP_BITS = 1 << 26  # 8 MB in all; more wanted keys only let more rows pass


def bit_is_set(bitmap: Column, position: Column) -> Column:
    """Whether bit ``position`` of a binary column is set, bit 0 being the lowest of byte 0."""
    byte = F.conv(F.hex(F.substr(bitmap, (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.pmod(F.floor(byte.cast("int") / F.pow(F.lit(2), F.pmod(position, F.lit(8)))), F.lit(2)) == 1


def mark_members(rows: DataFrame, key: Column, members: DataFrame, member_key: Column, flag: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: false only where ``key`` is certainly not in ``members``."""
    slot = lambda k: F.pmod(F.xxhash64(k), F.lit(BITMAP_BITS))
    pages = (members.select(slot(member_key).alias("_slot"))
             .groupBy(F.shiftright("_slot", 15).alias("_page"))
             .agg(F.bitmap_construct_agg(F.pmod("_slot", F.lit(PAGE_BITS))).alias("_bits")))
    at = slot(key)
    marked = rows.withColumn("_at", at).join(F.broadcast(pages), F.shiftright("_at", 15) == F.col("_page"), "left")
    hit = F.coalesce(bit_is_set(F.col("_bits"), F.pmod("_at", F.lit(PAGE_BITS))), F.lit(False))
    return marked.select(*[rows[c] for c in rows.columns], hit.alias(flag))


def keep_chosen(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``decisions`` (``doc_id``, ``kept``) drops; columns stay as they are.

    Only rows that may be dropped are shuffled. Rows that share a doc_id stay
    if one of them is kept, but of those with the same text (A to Z in any
    case) only one.
    """
    verdicts = stored(decisions.groupBy(F.col("doc_id").alias("judged_id")).agg(F.bool_or("kept").alias("stays"), F.count(F.lit(1)).alias("rows"))
                      .where("not stays or rows > 1").select("judged_id", "stays"), "verdicts")
    whole = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    marked = mark_members(whole, F.col("doc_id"), verdicts, F.col("judged_id"), "judged")
    judged = (marked.where("judged").join(verdicts, F.col("doc_id").eqNullSafe(F.col("judged_id")), "left").where("coalesce(stays, true)")
              .withColumn("text", F.translate("text", CAPITALS, SMALL)).dropDuplicates(["doc_id", "text"]))
    return marked.where("not judged").select("row.*").unionByName(judged.select("row.*"))
