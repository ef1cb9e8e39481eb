"""Jobs over stored tables: each takes the session and the folder that holds the tables.

Wide results (texts, spans, token ids) are reduced here to digests, so that
two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiomart.llm.exact_dedup import find_copies
from regiomart.llm.labelled import fold
from regiomart.llm.language import fit_languages, language_of
from regiomart.llm.licenses import scan_licenses
from regiomart.llm.mixing import mix_sources
from regiomart.llm.packing import pack_documents
from regiomart.llm.phrases import collocations
from regiomart.llm.quality import fit_quality, quality_score
from regiomart.llm.secrets import BASE_RULES, scan_secrets
from regiomart.llm.simhash import near_copies
from regiomart.llm.topk import top_k
from regiomart.llm.toxicity import fit_toxicity, toxicity_score
from regiomart.llm.url_filter import filter_urls

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans of leaked credentials, counts by kind, and a digest of the three base kinds."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(_table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawled page: host, path, and the allow or block rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return filter_urls(_table(spark, tables_dir, "pages"), rules)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more than their share, in random order."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: which row of its group of equal texts stays."""
    return find_copies(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-scoring vectors for every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of near copies it belongs to."""
    return near_copies(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as pieces of training sequences, with a checksum of each piece's token ids."""
    packed = pack_documents(_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability of good quality, learnt outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", quality_score(F.col("text"), fit_quality(docs, _table(spark, tables_dir, "labels"))).alias("score"))
    return _decided(scored, 0.3)


def _decided(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the language whose texts are most like it, learnt outside the held-out fold, and ``language``, which is ``und`` if even those are too different."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", language_of(F.col("text"), fit_languages(docs)).alias("found"))
    return found.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), F.col("found.nearest").alias("lang_pred"), "found.score", "found.language")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, learnt outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, _table(spark, tables_dir, "labels"))
    return _decided(docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score")), 0.5)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words stand together most above chance."""
    return collocations(_table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how often it names a licence and where, the licences of its notices, and how good the best match is."""
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    named = F.filter("licenses", lambda s: s["phrase"])
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(named)["start"].alias("first_word"), F.array_max(named)["start"].alias("last_word"),
        listed(named).alias("base_labels"), listed(F.col("licenses")).alias("labels"), F.coalesce(F.array_max(F.transform("licenses", lambda s: s["alike"])), F.lit(0.0)).alias("score"))
