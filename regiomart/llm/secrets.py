"""Secret scan: credentials in texts, found through a trigram inverted index.

Each rule is a regular expression. Its mandatory trigrams form a Boolean
query; posting lists (documents by trigram) are intersected and united as the
query says, and only the resulting candidates are searched with the
expression. Rules without mandatory trigrams search every text.

Documents are dealt to index shards by a hash of their id, so the posting list
of a common trigram is spread over all shards. Texts of non-candidates are
never shuffled. All steps are Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiomart.llm.membership import mark_members
from regiomart.llm.storage import stored
from regiomart.llm.trigrams import trigram_query


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds spans of ``kind``; those whose ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)
SHARD_DOCUMENTS = 20_000
BLOCK_MATCHES = 100
NO_SPANS = "array<struct<start:int,rule:int,end:int,kind:string,text:string>>"


def posting_lists(texts: DataFrame, trigrams: list[str], shards: int) -> DataFrame:
    """One row per shard: a map from trigram to the keys of the documents that hold it (any letter case)."""
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("folded"), t))
    return (texts.select("key", F.lower("text").alias("folded"))
            .select("key", F.explode(held).alias("trigram"))
            .groupBy(F.pmod("key", F.lit(shards)).alias("shard"), "trigram").agg(F.collect_set("key").alias("keys"))
            .groupBy("shard").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("postings")))


def candidates(index: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """``key`` and ``rules``, the numbers of the rules whose Boolean query the document meets."""
    postings = lambda t: F.coalesce(F.col("postings")[t], F.array().cast("array<bigint>"))
    hits = [F.struct(F.lit(n).alias("rule"),
                     reduce(F.array_union, [reduce(F.array_intersect, map(postings, sorted(c))) for c in clauses]).alias("keys"))
            for n, clauses in queries.items()]
    return (index.select(F.inline(F.array(*hits))).select("rule", F.explode("keys").alias("key"))
            .groupBy("key").agg(F.collect_set("rule").alias("rules")))


def _spans(n: int, rule: SecretRule) -> Column:
    """Spans of one rule in ``text``: the pieces between matches and the matches add up to positions.

    Appending to an array copies it, so matches are placed within blocks of
    bounded size first and the blocks are then moved to where they begin.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(n).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"), x["match"].alias("text"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= rule.min_length, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    def blocks(matches: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))
        return F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK_MATCHES)), lambda i: F.aggregate(F.slice(matches, i, F.lit(BLOCK_MATCHES)), begin, place))

    def moved(own: Column) -> Column:
        begins = F.aggregate(own, F.array(F.lit(0)), lambda starts, b: F.concat(starts, F.array(F.element_at(starts, -1) + b["at"])))
        shift = lambda s, by: F.struct((s["start"] + by).alias("start"), s["rule"].alias("rule"), (s["end"] + by).alias("end"), s["kind"].alias("kind"), s["text"].alias("text"))
        return F.flatten(F.transform(F.arrays_zip(own.alias("block"), F.slice(begins, F.lit(1), F.size(own)).alias("by")),
                                     lambda b: F.transform(b["block"]["spans"], lambda s: shift(s, b["by"]))))

    return F.when(F.rlike(text, pattern), _once(_once(parts, blocks), moved)).otherwise(F.array().cast(NO_SPANS))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, its spans (start, rule, end, kind, text) by start, then rule.

    Positions count code points, the end is exclusive. Spans of one rule never
    overlap; spans of different rules may. A null or empty text has no spans,
    repeated rows give a result each, other columns are ignored.
    """
    queries = {n: trigram_query(r.pattern) for n, r in enumerate(rules)}
    everywhere = [n for n, clauses in queries.items() if not clauses]
    queries = {n: clauses for n, clauses in queries.items() if clauses}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("key"))
    found = lambda rows, spans: rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("secrets")) if spans else rows.select("doc_id", F.array().cast(NO_SPANS).alias("secrets"))
    always = [_spans(n, rules[n]) for n in everywhere]
    if not queries:
        return found(texts, always)
    trigrams = sorted({t for clauses in queries.values() for c in clauses for t in c})
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    wanted = stored(candidates(posting_lists(texts, trigrams, shards), queries), "secret-candidates")
    marked = mark_members(texts, F.col("key"), wanted, F.col("key"), "candidate")
    searched = marked.where("candidate").join(wanted, "key", "left")
    gated = [F.when(F.array_contains("rules", n), _spans(n, rules[n])).otherwise(F.array().cast(NO_SPANS)) for n in queries]
    return found(marked.where("not candidate"), always).unionByName(found(searched, always + gated))
