"""URL filter: allow and block rules on hosts and path prefixes, looked up by short digest prefixes.

Each URL expands into every host suffix joined with every leading directory
of its path. Rules and expressions meet in an equi-join on the first bytes of
their SHA-256 digests; whole digests then confirm a match, and the longest
matching rule decides. The rule list may be large: it is never collected, and
Spark broadcasts it only when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiomart.llm.membership import CAPITALS, SMALL

PREFIX_DIGITS = 8  # hexadecimal digits of a digest that the join compares


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(max_labels: int, max_directories: int) -> Column:
    """Host suffixes times path prefixes, no longer than the longest rule."""
    labels, steps = F.split("host", r"\."), F.split("path", "/")
    n = F.size(labels)
    joined = lambda parts, start, length, mark: F.array_join(F.slice(parts, start, length), mark)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(n, F.lit(max_labels))), lambda k: joined(labels, n - k + 1, k, "."))
    # One more than the directories there are, so that the sequence never runs backwards; the filter drops it.
    prefixes = F.transform(F.filter(F.sequence(F.lit(1), F.least(F.size(steps), F.lit(max_directories + 1))), lambda k: (k < F.size(steps)) & (k <= max_directories)),
                           lambda k: F.concat(joined(steps, F.lit(1), k, "/"), F.lit("/")))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` (it begins and ends with ``/``) and
    ``verdict``. A rule fits its host and all subdomains when the URL's path
    starts with the rule's; the longest rule wins, and of a rule listed with
    two verdicts the greater in the alphabet. Pages without a fitting rule,
    with a null URL or one without ``://`` get no rule and ``otherwise``.
    Repeated pages get a row each.
    """
    known = rules.select(F.concat("host", "path").alias("known_rule"), "verdict").where("known_rule is not null")
    longest = known.agg(F.max(F.size(F.split(F.substring_index("known_rule", "/", 1), r"\."))).alias("labels"),
                        F.max(F.size(F.split("known_rule", "/")) - 1).alias("directories")).first()
    known = known.withColumn("digest", F.sha2("known_rule", 256)).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          F.monotonically_increasing_id().alias("row"))
    asked = (parsed.withColumn("expression", F.explode_outer(_expressions(longest.labels or 1, longest.directories or 1)))
             .withColumn("asked_digest", F.sha2("expression", 256)).drop("expression"))
    met = asked.join(known, F.substring("asked_digest", 1, PREFIX_DIGITS) == F.col("prefix"), "left")
    confirmed = F.when(F.col("asked_digest") == F.col("digest"), F.struct(F.length("known_rule"), "known_rule", "verdict"))
    best = met.groupBy("row").agg(*[F.first(c).alias(c) for c in ("page_id", "host", "path")], F.max(confirmed).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.known_rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
