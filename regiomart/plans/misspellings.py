"""Misspelt city names and the names they stand for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiomart.functions import clean_city
from regiomart.functions.text import plain_letters
from regiomart.plans.duckdb_sql import city_sql

SHORTEST = 5
TIMES = 10


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one letter dropped, added or replaced, or two neighbours swapped, turn ``a`` into ``b``."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))
    swap = (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swapped(i) == b)
    return (F.levenshtein(a, b) == 1) | swap


def misspelt_city_names(cities: list[DataFrame], shortest: int = SHORTEST, times: int = TIMES) -> DataFrame:
    """``state``, ``name``, ``row_count`` and ``correct_name`` of every city name in the given tables of ``state`` and raw ``city``.

    Names are compared without accents and case. A name of at least ``shortest``
    letters is a slip for another of the same state that is one edit away and
    has at least ``times`` its rows; of several the most frequent counts, then
    the first. A slip of a slip stands for what that one stands for.
    """
    rows = reduce(DataFrame.unionByName, [t.select("state", plain_letters(clean_city(F.col("city"))).alias("name")) for t in cities])
    names = rows.where("state is not null and name <> ''").groupBy("state", "name").agg(F.count(F.lit(1)).alias("row_count")).checkpoint()
    # Names one edit apart have a form in common: one of them, or both, less a letter.
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    forms = names.withColumn("form", F.explode(F.array_distinct(F.concat(F.array("name"), shorter))))
    slips = forms.where(F.length("name") >= shortest).select("state", "form", "name", "row_count")
    right = forms.select("state", "form", F.col("name").alias("other"), F.col("row_count").alias("others"))
    close = (slips.join(right, ["state", "form"]).where(F.col("others") >= times * F.col("row_count"))
             .select("state", "name", "other", "others").distinct().where(_one_edit(F.col("name"), F.col("other"))))
    first = F.row_number().over(Window.partitionBy("state", "name").orderBy(F.desc("others"), "other"))
    stands_for = close.withColumn("n", first).where("n = 1").select("state", "name", F.col("other").alias("correct_name")).checkpoint()
    # Each turn doubles the length of the chains that are followed; rows grow tenfold along them, so they are short.
    while True:
        further = stands_for.select("state", F.col("name").alias("correct_name"), F.col("correct_name").alias("_next"))
        followed = stands_for.join(further, ["state", "correct_name"], "left").checkpoint()
        stands_for = followed.select("state", "name", F.coalesce("_next", "correct_name").alias("correct_name"))
        if followed.where("_next is not null").isEmpty():
            break
    return names.join(stands_for, ["state", "name"], "left").select("state", "name", "row_count", F.coalesce("correct_name", "name").alias("correct_name"))


MISSPELT_CITY_NAMES_SQL = f"""
WITH RECURSIVE cities AS (SELECT seller_state AS state, seller_city AS city FROM sellers UNION ALL SELECT customer_state, customer_city FROM customers
  UNION ALL SELECT entry_state, entry_city FROM address_entries),
plain AS (SELECT state, lower(strip_accents({city_sql('city')})) AS name FROM cities),
names AS (SELECT state, name, count(*) AS row_count FROM plain WHERE state IS NOT NULL AND name <> '' GROUP BY state, name),
links AS (SELECT a.state, a.name, arg_min(b.name, (-b.row_count, b.name)) AS target FROM names a JOIN names b ON a.state = b.state AND b.row_count >= 10 * a.row_count
  WHERE length(a.name) >= 5 AND damerau_levenshtein(a.name, b.name) = 1 GROUP BY ALL),
chains AS (SELECT state, name, row_count, name AS correct_name FROM names
  UNION ALL SELECT c.state, c.name, row_count, target FROM chains c JOIN links l ON c.state = l.state AND c.correct_name = l.name)
SELECT * FROM chains c WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.state = c.state AND l.name = c.correct_name)"""
