"""What supply from elsewhere costs buyers, how long new sellers stay, and what reviews complain about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiomart.functions import avg_of, clean_category, clean_city, money_sum, ratio, revenue
from regiomart.functions.text import plain_letters
from regiomart.plans.duckdb_sql import MONEY, category_sql, city_sql, ratio_sql


def city_names_unified(sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Every spelling of a city with the one name for all of them: ``state``, ``spelling``, ``row_count``, ``city``.

    Spellings in one state that differ only in accents and case name the same
    city. Its name is the most frequent spelling; among equals the last in
    code point order, which favours accents.
    """
    named = lambda rows, role: rows.select(F.col(f"{role}_state").alias("state"), clean_city(F.col(f"{role}_city")).alias("spelling"))
    rows = named(sellers, "seller").unionByName(named(customers, "customer")).where("state is not null and spelling <> ''")
    spellings = rows.groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("row_count"))
    same = Window.partitionBy("state", plain_letters(F.col("spelling")))
    return spellings.withColumn("city", F.max(F.struct("row_count", "spelling")).over(same)["spelling"])


def freight_per_kilogram(weighted_fact: DataFrame) -> DataFrame:
    """Freight per kilogram from each seller state to each customer state.

    Takes the fact with ``product_weight_g``. Lines without a weight above 0
    count in ``line_count`` only.
    """
    weighed = F.col("product_weight_g") > 0
    lanes = weighted_fact.where("seller_state is not null and customer_state is not null").groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(weighed).alias("weighed_count"),
        F.coalesce(F.sum(F.when(weighed, F.col("product_weight_g"))), F.lit(0)).alias("_grams"), money_sum("freight_value", weighed).alias("freight"))
    kilograms = (F.col("_grams").cast("decimal(22,0)") / 1000).cast("decimal(22,3)")
    return lanes.select("seller_state", "customer_state", "line_count", "weighed_count", kilograms.alias("weight_kg"), "freight",
                        ratio(F.col("freight"), kilograms).alias("freight_per_kg"))


def local_sourcing_gain(fact: DataFrame) -> DataFrame:
    """Freight and delivery days that buyers of a state would save, per category, with sellers of their own state.

    The yardstick is the country's mean over lines whose seller and buyer share
    a state. A saving is null when there is no such line to compare with.
    """
    local = F.col("seller_state") == F.col("customer_state")
    known = fact.where("product_category_name is not null and seller_state is not null and customer_state is not null")
    part = lambda kind, column: [f(F.when(kind, F.col(column))) for f in (F.sum, F.count)]
    sums = {f"{name}_{of}": c for kind, name in ((local, "local"), (~local, "outside"))
            for column, short in (("freight_value", "freight"), ("delivery_days", "days"))
            for of, c in zip((short, f"{short}_n"), part(kind, column), strict=True)}
    g = known.groupBy("customer_state", "product_category_name").agg(
        F.count_if(~local).alias("outside_lines"), revenue(~local).alias("outside_revenue"), *[c.alias(n) for n, c in sums.items()])
    # Few rows are left here: one for each state and category.
    country = Window.partitionBy("product_category_name")
    mean = lambda name: ratio(F.sum(f"local_{name}").over(country), F.sum(f"local_{name}_n").over(country))
    g = g.withColumn("_freight", mean("freight")).withColumn("_days", mean("days")).where("outside_lines > 0")
    return g.select("customer_state", "product_category_name", "outside_lines", "outside_revenue",
                    (F.coalesce(F.col("outside_freight").cast("double"), F.lit(0.0)) - F.col("outside_lines") * F.col("_freight")).alias("freight_saving"),
                    (ratio(F.col("outside_days"), F.col("outside_days_n")) - F.col("_days")).alias("days_saving"))


def seller_cohort_retention(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Of the sellers of a state that first sold in a month, how many sell in each month from then on.

    Cohorts run to the last month in which anyone sells; months without sales count 0.
    """
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")
    active = (items.select("order_id", "seller_id").join(orders.select("order_id", month), "order_id").where("month is not null")
              .groupBy("seller_id", "month").agg(F.lit(1).alias("_sold"))
              .join(sellers.select("seller_id", "seller_state").distinct(), "seller_id"))
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("seller_id")))
    counts = joined.groupBy("seller_state", "cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("seller_state", "cohort_month").agg(
        F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("n"))).alias("cohort_sellers"), F.max("month").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("_active"))
    # One row for each state and month: few enough for a single window.
    spread = cohorts.withColumn("_end", F.max("_last").over(Window.partitionBy())).withColumn(
        "_month", F.explode(F.expr("sequence(cohort_month, _end, interval 1 month)")))
    active_sellers = F.coalesce(F.col("_active")[F.col("_month")], F.lit(0))
    return spread.select("seller_state", "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_since"), "cohort_sellers",
                         active_sellers.cast("bigint").alias("active_sellers"), ratio(active_sellers, F.col("cohort_sellers"), 100).alias("retention_pct"))


def review_word_scores(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category and word: the reviews that use it, their mean score and that of the category.

    A review counts once for each category among its order's products. Words
    are runs of letters in lower case.
    """
    scored = (reviews.where("review_score is not null and review_comment_message is not null")
              .select("review_id", "order_id", "review_score", "review_comment_message").dropDuplicates(["review_id", "order_id"]))
    categories = products.select("product_id", clean_category(F.col("product_category_name")).alias("product_category_name"))
    bought = items.select("order_id", "product_id").join(categories, "product_id").select("order_id", "product_category_name").distinct()
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}+"), 0), F.lower))
    judged = scored.join(bought, "order_id").select("product_category_name", "review_score", words.alias("words"))
    # The null word stands for the whole category, so one aggregation gives both means.
    g = judged.select("product_category_name", "review_score", F.explode(F.concat(F.array(F.lit(None).cast("string")), "words")).alias("word")).groupBy(
        "product_category_name", "word").agg(F.count(F.lit(1)).alias("review_count"), avg_of("review_score").alias("avg_score"))
    whole = g.where("word is null").select("product_category_name", F.col("avg_score").alias("category_avg_score"))
    return g.where("word is not null").join(whole, "product_category_name").select(
        "product_category_name", "word", "review_count", "avg_score", "category_avg_score")


CITY_NAMES_UNIFIED_SQL = f"""
WITH named AS (SELECT seller_state AS state, {city_sql('seller_city')} AS spelling FROM sellers
  UNION ALL SELECT customer_state, {city_sql('customer_city')} FROM customers),
spellings AS (SELECT state, spelling, count(*) AS row_count FROM named
  WHERE state IS NOT NULL AND spelling <> '' GROUP BY ALL)
SELECT state, spelling, row_count, first_value(spelling) OVER (
  PARTITION BY state, lower(strip_accents(spelling)) ORDER BY row_count DESC, spelling DESC) AS city FROM spellings"""

FREIGHT_PER_KILOGRAM_SQL = f"""
SELECT seller_state, customer_state, line_count, weighed_count, weight_kg, freight, {ratio_sql('freight', 'weight_kg')} AS freight_per_kg
FROM (SELECT seller_state, customer_state, count(*) AS line_count, count(*) FILTER (product_weight_g > 0) AS weighed_count,
        CAST(coalesce(sum(product_weight_g) FILTER (product_weight_g > 0), 0) / 1000.0 AS DECIMAL(22,3)) AS weight_kg,
        CAST(coalesce(sum(freight_value) FILTER (product_weight_g > 0), 0) AS DECIMAL(22,2)) AS freight
      FROM fact LEFT JOIN (SELECT product_id, product_weight_g FROM products) USING (product_id)
      WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL GROUP BY ALL)"""

LOCAL_SOURCING_GAIN_SQL = f"""
SELECT * FROM (WITH known AS (SELECT *, seller_state = customer_state AS is_local FROM fact
  WHERE product_category_name IS NOT NULL AND seller_state IS NOT NULL AND customer_state IS NOT NULL),
country AS (SELECT product_category_name, avg(CAST(freight_value AS DOUBLE)) AS freight, avg(delivery_days) AS days FROM known WHERE is_local GROUP BY ALL)
SELECT customer_state, product_category_name, count(*) AS outside_lines, {MONEY} AS outside_revenue,
  CAST(coalesce(sum(freight_value), 0) AS DOUBLE) - count(*) * any_value(c.freight) AS freight_saving,
  avg(delivery_days) - any_value(c.days) AS days_saving
FROM known LEFT JOIN country c USING (product_category_name) WHERE NOT is_local GROUP BY customer_state, product_category_name)"""

SELLER_COHORT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT seller_id, seller_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM order_items JOIN order_headers USING (order_id) JOIN sellers USING (seller_id)),
firsts AS (SELECT seller_id, seller_state, min(month) AS cohort_month FROM active GROUP BY ALL),
cohorts AS (SELECT seller_state, cohort_month, count(*) AS cohort_sellers FROM firsts GROUP BY ALL),
months AS (SELECT *, unnest(generate_series(cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS month FROM cohorts),
sold AS (SELECT f.seller_state, cohort_month, month, count(*) AS n FROM active a JOIN firsts f USING (seller_id) GROUP BY ALL)
SELECT seller_state, cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_sellers,
  coalesce(n, 0) AS active_sellers, coalesce(n, 0) * 100.0::DOUBLE / cohort_sellers AS retention_pct
FROM months LEFT JOIN sold USING (seller_state, cohort_month, month)"""

REVIEW_WORD_SCORES_SQL = rf"""
WITH scored AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_message AS message FROM order_reviews
  WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL),
bought AS (SELECT DISTINCT order_id, {category_sql('product_category_name')} AS product_category_name FROM order_items JOIN products USING (product_id)),
judged AS (SELECT product_category_name, review_score, message FROM scored JOIN bought USING (order_id)),
words AS (SELECT product_category_name, review_score, unnest(list_distinct(regexp_extract_all(lower(message), '\p{{L}}+'))) AS word FROM judged)
SELECT product_category_name, word, count(*) AS review_count, avg(review_score) AS avg_score, any_value(c.mean) AS category_avg_score
FROM words JOIN (SELECT product_category_name, avg(review_score) AS mean FROM judged GROUP BY ALL) c USING (product_category_name)
GROUP BY product_category_name, word"""
