"""DuckDB statements that restate the fact and mart definitions independently.

They are the tests' second opinion on the Spark plans: each query module
builds its own DuckDB statement from these pieces, over views named like
the raw tables (sellers, customers, products, order_headers, order_items,
order_reviews). Spark's ``initcap``/``trim`` shortcuts are deliberately not
mirrored here: title case and white-space stripping are spelled out.
"""

from __future__ import annotations

# Unicode White_Space as an RE2 class: tab, LF, VT, FF, CR, NEL and every space separator.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def title_sql(x: str) -> str:
    return (rf"array_to_string(list_transform(regexp_extract_all({x}, '\p{{L}}+|\P{{L}}+'), "
            rf"lambda w: upper(w[1]) || lower(w[2:])), '')")


def strip_sql(x: str) -> str:
    return rf"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def days_sql(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000) AS BIGINT)"


def zone_sql(prefix: str) -> str:
    return f"substring(lpad({prefix}, 5, '0'), 1, 2)"


def city_sql(x: str) -> str:
    return title_sql(strip_sql(x))


def category_sql(x: str) -> str:
    return title_sql(f"replace(coalesce({x}, 'Não Informado'), '_', ' ')")


def status_sql(dd: str, pd_: str) -> str:
    return (f"CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered' "
            f"WHEN {dd} > {pd_} THEN 'late' ELSE 'on_time' END")


def route_sql(state: str, seller_state: str, customer_state: str, oz: str, dz: str) -> str:
    both = f"{seller_state} = '{state}' AND {customer_state} = '{state}'"
    return (f"CASE WHEN {both} AND {oz} = {dz} THEN 'metro' "
            f"WHEN {both} THEN 'intrastate' ELSE 'interstate' END")


def mart_ctes(state: str = "BA", review_mean: bool = False) -> str:
    """``WITH`` body defining ``mart`` (the state's dashboard mart)."""
    reviews = ("(SELECT order_id, avg(review_score) AS review_score FROM order_reviews "
               "WHERE order_id IS NOT NULL GROUP BY order_id)") if review_mean else "order_reviews"
    dd = days_sql("order_purchase_timestamp", "order_delivered_customer_date")
    pd_ = days_sql("order_purchase_timestamp", "order_estimated_delivery_date")
    return f"""
state_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers WHERE seller_state = '{state}'),
mart_joined AS (
  SELECT i.order_id, i.product_id, i.seller_id, i.price, i.freight_value,
         o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.order_estimated_delivery_date, p.product_category_name, r.review_score,
         c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         s.seller_zip_code_prefix, s.seller_city, s.seller_state
  FROM (SELECT * FROM order_items WHERE seller_id IN (SELECT seller_id FROM state_sellers)) i
  JOIN order_headers o ON i.order_id = o.order_id
  LEFT JOIN {reviews} r ON i.order_id = r.order_id
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN state_sellers s ON i.seller_id = s.seller_id),
mart AS (
  SELECT order_id, product_id, seller_id, {city_sql('seller_city')} AS seller_city,
         {category_sql('product_category_name')} AS product_category_name,
         price, freight_value, order_purchase_timestamp,
         {status_sql(dd, pd_)} AS deadline_status,
         {dd} AS delivery_days, {pd_} AS promised_days, review_score,
         {city_sql('customer_city')} AS customer_city, customer_state,
         {route_sql(state, 'seller_state', 'customer_state', zone_sql('seller_zip_code_prefix'),
                    zone_sql('customer_zip_code_prefix'))} AS route
  FROM mart_joined)"""


FACT_CTES = f"""
fact AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
         o.order_estimated_delivery_date,
         c.customer_zip_code_prefix, {city_sql('c.customer_city')} AS customer_city, c.customer_state,
         s.seller_zip_code_prefix, {city_sql('s.seller_city')} AS seller_city, s.seller_state,
         p.product_category_name, r.review_score,
         {days_sql('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS delivery_days
  FROM order_items i
  JOIN order_headers o ON i.order_id = o.order_id
  LEFT JOIN order_reviews r ON i.order_id = r.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN sellers s ON i.seller_id = s.seller_id
  LEFT JOIN (SELECT product_id, {category_sql('product_category_name')} AS product_category_name
             FROM products) p ON i.product_id = p.product_id)"""


def fact_with_status_ctes() -> str:
    """``fact`` plus ``fact_status``: each fact row with its deadline status."""
    pd_ = days_sql("order_purchase_timestamp", "order_estimated_delivery_date")
    return FACT_CTES + f""",
fact_status AS (
  SELECT *, {status_sql('delivery_days', pd_)} AS deadline_status FROM fact)"""


def rank_sql(metric: str, keys: list[str]) -> str:
    order = ", ".join([f"{metric} DESC NULLS LAST"] + [f"{k} ASC NULLS LAST" for k in keys])
    return f"CAST(row_number() OVER (ORDER BY {order}) AS BIGINT)"


MONEY = "CAST(coalesce(sum(price), 0) AS DECIMAL(22,2))"


def money_if(cond: str) -> str:
    return f"CAST(coalesce(sum(CASE WHEN {cond} THEN price END), 0) AS DECIMAL(22,2))"


def ratio_sql(num: str, den: str, scale: float | None = None) -> str:
    n = f"CAST({num} AS DOUBLE)" + (f" * {float(scale)!r}" if scale is not None else "")
    return f"({n} / nullif(CAST({den} AS DOUBLE), 0))"
