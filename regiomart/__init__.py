"""Regional marketplace analytics on Apache Spark.

The package turns six raw marketplace tables (orders, order lines, sellers,
customers, products and reviews) into a national fact table and a per-state
dashboard mart, and measures a chosen state as seller and as buyer: market
share, trade balance, average ticket, delivery routes, lead times, late rates,
review scores and city and category rankings.

Every operator is a ``DataFrame -> DataFrame`` step built from Spark's own
expressions, so Catalyst can prune columns, push filters into the scans and
pick join strategies; nothing is collected to the driver.
"""

__all__ = ["schemas"]
