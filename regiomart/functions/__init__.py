"""Column expressions: built-in Spark functions only, so they stay in the JVM."""

from regiomart.functions.dates import floored_days
from regiomart.functions.money import avg_of, money_sum, ratio, revenue, ticket
from regiomart.functions.postal import postal_zone
from regiomart.functions.text import clean_category, clean_city, strip_space, title_case

__all__ = [
    "avg_of", "clean_category", "clean_city", "floored_days", "money_sum", "postal_zone",
    "ratio", "revenue", "strip_space", "ticket", "title_case",
]
