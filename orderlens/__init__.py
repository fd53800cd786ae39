"""orderlens: Spark-native analytics for retail marketplace orders.

The library loads customer, order header, item, product and payment tables,
cleans and checks them, joins them into a sales base and computes business
reports (revenue by person, month, place and category, payment methods, late
deliveries, order frequency) plus data-quality, streaming and incremental jobs.
Every transformation is a lazy DataFrame function built from Spark's own
operators, so Catalyst plans, prunes and pushes down the whole query.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
