"""The cleaning job ahead of all reports, and the order table built on what it publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import clean_tables
from orderlens.operators.clean_tables import CLEAN_TABLES_SQL, PUBLISHED
from orderlens.operators.order_facts import order_facts
from orderlens.schemas import SOURCE_SCHEMAS
from orderlens.session import work_path
from orderlens.sources.csv import read_csv_tables, source_row_counts
from orderlens.sources.parquet import OrderTables, read_order_tables
from orderlens.sources.published import PublishedTables


def publish_clean_tables(spark: SparkSession, source: str, root: str, multi_line: bool = True) -> DataFrame:
    """Read the exported CSV files under ``source`` and publish five clean tables under ``root``.

    ``source`` has a folder of headed files per table, ``<table>.csv``. Every row that is kept is written
    once, in the subfolder of its outcome: ``outcome=published``, or the reason why it is in quarantine.
    Returns the number of rows read, removed as repeated or outdated, quarantined and published per table.
    """
    exported = read_csv_tables(spark, source, multi_line=multi_line)
    kept = clean_tables.single_versions(exported)
    target = PublishedTables(spark, root)
    publication = target.publication()
    written = {}

    def write(name: str, judged: DataFrame) -> DataFrame:
        written[name] = publication.write(name, judged, "outcome", gather=False)
        return written[name].where(F.col("outcome") == PUBLISHED)

    everything = F.lit(PUBLISHED)
    customers = write("customers", kept.customers.withColumn("outcome", everything))
    products = write("products", kept.products.withColumn("outcome", everything))
    orders = write("order_headers", clean_tables.judged_orders(kept.order_headers, customers))
    write("order_items", clean_tables.judged_items(kept.order_items, orders, products))
    write("order_payments", clean_tables.judged_payments(kept.order_payments, orders))
    publication.finish()

    outcomes = None
    for name, rows in written.items():
        counted = rows.agg(
            F.count_if(F.col("outcome") != PUBLISHED).alias("quarantined_rows"),
            F.count_if(F.col("outcome") == PUBLISHED).alias("published_rows"),
        ).withColumn("table_name", F.lit(name))
        outcomes = counted if outcomes is None else outcomes.unionByName(counted)
    return (
        source_row_counts(exported)
        .join(outcomes, "table_name")
        .select(
            "table_name",
            F.col("row_count").alias("rows_read"),
            (F.col("row_count") - F.col("quarantined_rows") - F.col("published_rows")).alias("removed_rows"),
            "quarantined_rows",
            "published_rows",
        )
    )


def read_clean_tables(spark: SparkSession, root: str) -> OrderTables:
    """The clean tables as last published under ``root``."""
    target = PublishedTables(spark, root)
    return OrderTables(
        **{
            name: target.read(name).where(F.col("outcome") == PUBLISHED).select(*schema.names)
            for name, schema in SOURCE_SCHEMAS.items()
        }
    )


def publish_order_facts(tables: OrderTables, root: str) -> DataFrame:
    """Publish one row per clean order under ``root``, partitioned by purchase month, and read it back."""
    publication = PublishedTables(tables.order_headers.sparkSession, root).publication()
    facts = publication.write("order_facts", order_facts(tables), "purchase_month")
    publication.finish()
    return facts


def order_fact_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The published order table over a folder of Parquet tables."""
    return publish_order_facts(read_order_tables(spark, folder), work_path(spark, "order_facts"))


CLEAN_TABLES_PUBLISH_SQL = f"WITH {CLEAN_TABLES_SQL}," + """
kept(table_name, n, published) AS (
    SELECT 'customers', (SELECT count(*) FROM clean_customers), (SELECT count(*) FROM clean_customers)
    UNION ALL SELECT 'products', (SELECT count(*) FROM clean_products), (SELECT count(*) FROM clean_products)
    UNION ALL SELECT 'order_headers', (SELECT count(*) FROM order_versions WHERE version = 1),
                     (SELECT count(*) FROM clean_orders)
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
                     (SELECT count(*) FROM clean_items)
    UNION ALL SELECT 'order_payments', (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
                     (SELECT count(*) FROM clean_payments)),
given(table_name, n) AS (
    SELECT 'customers', count(*) FROM customers UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'order_headers', count(*) FROM order_headers
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'order_payments', count(*) FROM order_payments)
SELECT table_name, given.n AS rows_read, given.n - kept.n AS removed_rows, kept.n - published AS quarantined_rows,
       published AS published_rows
FROM given JOIN kept USING (table_name)
"""
