"""The batch job: five source CSV files in, nine business reports out.

Steps: read each CSV with its declared schema (columns bound by position),
fill NULL payment and freight amounts with 0, build the joined sales facts
once and write them as a table in the shared checkpoint folder, derive the six
sales reports and three single-table reports from them, and write each report
as a headed CSV folder named after it, replacing earlier contents. Rerunning
the job, also after a stop part way, rewrites every folder in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import reports
from orderlens.operators.cleaning import fill_null_amounts
from orderlens.operators.joins import sales_facts
from orderlens.session import materialize
from orderlens.sources.csv import read_csv_tables
from orderlens.sources.parquet import OrderTables
from orderlens.sources.sinks import read_csv_report, write_csv_report

REPORT_NAMES = (
    "top_customers_by_revenue",
    "monthly_revenue",
    "revenue_by_city_state",
    "revenue_by_state",
    "most_used_payment_method",
    "delayed_orders",
    "delay_summary",
    "top_product_categories",
    "customer_order_frequency",
)


def build_reports(tables: OrderTables) -> dict[str, DataFrame]:
    """The nine reports; the six sales reports share one materialised fact table."""
    facts = materialize(sales_facts(tables, by_category=True), "kpi_sales_facts")
    delayed = reports.delayed_orders(tables.order_headers)
    return {
        "top_customers_by_revenue": reports.top_customers_from_facts(facts),
        "monthly_revenue": reports.monthly_revenue_from_facts(facts),
        "revenue_by_city_state": reports.revenue_by_city_state_from_facts(facts),
        "revenue_by_state": reports.revenue_by_state_from_facts(facts),
        "most_used_payment_method": reports.most_used_payment_method(tables.order_payments),
        "delayed_orders": delayed,
        "delay_summary": reports.delay_summary(delayed),
        "top_product_categories": reports.top_categories_from_facts(facts),
        "customer_order_frequency": reports.order_frequency_from_facts(facts),
    }


def run_kpi_reports(
    spark: SparkSession, source_folder: str, output_folder: str, multi_line: bool = True
) -> DataFrame:
    """Run the batch job; returns (report_name, row_count) read back from the written folders.

    ``multi_line`` keeps quoted line breaks inside fields; sources known to
    have none can turn it off so that Spark splits large files across tasks.
    """
    raw = read_csv_tables(spark, source_folder, multi_line=multi_line)
    tables = OrderTables(
        customers=raw.customers,
        order_headers=raw.order_headers,
        order_items=fill_null_amounts(raw.order_items, ("freight_value",)),
        products=raw.products,
        order_payments=fill_null_amounts(raw.order_payments),
    )
    out = output_folder.rstrip("/")
    written = None
    for name, report in build_reports(tables).items():
        write_csv_report(report, f"{out}/{name}")
        counted = (
            read_csv_report(spark, f"{out}/{name}", report.schema)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("report_name"), "row_count")
        )
        written = counted if written is None else written.unionByName(counted)
    return written


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m orderlens.plans.kpi_job SOURCE OUTPUT [--single-line]``."""
    import argparse

    parser = argparse.ArgumentParser(description="Write the nine order reports as CSV folders.")
    parser.add_argument("source", help="folder holding the five <table>.csv sources")
    parser.add_argument("output", help="folder receiving one subfolder per report")
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="sources have no line breaks inside fields; lets Spark split large files",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("orderlens-kpi-reports").getOrCreate()
    counts = run_kpi_reports(spark, args.source, args.output, multi_line=not args.single_line)
    for row in counts.collect():
        print(f"{row.report_name}\t{row.row_count}")


if __name__ == "__main__":
    main()
