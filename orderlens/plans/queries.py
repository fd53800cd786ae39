"""One function per named query over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (
    addresses,
    allocation,
    approx,
    assortment,
    cleaning,
    customers,
    delivery,
    items,
    joins,
    landing,
    logistics,
    order_facts,
    outlook,
    paid,
    predictions,
    quality,
    reports,
)
from orderlens.operators.active_buyers import DailyBuyers
from orderlens.operators.graph import copurchase_components
from orderlens.session import work_path
from orderlens.sources.parquet import read_order_tables, read_table


def sales_base(spark: SparkSession, folder: str) -> DataFrame:
    """The denormalised sales table, one row per (customer, order, item, payment) match."""
    return joins.sales_base(read_order_tables(spark, folder))


def join_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts after each join stage of the sales base (stage, row_count)."""
    return joins.join_row_audit(read_order_tables(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per person (``customer_unique_id``), highest first, ties by id."""
    return reports.top_customers_by_revenue(read_order_tables(spark, folder))


def top_n_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows of the top customers report."""
    return reports.top_n_customers(read_order_tables(spark, folder), 5)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per purchase-month label such as ``2020-Nov``, sorted as text, NULL first."""
    return reports.monthly_revenue(read_order_tables(spark, folder))


def revenue_by_city_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (city, state) pair exactly as stored."""
    return reports.revenue_by_city_state(read_order_tables(spark, folder))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per state, rounded once after summing."""
    return reports.revenue_by_state(read_order_tables(spark, folder))


def top_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product category (each line credited its order's whole payment)."""
    return reports.top_product_categories(read_order_tables(spark, folder))


def customer_order_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Sales-base rows per person (item-payment pairs, not orders), highest first."""
    return reports.customer_order_frequency(read_order_tables(spark, folder))


def revenue_by_state_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (state, category) with the job's per-item crediting of payments."""
    return reports.revenue_by_state_category(read_order_tables(spark, folder))


def top_categories_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """The three categories with most sales-base revenue in each state (position 1..3)."""
    return reports.top_categories_per_state(read_order_tables(spark, folder), 3)


def translated_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue under English labels; untranslated codes keep their name."""
    return reports.translated_category_revenue(
        read_order_tables(spark, folder), read_table(spark, folder, "category_translation")
    )


def most_used_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """The payment type with most rows and its rounded total; no row if empty."""
    return reports.most_used_payment_method(read_table(spark, folder, "order_payments"))


def delayed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with status exactly ``delivered`` that arrived after the estimate, with days late."""
    return reports.delayed_orders(read_table(spark, folder, "order_headers"))


def delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, largest and smallest delay; ``(0, NULL, NULL, NULL)`` when empty."""
    return reports.delay_summary(reports.delayed_orders(read_table(spark, folder, "order_headers")))


def fill_null_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows with a NULL amount set to 0, keeping ``decimal(20,5)``."""
    return cleaning.fill_null_amounts(read_table(spark, folder, "order_payments"))


def fill_null_text(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with NULL person, city and state set to ``NA`` and NULL zip prefix to ``00000``."""
    return cleaning.fill_null_text(read_table(spark, folder, "customers"))


def null_payment_value_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows whose amount is NULL, for review before filling."""
    return cleaning.null_rows(read_table(spark, folder, "order_payments"), "payment_value")


def customers_with_person(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows that name a person (customer_unique_id present; empty text counts)."""
    return cleaning.non_null_rows(read_table(spark, folder, "customers"), "customer_unique_id")


def key_frequency(spark: SparkSession, folder: str, min_count: int = 1) -> DataFrame:
    """Rows per non-NULL order id of the order headers with at least ``min_count`` rows, id descending."""
    return quality.key_frequency(read_table(spark, folder, "order_headers"), "order_id", min_count)


def payments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows per order id (NULL a group), largest first, ties by id ascending."""
    return quality.rows_per_key(read_table(spark, folder, "order_payments"), "order_id")


def distinct_item_sequence_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct non-NULL item line numbers of the item table."""
    return quality.distinct_values(read_table(spark, folder, "order_items"), "order_item_id")


def payment_method_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and exact amount total per payment type, NULL amounts as 0."""
    return quality.payment_method_summary(read_table(spark, folder, "order_payments"))


def delivered_dates_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored status: rows carrying a customer delivery date (may be 0)."""
    return quality.delivered_dates_by_status(read_table(spark, folder, "order_headers"))


def _union_per_table(spark: SparkSession, folder: str, check) -> DataFrame:
    t = read_order_tables(spark, folder)
    frames = [
        check(t.customers, "customers"),
        check(t.order_headers, "order_headers"),
        check(t.order_items, "order_items"),
        check(t.products, "products"),
        check(t.order_payments, "order_payments"),
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULL counts for every column of the five source tables."""
    return _union_per_table(spark, folder, quality.null_profile)


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of each of the five source tables."""
    return _union_per_table(spark, folder, quality.duplicate_summary)


def conflicting_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with at least two distinct header rows: version_count and row_count."""
    return quality.conflicting_versions(read_table(spark, folder, "order_headers"), "order_id")


def order_headers_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The order headers with exact repeated rows removed."""
    return read_table(spark, folder, "order_headers").distinct()


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan rows of the four references between the source tables."""
    t = read_order_tables(spark, folder)
    return quality.orphan_references(
        t.customers, t.order_headers, t.order_items, t.products, t.order_payments
    )


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored status: distinct orders having it and rows, repeats included."""
    return quality.order_status_counts(read_table(spark, folder, "order_headers"))


def delivery_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order row and delivery anomaly it shows (see ``ANOMALY_RULES``)."""
    return quality.delivery_date_anomalies(read_table(spark, folder, "order_headers"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose distinct payments differ from distinct item price plus freight."""
    return quality.payment_reconciliation(
        read_table(spark, folder, "order_items"), read_table(spark, folder, "order_payments")
    )


def category_sales_from_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: item lines and the rounded sum of item prices (NULL prices ignored)."""
    return items.category_sales_from_prices(
        read_table(spark, folder, "order_items"), read_table(spark, folder, "products")
    )


def freight_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Freight total over price total per purchase month and customer state."""
    return items.freight_share_trend(
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "order_headers"),
        read_table(spark, folder, "customers"),
    )


def freight_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: lines with price and freight, and freight total over price total."""
    return items.freight_share_by_category(
        read_table(spark, folder, "order_items"), read_table(spark, folder, "products")
    )


def seller_item_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: lines, rounded price and freight totals, largest sales first."""
    return items.seller_item_revenue(read_table(spark, folder, "order_items"))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five products with most distinct item lines in each category (position 1..5)."""
    return items.top_products_per_category(
        read_table(spark, folder, "order_items"), read_table(spark, folder, "products"), 5
    )


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders have 0, 1, 2, ... distinct item lines."""
    return items.basket_size_distribution(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_items")
    )


def installment_profile_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment type: payments, mean and largest instalments, share above one."""
    return items.installment_profile_by_type(read_table(spark, folder, "order_payments"))


def delayed_orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: distinct late orders, mean and largest delay over joined rows."""
    return delivery.delayed_orders_by_state(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "customers")
    )


def delivery_performance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: delivered rows, late rows, late share, mean days to deliver."""
    return delivery.delivery_performance_by_month(read_table(spark, folder, "order_headers"))


def category_late_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per product category bought: delivered orders, late orders and late share."""
    return delivery.category_late_share(
        read_table(spark, folder, "order_headers"),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "products"),
    )


def seller_late_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller who shipped items: delivered orders, late orders and late share."""
    return delivery.seller_late_share(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_items")
    )


def paid_revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Money paid per person."""
    return paid.paid_revenue_by_customer(read_order_tables(spark, folder))


def paid_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Money paid per purchase month, in time order, NULL month last."""
    return paid.paid_revenue_by_month(read_order_tables(spark, folder))


def paid_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Money paid per customer state."""
    return paid.paid_revenue_by_state(read_order_tables(spark, folder))


def paid_revenue_by_city_state(spark: SparkSession, folder: str) -> DataFrame:
    """Money paid per (city, state) pair exactly as stored."""
    return paid.paid_revenue_by_city_state(read_order_tables(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month growth of money paid; NULL when the previous month is absent or 0."""
    return paid.monthly_revenue_growth(read_order_tables(spark, folder))


def customer_revenue_rank_in_state(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each person by money paid within their state (ties share a rank)."""
    return paid.customer_revenue_rank_in_state(read_order_tables(spark, folder))


def rfm_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (days before the latest purchase date of all orders), frequency and money paid."""
    return paid.rfm_profile(read_order_tables(spark, folder))


def distinct_orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per person with a repeat-buyer flag, most orders first."""
    return customers.distinct_orders_per_customer(
        read_table(spark, folder, "customers"), read_table(spark, folder, "order_headers")
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts by first purchase month; active people per later month offset."""
    return customers.customer_cohort_retention(
        read_table(spark, folder, "customers"), read_table(spark, folder, "order_headers")
    )


def customer_city_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised city and state: distinct raw spellings and customer rows."""
    return customers.customer_city_normalized(read_table(spark, folder, "customers"))


def sampled_orders_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Bernoulli sample of order rows joined to their customer's state."""
    return customers.sampled_orders_by_state(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "customers")
    )


def approx_distinct_buyers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct people per customer state."""
    return approx.approx_distinct_buyers_by_state(read_table(spark, folder, "customers"))


def approx_distinct_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct products sold per purchase month."""
    return approx.approx_distinct_products_by_month(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_items")
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of all item lines, with their line counts."""
    return approx.frequent_products(read_table(spark, folder, "order_items"), 0.01)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of money paid per order (distinct payments, NULL as 0)."""
    return approx.order_value_quantiles(read_table(spark, folder, "order_payments"))


def payment_landing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payment lines judged and written to a typed table and a quarantine, read back."""
    root = work_path(spark, "payment_landing_validation")
    return landing.ingest_landing(
        read_table(spark, folder, "payment_landing"), f"{root}/payments", f"{root}/quarantine"
    )


def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, stray headers, valid and invalid lines, by landing day."""
    return landing.landing_file_summary(read_table(spark, folder, "payment_landing"))


def late_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines arriving more than ``max_lag_days`` after their order's purchase date."""
    return landing.late_landing_lines(
        read_table(spark, folder, "payment_landing"), read_table(spark, folder, "order_headers")
    )



def product_copurchase_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product of the item table: product_id, component_id."""
    return copurchase_components(read_table(spark, folder, "order_items"))


def seller_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and customer state: distinct item lines and their rounded price total."""
    return items.seller_revenue_by_state(
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "order_headers"),
        read_table(spark, folder, "customers"),
    )


def category_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly item sales per category with growth over the previous calendar month."""
    return items.category_sales_growth(
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "order_headers"),
    )


def late_share_by_carrier_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per week (Monday) an order was first handed to the carrier: delivered, late, late share."""
    return delivery.late_share_by_carrier_week(read_table(spark, folder, "order_headers"))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines per category for the three months after the latest purchase month."""
    return outlook.category_demand_forecast(
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "order_headers"),
        3,
    )


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Money paid so far, months of tenure and the expected value of the next 12 months."""
    return outlook.customer_lifetime_value(read_order_tables(spark, folder))


def repeat_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """For each one-order person: the repeat share among people of their home state."""
    return outlook.repeat_purchase_propensity(read_order_tables(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores 1-5 and a named segment per person (see ``SEGMENT_RULES``)."""
    return outlook.customer_segments(read_order_tables(spark, folder))


def repeat_order_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of days between a person's consecutive distinct purchase dates."""
    return customers.repeat_order_gap_days(
        read_table(spark, folder, "customers"), read_table(spark, folder, "order_headers")
    )


def seller_late_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Late share per seller and customer state, to separate seller and region effects."""
    return delivery.seller_late_share_by_state(
        read_table(spark, folder, "order_headers"),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "customers"),
    )


def category_basket_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: orders with known products, and how many span two or more categories."""
    return items.category_basket_mix(
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "products"),
        read_table(spark, folder, "order_headers"),
        read_table(spark, folder, "customers"),
    )


def seller_category_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: item sales, the top category and its share of the seller's sales."""
    return items.seller_category_concentration(
        read_table(spark, folder, "order_items"), read_table(spark, folder, "products")
    )


def seller_repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: buyers and the share who bought from it in two or more orders."""
    return customers.seller_repeat_buyers(
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "order_headers"),
        read_table(spark, folder, "customers"),
    )


def state_delivery_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: delivered orders and approximate median and 90th percentile lead days."""
    return delivery.state_delivery_lead_times(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "customers")
    )


def voucher_split_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: paid orders, orders split between voucher and other payments, voucher part."""
    return paid.voucher_split_orders(
        read_table(spark, folder, "order_payments"), read_table(spark, folder, "order_headers")
    )


def installment_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Card payments and revenue per purchase month and number of instalments."""
    return paid.installment_revenue_by_month(
        read_table(spark, folder, "order_payments"), read_table(spark, folder, "order_headers")
    )


def payment_type_shift_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-type shares of each state's monthly payments and their month-over-month change."""
    return paid.payment_type_shift_by_state(read_order_tables(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Item sales by month, state and category with every subtotal and the grand total."""
    return order_facts.sales_cube(read_order_tables(spark, folder))


def frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which products buyers of another one also order, from three shared orders on."""
    return assortment.frequently_bought_together(read_table(spark, folder, "order_items"), min_orders=3)


def item_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every item line's price against the same product's at its latest earlier sale."""
    return assortment.item_price_changes(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_items")
    )


def active_buyers_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and four-weekly active buyers for every day with orders, from stored summaries."""
    buyers = DailyBuyers(spark, work_path(spark, "daily_buyers"))
    buyers.store_days(read_order_tables(spark, folder))
    return buyers.rolling()


def seller_dispatch_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders handed to the carrier after the shipping limit, and late deliveries."""
    return logistics.seller_dispatch_delays(
        read_table(spark, folder, "order_headers"), read_table(spark, folder, "order_items")
    )


def shipping_lanes(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, freight, delivery days and lateness from each seller state to each customer state."""
    return logistics.shipping_lanes(read_order_tables(spark, folder), read_table(spark, folder, "sellers"))


def payment_allocation_to_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's payments spread over its item lines, to the last unit."""
    return allocation.payment_allocation_to_items(
        read_table(spark, folder, "order_items"), read_table(spark, folder, "order_payments")
    )


def landed_payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Payments in the landed files against those booked."""
    return allocation.landed_payment_reconciliation(
        read_table(spark, folder, "payment_landing"), read_table(spark, folder, "order_payments")
    )


def person_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Where each person lived, and from when to when."""
    return addresses.person_address_history(
        read_table(spark, folder, "customers"), read_table(spark, folder, "order_headers")
    )


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that an order arrives late, for orders in transit and held-out delivered ones."""
    return predictions.late_delivery_scores(predictions.dispatched_orders(read_order_tables(spark, folder)))


def delivery_days_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Expected days from purchase to delivery, for orders in transit and held-out delivered ones."""
    return predictions.delivery_day_estimates(predictions.dispatched_orders(read_order_tables(spark, folder)))
