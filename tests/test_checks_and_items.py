import pytest

from orderlens.operators import delivery, items, quality
from orderlens.plans import queries
from tests.oracle import assert_matches_sql

ORDERED = [
    ("key_frequency", quality.KEY_FREQUENCY_SQL),
    ("payments_per_order", quality.PAYMENTS_PER_ORDER_SQL),
    ("seller_item_revenue", items.SELLER_ITEM_REVENUE_SQL),
    ("delivery_performance_by_month", delivery.DELIVERY_PERFORMANCE_BY_MONTH_SQL),
]

UNORDERED = [
    ("distinct_item_sequence_values", quality.DISTINCT_ITEM_SEQUENCE_VALUES_SQL),
    ("payment_method_summary", quality.PAYMENT_METHOD_SUMMARY_SQL),
    ("delivered_dates_by_status", quality.DELIVERED_DATES_BY_STATUS_SQL),
    ("column_null_profile", quality.COLUMN_NULL_PROFILE_SQL),
    ("duplicate_row_report", quality.DUPLICATE_ROW_REPORT_SQL),
    ("conflicting_order_versions", quality.CONFLICTING_ORDER_VERSIONS_SQL),
    ("order_headers_distinct", quality.ORDER_HEADERS_DISTINCT_SQL),
    ("orphan_references", quality.ORPHAN_REFERENCES_SQL),
    ("order_status_counts", quality.ORDER_STATUS_COUNTS_SQL),
    ("delivery_date_anomalies", quality.DELIVERY_DATE_ANOMALIES_SQL),
    ("payment_reconciliation", quality.PAYMENT_RECONCILIATION_SQL),
    ("category_sales_from_prices", items.CATEGORY_SALES_FROM_PRICES_SQL),
    ("freight_share_trend", items.FREIGHT_SHARE_TREND_SQL),
    ("freight_share_by_category", items.FREIGHT_SHARE_BY_CATEGORY_SQL),
    ("top_products_per_category", items.TOP_5_PRODUCTS_PER_CATEGORY_SQL),
    ("basket_size_distribution", items.BASKET_SIZE_DISTRIBUTION_SQL),
    ("installment_profile_by_type", items.INSTALLMENT_PROFILE_BY_TYPE_SQL),
    ("delayed_orders_by_state", delivery.DELAYED_ORDERS_BY_STATE_SQL),
    ("category_late_share", delivery.CATEGORY_LATE_SHARE_SQL),
    ("seller_late_share", delivery.SELLER_LATE_SHARE_SQL),
]


@pytest.mark.parametrize("name,sql", ORDERED)
def test_ordered_checks_match_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, odd), sql, odd, ordered=True)


@pytest.mark.parametrize("name,sql", UNORDERED)
def test_checks_match_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, odd), sql, odd)


def test_key_frequency_min_count_lists_only_repeated_ids(spark, odd):
    rows = queries.key_frequency(spark, odd, min_count=2).collect()
    assert rows and all(r.row_count >= 2 for r in rows)
    ids = [r.order_id for r in rows]
    assert ids == sorted(ids, reverse=True)
