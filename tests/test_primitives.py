import pytest

from orderlens.plans import primitives as p
from tests.oracle import assert_matches_sql

CASES = [
    ("project_columns", p.PROJECT_COLUMNS_SQL, False),
    ("derive_column", p.DERIVE_COLUMN_SQL, False),
    ("filter_late_delivered", p.FILTER_LATE_DELIVERED_SQL, False),
    ("join_customer_orders", p.JOIN_CUSTOMER_ORDERS_SQL, False),
    ("join_order_items", p.JOIN_ORDER_ITEMS_SQL, False),
    ("join_item_products", p.JOIN_ITEM_PRODUCTS_SQL, False),
    ("global_payment_installments", p.GLOBAL_PAYMENT_INSTALLMENTS_SQL, False),
    ("payment_row_count", p.PAYMENT_ROW_COUNT_SQL, False),
    ("top_payment_type_by_rows", p.TOP_PAYMENT_TYPE_BY_ROWS_SQL, True),
    ("eighth_of_payment_rounded", p.EIGHTH_OF_PAYMENT_ROUNDED_SQL, False),
    ("purchase_month_labels", p.PURCHASE_MONTH_LABELS_SQL, False),
    ("delivery_day_differences", p.DELIVERY_DAY_DIFFERENCES_SQL, False),
    ("city_state_revenue_descending", p.CITY_STATE_REVENUE_DESCENDING_SQL, True),
    ("state_revenue_ascending", p.STATE_REVENUE_ASCENDING_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_primitive_matches_sql(spark, odd, name, sql, ordered):
    assert_matches_sql(getattr(p, name)(spark, odd), sql, odd, ordered=ordered)
