"""A seven-order fixture with hand-checked results.

All rows are made up for the test. They pin the per-item crediting of
payments, dropped orders, NULL groups, half-up rounding and same-day delivery.
"""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import customers, items, joins, paid, reports
from orderlens.schemas import CUSTOMERS, ORDER_HEADERS, ORDER_ITEMS, ORDER_PAYMENTS, PRODUCTS
from orderlens.sources.parquet import OrderTables

D = Decimal


def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S") if s else None


def _d(s):
    return dt.date.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def golden(spark):
    cust = [
        ("c1", "u1", None, "alpha", "AA"), ("c2", "u1", None, "beta", "AA"),
        ("c3", "u2", None, "alpha", "BB"), ("c4", "u3", None, "gamma", "BB"),
        ("c5", "u4", None, "gamma", "BB"), ("c6", None, None, None, "BB"),
        ("c7", "u5", None, "beta", "AA"), ("c8", "u6", None, "beta", "AA"),
    ]
    orders = [
        ("o1", "c1", "delivered", "2018-01-05 10:00:00", "2018-01-20", "2018-01-15"),
        ("o2", "c2", "delivered", "2018-02-01 00:00:00", "2018-02-10", "2018-02-10"),
        ("o3", "c3", "delivered", "2018-04-30 23:59:59", "2018-05-12", "2018-05-10"),
        ("o4", "c4", "canceled", "2018-04-02 08:00:00", "2018-04-20", "2018-04-10"),
        ("o5", "c5", "delivered", "2018-04-03 08:00:00", None, "2018-04-15"),
        ("o6", "c6", "delivered", "2017-12-31 12:00:00", "2018-01-05", "2018-01-10"),
        ("o7", "c7", "shipped", None, None, "2018-03-01"),
    ]
    order_rows = [(o, c, s, _ts(p), None, None, _d(dl), _d(e)) for o, c, s, p, dl, e in orders]
    item_rows = [
        ("o1", 1, "p1", "s1", dt.datetime(2018, 1, 6), D("60.00"), D("5.50")),
        ("o1", 2, "p2", "s1", dt.datetime(2018, 1, 6), D("30.00"), D("4.50")),
        ("o2", 1, "p1", "s1", dt.datetime(2018, 2, 2), D("50.00"), None),
        ("o3", 1, "p2", "s2", dt.datetime(2018, 5, 1), D("110.00"), D("10.00")),
        ("o3", 2, "p9", "s2", dt.datetime(2018, 5, 1), D("5.00"), D("0.00")),
        ("o5", 1, "p1", "s1", dt.datetime(2018, 4, 4), D("20.00"), D("2.00")),
        ("o6", 1, "p3", "s2", dt.datetime(2018, 1, 1), D("2.00"), D("0.68")),
        ("o7", 1, "p1", "s1", dt.datetime(2018, 3, 1), D("9.00"), D("1.00")),
    ]
    product_rows = [(p, c) + (None,) * 7 for p, c in
                    [("p1", "tools"), ("p2", "books"), ("p3", None), ("p4", "games")]]
    pay_rows = [
        ("o1", 1, "card", 1, D("70.00")), ("o1", 2, "voucher", 1, D("30.00")),
        ("o2", 1, "card", 1, D("50.00")), ("o3", 1, "transfer", 1, D("125.00")),
        ("o4", 1, "card", 1, D("40.00")), ("o6", 1, "voucher", 1, D("2.675")),
        ("o7", 1, "card", 1, None),
    ]
    return OrderTables(
        customers=spark.createDataFrame(cust, CUSTOMERS),
        order_headers=spark.createDataFrame(order_rows, ORDER_HEADERS),
        order_items=spark.createDataFrame(item_rows, ORDER_ITEMS),
        products=spark.createDataFrame(product_rows, PRODUCTS),
        order_payments=spark.createDataFrame(pay_rows, ORDER_PAYMENTS),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_join_stage_counts(golden):
    assert [r.row_count for r in joins.join_row_audit(golden).collect()] == [8, 7, 8, 7, 8]
    assert joins.sales_base(golden).count() == 8


def test_top_customers(golden):
    assert rows(reports.top_customers_by_revenue(golden)) == [
        ("u1", D("250.00")), ("u2", D("125.00")), (None, D("2.68")), ("u5", D("0.00"))]


def test_monthly_revenue_sorted_as_text(golden):
    assert rows(reports.monthly_revenue(golden)) == [
        (None, D("0.00")), ("2017-Dec", D("2.68")), ("2018-Apr", D("125.00")),
        ("2018-Feb", D("50.00")), ("2018-Jan", D("200.00"))]


def test_city_and_state(golden):
    assert sorted(rows(reports.revenue_by_city_state(golden)), key=str) == sorted([
        (None, "BB", D("2.68")), ("alpha", "AA", D("200.00")),
        ("alpha", "BB", D("125.00")), ("beta", "AA", D("50.00"))], key=str)
    assert sorted(rows(reports.revenue_by_state(golden))) == [
        ("AA", D("250.00")), ("BB", D("127.68"))]


def test_payment_method_and_tie(golden, spark):
    assert rows(reports.most_used_payment_method(golden.order_payments)) == [
        ("card", 4, D("160.00"))]
    only_o1 = golden.order_payments.where("order_id = 'o1'")
    assert rows(reports.most_used_payment_method(only_o1))[0][0] == "card"
    assert rows(reports.most_used_payment_method(only_o1.limit(0))) == []


def test_delays(golden):
    late = reports.delayed_orders(golden.order_headers)
    assert sorted((r.order_id, r.delay_in_days) for r in late.collect()) == [("o1", 5), ("o3", 2)]
    assert rows(reports.delay_summary(late)) == [(2, 3.5, 5, 2)]
    assert rows(reports.delay_summary(late.limit(0))) == [(0, None, None, None)]


def test_categories_and_frequency(golden):
    assert rows(reports.top_product_categories(golden)) == [
        ("books", D("225.00")), ("tools", D("150.00")), (None, D("2.68"))]
    assert rows(reports.customer_order_frequency(golden)) == [
        ("u1", 5), ("u2", 1), ("u5", 1), (None, 1)]


def test_paid_revenue_counts_each_payment_once(golden):
    assert sorted(rows(paid.paid_revenue_by_customer(golden)), key=str) == sorted([
        ("u1", D("150.00")), ("u2", D("125.00")), ("u3", D("40.00")),
        (None, D("2.68")), ("u5", D("0.00"))], key=str)


def test_category_sales_from_prices(golden):
    got = items.category_sales_from_prices(golden.order_items, golden.products)
    assert sorted(((r.product_category_name, r.item_sales) for r in got.collect()), key=str) == sorted(
        [("books", D("140.00")), ("tools", D("139.00")), (None, D("2.00"))], key=str)


def test_distinct_orders_per_customer(golden):
    got = customers.distinct_orders_per_customer(golden.customers, golden.order_headers)
    assert [(r.customer_unique_id, r.order_count) for r in got.collect()] == [
        ("u1", 2), ("u2", 1), ("u3", 1), ("u4", 1), ("u5", 1), (None, 1)]
