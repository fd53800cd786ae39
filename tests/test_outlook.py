import pytest
from pyspark.sql import functions as F

from orderlens.operators import customers, delivery, items, outlook, paid
from orderlens.plans import queries
from tests.oracle import assert_matches_sql

CASES = [
    ("seller_revenue_by_state", items.SELLER_REVENUE_BY_STATE_SQL),
    ("category_sales_growth", items.CATEGORY_SALES_GROWTH_SQL),
    ("late_share_by_carrier_week", delivery.LATE_SHARE_BY_CARRIER_WEEK_SQL),
    ("category_demand_forecast", outlook.CATEGORY_DEMAND_FORECAST_SQL),
    ("customer_lifetime_value", outlook.CUSTOMER_LIFETIME_VALUE_SQL),
    ("repeat_purchase_propensity", outlook.REPEAT_PURCHASE_PROPENSITY_SQL),
    ("repeat_order_gap_days", customers.REPEAT_ORDER_GAP_DAYS_SQL),
    ("seller_late_share_by_state", delivery.SELLER_LATE_SHARE_BY_STATE_SQL),
    ("category_basket_mix", items.CATEGORY_BASKET_MIX_SQL),
    ("seller_category_concentration", items.SELLER_CATEGORY_CONCENTRATION_SQL),
    ("seller_repeat_buyers", customers.SELLER_REPEAT_BUYERS_SQL),
    ("voucher_split_orders", paid.VOUCHER_SPLIT_ORDERS_SQL),
    ("installment_revenue_by_month", paid.INSTALLMENT_REVENUE_BY_MONTH_SQL),
    ("payment_type_shift_by_state", paid.PAYMENT_TYPE_SHIFT_BY_STATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, odd), sql, odd, rel=1e-6)


def test_forecast_follows_an_exact_line(spark):
    # Made-up history: a category whose monthly lines grow by 2 each month.
    rows = []
    for m in range(1, 7):
        for k in range(2 * m):
            rows.append((f"o{m}-{k}", 1, "p1", "s", None, None, None, f"2021-{m:02d}-15 10:00:00"))
    df = spark.createDataFrame(
        rows,
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(20,5), freight_value decimal(20,5), ts string",
    )
    item_rows = df.drop("ts")
    orders = df.select("order_id", F.col("ts").cast("timestamp_ntz").alias("order_purchase_timestamp"))
    products = spark.createDataFrame([("p1", "tools")], "product_id string, product_category_name string")
    got = outlook.category_demand_forecast(item_rows, products, orders, 3).orderBy("month").collect()
    assert [round(r.forecast_lines, 6) for r in got] == [14.0, 16.0, 18.0]
    assert [str(r.month) for r in got] == ["2021-07-01", "2021-08-01", "2021-09-01"]


def test_segments_score_every_person_once(spark, odd):
    seg = queries.customer_segments(spark, odd)
    rows = seg.collect()
    ids = [r.customer_unique_id for r in rows]
    assert len(ids) == len(set(ids))
    assert all(1 <= r.r_score <= 5 and 1 <= r.f_score <= 5 and 1 <= r.m_score <= 5 for r in rows)
    known = [r for r in rows if r.recency_days is not None]
    for a in known[:200]:
        for b in known[:200]:
            if a.recency_days < b.recency_days:
                assert a.r_score >= b.r_score
            if a.monetary < b.monetary:
                assert a.m_score <= b.m_score
    assert {r.segment for r in rows} <= {
        "champions", "loyal", "new", "at_risk_big_spenders", "hibernating", "promising"}


def test_seller_concentration_breaks_ties_by_name_null_last(spark):
    # Made-up lines: seller s1 sells 10.00 in each of "b", "a" and a NULL category.
    lines = spark.createDataFrame(
        [("o1", 1, "pb", "s1", 10.0), ("o1", 2, "pa", "s1", 10.0), ("o2", 1, "pn", "s1", 10.0),
         ("o3", 1, "pn", "s2", 0.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double",
    ).withColumn("price", F.col("price").cast("decimal(20,5)"))
    products = spark.createDataFrame(
        [("pa", "a"), ("pb", "b"), ("pn", None)], "product_id string, product_category_name string"
    )
    got = {r.seller_id: r for r in items.seller_category_concentration(lines, products).collect()}
    assert got["s1"].top_category == "a" and abs(got["s1"].top_category_share - 1 / 3) < 1e-12
    assert got["s2"].top_category is None and got["s2"].top_category_share is None


def test_lead_time_quantiles_within_rank_bounds(spark, sf01):
    from tests.oracle import duckdb_rows

    got = {r.customer_state: r for r in queries.state_delivery_lead_times(spark, sf01).collect()}
    _, rows = duckdb_rows(
        """
        WITH d AS (SELECT order_id, customer_id,
                          date_diff('day', min(CAST(order_purchase_timestamp AS DATE)),
                                    max(order_delivered_customer_date)) AS days
                   FROM order_headers
                   WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                     AND order_purchase_timestamp IS NOT NULL
                   GROUP BY 1, 2)
        SELECT c.customer_state, d.order_id, d.days
        FROM d JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) c
          ON d.customer_id = c.customer_id
        """,
        sf01,
    )
    by_state = {}
    for state, order_id, days in rows:
        by_state.setdefault(state, []).append((order_id, days))
    assert set(got) == set(by_state)
    for state, pairs in by_state.items():
        values = sorted(d for _, d in pairs)
        n = len(values)
        assert got[state].delivered_orders == len({o for o, _ in pairs})
        for q, v in ((0.5, got[state].median_days), (0.9, got[state].p90_days)):
            lo = sum(x < v for x in values) + 1
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
