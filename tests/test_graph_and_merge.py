import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orderlens.operators import graph, paid
from orderlens.operators.graph import copurchase_components
from orderlens.operators.incremental import MergeLog, MonthlyRevenueStore, OrderStateStore, purchase_months
from orderlens.schemas import ORDER_HEADERS
from orderlens.session import materialize
from orderlens.sources.parquet import read_order_tables, read_table
from tests.oracle import assert_matches_sql, duckdb_rows


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = {}
    for order_id, product_id in pairs:
        parent.setdefault(product_id, product_id)
        by_order.setdefault(order_id, []).append(product_id)
    for products in by_order.values():
        first = find(products[0])
        for p in products[1:]:
            a, b = find(first), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {p: find(p) for p in parent}


def test_components_match_union_find(spark, odd):
    _, pairs = duckdb_rows("SELECT order_id, product_id FROM order_items", odd)
    expected = _union_find_components(pairs)
    got = {r.product_id: r.component_id for r in copurchase_components(
        read_table(spark, odd, "order_items")).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A made-up chain p00-p01-...-p39 linked through consecutive two-item orders.
    rows = [(f"o{i}", f"p{i:02d}") for i in range(40)] + [(f"o{i}", f"p{i + 1:02d}") for i in range(39)]
    rows += [("solo", "z1"), ("solo", "z1")]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    got = {r.product_id: r.component_id for r in copurchase_components(items).collect()}
    assert got == {**{f"p{i:02d}": "p00" for i in range(40)}, "z1": "z1"}


def test_orders_that_link_nothing_new_leave_the_graph_first(spark, monkeypatch):
    # Made up: many orders of one product, and many of the same two.
    rows = [(f"o{i}", "p3") for i in range(50)] + [(f"q{i}", p) for i in range(50) for p in ("p1", "p2")] + [(None, "p4")]
    written = {}

    def spy(df, job):
        written.setdefault(job, stored := materialize(df, job))
        return stored

    monkeypatch.setattr(graph, "materialize", spy)
    found = copurchase_components(spark.createDataFrame(rows, "order_id string, product_id string"))
    assert dict(map(tuple, found.collect())) == {"p1": "p1", "p2": "p1", "p3": "p3", "p4": "p4"}
    assert written["component_edges"].count() == 4


def test_monthly_revenue_merge_is_idempotent(spark, odd):
    tables = read_order_tables(spark, odd)
    payments = tables.order_payments
    store = MonthlyRevenueStore(spark, tempfile.mkdtemp(prefix="orderlens-merge-"))
    halves = payments.randomSplit([1.0, 1.0], seed=3)
    store.merge(halves[0], tables)
    store.merge(halves[1].unionByName(halves[0].limit(100)), tables)
    before = sorted(map(tuple, store.read().collect()), key=str)
    store.merge(halves[1], tables)
    assert sorted(map(tuple, store.read().collect()), key=str) == before
    sql = paid.PAID_REVENUE_BY_MONTH_SQL
    assert_matches_sql(store.read(), sql.replace("ORDER BY l.month ASC NULLS LAST", ""), odd)


def test_merges_share_purchase_months_without_dealing_them_again(spark, odd, tmp_path):
    tables = read_order_tables(spark, odd)
    months = purchase_months(tables)
    assert "Exchange" not in months.distinct()._jdf.queryExecution().executedPlan().toString()
    store = MonthlyRevenueStore(spark, str(tmp_path))
    part = F.pmod(F.xxhash64("order_id", "payment_sequential"), F.lit(2))
    for i in (0, 1, 0):
        store.merge(tables.order_payments.where(part == i), months)
    sql = paid.PAID_REVENUE_BY_MONTH_SQL
    assert_matches_sql(store.read(), sql.replace("ORDER BY l.month ASC NULLS LAST", ""), odd)


def test_order_state_keeps_most_advanced_row(spark):
    # Made-up exports of one order: shipped snapshot arrives after delivery.
    cols = ("order_id string, customer_id string, order_status string, "
            "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
            "order_delivered_carrier_date date, order_delivered_customer_date date, "
            "order_estimated_delivery_date date")
    delivered = [("o1", "c1", "delivered", None, None, None, None, None)]
    shipped = [("o1", "c1", "shipped", None, None, None, None, None),
               ("o2", "c2", "created", None, None, None, None, None)]
    store = OrderStateStore(spark, tempfile.mkdtemp(prefix="orderlens-state-"))
    store.merge(spark.createDataFrame(delivered, cols))
    store.merge(spark.createDataFrame(shipped, cols))
    store.merge(spark.createDataFrame(shipped, cols))
    state = {r.order_id: r.order_status for r in store.read().collect()}
    assert state == {"o1": "delivered", "o2": "created"}


def test_order_state_one_row_per_order(spark, odd):
    orders = read_table(spark, odd, "order_headers")
    store = OrderStateStore(spark, tempfile.mkdtemp(prefix="orderlens-state-"))
    for part in orders.randomSplit([1.0, 1.0, 1.0], seed=5):
        store.merge(part)
    state = store.read()
    assert state.count() == orders.select("order_id").distinct().count()
    assert state.exceptAll(orders).count() == 0
    assert state.where(F.col("order_status") == "shipped").join(
        orders.where(F.col("order_status") == "delivered"), "order_id").count() == 0


def test_order_state_merge_writes_only_its_export(spark, odd, tmp_path):
    orders = read_table(spark, odd, "order_headers")
    store = OrderStateStore(spark, str(tmp_path), compact_after=4)
    store.merge(orders)
    before = sorted(map(str, store.read().collect()))
    one = orders.where(F.col("order_id") == orders.first().order_id)
    for merges in (2, 3, 1, 2):
        store.merge(one)
        assert len(store.log.merges()) == merges
        assert sorted(map(str, store.read().collect())) == before
    assert store.log.read("orders", store.log.merges()[-1:], ORDER_HEADERS).count() == 1


def test_payments_wait_for_their_orders(spark, odd, tmp_path):
    """Half of the order headers come one merge late, and compaction falls between merges."""
    tables = read_order_tables(spark, odd)
    half = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    early = replace(tables, order_headers=tables.order_headers.where(half))
    store = MonthlyRevenueStore(spark, str(tmp_path), compact_after=2)
    payments = tables.order_payments
    part = F.pmod(F.xxhash64("order_id", "payment_sequential"), F.lit(2))
    store.merge(payments.where(part == 0), early)
    store.merge(payments.where(part == 1), early)
    assert len(store.log.merges()) == 1
    store.merge(payments.limit(0), tables)
    sql = paid.PAID_REVENUE_BY_MONTH_SQL
    assert_matches_sql(store.read(), sql.replace("ORDER BY l.month ASC NULLS LAST", ""), odd)


def test_stopped_merge_is_not_seen(spark, odd, tmp_path, monkeypatch):
    tables = read_order_tables(spark, odd)
    few, all_payments = tables.order_payments.limit(50), tables.order_payments
    revenue, state = MonthlyRevenueStore(spark, f"{tmp_path}/a"), OrderStateStore(spark, f"{tmp_path}/b")
    revenue.merge(few, tables)
    state.merge(tables.order_headers.limit(50))
    before = [sorted(map(str, store.read().collect())) for store in (revenue, state)]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(MergeLog, "commit", stop)
        for merge in (lambda: revenue.merge(all_payments, tables), lambda: state.merge(tables.order_headers)):
            with pytest.raises(KeyboardInterrupt):
                merge()
    assert [sorted(map(str, store.read().collect())) for store in (revenue, state)] == before
    revenue.merge(all_payments, tables)
    sql = paid.PAID_REVENUE_BY_MONTH_SQL
    assert_matches_sql(revenue.read(), sql.replace("ORDER BY l.month ASC NULLS LAST", ""), odd)


def test_stores_read_empty_before_any_merge(spark):
    assert MonthlyRevenueStore(spark, tempfile.mkdtemp(prefix="orderlens-merge-")).read().count() == 0
    assert OrderStateStore(spark, tempfile.mkdtemp(prefix="orderlens-state-")).read().count() == 0
