"""Streams that wait for rows of the same order, and buyers per range of dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators.active_buyers import ACTIVE_BUYERS_SQL, DailyBuyers
from orderlens.plans import queries, streams
from orderlens.schemas import ORDER_HEADERS, ORDER_PAYMENTS
from orderlens.sources.parquet import OrderTables, read_order_tables, read_table
from orderlens.streaming import matching
from orderlens.streaming.io import read_stream
from tests.oracle import assert_matches_sql, duckdb_rows


def arrive(table, folder, part, parts):
    """Let one part of ``table`` arrive in ``folder``."""
    table.where(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(folder)


def test_payments_match_orders_across_restarts(spark, odd, tmp_path):
    """Payments come first and some orders last, with a stop after each arrival."""
    folders = {name: f"{tmp_path}/{name}" for name in ("order_payments", "order_headers")}
    tables = {name: read_table(spark, odd, name) for name in folders}
    for steps in ([("order_payments", 0)], [("order_headers", 1), ("order_payments", 1)], [("order_headers", 0)]):
        for name, part in steps:
            arrive(tables[name], folders[name], part, 2)
        if steps == [("order_payments", 0)]:
            arrive(tables["order_headers"].limit(0), folders["order_headers"], 0, 1)
        matched = matching.payment_order_match(
            spark,
            read_stream(spark, folders["order_payments"], ORDER_PAYMENTS),
            read_stream(spark, folders["order_headers"], ORDER_HEADERS),
            f"{tmp_path}/out",
            f"{tmp_path}/checkpoint",
        )
    assert_matches_sql(matched, matching.PAYMENT_ORDER_MATCH_SQL, odd)


def test_alerts_open_and_close_across_restarts(spark, odd, tmp_path):
    orders, folder = read_table(spark, odd, "order_headers"), f"{tmp_path}/orders"
    for part in range(3):
        arrive(orders, folder, part, 3)
        stream = read_stream(spark, folder, ORDER_HEADERS, max_files_per_trigger=1)
        alerts = matching.overdue_order_alerts(spark, stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert_matches_sql(alerts, matching.OVERDUE_ORDER_ALERTS_SQL, odd)
    changes = spark.read.parquet(f"{tmp_path}/out/changes")
    assert changes.groupBy("order_id", "change").count().where("count > 1").isEmpty()
    assert not changes.where("not is_open").isEmpty()


def test_only_undelivered_orders_are_carried_on(spark, tmp_path):
    # Made up: o1 becomes overdue through the purchase of o3, without a row of its own, and is then delivered.
    columns = ORDER_HEADERS.names
    day = {"order_estimated_delivery_date": dt.date(2020, 1, 5)}
    batches = [
        [("o1", "shipped", 1), ("o2", "delivered", 1)],
        [("o3", "shipped", 9), ("o2", "shipped", 1)],
        [("o1", "delivered", 1)],
    ]
    found = []
    for rows in batches:
        made = [
            day | {"order_id": i, "customer_id": "c", "order_status": s, "order_purchase_timestamp": dt.datetime(2020, 1, d)}
            for i, s, d in rows
        ]
        orders = spark.createDataFrame([tuple(row.get(name) for name in columns) for row in made], ORDER_HEADERS)
        orders.coalesce(1).write.mode("append").parquet(f"{tmp_path}/orders")
        stream = read_stream(spark, f"{tmp_path}/orders", ORDER_HEADERS)
        alerts = matching.overdue_order_alerts(spark, stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        found.append({row.order_id: row.days_overdue for row in alerts.collect()})
    assert found == [{}, {"o1": 4, "o3": 4}, {"o3": 4}]
    waiting = spark.read.parquet(f"{tmp_path}/out/waiting").select("batch_id", "order_id").collect()
    assert sorted(map(tuple, waiting)) == [(0, "o1"), (1, "o1"), (1, "o3"), (2, "o3")]
    changes = spark.read.parquet(f"{tmp_path}/out/changes").select("change", "order_id", "is_open").collect()
    assert sorted(map(tuple, changes)) == [(1, "o1", True), (1, "o3", True), (2, "o1", False)]


@pytest.mark.parametrize("name", ["PAYMENT_ORDER_MATCH", "OVERDUE_ORDER_ALERTS"])
def test_stream_in_one_run_matches_sql(spark, sf001, name):
    found = getattr(streams, f"stream_{name.lower()}")(spark, sf001)
    assert_matches_sql(found, getattr(matching, f"{name}_SQL"), sf001)


def test_active_buyers_are_close_to_exact(spark, sf01):
    got = {(row.day, row.window_days): row.active_buyers for row in queries.active_buyers_rolling(spark, sf01).collect()}
    exact = {row[:2]: row[2] for row in duckdb_rows(ACTIVE_BUYERS_SQL, sf01)[1]}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - n) <= max(1, 0.05 * n) for key, n in exact.items())


def test_a_new_day_is_added_without_earlier_orders(spark, sf01, tmp_path):
    tables = read_order_tables(spark, sf01)
    day = F.to_date("order_purchase_timestamp")

    def orders(condition):
        return OrderTables(**(vars(tables) | {"order_headers": tables.order_headers.where(condition)}))

    whole, stepwise = DailyBuyers(spark, f"{tmp_path}/whole"), DailyBuyers(spark, f"{tmp_path}/stepwise")
    assert stepwise.rolling().isEmpty() and stepwise.between("2020-01-01", "2020-12-31") == 0
    whole.store_days(orders(day <= "2020-11-28"))
    for condition in (day < "2020-11-27", day == "2020-11-27", day == "2020-11-28", day == "2020-11-28"):
        stepwise.store_days(orders(condition))
    assert stepwise.between("2020-11-01", "2020-11-28") == whole.between("2020-11-01", "2020-11-28") > 0
    assert stepwise.days().count() == whole.days().count()
