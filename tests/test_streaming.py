import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.operators import items, landing, paid, quality, reports
from orderlens.plans import streams
from orderlens.schemas import ORDER_HEADERS, ORDER_PAYMENTS, PAYMENT_LANDING
from orderlens.sources.parquet import read_order_tables, read_table
from orderlens.streaming import jobs
from orderlens.streaming.io import read_stream
from tests.oracle import assert_matches_sql, assert_rows_equal, duckdb_rows

STREAM_SQL = [
    ("stream_payment_type_counts", quality.PAYMENT_METHOD_SUMMARY_SQL),
    ("stream_delayed_order_alerts", reports.DELAYED_ORDERS_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM_SQL)
def test_stream_final_result_matches_batch(spark, odd, name, sql):
    assert_matches_sql(getattr(streams, name)(spark, odd), sql, odd)


def test_stream_category_item_sales_matches_batch(spark, odd):
    assert_matches_sql(
        streams.stream_category_item_sales(spark, odd), items.CATEGORY_SALES_FROM_PRICES_SQL, odd
    )


def test_stream_landing_ingest_keeps_valid_lines(spark, odd):
    got = streams.stream_landing_ingest(spark, odd)
    sql = (
        "SELECT source_file, line_no, order_id, payment_sequential, payment_type, "
        "payment_installments, payment_value FROM (" + landing.PAYMENT_LANDING_VALIDATION_SQL
        + ") WHERE is_valid"
    )
    assert_matches_sql(got, sql, odd)


def test_hourly_order_volume(spark, odd):
    sql = (
        "SELECT date_trunc('hour', order_purchase_timestamp) AS window_start, "
        "count(DISTINCT order_id)::BIGINT AS orders FROM order_headers "
        "WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"
    )
    assert_matches_sql(streams.hourly_order_volume_stream(spark, odd), sql, odd)


def test_order_dedup_one_row_per_id(spark, odd):
    got = streams.stream_order_dedup(spark, odd)
    rows = got.collect()
    ids = [r.order_id for r in rows]
    assert len(ids) == len(set(ids))
    source = read_table(spark, odd, "order_headers")
    assert set(ids) == {r.order_id for r in source.select("order_id").distinct().collect()}
    assert got.exceptAll(source).count() == 0


def _split_into_files(spark, df, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet folders to feed a stream in steps."""
    root = tempfile.mkdtemp(prefix="orderlens-stream-src-")
    chunks = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{root}/part{i}"
        chunk.write.parquet(path)
        paths.append(path)
    return paths


def test_paid_revenue_stream_survives_restart_and_repeats(spark, odd):
    payments = read_table(spark, odd, "order_payments")
    doubled = payments.unionByName(payments.limit(500))  # payments arriving twice
    paths = _split_into_files(spark, doubled, 3)
    source = tempfile.mkdtemp(prefix="orderlens-stream-in-")
    out = tempfile.mkdtemp(prefix="orderlens-stream-out-")
    tables = read_order_tables(spark, odd)

    def run():
        stream = read_stream(spark, f"{source}/*", ORDER_PAYMENTS)
        return jobs.paid_revenue_by_state(spark, stream, tables, f"{out}/o", f"{out}/c")

    shutil.copytree(paths[0], f"{source}/a")
    run()
    shutil.copytree(paths[1], f"{source}/b")
    shutil.copytree(paths[2], f"{source}/c")
    first = [tuple(r) for r in run().collect()]
    again = [tuple(r) for r in run().collect()]
    assert_matches_sql(run(), paid.PAID_REVENUE_BY_STATE_SQL, odd)
    assert_rows_equal(again, first)


def test_alerts_not_repeated_after_restart(spark, odd):
    orders = read_table(spark, odd, "order_headers")
    paths = _split_into_files(spark, orders, 2)
    source = tempfile.mkdtemp(prefix="orderlens-stream-in-")
    out = tempfile.mkdtemp(prefix="orderlens-stream-out-")
    def run():
        stream = read_stream(spark, f"{source}/*", ORDER_HEADERS)
        return jobs.delayed_order_alerts(spark, stream, f"{out}/o", f"{out}/c")

    shutil.copytree(paths[0], f"{source}/a")
    run()
    shutil.copytree(paths[1], f"{source}/b")
    run()
    assert_matches_sql(run(), reports.DELAYED_ORDERS_SQL, odd)


def test_daily_revenue_closes_days_behind_watermark(spark, odd):
    got = streams.stream_daily_revenue_watermarked(spark, odd)
    rows = got.collect()
    assert rows, "closed days are emitted"
    days = [r.purchase_day for r in rows]
    assert len(days) == len(set(days))
    orders = read_table(spark, odd, "order_headers")
    last = orders.select(F.max(F.to_date("order_purchase_timestamp"))).first()[0]
    assert max(days) < last


def test_daily_revenue_closed_days_match_batch(spark, odd):
    got = {r.purchase_day: r.revenue for r in streams.stream_daily_revenue_watermarked(spark, odd).collect()}
    _, expected = duckdb_rows(
        """
        WITH pay AS (SELECT order_id, payment_sequential, any_value(coalesce(payment_value, 0)) AS v
                     FROM order_payments GROUP BY 1, 2),
             o AS (SELECT order_id, CAST(min(order_purchase_timestamp) AS DATE) AS day
                   FROM order_headers GROUP BY 1 HAVING min(order_purchase_timestamp) IS NOT NULL)
        SELECT o.day, round(sum(pay.v), 2)::DECIMAL(28,2) FROM pay JOIN o USING (order_id) GROUP BY 1
        """,
        odd,
    )
    expected = dict(expected)
    assert got and all(got[day] == expected[day] for day in got)
    assert len(got) >= len(expected) - 4


def test_order_dedup_restart_emits_each_id_once(spark, odd):
    orders = read_table(spark, odd, "order_headers")
    paths = _split_into_files(spark, orders.unionByName(orders.limit(300)), 2)
    source = tempfile.mkdtemp(prefix="orderlens-stream-in-")
    out = tempfile.mkdtemp(prefix="orderlens-stream-out-")

    def run():
        stream = read_stream(spark, f"{source}/*", ORDER_HEADERS)
        return jobs.order_dedup(spark, stream, f"{out}/o", f"{out}/c")

    shutil.copytree(paths[0], f"{source}/a")
    run()
    shutil.copytree(paths[1], f"{source}/b")
    rows = run().collect()
    ids = [r.order_id for r in rows]
    assert len(ids) == len(set(ids)) == orders.select("order_id").distinct().count()


def test_landing_ingest_restart_gives_each_line_once(spark, odd):
    lines = read_table(spark, odd, "payment_landing")
    paths = _split_into_files(spark, lines, 3)
    source = tempfile.mkdtemp(prefix="orderlens-stream-in-")
    out = tempfile.mkdtemp(prefix="orderlens-stream-out-")

    def run():
        stream = read_stream(spark, f"{source}/*", PAYMENT_LANDING)
        return jobs.landing_ingest(spark, stream, f"{out}/o", f"{out}/c")

    for i, path in enumerate(paths):
        shutil.copytree(path, f"{source}/p{i}")
        got = run()
    got = run()
    assert_matches_sql(got, streams.STREAM_LANDING_INGEST_SQL, odd)
    quarantine = spark.read.parquet(f"{out}/o/quarantine")
    assert quarantine.where("is_valid").count() == 0
    assert quarantine.where("reason IS NULL").count() == 0


def test_streams_over_an_empty_folder_return_no_rows(spark):
    source = tempfile.mkdtemp(prefix="orderlens-stream-in-")
    out = tempfile.mkdtemp(prefix="orderlens-stream-out-")
    payments = read_stream(spark, f"{source}/*", ORDER_PAYMENTS)
    counts = jobs.payment_type_counts(spark, payments, f"{out}/a", f"{out}/ca")
    assert counts.count() == 0 and counts.columns == ["payment_type", "payment_count", "payment_total"]
    lines = read_stream(spark, f"{source}/*", PAYMENT_LANDING)
    assert jobs.landing_ingest(spark, lines, f"{out}/b", f"{out}/cb").count() == 0
