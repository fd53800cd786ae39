import pytest

from orderlens.operators import landing
from orderlens.plans import queries
from tests.oracle import assert_matches_sql, duckdb_rows

UNORDERED = [
    ("payment_landing_validation", landing.PAYMENT_LANDING_VALIDATION_SQL),
    ("late_landing_lines", landing.LATE_LANDING_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", UNORDERED)
def test_landing_matches_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, odd), sql, odd)


def test_landing_file_summary_matches_sql(spark, odd):
    assert_matches_sql(
        queries.landing_file_summary(spark, odd), landing.LANDING_FILE_SUMMARY_SQL, odd, ordered=True
    )


def test_landing_reasons_follow_field_order(spark):
    # Landed lines made up for the test: one per rule, plus a stray header.
    rows = [
        ("payments_20200101.csv", 2, " o1\t", "1", "credit_card", "1", " 10.50 "),
        ("payments_20200101.csv", 3, "", "x", "", "x", "x"),
        ("payments_20200101.csv", 4, "o2", "-1", "voucher", "1", "1"),
        ("payments_20200101.csv", 5, "o3", "1", " ", "1", "1"),
        ("payments_20200101.csv", 6, "o4", "1", "voucher", "1.0", "1"),
        ("payments_20200101.csv", 7, "o5", "1", "voucher", "1", "12,50"),
        ("payments_20200101.csv", 8, "o6", "1", "voucher", "0", None),
        ("payments_20200101.csv", 9, "order_id", "payment_sequential", "payment_type",
         "payment_installments", "payment_value"),
    ]
    schema = ("source_file string, line_no bigint, order_id string, payment_sequential string, "
              "payment_type string, payment_installments string, payment_value string")
    out = {r.line_no: r for r in landing.validate_landing(spark.createDataFrame(rows, schema)).collect()}
    assert sorted(out) == [2, 3, 4, 5, 6, 7, 8]
    assert out[2].is_valid and out[2].order_id == "o1" and str(out[2].payment_value) == "10.50000"
    assert [out[i].reason for i in range(3, 9)] == [
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value", "payment_value",
    ]
    assert out[8].payment_installments == 0 and out[8].payment_sequential == 1


def test_approx_distinct_buyers_within_bounds(spark, sf01):
    got = {r[0]: r[1] for r in queries.approx_distinct_buyers_by_state(spark, sf01).collect()}
    _, exact = duckdb_rows(
        "SELECT customer_state, count(DISTINCT customer_unique_id) FROM customers "
        "WHERE customer_unique_id IS NOT NULL GROUP BY 1", sf01)
    exact = dict(exact)
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_distinct_products_within_bounds(spark, sf01):
    got = {r[0]: r[1] for r in queries.approx_distinct_products_by_month(spark, sf01).collect()}
    _, exact = duckdb_rows(
        "SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE), "
        "count(DISTINCT i.product_id) FROM order_items i JOIN order_headers o "
        "ON i.order_id = o.order_id GROUP BY 1", sf01)
    exact = dict(exact)
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.10 * v for k, v in exact.items())


def test_frequent_products_thresholds(spark, sf01):
    got = {r[0]: r[1] for r in queries.approx_frequent_products(spark, sf01).collect()}
    _, counts = duckdb_rows("SELECT product_id, count(*) FROM order_items GROUP BY 1", sf01)
    n = sum(c for _, c in counts)
    counts = dict(counts)
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_order_value_quantiles_rank_error(spark, sf01):
    got = queries.approx_order_value_quantiles(spark, sf01).collect()
    _, values = duckdb_rows(
        "SELECT sum(v) FROM (SELECT order_id, payment_sequential, "
        "any_value(coalesce(payment_value, 0))::DOUBLE AS v FROM order_payments "
        "GROUP BY 1, 2) GROUP BY order_id", sf01)
    values = sorted(v for (v,) in values)
    n = len(values)
    assert [r.quantile for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        lo = sum(v < r.order_value for v in values) + 1
        hi = sum(v <= r.order_value for v in values)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_ingest_writes_typed_and_quarantine_tables(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/payment_landing.parquet")
    out = landing.ingest_landing(lines, str(tmp_path / "payments"), str(tmp_path / "quarantine"))
    assert_matches_sql(out, landing.PAYMENT_LANDING_VALIDATION_SQL, odd)
    typed = spark.read.parquet(str(tmp_path / "payments"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert "is_valid" not in typed.columns
    assert quarantine.where("is_valid OR reason IS NULL").count() == 0
    headers = lines.where("order_id = 'order_id' AND payment_value = 'payment_value'").count()
    assert typed.count() + quarantine.count() == lines.count() - headers
