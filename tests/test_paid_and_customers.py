import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from orderlens.functions import city_key
from orderlens.operators import customers, paid
from orderlens.operators.ranking import rank_within_groups
from orderlens.plans import queries
from orderlens.sources.parquet import read_order_tables
from tests.oracle import assert_matches_sql

ORDERED = [
    ("paid_revenue_by_month", paid.PAID_REVENUE_BY_MONTH_SQL),
    ("monthly_revenue_growth", paid.MONTHLY_REVENUE_GROWTH_SQL),
    ("distinct_orders_per_customer", customers.DISTINCT_ORDERS_PER_CUSTOMER_SQL),
]

UNORDERED = [
    ("paid_revenue_by_customer", paid.PAID_REVENUE_BY_CUSTOMER_SQL),
    ("paid_revenue_by_state", paid.PAID_REVENUE_BY_STATE_SQL),
    ("paid_revenue_by_city_state", paid.PAID_REVENUE_BY_CITY_STATE_SQL),
    ("customer_revenue_rank_in_state", paid.CUSTOMER_REVENUE_RANK_IN_STATE_SQL),
    ("rfm_profile", paid.RFM_PROFILE_SQL),
    ("customer_cohort_retention", customers.CUSTOMER_COHORT_RETENTION_SQL),
    ("customer_city_normalized", customers.CUSTOMER_CITY_NORMALIZED_SQL),
]


@pytest.mark.parametrize("name,sql", ORDERED)
def test_ordered_match_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, odd), sql, odd, ordered=True)


@pytest.mark.parametrize("name,sql", UNORDERED)
def test_match_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, odd), sql, odd)


def test_rank_with_few_buckets_matches_sql(spark, odd):
    ranked = paid.customer_revenue_rank_in_state(read_order_tables(spark, odd), buckets=3)
    assert_matches_sql(ranked, paid.CUSTOMER_REVENUE_RANK_IN_STATE_SQL, odd)


def test_city_key_ignores_case_spacing_and_accents(spark):
    df = spark.createDataFrame(
        [("São Paulo",), ("  sao   PAULO\t",), ("SÃO PAULO",), ("são\tpaulo ",)], "c string"
    )
    keys = {r[0] for r in df.select(city_key(F.col("c"))).collect()}
    assert keys == {"sao paulo"}


def test_sample_is_a_binomial_subset(spark, sf01):
    sample = queries.sampled_orders_by_state(spark, sf01)
    again = queries.sampled_orders_by_state(spark, sf01)
    rows = sample.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    orders = spark.read.parquet(f"{sf01}/order_headers.parquet")
    cust = spark.read.parquet(f"{sf01}/customers.parquet").distinct()
    joined = orders.join(cust, "customer_id").groupBy("customer_state").count().collect()
    kept = {}
    for r in rows:
        kept[r.customer_state] = kept.get(r.customer_state, 0) + 1
    for r in joined:
        n, k = r["count"], kept.get(r.customer_state, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_rank_with_heavy_ties_and_null_groups(spark):
    # Made-up values: a large tied block, NULL group and distinct tail.
    rows = [("A", 5.0)] * 50 + [("A", 7.0)] * 3 + [("A", float(i)) for i in range(10)]
    rows += [(None, 1.0), (None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = rank_within_groups(df, ["g"], "v", "r", buckets=4).collect()

    def expected(g, v):
        return 1 + sum(1 for gg, vv in rows if gg == g and vv > v)

    assert len(got) == len(rows)
    assert all(r.r == expected(r.g, r.v) for r in got)


def test_city_key_strips_accents_beyond_latin(spark):
    # Made-up names in Greek and Vietnamese spellings.
    df = spark.createDataFrame([("Άθήνα",), ("Hà Nội",), ("Ångström",)], "c string")
    keys = [r[0] for r in df.select(city_key(F.col("c"))).collect()]
    assert keys == ["αθηνα", "ha noi", "angstrom"]


def test_city_key_decomposes_hangul(spark):
    names = ["서울", "각", "Sé 가a"]
    rows = [(unicodedata.normalize(form, name), name) for name in names for form in ("NFC", "NFD")]
    for row in spark.createDataFrame(rows, "c string, name string").select(city_key(F.col("c")).alias("key"), "name").collect():
        plain = unicodedata.normalize("NFD", row["name"]).lower()
        assert row.key == "".join(x for x in plain if not unicodedata.combining(x))
