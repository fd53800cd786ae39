"""Money actually paid, each payment counted once.

A payment is a distinct ``(order_id, payment_sequential)``; a NULL amount is 0.
A payment reaches the people, places and months of the order rows carrying
its ``order_id`` whose customer exists, and counts once per distinct group it
reaches. Payments are first summed per order, then joined to the distinct
(order, group) links, so every shuffle carries one row per order or link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.functions import month_before, month_start, round_money
from orderlens.operators.cleaning import fill_null_amounts
from orderlens.operators.ranking import rank_within_groups
from orderlens.session import materialize
from orderlens.sources.parquet import OrderTables


def order_paid_totals(payments: DataFrame) -> DataFrame:
    """Per order: the sum of its distinct payments, ``paid``."""
    distinct_payments = fill_null_amounts(payments).dropDuplicates(["order_id", "payment_sequential"])
    return distinct_payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))


def order_links(t: OrderTables, groups: dict[str, Column]) -> DataFrame:
    """Distinct (order_id, group columns) reached through orders and existing customers."""
    customers = t.customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    joined = t.order_headers.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers, "customer_id"
    )
    return joined.select("order_id", *[c.alias(n) for n, c in groups.items()]).distinct()


def paid_sums(t: OrderTables, groups: dict[str, Column]) -> DataFrame:
    """Unrounded paid sums per group, column ``paid``."""
    return (
        order_links(t, groups)
        .join(order_paid_totals(t.order_payments), "order_id")
        .groupBy(*groups)
        .agg(F.sum("paid").alias("paid"))
    )


def _rounded(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(*keys, round_money(F.col("paid")).alias("revenue"))


def paid_revenue_by_customer(t: OrderTables) -> DataFrame:
    """Money paid per person."""
    keys = {"customer_unique_id": F.col("customer_unique_id")}
    return _rounded(paid_sums(t, keys), list(keys))


def paid_revenue_by_state(t: OrderTables) -> DataFrame:
    """Money paid per customer state."""
    keys = {"customer_state": F.col("customer_state")}
    return _rounded(paid_sums(t, keys), list(keys))


def paid_revenue_by_city_state(t: OrderTables) -> DataFrame:
    """Money paid per (city, state) pair exactly as stored."""
    keys = {"customer_city": F.col("customer_city"), "customer_state": F.col("customer_state")}
    return _rounded(paid_sums(t, keys), list(keys))


def _monthly_sums(t: OrderTables) -> DataFrame:
    return paid_sums(t, {"month": month_start(F.col("order_purchase_timestamp"))})


def paid_revenue_by_month(t: OrderTables) -> DataFrame:
    """Money paid per purchase month, in time order, NULL month last."""
    return _rounded(_monthly_sums(t), ["month"]).orderBy(F.col("month").asc_nulls_last())


def monthly_revenue_growth(t: OrderTables) -> DataFrame:
    """Month-over-month growth of money paid; NULL when the previous month is absent or 0.

    The series that is put in order has one row per month.
    """
    sums = _monthly_sums(t).where(F.col("month").isNotNull()).withColumn("before", month_before("paid"))
    prev = F.col("before").cast("double")
    return sums.select(
        "month",
        round_money(F.col("paid")).alias("revenue"),
        F.when(prev != 0, (F.col("paid").cast("double") - prev) / prev).alias("growth"),
    ).orderBy("month")


def customer_revenue_rank_in_state(t: OrderTables, buckets: int = 32) -> DataFrame:
    """Rank of each person by money paid within their state (ties share a rank)."""
    keys = {"customer_state": F.col("customer_state"), "customer_unique_id": F.col("customer_unique_id")}
    # The sums feed the bucket bounds, the value counts and the final join;
    # writing them once keeps the payment joins from running per branch.
    sums = materialize(paid_sums(t, keys), "paid_by_state_person")
    ranked = rank_within_groups(sums, ["customer_state"], "paid", "state_rank", buckets)
    return ranked.select(
        "customer_state",
        "customer_unique_id",
        round_money(F.col("paid")).alias("revenue"),
        "state_rank",
    )


def rfm_profile(t: OrderTables) -> DataFrame:
    """Recency (days before the latest purchase date of all orders), frequency and money paid."""
    reference = t.order_headers.select(
        F.max(F.to_date(F.col("order_purchase_timestamp")))
    ).scalar()
    people = (
        t.customers.select("customer_id", "customer_unique_id")
        .join(t.order_headers.select("order_id", "customer_id", "order_purchase_timestamp"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.max(F.to_date(F.col("order_purchase_timestamp"))).alias("_last"),
            F.count_distinct("order_id").alias("frequency"),
        )
    )
    money = paid_sums(t, {"customer_unique_id": F.col("customer_unique_id")})
    return people.join(money, "customer_unique_id", "left").select(
        "customer_unique_id",
        F.datediff(reference, F.col("_last")).alias("recency_days"),
        "frequency",
        round_money(F.coalesce(F.col("paid"), F.lit(0))).alias("monetary"),
    )


_PAID = """
WITH pay AS (SELECT order_id, payment_sequential, any_value(coalesce(payment_value, 0)) AS v
             FROM order_payments GROUP BY order_id, payment_sequential),
     linked AS (SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id,
                       c.customer_city, c.customer_state
                FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id)
"""

PAID_REVENUE_BY_CUSTOMER_SQL = _PAID + """
SELECT l.customer_unique_id, round(sum(pay.v), 2)::DECIMAL(28,2) AS revenue
FROM (SELECT DISTINCT order_id, customer_unique_id FROM linked) l
JOIN pay ON pay.order_id = l.order_id GROUP BY l.customer_unique_id
"""

PAID_REVENUE_BY_STATE_SQL = _PAID + """
SELECT l.customer_state, round(sum(pay.v), 2)::DECIMAL(28,2) AS revenue
FROM (SELECT DISTINCT order_id, customer_state FROM linked) l
JOIN pay ON pay.order_id = l.order_id GROUP BY l.customer_state
"""

PAID_REVENUE_BY_CITY_STATE_SQL = _PAID + """
SELECT l.customer_city, l.customer_state, round(sum(pay.v), 2)::DECIMAL(28,2) AS revenue
FROM (SELECT DISTINCT order_id, customer_city, customer_state FROM linked) l
JOIN pay ON pay.order_id = l.order_id GROUP BY l.customer_city, l.customer_state
"""

PAID_REVENUE_BY_MONTH_SQL = _PAID + """
SELECT l.month, round(sum(pay.v), 2)::DECIMAL(28,2) AS revenue
FROM (SELECT DISTINCT order_id,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM linked) l
JOIN pay ON pay.order_id = l.order_id GROUP BY l.month ORDER BY l.month ASC NULLS LAST
"""

MONTHLY_REVENUE_GROWTH_SQL = _PAID + """
, m AS (SELECT l.month, sum(pay.v) AS s
        FROM (SELECT DISTINCT order_id,
                     CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
              FROM linked) l
        JOIN pay ON pay.order_id = l.order_id WHERE l.month IS NOT NULL GROUP BY l.month)
SELECT m.month, round(m.s, 2)::DECIMAL(28,2) AS revenue,
       CASE WHEN p.s <> 0 THEN (m.s::DOUBLE - p.s::DOUBLE) / p.s::DOUBLE END AS growth
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
ORDER BY m.month
"""

CUSTOMER_REVENUE_RANK_IN_STATE_SQL = _PAID + """
, g AS (SELECT l.customer_state, l.customer_unique_id, sum(pay.v) AS s
        FROM (SELECT DISTINCT order_id, customer_state, customer_unique_id FROM linked) l
        JOIN pay ON pay.order_id = l.order_id GROUP BY 1, 2)
SELECT customer_state, customer_unique_id, round(s, 2)::DECIMAL(28,2) AS revenue,
       (rank() OVER (PARTITION BY customer_state ORDER BY s DESC))::INTEGER AS state_rank
FROM g
"""

RFM_PROFILE_SQL = _PAID + """
, people AS (SELECT customer_unique_id,
                    max(CAST(order_purchase_timestamp AS DATE)) AS last_day,
                    count(DISTINCT order_id) AS frequency
             FROM linked WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id),
money AS (SELECT l.customer_unique_id, sum(pay.v) AS s
          FROM (SELECT DISTINCT order_id, customer_unique_id FROM linked) l
          JOIN pay ON pay.order_id = l.order_id GROUP BY 1)
SELECT p.customer_unique_id,
       date_diff('day', p.last_day,
                 (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM order_headers))::INTEGER
         AS recency_days,
       p.frequency::BIGINT AS frequency,
       round(coalesce(m.s, 0), 2)::DECIMAL(28,2) AS monetary
FROM people p LEFT JOIN money m ON p.customer_unique_id = m.customer_unique_id
"""


def _purchase_months(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", month_start(F.col("order_purchase_timestamp")).alias("month"))
        .distinct()
    )


def voucher_split_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month: paid orders, orders paid partly by voucher and partly otherwise,
    their share, and the voucher part of those orders (payments counted once)."""
    per_order = (
        fill_null_amounts(payments)
        .dropDuplicates(["order_id", "payment_sequential"])
        .groupBy("order_id")
        .agg(
            F.max(F.col("payment_type") == "voucher").alias("_voucher"),
            F.max(F.col("payment_type") != "voucher").alias("_other"),
            F.sum(F.when(F.col("payment_type") == "voucher", F.col("payment_value"))).alias("_v"),
        )
        .withColumn("_split", F.coalesce(F.col("_voucher") & F.col("_other"), F.lit(False)))
    )
    return (
        per_order.join(_purchase_months(orders), "order_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.count_if(F.col("_split")).alias("voucher_split_orders"),
            round_money(
                F.coalesce(F.sum(F.when(F.col("_split"), F.col("_v"))), F.lit(0))
            ).alias("voucher_amount"),
        )
        .withColumn("voucher_split_share", F.col("voucher_split_orders") / F.col("paid_orders"))
        .select("month", "paid_orders", "voucher_split_orders", "voucher_split_share", "voucher_amount")
    )


def installment_revenue_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Card payments per purchase month and number of instalments, with their rounded total."""
    cards = (
        fill_null_amounts(payments)
        .dropDuplicates(["order_id", "payment_sequential"])
        .where(F.col("payment_type") == "credit_card")
    )
    return (
        cards.join(_purchase_months(orders), "order_id")
        .groupBy("month", "payment_installments")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            round_money(F.sum("payment_value")).alias("revenue"),
        )
    )


VOUCHER_SPLIT_ORDERS_SQL = """
WITH pay AS (SELECT order_id, payment_sequential, any_value(payment_type) AS t,
                    any_value(coalesce(payment_value, 0)) AS v
             FROM order_payments GROUP BY 1, 2),
o AS (SELECT order_id, coalesce(bool_or(t = 'voucher') AND bool_or(t <> 'voucher'), false) AS split,
             sum(CASE WHEN t = 'voucher' THEN v END) AS vv
      FROM pay GROUP BY order_id),
m AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
      FROM order_headers WHERE order_purchase_timestamp IS NOT NULL)
SELECT m.month, count(*)::BIGINT AS paid_orders,
       count(*) FILTER (WHERE o.split)::BIGINT AS voucher_split_orders,
       (count(*) FILTER (WHERE o.split))::DOUBLE / count(*) AS voucher_split_share,
       round(coalesce(sum(CASE WHEN o.split THEN o.vv END), 0), 2)::DECIMAL(28,2) AS voucher_amount
FROM o JOIN m ON o.order_id = m.order_id GROUP BY m.month
"""

INSTALLMENT_REVENUE_BY_MONTH_SQL = """
WITH pay AS (SELECT order_id, payment_sequential, any_value(payment_type) AS t,
                    any_value(payment_installments) AS inst,
                    any_value(coalesce(payment_value, 0)) AS v
             FROM order_payments GROUP BY 1, 2),
m AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
      FROM order_headers WHERE order_purchase_timestamp IS NOT NULL)
SELECT m.month, pay.inst AS payment_installments, count(*)::BIGINT AS payments,
       round(sum(pay.v), 2)::DECIMAL(28,2) AS revenue
FROM pay JOIN m ON pay.order_id = m.order_id WHERE pay.t = 'credit_card' GROUP BY 1, 2
"""


def payment_type_shift_by_state(t: OrderTables) -> DataFrame:
    """Each payment type's share of a state's payments per purchase month, and its change
    from the previous calendar month (NULL when that month has no row for the type).

    Payments are distinct keys; a payment reaches the distinct (state, month)
    pairs of its order rows whose customer exists.
    """
    links = order_links(
        t,
        {
            "customer_state": F.col("customer_state"),
            "month": month_start(F.col("order_purchase_timestamp")),
        },
    ).where(F.col("month").isNotNull())
    keyed = t.order_payments.dropDuplicates(["order_id", "payment_sequential"]).select(
        "order_id", "payment_type"
    )
    counts = (
        keyed.join(links, "order_id")
        .groupBy("customer_state", "month", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    everything = F.sum("payments").over(Window.partitionBy("customer_state", "month"))
    shares = counts.withColumn("share", F.col("payments") / everything)
    return shares.select(
        "customer_state",
        "month",
        "payment_type",
        "payments",
        "share",
        (F.col("share") - month_before("share", "customer_state", "payment_type")).alias("share_change"),
    )


PAYMENT_TYPE_SHIFT_BY_STATE_SQL = _PAID + """
, keyed AS (SELECT order_id, payment_sequential, any_value(payment_type) AS payment_type
            FROM order_payments GROUP BY 1, 2),
l AS (SELECT DISTINCT order_id, customer_state,
             CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
      FROM linked WHERE order_purchase_timestamp IS NOT NULL),
c AS (SELECT l.customer_state, l.month, k.payment_type, count(*) AS payments
      FROM keyed k JOIN l ON k.order_id = l.order_id GROUP BY 1, 2, 3),
s AS (SELECT *, payments::DOUBLE / sum(payments) OVER (PARTITION BY customer_state, month) AS share
      FROM c)
SELECT s.customer_state, s.month, s.payment_type, s.payments::BIGINT AS payments, s.share,
       s.share - p.share AS share_change
FROM s LEFT JOIN s p
  ON p.customer_state IS NOT DISTINCT FROM s.customer_state
 AND p.payment_type IS NOT DISTINCT FROM s.payment_type
 AND p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
"""
