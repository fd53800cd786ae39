"""Forward-looking figures built from aggregates: demand trend, lifetime value,
repeat propensity and RFM segments.

Each is a closed-form statistic over grouped data (least squares from sums,
rates, quantile scores), so it runs as ordinary distributed aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.items import _lines_with_category, _order_months
from orderlens.operators.paid import paid_sums, rfm_profile
from orderlens.operators.ranking import join_null_safe
from orderlens.session import materialize
from orderlens.sources.parquet import OrderTables


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def category_demand_forecast(
    items: DataFrame, products: DataFrame, orders: DataFrame, horizon: int = 3
) -> DataFrame:
    """Item lines per category for the ``horizon`` months after the latest purchase month.

    Each category's monthly series runs from its first month to the latest
    month of all orders, with 0 for months without lines; a least-squares
    line over that series gives the forecast (the mean when the series has
    one month), never below 0.
    """
    monthly = (
        _lines_with_category(items, products)
        .join(_order_months(orders), "order_id")
        .groupBy("product_category_name", "month")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    last = orders.select(
        F.trunc(F.max("order_purchase_timestamp").cast("date"), "month")
    ).scalar()
    calendar = (
        monthly.groupBy("product_category_name")
        .agg(F.min("month").alias("_first"))
        .select(
            "product_category_name",
            F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        )
    )
    series = join_null_safe(calendar, monthly, ["product_category_name", "month"], "left").select(
        "product_category_name",
        _month_index(F.col("month")).alias("x"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("y"),
    )
    fit = series.groupBy("product_category_name").agg(
        F.regr_slope("y", "x").alias("_b"),
        F.regr_intercept("y", "x").alias("_a"),
        F.avg("y").alias("_mean"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_step"))
    future_x = _month_index(last) + F.col("_step")
    return steps.select(
        "product_category_name",
        F.add_months(last, F.col("_step")).alias("month"),
        F.greatest(
            F.lit(0.0), F.coalesce(F.col("_a") + F.col("_b") * future_x, F.col("_mean"))
        ).alias("forecast_lines"),
    )


def _people(t: OrderTables) -> DataFrame:
    return (
        t.customers.select("customer_id", "customer_unique_id", "customer_state")
        .join(t.order_headers.select("order_id", "customer_id", "order_purchase_timestamp"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
    )


def customer_lifetime_value(t: OrderTables, months_ahead: int = 12) -> DataFrame:
    """Money paid so far, months of tenure and the expected value of the next ``months_ahead``.

    Tenure counts calendar months from a person's first purchase month to the
    latest purchase month of all orders, both included; the expectation
    extends the person's average monthly spend.
    """
    reference = t.order_headers.select(
        F.trunc(F.max("order_purchase_timestamp").cast("date"), "month")
    ).scalar()
    first = _people(t).groupBy("customer_unique_id").agg(
        F.trunc(F.min("order_purchase_timestamp").cast("date"), "month").alias("_first")
    )
    paid = paid_sums(t, {"customer_unique_id": F.col("customer_unique_id")})
    tenure = (_month_index(reference) - _month_index(F.col("_first")) + 1).cast("int")
    return (
        first.join(paid, "customer_unique_id", "left")
        .withColumn("paid", F.coalesce("paid", F.lit(0)))
        .select(
            "customer_unique_id",
            F.round("paid", 2).cast("decimal(28,2)").alias("paid_to_date"),
            tenure.alias("tenure_months"),
            (F.col("paid").cast("double") * months_ahead / tenure).alias("expected_12m_value"),
        )
    )


def repeat_purchase_propensity(t: OrderTables) -> DataFrame:
    """For each person with exactly one order: the share of people of their home state
    (smallest state among their customer rows) who ordered more than once."""
    people = _people(t).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.min("customer_state").alias("customer_state"),
    )
    rates = people.groupBy("customer_state").agg(
        F.avg(F.when(F.col("_orders") >= 2, 1.0).otherwise(0.0)).alias("repeat_propensity"),
        F.count(F.lit(1)).alias("state_people"),
    )
    first_timers = people.where(F.col("_orders") == 1).select("customer_unique_id", "customer_state")
    return join_null_safe(first_timers, rates, ["customer_state"]).select(
        "customer_unique_id", "customer_state", "repeat_propensity", "state_people"
    )


SEGMENT_RULES = (
    "champions: recent (r >= 4) and repeat (f >= 2)",
    "loyal: repeat buyers otherwise",
    "new: recent single-order buyers",
    "at_risk_big_spenders: lapsed (r <= 2) with m >= 4",
    "hibernating: lapsed otherwise",
    "promising: everyone else",
)


def _bounds_below(bounds: Column, value: Column, n: int) -> Column:
    """How many of the ``n`` sorted bounds lie strictly below ``value``."""
    return sum((bounds[i] < value).cast("int") for i in range(n))


def customer_segments(t: OrderTables) -> DataFrame:
    """RFM scores 1-5 and a named segment per person (see ``SEGMENT_RULES``).

    Recency and money are scored by approximate quintiles over all people
    (5 = most recent, 5 = most money); frequency scores its order count,
    capped at 5. The quintile bounds come from sketch aggregates used as
    scalar subqueries over the materialised profile.
    """
    # Written once: the profile feeds the scores and both quantile sketches.
    rfm = materialize(rfm_profile(t), "rfm_profile")
    quintiles = [0.2, 0.4, 0.6, 0.8]
    r_bounds = rfm.select(F.percentile_approx("recency_days", quintiles, 10000)).scalar()
    m_bounds = rfm.select(
        F.percentile_approx(F.col("monetary").cast("double"), quintiles, 10000)
    ).scalar()
    recency = F.col("recency_days")
    money = F.col("monetary").cast("double")
    r = F.when(recency.isNull(), F.lit(1)).otherwise(5 - _bounds_below(r_bounds, recency, 4))
    m = 1 + _bounds_below(m_bounds, money, 4)
    f = F.least(F.col("frequency"), F.lit(5))
    scored = rfm.select(
        "*", r.cast("int").alias("r_score"), f.cast("int").alias("f_score"), m.cast("int").alias("m_score")
    )
    rs, fs, ms = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((rs >= 4) & (fs >= 2), "champions")
        .when(fs >= 2, "loyal")
        .when(rs >= 4, "new")
        .when((rs <= 2) & (ms >= 4), "at_risk_big_spenders")
        .when(rs <= 2, "hibernating")
        .otherwise("promising")
    )
    return scored.withColumn("segment", segment)


_MONTHS = """
WITH m AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
           FROM order_headers WHERE order_purchase_timestamp IS NOT NULL)
"""

CATEGORY_DEMAND_FORECAST_SQL = _MONTHS + """
, lines AS (SELECT p.product_category_name AS cat, m.month, count(*) AS n
            FROM (SELECT DISTINCT * FROM order_items) i
            JOIN products p ON i.product_id = p.product_id JOIN m ON i.order_id = m.order_id
            GROUP BY 1, 2),
last AS (SELECT CAST(date_trunc('month', max(order_purchase_timestamp)) AS DATE) AS last
         FROM order_headers),
span AS (SELECT cat, min(month) AS first FROM lines GROUP BY cat),
cal AS (SELECT span.cat,
               CAST(unnest(generate_series(span.first::TIMESTAMP, last.last::TIMESTAMP, INTERVAL 1 MONTH))
                    AS DATE) AS month
        FROM span, last),
filled AS (SELECT cal.cat, year(cal.month) * 12 + month(cal.month) AS x,
                  coalesce(lines.n, 0)::DOUBLE AS y
           FROM cal LEFT JOIN lines ON cal.cat IS NOT DISTINCT FROM lines.cat AND cal.month = lines.month),
fit AS (SELECT cat, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, avg(y) AS mean
        FROM filled GROUP BY cat)
SELECT fit.cat AS product_category_name,
       CAST(last.last + to_months(s.step) AS DATE) AS month,
       greatest(0.0, coalesce(a + b * (year(last.last) * 12 + month(last.last) + s.step), mean))::DOUBLE
         AS forecast_lines
FROM fit, last, (SELECT unnest(range(1, 4)) AS step) s
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH pay AS (SELECT order_id, payment_sequential, any_value(coalesce(payment_value, 0)) AS v
             FROM order_payments GROUP BY order_id, payment_sequential),
linked AS (SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id
           FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id),
paid AS (SELECT l.customer_unique_id, sum(pay.v) AS s
         FROM (SELECT DISTINCT order_id, customer_unique_id FROM linked) l
         JOIN pay ON pay.order_id = l.order_id GROUP BY 1),
first AS (SELECT customer_unique_id,
                 CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS first
          FROM linked WHERE customer_unique_id IS NOT NULL GROUP BY 1),
ref AS (SELECT CAST(date_trunc('month', max(order_purchase_timestamp)) AS DATE) AS r FROM order_headers)
SELECT f.customer_unique_id, round(coalesce(p.s, 0), 2)::DECIMAL(28,2) AS paid_to_date,
       ((year(ref.r) * 12 + month(ref.r)) - (year(f.first) * 12 + month(f.first)) + 1)::INTEGER
         AS tenure_months,
       coalesce(p.s, 0)::DOUBLE * 12
         / ((year(ref.r) * 12 + month(ref.r)) - (year(f.first) * 12 + month(f.first)) + 1)
         AS expected_12m_value
FROM first f CROSS JOIN ref LEFT JOIN paid p ON p.customer_unique_id = f.customer_unique_id
"""

REPEAT_PURCHASE_PROPENSITY_SQL = """
WITH people AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders,
                       min(c.customer_state) AS customer_state
                FROM customers c JOIN order_headers o ON c.customer_id = o.customer_id
                WHERE c.customer_unique_id IS NOT NULL GROUP BY 1),
rates AS (SELECT customer_state, avg(CASE WHEN orders >= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS r,
                 count(*)::BIGINT AS n
          FROM people GROUP BY 1)
SELECT p.customer_unique_id, p.customer_state, r.r AS repeat_propensity, r.n AS state_people
FROM people p JOIN rates r ON p.customer_state IS NOT DISTINCT FROM r.customer_state
WHERE p.orders = 1
"""
