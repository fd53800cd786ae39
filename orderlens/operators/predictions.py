"""Models of delivery, learnt from delivered orders and applied to orders in transit.

One delivered order in five is held out of the fit and scored as well, so that the scores can be
checked against what happened. Text values are hashed into a vector of fixed length: the model's
size doesn't depend on how many values there are, and new values need no special care.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import days_between
from orderlens.operators.clean_tables import single_versions
from orderlens.session import materialize
from orderlens.sources.parquet import OrderTables

#: One order in so many is held out.
HELD_OUT = 5
#: Length of the vector that values are hashed into.
VECTOR = 1 << 12
#: What is known about a parcel when the order is placed.
PARCEL = ["customer_state", "category", "weight_kg", "freight", "promised_days"]
#: What is known besides when the carrier takes it over.
HANDOVER = ["item_lines", "purchase_month", "handling_days", "days_after_limit"]


def dispatched_orders(tables: OrderTables) -> DataFrame:
    """One row per order that is delivered or in transit, with what was known at the handover.

    ``delivery_days`` and ``late`` are missing for orders in transit. An order's category is that of its
    dearest item. Orders without a purchase or estimated date, or delivered without a date, are left out.
    """
    clean = single_versions(tables)
    parcels = (
        clean.order_items.join(
            clean.products.select("product_id", "product_category_name", "product_weight_g"), "product_id", "left"
        )
        .groupBy("order_id")
        .agg(
            F.count("*").cast("double").alias("item_lines"),
            (F.sum("product_weight_g") / 1000).cast("double").alias("weight_kg"),
            F.sum("freight_value").cast("double").alias("freight"),
            F.max_by("product_category_name", F.struct("price", "order_item_id")).alias("category"),
            F.to_date(F.max("shipping_limit_date")).alias("limit_date"),
        )
    )
    purchased, arrived = F.to_date("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    estimated, handed = F.col("order_estimated_delivery_date"), F.col("order_delivered_carrier_date")
    delivered = (F.col("order_status") == "delivered") & arrived.isNotNull()
    in_transit = (F.col("order_status") == "shipped") & arrived.isNull()
    return (
        clean.order_headers.where((delivered | in_transit) & purchased.isNotNull() & estimated.isNotNull())
        .join(clean.customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(parcels, "order_id", "left")
        .select(
            "order_id",
            *PARCEL[:4],
            days_between(estimated, purchased).cast("double").alias("promised_days"),
            "item_lines",
            F.date_format("order_purchase_timestamp", "MM").alias("purchase_month"),
            days_between(handed, purchased).cast("double").alias("handling_days"),
            days_between(handed, F.col("limit_date")).cast("double").alias("days_after_limit"),
            days_between(arrived, purchased).cast("double").alias("delivery_days"),
            (arrived > estimated).alias("late"),
        )
    )


def late_delivery_scores(orders: DataFrame) -> DataFrame:
    """``order_id``, ``late`` (missing in transit) and ``late_probability`` by logistic regression.

    ``orders`` is as ``dispatched_orders`` gives it. Without delivered orders to learn from, probabilities are missing.
    """
    model = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=50)
    probability = vector_to_array("probability")[1]
    return _scored(orders, PARCEL + HANDOVER, "late", model, {"late_probability": probability})


def delivery_day_estimates(orders: DataFrame) -> DataFrame:
    """``order_id``, ``delivery_days`` (missing in transit) and ``expected_days`` by linear regression.

    ``orders`` is as ``dispatched_orders`` gives it. Without delivered orders to learn from, estimates are missing.
    """
    model = LinearRegression(labelCol="label", regParam=1e-2, solver="l-bfgs", maxIter=50)
    return _scored(orders, PARCEL, "delivery_days", model, {"expected_days": F.col("prediction")})


def _scored(orders: DataFrame, features: list[str], outcome: str, model, score: dict) -> DataFrame:
    name, value = next(iter(score.items()))
    numeric = [x for x in features if dict(orders.dtypes)[x] == "double"]
    # The fit reads the orders many times.
    known = materialize(
        orders.select("order_id", outcome, *features)
        .withColumn("label", F.col(outcome).cast("double"))
        .fillna(0.0, numeric)
        .fillna("unknown"),
        f"{outcome}_features",
    )
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(HELD_OUT)) == 0
    training = known.where(F.col("label").isNotNull() & ~held_out)
    wanted = known.where(F.col("label").isNull() | held_out)
    if training.isEmpty():
        return wanted.select("order_id", outcome, F.lit(None).cast("double").alias(name))
    hashed = FeatureHasher(inputCols=features, outputCol="features", numFeatures=VECTOR)
    fitted = Pipeline(stages=[hashed, model]).fit(training)
    return fitted.transform(wanted).select("order_id", outcome, value.alias(name))
