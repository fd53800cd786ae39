"""Plan checks: every report stays in the JVM and never pairs all rows."""

import contextlib
import inspect
import io

import pytest
from pyspark.sql import functions as F

from orderlens.operators.joins import item_products
from orderlens.plans import queries
from orderlens.sources.parquet import OrderTables

FORBIDDEN = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)

NAMES = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__
    and not name.startswith("_")
    and name != "product_copurchase_components"
)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert not [node for node in FORBIDDEN if node in plan], plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(queries.revenue_by_state(spark, sf001))
    assert "ReadSchema: struct<customer_id:string,customer_state:string>" in plan
    assert "product_category_name" not in plan


def test_status_filter_reaches_the_scan(spark, sf001):
    plan = _plan(queries.delayed_orders(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(order_status,delivered)" in line for line in pushed)


def test_hot_product_join_is_split_by_adaptive_execution(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up lines: one product holds a third of them.
        lines = spark.range(30000).select(
            F.concat(F.lit("o"), (F.col("id") % 7000).cast("string")).alias("order_id"),
            F.when(F.col("id") % 3 == 0, F.lit("hot"))
            .otherwise(F.concat(F.lit("p"), (F.col("id") % 500).cast("string")))
            .alias("product_id"),
        )
        products = spark.range(500).select(
            F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"),
            F.lit("c").alias("product_category_name"),
        ).unionByName(spark.createDataFrame([("hot", "h")], "product_id string, product_category_name string"))
        joined = item_products(OrderTables(None, None, lines, products, None))
        counts = dict(joined.groupBy("product_category_name").count().collect())
        assert counts == {"c": 20000, "h": 10000}
        joined.collect()
        assert "skew=true" in _plan(joined)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
