"""Active buyers over any range of dates, from one stored summary per day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.parquet import OrderTables

SUMMARIES = "sketch binary, day date"
#: Windows that are reported for every day, in days.
WINDOWS = (1, 7, 28)
#: Sketches have 2**LG_SKETCH places, for a typical error of 1 %.
LG_SKETCH = 13


class DailyBuyers:
    """A sketch of the people who bought on each day, stored under ``path``.

    Sketches of several days combine into that of all their people, so a range of dates needs
    neither old orders nor people's ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def store_days(self, tables: OrderTables) -> None:
        """Summarise the days that ``tables`` has orders of, in place of what is stored for them."""
        people = tables.customers.select("customer_id", "customer_unique_id").where("customer_unique_id is not null")
        bought = tables.order_headers.where("order_purchase_timestamp is not null").select(
            "customer_id", F.to_date("order_purchase_timestamp").alias("day")
        )
        (
            bought.join(people.distinct(), "customer_id")
            .groupBy("day")
            .agg(F.hll_sketch_agg("customer_unique_id", LG_SKETCH).alias("sketch"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path)
        )

    def days(self) -> DataFrame:
        """``day`` and ``sketch``; none before the first day is stored."""
        try:
            return self.spark.read.schema(SUMMARIES).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], SUMMARIES)

    def between(self, first: str, last: str) -> int:
        """About how many people bought from ``first`` to ``last``, both included."""
        found = self.days().where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        return found.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] or 0

    def rolling(self, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
        """For each stored day and window, about how many people bought on it or in the days before."""
        days = self.days()
        spans = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
        reached = (
            days.select("day", "sketch", spans)
            .select("sketch", "window_days", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)).alias("on"), "day")
            .select("window_days", "sketch", F.date_add("day", F.col("on")).alias("day"))
        )
        return (
            reached.join(days.select("day"), "day", "left_semi")
            .groupBy("day", "window_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_buyers"))
        )


ACTIVE_BUYERS_SQL = """
WITH bought AS (SELECT DISTINCT c.customer_unique_id, CAST(o.order_purchase_timestamp AS DATE) AS day
                FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
                WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL)
SELECT d.day, w.window_days, count(DISTINCT b.customer_unique_id) AS active_buyers
FROM (SELECT DISTINCT day FROM bought) d CROSS JOIN (VALUES (1), (7), (28)) w(window_days)
JOIN bought b ON b.day <= d.day AND b.day > d.day - w.window_days
GROUP BY d.day, w.window_days
"""
