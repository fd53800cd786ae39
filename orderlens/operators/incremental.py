"""Tables kept current by merging batches instead of recomputing.

A merge writes only what it adds, in folders of its own, and names them in a log last. Readers
follow the newest line of the log, so a merge that is stopped half-way is never seen. After
``COMPACT_AFTER`` merges their folders are rewritten as one, which bounds the number of
files that readers open. A store has one writer at a time. Folders that the log no longer
names stay, for readers that are still at work, until the owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions import month_start, round_money
from orderlens.operators.cleaning import fill_null_amounts
from orderlens.schemas import ORDER_HEADERS, ORDER_PAYMENTS
from orderlens.session import materialize, materialize_by
from orderlens.sources.parquet import OrderTables

PAYMENT_KEY = ["order_id", "payment_sequential"]
#: Merges whose folders are read side by side.
COMPACT_AFTER = 16

_LOG = "number long, merges array<string>"
_MONTHS = StructType().add("month", "date").add("paid", "decimal(38,5)")
_WAITING = StructType([ORDER_PAYMENTS[name] for name in [*PAYMENT_KEY, "payment_value"]])
_MERGED = StructType([*_WAITING.fields]).add("month", "date").add("month_label", "string")


class MergeLog:
    """The finished merges under ``root`` and the rows that each of them wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[int, list[str]]:
        try:
            listed = self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
            newest = listed.agg(F.max(F.struct("number", "merges")).alias("newest")).first().newest
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return (newest.number, newest.merges) if newest else (0, [])

    def merges(self) -> list[str]:
        """The merges that make up the store, oldest first."""
        return self._latest()[1]

    def write(self, table: str, merge: str, rows: DataFrame, partition_by: str | None = None) -> None:
        """Write the rows that ``merge`` adds to ``table``."""
        writer = (rows.hint("rebalance", partition_by) if partition_by else rows).write
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.root}/{table}/merge={merge}")

    def read(self, table: str, merges: list[str], schema: StructType) -> DataFrame:
        """The rows of ``table`` that ``merges`` wrote."""
        if not merges:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{table}/merge={merge}" for merge in merges]
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
        return reader.parquet(*paths).select(*schema.names)

    def commit(self, merges: list[str]) -> None:
        """Let readers see ``merges`` and no others."""
        line = self.spark.createDataFrame([(self._latest()[0] + 1, merges)], _LOG)
        line.coalesce(1).write.mode("append").parquet(f"{self.root}/log")


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def linked_months(tables: OrderTables) -> DataFrame:
    """The purchase month of every order with a known customer, once per order row."""
    headers = tables.order_headers.where(F.col("order_id").isNotNull())
    month = month_start(F.col("order_purchase_timestamp")).alias("month")
    known = tables.customers.select("customer_id")
    linked = headers.select("order_id", "customer_id", month).join(known, "customer_id", "left_semi")
    return linked.select("order_id", "month")


def purchase_months(tables: OrderTables) -> DataFrame:
    """The months of :func:`linked_months` as a table dealt by order, so merges read it as it lies."""
    return materialize_by(linked_months(tables), "purchase_months", "order_id")


class MonthlyRevenueStore:
    """Money paid per purchase month, merged batch by batch.

    A record of merged payments makes every payment count once, so a batch merged twice, or
    payments repeated across batches, change nothing. The record is partitioned by purchase
    month, and a merge reads only the months that its payments belong to. Payments whose order or customer is
    not known yet wait, and count as soon as a merge finds them.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = COMPACT_AFTER):
        self.log = MergeLog(spark, f"{root.rstrip('/')}/monthly_revenue")
        self.compact_after = compact_after

    def merge(self, payments: DataFrame, orders: OrderTables | DataFrame) -> None:
        """Merge a batch of payment rows, given the orders and customers known by now.

        Instead of the tables, ``orders`` may be what :func:`purchase_months` made of them, which
        several merges can share.
        """
        merges, merge = self.log.merges(), uuid.uuid4().hex
        months = orders if isinstance(orders, DataFrame) else linked_months(orders)
        # Dealt by order, payments meet their repetitions and their order without being dealt again.
        batch = (
            fill_null_amounts(payments)
            .select(*_WAITING.names)
            .unionByName(self.log.read("waiting", merges[-1:], _WAITING))
            .repartition(_shuffle_partitions(self.log.spark), "order_id")
            .dropDuplicates(PAYMENT_KEY)
        )
        label = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("unknown"))
        known = months.distinct().select("order_id", "month", label.alias("month_label"))
        joined = materialize(batch.join(known, "order_id", "left"), "monthly_revenue_batch")
        placed, waiting = joined.where("month_label is not null"), joined.where("month_label is null")

        fresh = placed
        if merges:
            # One label per calendar month.
            labels = [row.month_label for row in placed.select("month_label").distinct().collect()]
            seen = self.log.read("payments", merges, _MERGED).where(F.col("month_label").isin(labels))
            fresh = placed.join(seen.select(*PAYMENT_KEY, "month_label"), [*PAYMENT_KEY, "month_label"], "left_anti")
        self.log.write("payments", merge, fresh.select(*_MERGED.names), "month_label")
        self.log.write("waiting", merge, waiting.select(*_WAITING.names))
        added = self.log.read("payments", [merge], _MERGED).select("month", F.col("payment_value").alias("paid"))
        paid = self.log.read("months", merges[-1:], _MONTHS).unionByName(added).groupBy("month")
        self.log.write("months", merge, paid.agg(F.sum("paid").cast("decimal(38,5)").alias("paid")).coalesce(1))
        self.log.commit([*merges, merge])
        if len(merges) + 1 >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite the record of merged payments as one."""
        merges, merge = self.log.merges(), uuid.uuid4().hex
        self.log.write("payments", merge, self.log.read("payments", merges, _MERGED), "month_label")
        self.log.write("waiting", merge, self.log.read("waiting", merges[-1:], _WAITING))
        self.log.write("months", merge, self.log.read("months", merges[-1:], _MONTHS))
        self.log.commit([merge])

    def read(self) -> DataFrame:
        """The stored table: month, revenue rounded half up to two places (empty before a merge)."""
        months = self.log.read("months", self.log.merges()[-1:], _MONTHS)
        return months.select("month", round_money(F.col("paid")).alias("revenue"))


# Order status progress, earliest first; a later stage wins a merge.
STATUS_PROGRESS = ["created", "approved", "invoiced", "processing", "shipped", "delivered"]


class OrderStateStore:
    """Current state per order id, merged from successive order header exports.

    For each order the most advanced row counts: the highest status progress, then the latest
    delivery, carrier and approval dates. The rule does not depend on arrival order, so
    replays and late snapshots are harmless, and a merge adds the rows of its export without reading the state.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = COMPACT_AFTER):
        self.log = MergeLog(spark, f"{root.rstrip('/')}/order_state")
        self.compact_after = compact_after

    @staticmethod
    def _progress() -> Column:
        status = F.lower(F.trim(F.col("order_status")))
        rank = F.lit(0)
        for i, name in enumerate(STATUS_PROGRESS, start=1):
            rank = F.when(status == name, F.lit(i)).otherwise(rank)
        return rank

    def _most_advanced(self, rows: DataFrame) -> DataFrame:
        others = [name for name in ORDER_HEADERS.names if name != "order_id"]
        best = F.max_by(F.struct(*others), F.struct(self._progress().alias("progress"), *others))
        return rows.groupBy("order_id").agg(best.alias("row")).select("order_id", "row.*")

    def merge(self, export: DataFrame) -> None:
        """Merge an export of order headers; rows without an order id are left out."""
        merges, merge = self.log.merges(), uuid.uuid4().hex
        rows = export.select(*ORDER_HEADERS.names).where(F.col("order_id").isNotNull())
        self.log.write("orders", merge, self._most_advanced(rows))
        self.log.commit([*merges, merge])
        if len(merges) + 1 >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Rewrite the state as one row per order."""
        merge = uuid.uuid4().hex
        self.log.write("orders", merge, self.read())
        self.log.commit([merge])

    def read(self) -> DataFrame:
        """The current row of every order (empty before a merge)."""
        merges = self.log.merges()
        stored = self.log.read("orders", merges, ORDER_HEADERS)
        return self._most_advanced(stored) if len(merges) > 1 else stored
