"""Validation of landed payment text lines.

Each landed line carries the five payment fields as text. Fields are trimmed
of spaces and tabs and checked in column order; the first failing field names
the reason. Lines whose five fields are the column names themselves are stray
header lines and are set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import trim_spaces_tabs

PAYMENT_FIELDS = (
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
)

# Patterns end in \z, as $ would also match before a final line break.
DIGITS = r"^[0-9]+\z"
# One to fifteen digits, optionally a point and one to five digits.
AMOUNT = r"^[0-9]{1,15}(\.[0-9]{1,5})?\z"


def is_stray_header() -> Column:
    """True when all five fields equal their own column names."""
    same = reduce(lambda a, b: a & b, [F.col(f) == F.lit(f) for f in PAYMENT_FIELDS])
    return F.coalesce(same, F.lit(False))


def _field_rules(t: dict[str, Column]) -> list[tuple[str, Column]]:
    return [
        ("order_id", t["order_id"] != ""),
        (
            "payment_sequential",
            t["payment_sequential"].rlike(DIGITS) & (t["payment_sequential"].try_cast("int") >= 1),
        ),
        ("payment_type", t["payment_type"] != ""),
        (
            "payment_installments",
            t["payment_installments"].rlike(DIGITS)
            & t["payment_installments"].try_cast("int").isNotNull(),
        ),
        ("payment_value", t["payment_value"].rlike(AMOUNT)),
    ]


def validate_landing(landing: DataFrame) -> DataFrame:
    """Typed payment rows with ``is_valid`` and the first failing field as ``reason``.

    Stray header lines are dropped; every other line gives one row.
    """
    trimmed = {f: trim_spaces_tabs(F.col(f)) for f in PAYMENT_FIELDS}
    passed = {name: F.coalesce(ok, F.lit(False)) for name, ok in _field_rules(trimmed)}
    reason = F.lit(None).cast("string")
    for name in reversed(PAYMENT_FIELDS):
        reason = F.when(~passed[name], F.lit(name)).otherwise(reason)
    body = landing.where(~is_stray_header())
    return body.select(
        "source_file",
        "line_no",
        trimmed["order_id"].alias("order_id"),
        F.when(passed["payment_sequential"], trimmed["payment_sequential"].try_cast("int")).alias(
            "payment_sequential"
        ),
        trimmed["payment_type"].alias("payment_type"),
        F.when(
            passed["payment_installments"], trimmed["payment_installments"].try_cast("int")
        ).alias("payment_installments"),
        F.when(passed["payment_value"], trimmed["payment_value"].try_cast("decimal(20,5)")).alias(
            "payment_value"
        ),
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )


def landing_day(source_file: Column) -> Column:
    """The date in a ``payments_YYYYMMDD.csv`` file name."""
    digits = F.regexp_extract(source_file, r"payments_([0-9]{8})\.csv", 1)
    return F.try_to_date(digits, "yyyyMMdd")


def landing_file_summary(landing: DataFrame) -> DataFrame:
    """Per landed file: lines, stray headers, valid and invalid lines, by landing day."""
    judged = validate_landing(landing).select("source_file", "line_no", "is_valid")
    headers = landing.where(is_stray_header()).select(
        "source_file", "line_no", F.lit(None).cast("boolean").alias("is_valid")
    )
    return (
        judged.unionByName(headers)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("is_valid").isNull()).alias("header_lines"),
            F.count_if(F.col("is_valid")).alias("valid_lines"),
            F.count_if(~F.col("is_valid")).alias("invalid_lines"),
        )
        .select(
            "source_file",
            landing_day(F.col("source_file")).alias("landing_day"),
            "lines",
            "header_lines",
            "valid_lines",
            "invalid_lines",
        )
        .orderBy(F.col("landing_day").asc_nulls_last(), "source_file")
    )


def late_landing_lines(landing: DataFrame, orders: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Landed lines arriving more than ``max_lag_days`` after their order's purchase date."""
    purchases = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .distinct()
    )
    lines = landing.select(
        "source_file",
        "line_no",
        trim_spaces_tabs(F.col("order_id")).alias("order_id"),
        landing_day(F.col("source_file")).alias("_day"),
    )
    return (
        lines.join(purchases, "order_id")
        .withColumn("lag_days", F.datediff(F.col("_day"), F.col("purchase_date")))
        .where(F.col("lag_days") > max_lag_days)
        .select("source_file", "line_no", "order_id", "purchase_date", "lag_days")
    )


_TRIMMED = """
WITH t AS (
  SELECT source_file, line_no,
         regexp_replace(order_id, '^[ \\t]+|[ \\t]+$', '', 'g') AS oid,
         regexp_replace(payment_sequential, '^[ \\t]+|[ \\t]+$', '', 'g') AS seq,
         regexp_replace(payment_type, '^[ \\t]+|[ \\t]+$', '', 'g') AS typ,
         regexp_replace(payment_installments, '^[ \\t]+|[ \\t]+$', '', 'g') AS inst,
         regexp_replace(payment_value, '^[ \\t]+|[ \\t]+$', '', 'g') AS val,
         coalesce(order_id = 'order_id' AND payment_sequential = 'payment_sequential'
                  AND payment_type = 'payment_type'
                  AND payment_installments = 'payment_installments'
                  AND payment_value = 'payment_value', false) AS is_header
  FROM payment_landing),
c AS (
  SELECT *, coalesce(oid <> '', false) AS ok1,
         coalesce(regexp_full_match(seq, '[0-9]+') AND try_cast(seq AS INTEGER) >= 1, false) AS ok2,
         coalesce(typ <> '', false) AS ok3,
         coalesce(regexp_full_match(inst, '[0-9]+') AND try_cast(inst AS INTEGER) IS NOT NULL, false)
           AS ok4,
         coalesce(regexp_full_match(val, '[0-9]{1,15}(\\.[0-9]{1,5})?'), false) AS ok5
  FROM t),
v AS (
  SELECT source_file, line_no, is_header, oid AS order_id,
         CASE WHEN ok2 THEN try_cast(seq AS INTEGER) END AS payment_sequential,
         typ AS payment_type,
         CASE WHEN ok4 THEN try_cast(inst AS INTEGER) END AS payment_installments,
         CASE WHEN ok5 THEN try_cast(val AS DECIMAL(20,5)) END AS payment_value,
         CASE WHEN NOT ok1 THEN 'order_id' WHEN NOT ok2 THEN 'payment_sequential'
              WHEN NOT ok3 THEN 'payment_type' WHEN NOT ok4 THEN 'payment_installments'
              WHEN NOT ok5 THEN 'payment_value' END AS reason
  FROM c)
"""

PAYMENT_LANDING_VALIDATION_SQL = _TRIMMED + """
SELECT source_file, line_no, order_id, payment_sequential, payment_type, payment_installments,
       payment_value, reason IS NULL AS is_valid, reason
FROM v WHERE NOT is_header
"""

LANDING_FILE_SUMMARY_SQL = _TRIMMED + """
SELECT source_file,
       try_strptime(regexp_extract(source_file, 'payments_([0-9]{8})\\.csv', 1), '%Y%m%d')::DATE
         AS landing_day,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE is_header)::BIGINT AS header_lines,
       count(*) FILTER (WHERE NOT is_header AND reason IS NULL)::BIGINT AS valid_lines,
       count(*) FILTER (WHERE NOT is_header AND reason IS NOT NULL)::BIGINT AS invalid_lines
FROM v GROUP BY source_file ORDER BY landing_day ASC NULLS LAST, source_file
"""

LATE_LANDING_LINES_SQL = """
WITH p AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date
           FROM order_headers WHERE order_purchase_timestamp IS NOT NULL),
l AS (SELECT source_file, line_no,
             regexp_replace(order_id, '^[ \\t]+|[ \\t]+$', '', 'g') AS order_id,
             try_strptime(regexp_extract(source_file, 'payments_([0-9]{8})\\.csv', 1), '%Y%m%d')::DATE
               AS day
      FROM payment_landing)
SELECT l.source_file, l.line_no, l.order_id, p.purchase_date,
       date_diff('day', p.purchase_date, l.day)::INTEGER AS lag_days
FROM l JOIN p ON l.order_id = p.order_id
WHERE date_diff('day', p.purchase_date, l.day) > 7
"""


TYPED_PAYMENT_COLUMNS = (
    "source_file",
    "line_no",
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
)


def ingest_landing(landing: DataFrame, payments_path: str, quarantine_path: str) -> DataFrame:
    """Write valid lines to a typed payments table and the rest, with reasons, to a quarantine.

    Both tables are overwritten; stray header lines go to neither. Returns the
    judged rows read back from the two tables.
    """
    judged = validate_landing(landing)
    judged.where(F.col("is_valid")).select(*TYPED_PAYMENT_COLUMNS).write.mode("overwrite").parquet(
        payments_path
    )
    judged.where(~F.col("is_valid")).write.mode("overwrite").parquet(quarantine_path)
    spark = landing.sparkSession
    valid = spark.read.schema(judged.select(*TYPED_PAYMENT_COLUMNS).schema).parquet(payments_path)
    valid = valid.select(
        *TYPED_PAYMENT_COLUMNS,
        F.lit(True).alias("is_valid"),
        F.lit(None).cast("string").alias("reason"),
    )
    quarantined = spark.read.schema(judged.schema).parquet(quarantine_path)
    return valid.unionByName(quarantined)
