"""Where people lived, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.functions import city_key


def person_address_history(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per stay of a person at a place, numbered from 1.

    A customer id shows its person's place at the first purchase made with it. Spellings of a
    city that differ in case, white space or accents are one place. Coming back to an earlier place is a new stay.

    A person's ids are put in order month by month, and a month's first id is compared with the last one
    of the latest month before. Only moves are then numbered per person, so that a buyer with very many
    ids is the work of many tasks.
    """
    moments = (
        headers.groupBy("customer_id")
        .agg(F.min("order_purchase_timestamp").alias("moment"))
        .where("moment is not null")
    )
    seen = (
        customers.dropna(subset=["customer_unique_id", "customer_city", "customer_state"])
        .dropDuplicates(["customer_id"])
        .join(moments, "customer_id")
        .select(
            "customer_unique_id",
            F.date_trunc("month", "moment").alias("month"),
            "moment",
            "customer_id",
            F.struct(city_key(F.col("customer_city")).alias("city_key"), "customer_state").alias("place"),
        )
    )
    person = Window.partitionBy("customer_unique_id")
    months = (
        seen.groupBy("customer_unique_id", "month")
        .agg(F.count("*").alias("n"), F.max_by("place", F.struct("moment", "customer_id")).alias("last"))
        .select(
            "customer_unique_id",
            "month",
            F.lag("last").over(person.orderBy("month")).alias("month_before"),
            (F.sum("n").over(person.orderBy("month")) - F.col("n")).alias("earlier"),
            F.sum("n").over(person).alias("all"),
        )
    )
    in_month = Window.partitionBy("customer_unique_id", "month").orderBy("moment", "customer_id")
    moves = (
        seen.withColumn("within", F.lag("place").over(in_month))
        .withColumn("number", F.row_number().over(in_month))
        .join(months, ["customer_unique_id", "month"])
        .withColumn("number", F.col("number") + F.col("earlier"))
        .where(~F.col("place").eqNullSafe(F.coalesce("within", "month_before")))
    )
    stays = person.orderBy("number")
    return moves.select(
        "customer_unique_id",
        F.row_number().over(stays).alias("stay_no"),
        "place.city_key",
        "place.customer_state",
        F.col("moment").alias("valid_from"),
        F.lead("moment").over(stays).alias("valid_to"),
        (F.coalesce(F.lead("number").over(stays), F.col("all") + 1) - F.col("number")).alias("customer_ids"),
    )


PERSON_ADDRESS_HISTORY_SQL = """
WITH moments AS (SELECT customer_id, min(order_purchase_timestamp) AS moment FROM order_headers
                 GROUP BY customer_id HAVING min(order_purchase_timestamp) IS NOT NULL),
     seen AS (SELECT DISTINCT c.customer_unique_id, c.customer_id, c.customer_state, m.moment,
                     strip_accents(lower(trim(regexp_replace(c.customer_city, '\\s+', ' ', 'g')))) AS city_key
              FROM customers c JOIN moments m ON m.customer_id = c.customer_id
              WHERE c.customer_unique_id IS NOT NULL AND c.customer_city IS NOT NULL AND c.customer_state IS NOT NULL),
     compared AS (SELECT *, (city_key, customer_state) IS DISTINCT FROM lag((city_key, customer_state)) OVER w AS moved
                  FROM seen WINDOW w AS (PARTITION BY customer_unique_id ORDER BY moment, customer_id)),
     numbered AS (SELECT *, count(*) FILTER (moved) OVER (
                             PARTITION BY customer_unique_id ORDER BY moment, customer_id) AS stay_no FROM compared),
     stays AS (SELECT customer_unique_id, stay_no::INTEGER AS stay_no, city_key, customer_state,
                      min(moment) AS valid_from, count(*) AS customer_ids FROM numbered GROUP BY ALL)
SELECT customer_unique_id, stay_no, city_key, customer_state, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY stay_no) AS valid_to, customer_ids
FROM stays
"""
