"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of one group that are numbered together in a task, roughly.
ROWS_PER_BLOCK = 20_000


def number_rows(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with a column ``name`` that counts from 0 within each value of ``group``.

    Each group is cut into blocks by a hash of the ``order`` columns, so that no task needs
    all rows of a large group: blocks are numbered apart and start where the ones before
    end. ``rows`` is read three times, so it should be a written table.
    """
    blocks = rows.count() // ROWS_PER_BLOCK + 1
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = (
        dealt.groupBy(group, "_block")
        .agg(F.count("*").alias("_n"))
        .select(
            group,
            "_block",
            (F.sum("_n").over(Window.partitionBy(group).orderBy("_block")) - F.col("_n")).alias("_before"),
        )
    )
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return (
        dealt.withColumn("_within", within)
        .join(before, [group, "_block"])
        .withColumn(name, F.col("_before") + F.col("_within") - 1)
        .drop("_block", "_within", "_before")
    )
