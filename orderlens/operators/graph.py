"""Connected components of things that share a group.

Components are found on the bipartite graph of groups and their members, so the pairs
inside a group are never listed. Groups with the same smallest member are connected through
it, so they are first merged into one, and groups of a single member vanish. Every round each group takes the smallest label of its
members, each member the smallest label of its groups, and each member then jumps to its
label's label (pointer jumping), which shortens long chains quickly. Labels only decrease
and stay inside the component, so at the fixed point every member carries its component's
smallest id. Each round is written as a table in the shared checkpoint folder, which keeps
the lineage short and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def group_components(rows: DataFrame, group: str, member: str) -> DataFrame:
    """One row per value of ``member``: the value and ``component_id``, the smallest it is connected to."""
    given = rows.select(F.col(group).alias("_group"), F.col(member).alias("_member"))
    smallest = given.groupBy("_group").agg(F.min("_member").alias("_smallest"))
    # Members without a group are connected to nothing but themselves.
    merged = given.join(smallest, "_group", "left").select(F.coalesce("_smallest", "_member").alias("_group"), "_member")
    edges = materialize(merged.distinct(), "component_edges")
    labels = edges.select("_member").distinct().withColumn("label", F.col("_member"))
    while True:
        group_min = edges.join(labels, "_member").groupBy("_group").agg(F.min("label").alias("_g"))
        reached = edges.join(group_min, "_group").groupBy("_member").agg(F.min("_g").alias("_r"))
        stepped = labels.join(reached, "_member", "left").select(
            "_member",
            F.col("label").alias("_old"),
            F.least("label", F.coalesce("_r", "label")).alias("label"),
        )
        parent = stepped.select(F.col("_member").alias("label"), F.col("label").alias("_p"))
        jumped = (
            stepped.join(parent, "label", "left")
            .select(
                "_member",
                F.least("label", F.coalesce("_p", "label")).alias("label"),
                "_old",
            )
            .withColumn("_changed", F.col("label") != F.col("_old"))
        )
        jumped = materialize(jumped, "component_labels")
        labels = jumped.select("_member", "label")
        if jumped.where(F.col("_changed")).limit(1).count() == 0:
            break
    return labels.select(F.col("_member").alias(member), F.col("label").alias("component_id"))


def copurchase_components(items: DataFrame) -> DataFrame:
    """Products connected by being bought in the same orders: product_id, component_id."""
    return group_components(items, "order_id", "product_id")
