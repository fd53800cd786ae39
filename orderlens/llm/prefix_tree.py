"""The tree of beginnings that conversations share.

A node is a sequence of turns that at least one conversation begins with. Conversations may be
forks: they begin with some turns of another one and go on with their own. Their texts are never put
together. The fingerprint of a sequence is a sum of hashes of its turns, each with its place,
so the fingerprint of a fork is that of the other's head plus that of its own rest.

The nodes whose smallest member is the same conversation form a chain down the tree, so a node is
named by that member and its depth. Whatever lies below a node hangs from its chain at some
depth, which makes totals of whole subtrees sums along chains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.session import materialize

#: Sums of 32-bit hashes, which make up a fingerprint.
LANES = ["lane_1", "lane_2", "lane_3", "lane_4"]
NODE = ["depth", "print_1", "print_2", "turn_key"]
#: Groups with more than this part of all rows are joined apart, so they are fewer than its inverse.
FREQUENT_SHARE = 0.001


def prefix_tree(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """One row per node of the tree over all conversations of ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, then ``role`` and
    ``text``; a null role or text is empty, a null turn comes first and repeated rows are turns of their own.
    ``forks`` has at most one row per ``conv_id``, with ``base_id`` and ``head_turns``: that conversation begins
    with the first ``head_turns`` turns of ``base_id`` (all if there are fewer), followed by its own turns after
    its first ``head_turns``. Further columns are not used.

    Returns ``conv_id`` (the smallest member) and ``depth``, which name the node, ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_chars`` (characters that the
    subtree stores once instead of per member) and ``ends_sha256`` (digest of the ids that end at the node).
    Conversations left without turns belong to the root. Without conversations there are no nodes.
    """
    own = materialize(_numbered_turns(turns), "conversation_turns")
    prefixes = materialize(_prefixes(own, forks), "conversation_prefixes")
    groups = prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    paths = materialize(
        _join_groups(prefixes, groups, NODE, "n_convs").select(
            "conv_id",
            "depth",
            "owner",
            "n_convs",
            "n_chars",
            F.lag("owner").over(by_depth).alias("parent"),
            F.lead("depth").over(by_depth).isNull().alias("ends"),
        ),
        "conversation_paths",
    )
    # Along its path, a conversation follows some chains, each from its beginning down to some depth.
    followed = paths.groupBy("conv_id", "owner").agg(
        F.max("depth").alias("depth"), F.min(F.struct("depth", "parent")).alias("entered")
    )
    _verify_chains(followed)
    return _with_totals(paths, followed)


def _numbered_turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    key = F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256)
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id",
        F.row_number().over(order).cast("long").alias("place"),
        F.substring(F.unhex(key), 1, 16).alias("turn_key"),
        F.char_length("text").cast("long").alias("n_chars"),
    )


def _turn_lanes(depth: Column) -> list[Column]:
    """The hash of a turn at some depth, in four parts whose sums don't overflow."""
    low = F.lit(0xFFFFFFFF)
    hashes = F.xxhash64("turn_key", depth), F.xxhash64(depth, "turn_key")
    return [part for value in hashes for part in (F.shiftrightunsigned(value, 32), value.bitwiseAND(low))]


def _prefixes(own: DataFrame, forks: DataFrame) -> DataFrame:
    """A row per conversation and depth, from 0 on, with the fingerprint of the turns up to there."""
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    bases = own.withColumn("depth", F.col("place")).select(
        F.col("conv_id").alias("base_id"),
        "depth",
        "turn_key",
        "n_chars",
        *(F.sum(lane).over(so_far).alias(name) for name, lane in zip(LANES, _turn_lanes(F.col("depth")), strict=True)),
    )
    conversations = own.select("conv_id").distinct()
    forked = conversations.join(forks.select("conv_id", "base_id", "head_turns"), "conv_id")
    heads = forked.join(bases, "base_id").where("depth <= head_turns").drop("base_id", "head_turns")
    joints = heads.groupBy("conv_id").agg(
        F.max("depth").alias("head"), F.max_by(F.struct(*LANES), "depth").alias("product")
    )
    placed = (
        own.join(forked.select("conv_id", "head_turns"), "conv_id", "left")
        .join(joints, "conv_id", "left")
        .withColumn("skipped", F.coalesce("head_turns", F.lit(0)))
        .where("place > skipped")
        .withColumn("depth", F.col("place") - F.col("skipped") + F.coalesce("head", F.lit(0)))
    )
    rest = placed.select(
        "conv_id",
        "depth",
        "turn_key",
        "n_chars",
        *(
            (F.sum(lane).over(so_far) + F.coalesce(f"product.{name}", F.lit(0))).alias(name)
            for name, lane in zip(LANES, _turn_lanes(F.col("depth")), strict=True)
        ),
    )
    roots = conversations.select(
        "conv_id",
        F.lit(0).cast("long").alias("depth"),
        F.lit(b"").alias("turn_key"),
        F.lit(0).cast("long").alias("n_chars"),
        *(F.lit(0).cast("long").alias(name) for name in LANES),
    )
    low = F.lit(0xFFFFFFFF)
    return (
        roots.unionByName(heads)
        .unionByName(rest)
        .withColumn("print_1", F.shiftleft("lane_1", 32).bitwiseOR(F.col("lane_2").bitwiseAND(low)))
        .withColumn("print_2", F.shiftleft("lane_3", 32).bitwiseOR(F.col("lane_4").bitwiseAND(low)))
        .drop(*LANES)
    )


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Give ``rows`` (a written table) the columns of their group, however large a group is.

    Few groups can hold more than a thousandth of all rows. Those are sent to every task, so
    the rows of a large group stay where they are.
    """
    frequent = F.col(size) > rows.count() * FREQUENT_SHARE
    large = F.broadcast(materialize(groups.where(frequent), "frequent_groups"))
    others = rows.join(large.select(*keys), keys, "left_anti").join(groups.where(~frequent), keys)
    return rows.join(large, keys).unionByName(others)


def _verify_chains(followed: DataFrame) -> None:
    """Make sure that equal fingerprints stand for equal turns.

    A group of prefixes has one last turn, as the turn's key is part of its name. If all its members also
    come from the same group one turn before, the whole prefixes are equal.
    """
    chains = followed.groupBy("owner").agg(F.min("entered").alias("first"), F.max("entered").alias("last"))
    mixed = chains.where(~F.col("first").eqNullSafe(F.col("last"))).head()
    if mixed:
        raise RuntimeError(f"different conversations share a fingerprint with conversation {mixed.owner}")


def _with_totals(paths: DataFrame, followed: DataFrame) -> DataFrame:
    nodes = paths.where("owner = conv_id").select(
        "conv_id",
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
    )
    children = (
        nodes.where("depth > 0")
        .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count("*").alias("n_children"))
    )
    node = ["conv_id", "depth"]
    nodes = materialize(
        nodes.join(children, node, "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("leaf", (F.col("n_children") == 0).cast("long")),
        "conversation_nodes",
    )
    chains = nodes.groupBy("conv_id").agg(F.sum("saved").alias("chain_saved"), F.sum("leaf").alias("chain_leaves"))
    hanging = (
        followed.where("owner < conv_id")
        .join(chains, "conv_id")
        .groupBy(F.col("owner").alias("conv_id"), "depth")
        .agg(F.sum("chain_saved").alias("chain_saved"), F.sum("chain_leaves").alias("chain_leaves"))
    )
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)

    def total(own: str, other: str) -> Column:
        return F.sum(F.col(own) + F.coalesce(other, F.lit(0))).over(below)

    ends = (
        paths.where("ends")
        .select("owner", "depth", "conv_id")
        .repartition("owner", "depth")
        .sortWithinPartitions("owner", "depth", "conv_id")
        .mapInArrow(_digest_groups, "conv_id long, depth long, ends_sha256 string")
    )
    return (
        nodes.join(hanging, node, "left")
        .select(
            *node,
            "parent_conv_id",
            "n_convs",
            "n_children",
            total("leaf", "chain_leaves").alias("n_leaves"),
            total("saved", "chain_saved").alias("saved_chars"),
        )
        .join(ends, node, "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    )


def _digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each group, read in order without holding a group."""
    group, digest = None, None

    def finished(groups: list[tuple]) -> pa.RecordBatch:
        owners, depths, digests = zip(*groups, strict=True) if groups else ((), (), ())
        return pa.record_batch(
            [pa.array(owners, pa.int64()), pa.array(depths, pa.int64()), pa.array(digests, pa.string())],
            ["conv_id", "depth", "ends_sha256"],
        )

    for batch in batches:
        owners, depths, ids = (column.to_numpy() for column in batch.columns)
        changes = np.flatnonzero((np.diff(owners) != 0) | (np.diff(depths) != 0)) + 1
        done = []
        for start, stop in zip([0, *changes], [*changes, len(ids)], strict=True):
            if start == stop:
                continue
            joined = ",".join(map(str, ids[start:stop].tolist())).encode()
            if group == (key := (int(owners[start]), int(depths[start]))):
                digest.update(b"," + joined)
                continue
            if group:
                done.append((*group, digest.hexdigest()))
            group, digest = key, hashlib.sha256(joined)
        yield finished(done)
    if group:
        yield finished([(*group, digest.hexdigest())])
