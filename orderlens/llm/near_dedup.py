"""Near duplicates by MinHash with tensored banding.

A document has two small collections of half keys, each made of a few minhashes. Every half
key of the first collection is paired with every one of the second, so that ``m`` + ``m``
half keys serve ``m * m`` hash tables, and the number of minhashes grows with the square
root of the number of tables only. Half keys that no other document shares can't be part of
a shared table key and are dropped before pairing.

Documents that meet in a table are compared on their full shingle sets. Instead of all
pairs of a table entry, its members are compared with one of them, the pivot; what that
links needs no further comparison. Documents that still share entries with unlinked ones,
often for a common passage, meet again by their rarest shingles: similar sets must share
one of those (prefix filter), while common passages don't count among them. The documents
that still meet there are compared pair by pair where few share a shingle, and otherwise in
blocks of bounded size, each pair of blocks in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.shingles import shingle_sets
from orderlens.llm.text import corpus
from orderlens.operators.graph import group_components
from orderlens.session import materialize

#: Half keys in each of the two collections, and minhashes in a half key. A pair at a
#: similarity of 0.75 is missed with a probability of 2 * (1 - 0.75**2)**10, or 0.05 %.
HALF_KEYS = 10
HALF_KEY_MINHASHES = 2
#: Two documents are near duplicates from this percentage of common shingles on.
MIN_PERCENT = 75
#: Up to this many documents that share a rare shingle are compared pair by pair, more in blocks.
PAIRED_DOCUMENTS = 256
#: Shingles in a block of documents compared in one task; each document counts as some more.
BLOCK_WEIGHT = 1_000_000
DOCUMENT_WEIGHT = 1_000
#: Distinct shingles whose occurrences are held as one matrix.
COLUMNS = 2048

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, 2 * HALF_KEYS * HALF_KEY_MINHASHES), np.uint64)


def shingle_signatures(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, ``set_id`` (equal for equal shingle sets) and ``halves``.

    ``halves`` has the half keys of both collections, one after the other.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets, factors = _SEEDS[0], _SEEDS[1] | np.uint64(1)
        for batch in batches:
            sizes, ids, halves = [], [], []
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                ids.append(shingles.sum().tobytes() + (shingles * (shingles | np.uint64(1))).sum().tobytes())
                if len(shingles):
                    least = np.array(
                        [((shingles ^ x) * y).min() for x, y in zip(offsets, factors, strict=True)], np.uint64
                    )
                    # The minhashes of a half key, and which one it is, make up its value.
                    parts = least.reshape(-1, HALF_KEY_MINHASHES) * factors[:HALF_KEY_MINHASHES]
                    halves.append((parts.sum(axis=1) ^ offsets[: 2 * HALF_KEYS]).view(np.int64))
                else:
                    halves.append(())
            columns = [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array(halves, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_id", "halves"])

    schema = "doc_id long, n_shingles long, set_id binary, halves array<long>"
    return corpus(docs).where("doc_id is not null").mapInArrow(sign, schema)


def _table_entries(classes: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``n_shingles`` of table keys that two or more documents share."""
    halves = materialize(
        classes.select("doc_id", "n_shingles", F.posexplode("halves").alias("which", "half")), "near_halves"
    )
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    of_side = lambda second: F.collect_list(F.when((F.col("which") >= HALF_KEYS) == F.lit(second), F.col("half")))
    keys = materialize(
        halves.join(shared, "half", "left_semi")
        .groupBy("doc_id", "n_shingles")
        .agg(of_side(False).alias("first"), of_side(True).alias("second"))
        .select("doc_id", "n_shingles", "second", F.explode("first").alias("a"))
        .select("doc_id", "n_shingles", "a", F.explode("second").alias("b"))
        .select(F.xxhash64("a", "b").alias("key"), "doc_id", "n_shingles"),
        "near_keys",
    )
    repeated = keys.groupBy("key").count().where("count > 1").select("key")
    return materialize(keys.join(repeated, "key", "left_semi"), "near_entries")


def _open_sets(open_docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents whose entries aren't settled yet."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, shingles in zip(batch["doc_id"], shingle_sets(batch["text"]), strict=True):
                sets = pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))
                yield pa.record_batch([pa.array([doc_id.as_py()], pa.int64()), sets], ["doc_id", "shingles"])

    open_texts = texts.join(open_docs, "doc_id", "left_semi")
    return materialize(open_texts.mapInArrow(read, "doc_id long, shingles array<long>"), "near_sets")


def _rare_entries(sets: DataFrame) -> DataFrame:
    """``key`` and ``doc_id`` by rare shingles: sets that are similar enough share one of their keys."""
    shingles = sets.select("doc_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("key"))
    counts = shingles.groupBy("key").agg(F.count("*").alias("_n"))
    rarest = Window.partitionBy("doc_id").orderBy("_n", "key")
    needed = F.ceil(F.col("n_shingles") * MIN_PERCENT / 100)
    return (
        shingles.join(counts, "key")
        .withColumn("_rank", F.row_number().over(rarest))
        .where((F.col("_rank") <= F.col("n_shingles") - needed + 1) & (F.col("_n") > 1))
        .select("key", "doc_id", "n_shingles")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, np.empty(0, np.uint64)
        for batch in batches:
            similar = []
            others = shingle_sets(batch["text_b"])
            for a, text, other in zip(batch["a"].to_pylist(), batch["text_a"], others, strict=True):
                if a != last:
                    last, pivot = a, next(shingle_sets(pa.array([text.as_py()], pa.string())))
                common = len(np.intersect1d(pivot, other, assume_unique=True))
                similar.append(100 * common >= MIN_PERCENT * (len(pivot) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long"
    )


def _members(links: DataFrame) -> DataFrame:
    """Each link as a group named by its document ``a``, with both documents as members."""
    return links.select("a", F.col("b").alias("doc_id")).union(links.select("a", F.col("a").alias("doc_id")))


def _open_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """The entries, labelled by component, whose members aren't all linked yet."""
    labelled = entries.join(components, "doc_id", "left").select(
        "key", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("label")
    )
    unlinked = labelled.groupBy("key").agg((F.min("label") != F.max("label")).alias("_open")).where("_open")
    return materialize(labelled.join(unlinked.select("key"), "key", "left_semi"), "near_open")


def _similar_sizes(a: str, b: str) -> Column:
    """Sets whose sizes differ too much can't be similar."""
    return 100 * F.least(a, b) >= MIN_PERCENT * F.greatest(a, b)


def _pivot_links(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed pairs of a table entry's first document and its others."""
    pivots = entries.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("_first"))
    pairs = (
        entries.join(pivots, "key")
        .where((F.col("doc_id") > F.col("_first.doc_id")) & _similar_sizes("_first.n_shingles", "n_shingles"))
        .select(F.col("_first.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )
    return materialize(_confirmed(pairs, texts), "near_links")


def similar_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the place of the first one that similar pairs connect it to.

    Common elements of all pairs are counted as products of 0/1 matrices, some columns at a time.
    """
    sizes = np.array([len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1, COLUMNS):
        start, end = np.searchsorted(column, (first, first + COLUMNS))
        has = np.zeros((len(sets), int(column[end - 1]) - first + 1), np.float32)
        has[row[start:end], column[start:end] - first] = 1
        common += has @ has.T
    similar = 100 * common >= MIN_PERCENT * (sizes[:, None] + sizes - common)
    np.fill_diagonal(similar, True)
    group = np.arange(len(sets))
    while True:
        least = np.where(similar, group, len(sets)).min(axis=1)
        least = least[least]
        if (least == group).all():
            return group
        group = least


def _small_group_links(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed pairs among unlinked documents of keys that few documents share."""
    few = entries.groupBy("key").count().where(F.col("count") <= PAIRED_DOCUMENTS).select("key")
    left = entries.join(few, "key", "left_semi")
    right = entries.select("key", F.col("doc_id").alias("b"), F.col("label").alias("_b"), F.col("n_shingles").alias("_n"))
    pairs = (
        left.join(right, "key")
        .where((F.col("doc_id") < F.col("b")) & (F.col("label") != F.col("_b")) & _similar_sizes("n_shingles", "_n"))
        .select(F.col("doc_id").alias("a"), "b")
        .distinct()
    )
    return materialize(_confirmed(materialize(pairs, "near_pairs"), texts), "near_links")


def _block_links(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that connect all near duplicates among the documents of keys that many share.

    The documents of a key are dealt into blocks of bounded size, and every task compares two
    blocks in memory. Only what connects a group is returned, never all of its pairs.
    """
    spread = F.xxhash64("doc_id")
    groups = (
        entries.groupBy("key")
        .agg(
            F.min("label").alias("_least"),
            F.max("label").alias("_most"),
            F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT).alias("_weight"),
            F.count("*").alias("_n"),
            F.bit_xor(spread).alias("_x"),
            F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("_y"),
        )
        .where((F.col("_least") != F.col("_most")) & (F.col("_n") > PAIRED_DOCUMENTS))
        # Keys of the very same documents need one comparison only.
        .groupBy("_n", "_x", "_y")
        .agg(F.min(F.struct("key", "_weight")).alias("_one"))
        .select("_one.key", F.ceil(F.col("_one._weight") / BLOCK_WEIGHT).alias("_blocks"))
    )
    own = F.pmod(spread, F.col("_blocks"))
    dealt = (
        entries.join(groups, "key")
        .select("key", "doc_id", own.alias("_own"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
        .select("key", "doc_id", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))
    )

    def compare(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        order = np.argsort(ids)
        lists = block["shingles"].combine_chunks()
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        first = similar_groups([values[ends[i] : ends[i + 1]] for i in order])
        linked = first != np.arange(len(ids))
        return pa.table({"a": ids[order][first[linked]], "b": ids[order][linked]})

    compared = dealt.join(sets, "doc_id").groupBy("key", "_i", "_j").applyInArrow(compare, "a long, b long")
    return materialize(compared.distinct(), "near_links")


def _links(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs that connect all near duplicates among the documents of ``entries``."""
    links = _pivot_links(entries, texts)
    components = materialize(group_components(_members(links), "a", "doc_id"), "near_components")
    unsettled = _open_entries(entries, components).select("doc_id").distinct()
    sets = _open_sets(unsettled, texts)
    rare = _open_entries(materialize(_rare_entries(sets), "near_rare"), components)
    return links.union(_small_group_links(rare, texts)).union(_block_links(rare, sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked from a Jaccard similarity of 0.75 of their distinct five-word
    shingles on, lower-casing A-Z. ``component_id`` is the smallest id that links lead to,
    and that document is kept. Texts without words, and null texts, have no shingles and
    are linked with nothing. Rows repeated under one id are one document; rows without an
    id are left out. An empty table gives an empty result.
    """
    signed = materialize(shingle_signatures(docs).dropDuplicates(["doc_id"]), "near_signatures")
    # Documents with the same shingles are one class, which its smallest id stands for.
    classes = materialize(
        signed.where("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(F.min(F.struct("doc_id", "halves")).alias("_least"))
        .select("set_id", "n_shingles", "_least.doc_id", "_least.halves"),
        "near_classes",
    )
    entries = _table_entries(classes)
    met = entries.select("doc_id").distinct()
    texts = materialize(
        corpus(docs).join(met, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near_texts"
    )
    links = _links(entries, texts)
    components = group_components(_members(links), "a", "doc_id")
    of_set = (
        classes.join(components, "doc_id", "left")
        .select("set_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(of_set, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``near_duplicates`` keeps."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id"])
