"""Removal of passages that repeat, within a document or across documents.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier. Every such
string is named by the smallest hash among its short substrings, so equal strings have equal
names and neighbouring strings mostly share theirs. Runs of strings with one name are cut
out as segments, and only segments whose name occurs again are looked at further: of equal
segments the earliest stays, and the different ones are compared in shards by name. Each shard
sorts its suffixes by Larsson-Sadakane refinement and finds common prefixes by Kasai's rule.
A name with more text than a shard holds, as a common phrase with ever different surroundings
gives, is split further: there each string is dealt by a digest of all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.shingles import mix
from orderlens.llm.text import corpus
from orderlens.session import materialize, materialize_by

#: Bytes that must repeat.
LENGTH = 100
#: Bytes of the substrings whose hashes name a string.
GRAM = 24
#: Text that a shard sorts at once, roughly.
SHARD_BYTES = 1 << 20
SEGMENT = "doc_id long, name long, start long, bytes binary"

_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def _segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, first starts and numbers of starts of the runs of equally named strings."""
    count = len(data) - LENGTH + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = _VALUES[data]
    # Doubling: a hash of 8 bytes from two of 4, and so on; 24 bytes are 16 and 8.
    for width in (1, 2, 4):
        grams = mix(grams[:-width] + grams[width:] * np.uint64(3))
    wide = mix(grams[:-8] + grams[8:] * np.uint64(3))
    hashes = mix(wide[: len(data) - GRAM + 1] + grams[16:] * np.uint64(5)).view(np.int64)
    least = hashes
    span = LENGTH - GRAM + 1
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[span - width : span - width + count])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    # A substring that occurs again can name equal strings of one run; cutting the run shows them.
    ordered = np.sort(hashes)
    if len(again := ordered[1:][ordered[1:] == ordered[:-1]]):
        longer = np.diff(first, append=count) > 1
        first = np.sort(np.concatenate([first, first[longer & np.isin(least[first], again)] + 1]))
    return least[first], first, np.diff(first, append=count)


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """The rank of every suffix by its first ``depth`` bytes or more; equal prefixes share one.

    Ranks by the first ``h`` bytes give those by ``2 * h``, and only suffixes whose rank isn't
    theirs alone are sorted again.
    """
    # Seven bytes fit in one number, with nine bits each so that the end comes before any byte.
    known = 7
    ended = np.append(data.astype(np.int16) + 1, np.zeros(known, np.int16))
    keys = np.zeros(len(data), np.int64)
    for at in range(known):
        keys <<= 9
        keys |= ended[at : at + len(data)]
    order = np.argsort(keys)
    keys = keys[order]
    ranks = np.empty(len(data), np.int64)
    ranks[order] = np.searchsorted(keys, keys)
    unsorted = np.arange(len(data))
    while known < depth:
        unsorted = unsorted[np.bincount(ranks[unsorted], minlength=len(data))[ranks[unsorted]] > 1]
        if not len(unsorted):
            break
        after = unsorted + known
        second = np.where(after < len(data), ranks[np.minimum(after, len(data) - 1)] + 1, 0)
        keys = (ranks[unsorted] << 32) | second
        order = np.argsort(keys)
        unsorted, keys = unsorted[order], keys[order]
        groups = keys >> 32
        ranks[unsorted] = groups + np.searchsorted(keys, keys) - np.searchsorted(groups, groups)
        known *= 2
    return ranks


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in ``order`` how many bytes it has in common with the one before.

    By Kasai's rule a suffix shares at least one byte less than the suffix one byte longer,
    and exactly that if both are preceded by the same byte; only the others are compared.
    """
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    at = np.arange(len(data))
    same = (at > 0) & (before > 0)
    same[same] = data[at[same] - 1] == data[before[same] - 1]
    active = np.flatnonzero(~same & (before >= 0))
    shared = np.zeros(len(data), np.int64)
    reach = 0
    while len(active):
        left, right = active + reach, before[active] + reach
        inside = np.maximum(left, right) < len(data)
        active = active[inside][data[left[inside]] == data[right[inside]]]
        shared[active] += 1
        reach += 1
    return np.maximum(np.maximum.accumulate(np.where(same, 0, shared + at)) - at, 0)[order]


def _repeated_starts(data: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Of the ``valid`` starts those whose ``LENGTH`` bytes start at an earlier valid one too."""
    order = np.argsort(suffix_ranks(data, len(data)), kind="stable")
    strings = np.cumsum(common_prefixes(data, order) < LENGTH)
    kept = valid[order]
    order, strings = order[kept], strings[kept]
    by_place = np.lexsort((order, strings))
    order, strings = order[by_place], strings[by_place]
    return np.sort(order[1:][strings[1:] == strings[:-1]])


def _compare_shard(table: pa.Table) -> pa.Table:
    """The ranges to remove from the segments of one shard."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    pieces = [np.frombuffer(x.as_py(), np.uint8) for x in table["bytes"]]
    sizes = np.array([len(x) for x in pieces])
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), sizes)
    valid = np.arange(sizes.sum()) - first[owner] <= sizes[owner] - LENGTH
    found = _repeated_starts(np.concatenate(pieces), valid)
    owner = owner[found]
    begins = np.flatnonzero(np.diff(found, prepend=-2) + (np.diff(owner, prepend=-1) != 0) > 1)
    ends = np.append(begins[1:], len(found)) - 1
    start = table["start"].to_numpy()[owner] + found - first[owner]
    return pa.table(
        {"doc_id": table["doc_id"].to_numpy()[owner[begins]], "start": start[begins], "end": start[ends] + LENGTH}
        if len(found)
        else {x: np.empty(0, np.int64) for x in ("doc_id", "start", "end")}
    )


def _repeated_strings(segments: DataFrame) -> DataFrame:
    """The ranges to remove from ``segments``, found string by string in groups of any size."""
    strings = materialize(
        segments.select(
            "doc_id", "start", "bytes", F.explode(F.expr(f"sequence(0, octet_length(bytes) - {LENGTH})")).alias("at")
        ).select(
            "doc_id",
            (F.col("start") + F.col("at")).alias("start"),
            F.unhex(F.md5(F.expr(f"substring(bytes, at + 1, {LENGTH})"))).alias("string"),
        ),
        "repeat_strings",
    )
    # Leaving out the first of each string by its place needs no join on strings, however common one is.
    firsts = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")
    return strings.join(firsts, ["doc_id", "start"], "left_anti").select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end")
    )


def _segment_rows(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.record_batch(
        [pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["doc_id", "name", "start", "bytes"]
    )


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of ranges to remove, which may overlap."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, ids = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                names.append(_segments(np.frombuffer(text.as_py().encode(), np.uint8))[0])
                ids.append(np.full(len(names[-1]), doc_id))
            yield pa.record_batch([np.concatenate(ids), np.concatenate(names)], ["doc_id", "name"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(
                batch["doc_id"].to_pylist(), batch["text"], batch["names"].to_pylist(), strict=True
            ):
                whole = text.as_py().encode()
                names, starts, counts = _segments(np.frombuffer(whole, np.uint8))
                for i in np.flatnonzero(np.isin(names, wanted)).tolist():
                    start = int(starts[i])
                    rows.append((doc_id, int(names[i]), start, whole[start : start + int(counts[i]) + LENGTH - 1]))
            yield _segment_rows(rows)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, segments in zip(
                batch["doc_id"].to_pylist(), batch["text"], batch["segments"].to_pylist(), strict=True
            ):
                whole = text.as_py().encode()
                rows += [(doc_id, x["name"], x["start"], whole[x["start"] : x["start"] + x["length"]]) for x in segments]
            yield _segment_rows(rows)

    names = materialize(texts.mapInArrow(name, "doc_id long, name long"), "repeat_names")
    shared = names.groupBy("name").count().where("count > 1").select("name")
    wanted = names.join(shared, "name", "left_semi").groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    # Hashes tell which segments are equal, so only the different ones are stored with their bytes.
    segments = materialize(
        texts.join(wanted, "doc_id")
        .mapInArrow(cut, SEGMENT)
        .select(
            "doc_id",
            "name",
            "start",
            F.octet_length("bytes").cast("long").alias("length"),
            F.xxhash64("bytes").alias("content"),
        ),
        "repeat_segments",
    )
    # Found again by their place, which no two segments share, however common their content is.
    place = ["doc_id", "start"]
    earliest = materialize(
        segments.groupBy("name", "content").agg(F.min(F.struct(*place)).alias("first")).select("name", "first.*"),
        "repeat_firsts",
    )
    copies = segments.join(earliest, place, "left_anti").select(
        *place, (F.col("start") + F.col("length")).alias("end")
    )
    # A segment that repeats itself is cut in two, so one that is left alone with its name repeats nothing.
    contested = earliest.groupBy("name").count().where("count > 1").select("name")
    listed = (
        segments.join(earliest.join(contested, "name", "left_semi"), place, "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("name", "start", "length")).alias("segments"))
    )
    different = materialize(texts.join(listed, "doc_id").mapInArrow(fetch, SEGMENT), "repeat_different")
    size = F.sum(F.octet_length("bytes"))
    # At most one name for each SHARD_BYTES of text, so they can be sent to every task.
    large = F.broadcast(different.groupBy("name").agg(size.alias("size")).where(F.col("size") > SHARD_BYTES).select("name"))
    small = different.join(large, "name", "left_anti")
    shards = (small.agg(size).first()[0] or 0) // SHARD_BYTES + 1
    compared = (
        small.select("doc_id", "start", "bytes", F.pmod(F.xxhash64("name"), F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(_compare_shard, "doc_id long, start long, end long")
    )
    return copies.union(compared).union(_repeated_strings(different.join(large, "name", "left_semi")))


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Earlier means in a document with a smaller id, or further to the front of the same one.
    Null and empty texts have nothing to remove. Rows repeated under one id are one
    document; rows without an id are left out. An empty table gives an empty result.
    With ``whole_characters``, characters that a removed range cuts in two go with it.
    """
    # Dealt by document, so that none of the joins below shuffles texts again.
    texts = materialize_by(
        corpus(docs)
        .where("doc_id is not null")
        .dropDuplicates(["doc_id"])
        .withColumn("digest", F.sha2("text", 256)),
        "repeat_texts",
        "doc_id",
    )
    # Of equal texts only the first needs searching: the others repeat from end to end.
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    searched = texts.join(firsts.select("doc_id"), "doc_id", "left_semi").select("doc_id", "text")
    ranges = (
        repeated_ranges(searched)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, copy, ranges in zip(*(batch[x] for x in range(4)), strict=True):
                whole = text.as_py().encode()
                removed = [(0, len(whole))] if copy.as_py() and len(whole) >= LENGTH else []
                removed = removed or [(x["start"], x["end"]) for x in ranges.as_py() or ()]
                kept, at, spans = [], 0, 0
                for start, end in removed:
                    # Bytes 10xxxxxx continue a character.
                    while whole_characters and whole[start] & 0xC0 == 0x80:
                        start -= 1
                    while whole_characters and end < len(whole) and whole[end] & 0xC0 == 0x80:
                        end += 1
                    if start > at or not spans:
                        kept.append(whole[at:start])
                        spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, whole[at:]])
                rows.append((doc_id.as_py(), len(whole), len(whole) - len(kept), spans, kept))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch(
                [pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    first = firsts.select("doc_id", F.lit(True).alias("_first"))
    return (
        texts.join(first, "doc_id", "left")
        .join(ranges, "doc_id", "left")
        .select("doc_id", "text", F.col("_first").isNull().alias("copy"), "ranges")
        .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; characters cut in two go whole."""
    kept = remove_repeats(docs, whole_characters=True).where("n_removed > 0")
    # Packed as one column, the columns of ``docs`` can't clash with others.
    rows = docs.select(F.struct("*").alias("document"))
    text = F.when(F.col("kept").isNotNull(), F.col("kept").cast("string")).otherwise(F.col("document.text"))
    return (
        rows.join(kept.select("doc_id", "kept"), F.col("document.doc_id") == F.col("doc_id"), "left")
        .select(F.col("document").withField("text", text).alias("document"))
        .select("document.*")
    )
