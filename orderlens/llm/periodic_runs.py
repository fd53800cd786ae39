"""Find stretches of words that repeat with a period, and collapse them.

A run is a stretch of consecutive words in which words one period apart are equal, that is
at least four periods and six words long and that no neighbouring word continues. Its period
is the smallest one it has.

Periods are searched octave by octave, from ``q`` up to ``2q``. A document that is longer than
a tile is cut into tiles that overlap by four of the longest periods searched in them, so that
each tile can be solved by any task without the others: every run shows up whole in one tile
or in pieces that overlap. The pieces of one document and period are then stitched together.
Shorter documents are a single tile and are solved where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.text import corpus

MIN_PERIODS = 4
MIN_WORDS = 6
TILE_WORDS = 1 << 13
#: Documents that are searched together.
BATCH_DOCUMENTS = 256
#: An odd multiplier with well mixed bits, for rolling hashes modulo 2**64.
MULTIPLIER = 0x9E3779B97F4A7C15

RUNS = "array<struct<start:long,period:long,length:long>>"
RUNS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "period", "length")]))
COLLAPSED = f"doc_id long, runs {RUNS}, text string"
PIECE_SCHEMA = "doc_id long, text_key long, period long, start long, stop long"
TILE_SCHEMA = "doc_id long, text_key long, first_period long, last_period long, start long, words array<int>"


def collapse_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Every document with its runs and its text without their repetitions.

    Returns a row per row of ``docs``: ``doc_id``, ``runs`` (an array of start, period and length
    in words, by start and period, with words counted from 0) and ``text``. A word is left out if any
    run contains it after that run's first period; the others are joined by single spaces. A null
    text counts as empty and further columns of ``docs`` are not used.
    """
    texts = corpus(docs)
    # A word and the space after it take two bytes at least, so these fit in one tile.
    short = F.octet_length("text") < 2 * tile_words
    return (
        texts.where(short)
        .mapInArrow(_search_and_collapse, COLLAPSED)
        .unionByName(_collapse_long(texts.where(~short), tile_words))
    )


def _collapse_long(texts: DataFrame, tile_words: int) -> DataFrame:
    """The same for documents that many tasks search together."""
    # The hash tells apart different texts under one id. Repeated rows share their runs.
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    pieces = (
        keyed.mapInArrow(_tile_cutter(tile_words), TILE_SCHEMA)
        .repartition("doc_id", "text_key", "first_period", "start")
        .mapInArrow(_search_tiles, PIECE_SCHEMA)
    )
    runs = (
        _stitch(pieces)
        .groupBy(F.col("doc_id").alias("run_id"), F.col("text_key").alias("run_key"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_key") == F.col("run_key"))
    # Runs grow with the corpus, so they are not sent to every task even while they are few.
    return (
        keyed.join(runs.hint("merge"), same, "left")
        .select("doc_id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), "text")
        .mapInArrow(_collapse, COLLAPSED)
    )


def _stitch(pieces: DataFrame) -> DataFrame:
    """Join pieces of equal period that share a period or more."""
    group = Window.partitionBy("doc_id", "text_key", "period").orderBy("start", "stop")
    before = group.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("stop").over(before), F.lit(-1))
    return (
        pieces.withColumn("opens", (F.col("start") + F.col("period") > reached).cast("long"))
        .withColumn("run", F.sum("opens").over(group))
        .groupBy("doc_id", "text_key", "period", "run")
        .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
        .where(f"length >= {MIN_WORDS}")
    )


def _word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words, equal ones alike, and the number of words in each text."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.large_string()))
    split = pc.ascii_split_whitespace(trimmed)
    counts = np.where(
        pc.equal(trimmed, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(split).to_numpy()
    )
    words = split.flatten()
    words = words.filter(pc.not_equal(words, ""))
    return words.dictionary_encode().indices.to_numpy(), counts


def _search_and_collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, BATCH_DOCUMENTS):
            batch = whole.slice(first, BATCH_DOCUMENTS)
            words, counts = _word_ids(batch["text"])
            runs = [[] for _ in range(batch.num_rows)]
            for document, period, start, stop in repeated_pieces(words, counts, 1, len(words)):
                if stop - start >= MIN_WORDS:
                    runs[document].append({"start": start, "period": period, "length": stop - start})
            for found in runs:
                found.sort(key=lambda run: (run["start"], run["period"]))
            yield _collapsed(batch, runs)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _collapsed(batch, batch["runs"].to_pylist())


def _collapsed(batch: pa.RecordBatch, runs: list[list[dict[str, int]]]) -> pa.RecordBatch:
    texts = []
    for text, found in zip(batch["text"], runs, strict=True):
        words = text.as_py().encode().split()
        if found:
            keep = np.ones(len(words), bool)
            for run in found:
                keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        texts.append(b" ".join(words).decode())
    columns = [batch["doc_id"], pa.array(runs, RUNS_TYPE), pa.array(texts, pa.string())]
    return pa.record_batch(columns, ["doc_id", "runs", "text"])


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            tile = batch.slice(row, 1)
            words = tile["words"].flatten().to_numpy()
            first, last, offset = (tile[name][0].as_py() for name in ("first_period", "last_period", "start"))
            found = repeated_pieces(words, np.array([len(words)]), first, last)
            document, period, start, stop = np.array(found, np.int64).reshape(-1, 4).T
            columns = [tile[name].take(pa.array(document)) for name in ("doc_id", "text_key")]
            columns += map(pa.array, (period, start + offset, stop + offset))
            yield pa.record_batch(columns, ["doc_id", "text_key", "period", "start", "stop"])


def _tile_cutter(tile_words: int):
    """Cut long documents into overlapping tiles, longer ones for longer periods."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                document = batch.slice(row, 1)
                words, _ = _word_ids(document["text"])
                for first, last, start, stop in tile_plan(len(words), tile_words):
                    yield pa.RecordBatch.from_arrays(
                        [
                            document["doc_id"],
                            document["text_key"],
                            *(pa.array([value], pa.int64()) for value in (first, last, start)),
                            pa.array([words[start:stop]], pa.list_(pa.int32())),
                        ],
                        names=["doc_id", "text_key", "first_period", "last_period", "start", "words"],
                    )

    return cut


def tile_plan(n_words: int, tile_words: int) -> Iterator[tuple[int, int, int, int]]:
    """First and last octave, start and end of every tile of a document.

    An octave is named by its shortest period. Tiles overlap by eight times that of their
    last octave, which is more than four of any of its periods. Octaves whose tiles would be shorter
    than ``tile_words`` share tiles of that length.
    """
    octave = 1
    while MIN_PERIODS * octave <= n_words:
        last = 1 << (tile_words // 16).bit_length() - 1 if octave == 1 else octave
        length = max(tile_words, 16 * last)
        start = 0
        while True:
            yield octave, last, start, min(start + length, n_words)
            if start + length >= n_words:
                break
            start += length - 8 * last
        octave = 2 * last


def repeated_pieces(
    words: np.ndarray, counts: np.ndarray, first: int, last: int
) -> list[tuple[int, int, int, int]]:
    """Periodic stretches of at least four periods within texts of numbered words.

    ``words`` holds the texts one after the other and ``counts`` their lengths. Gives text,
    period, start and end within the text, for periods of the octaves from ``first`` to ``last``.

    In a stretch with a period of the octave ``q``, one of its first ``q`` words has a place
    divisible by ``q``. From that anchor, the next ``2q`` words are the same as those one period on.
    Rolling hashes find such anchors; the Z-function there gives the periods.
    """
    # Longest texts first, so that those long enough for an octave come before all others.
    order = np.argsort(-counts, kind="stable")
    sizes = counts[order]
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]) if len(sizes) else sizes
    placed = -1 - np.arange(len(words) + len(sizes), dtype=np.int64)
    source = np.concatenate([[0], np.cumsum(counts)[:-1]])[order] if len(sizes) else sizes
    within = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    placed[np.repeat(begins, sizes) + within] = words[np.repeat(source, sizes) + within]

    found = []
    window = placed.view(np.uint64)
    q = 1
    while q <= last:
        texts = int(np.searchsorted(-sizes, -MIN_PERIODS * q, side="right"))
        if not texts:
            break
        window = window[: begins[texts - 1] + sizes[texts - 1] + 1]
        window = window[:-q] * np.uint64(pow(MULTIPLIER, q, 1 << 64)) + window[q:]
        if q >= first and len(window) > q:
            for text, *piece in _octave_pieces(placed, begins[:texts], sizes[:texts], _anchors(window, q), q):
                found.append((int(order[text]), *piece))
        q *= 2
    return found


def _anchors(window: np.ndarray, q: int) -> np.ndarray:
    """Places divisible by ``q`` whose window occurs again ``q`` to ``2q - 1`` places on."""
    later = window[q:]
    anchor = window[: len(later) : q]
    missing = -len(later) % q
    later = np.append(later, np.full(missing, ~anchor[-1], np.uint64)).reshape(-1, q)
    return np.flatnonzero((later == anchor[:, None]).any(axis=1)) * q


def _octave_pieces(words, begins, sizes, anchors, q) -> Iterator[tuple[int, int, int, int]]:
    at = 0
    while at < len(anchors):
        anchor = int(anchors[at])
        text = int(np.searchsorted(begins, anchor, side="right")) - 1
        begin, end = int(begins[text]), int(begins[text] + sizes[text])
        z = z_function(words[anchor : min(anchor + 4 * q, end)].tolist())
        reached = anchor
        # Where a shorter period holds, longer ones are its multiples.
        shorter = next((p for p in range(1, min(q, len(z))) if z[p] >= 3 * q - p), None)
        if shorter:
            reached = anchor + shorter + _alike(words, anchor, anchor + shorter, end)
        else:
            for period in range(q, min(2 * q, len(z))):
                if z[period] < 2 * q:
                    continue
                stop = anchor + period + _alike(words, anchor, anchor + period, end)
                reached = max(reached, stop)
                start = anchor
                while start > max(begin, anchor - q) and words[start - 1] == words[start - 1 + period]:
                    start -= 1
                # A stretch that begins before the last anchor was found from there.
                if start > anchor - q and stop - start >= MIN_PERIODS * period:
                    yield text, period, start - begin, stop - begin
        # Two stretches with periods below 2q share less than 4q words.
        at = max(at + 1, int(np.searchsorted(anchors, reached - 4 * q, side="right")))


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there on equal those from the beginning on."""
    n = len(words)
    z = [n] + [0] * (n - 1) if n else []
    left = right = 0
    for i in range(1, n):
        length = min(right - i, z[i - left]) if i < right else 0
        while i + length < n and words[length] == words[i + length]:
            length += 1
        z[i] = length
        if i + length > right:
            left, right = i, i + length
    return z


def _alike(words: np.ndarray, one: int, other: int, end: int) -> int:
    """How many words from ``one`` on equal those from the later ``other`` on, before ``end``."""
    length, step = 0, 64
    while other + length < end:
        size = min(step, end - other - length)
        differ = words[one + length : one + length + size] != words[other + length : other + length + size]
        if differ.any():
            return length + int(differ.argmax())
        length += size
        step *= 2
    return length
