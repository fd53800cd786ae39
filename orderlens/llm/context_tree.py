"""Scoring texts with a byte model by context-tree weighting.

The bytes before a byte form its context, the nearest first. Every depth of the context gives a
Krichevsky-Trofimov estimate of the next byte; weighting mixes the estimates of all depths by
how well each has coded the training texts. Where a context did not occur, the longest part of
it that did takes the rest of the weight.

The model is a table of grams, a byte behind its full context, so it grows with the training
texts. It lies in parts, ranges of grams in the order of their contexts. A part holds whole
subtrees except along its two ends; the few contexts there are added up over all parts.
Texts are counted and scored in blocks. A block sends each part its distinct grams once, and gets
their log probabilities back when all blocks are counted. Words are dealt to the parts by a hash,
and their counts go the same way.

The model codes a text as its lower-cased words, each followed by a space, and an end sign.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import corpus
from orderlens.session import materialize

#: Preceding bytes that form the context; with the byte itself they fill a 64-bit integer.
DEPTH = 7
#: Grams that a part of the model gets from all blocks, roughly.
PART_GRAMS = 1 << 21
#: Text whose grams are counted or looked up at once.
BLOCK_BYTES = 6 << 20
#: Texts of a block, at most; their numbers fit 16 bits.
BLOCK_TEXTS = 1 << 16
#: Grams that are looked up or added up at once, roughly, so that they stay in the processor's cache.
CACHED_GRAMS = 1 << 17
#: One in so many texts tells where the parts begin.
SAMPLED_TEXTS = 16
#: Added to each byte's count in every context.
PRIOR = 1 / 256
#: Ends each text.
END = 10
#: Added to each word's count in the word model that the scores are compared with.
WORD_SMOOTHING = 0.1


class Level(NamedTuple):
    """The contexts of one depth, and the grams of that depth with their counts, both sorted."""

    contexts: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    coded: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def coded(text: str) -> bytes:
    return b" ".join([*text.encode().lower().split(), bytes([END])])


def grams_of(texts: list[bytes]) -> np.ndarray:
    """Every byte of the coded texts behind its context, whose nearest byte is the highest."""
    padded = b"".join(bytes([END]) * DEPTH + text for text in texts)
    # Read from the lowest byte up, the next byte is on top; turning moves it to the end.
    read = np.ndarray(max(len(padded) - DEPTH, 0), "<u8", padded, strides=(1,))
    starts = np.cumsum([len(text) + DEPTH for text in texts[:-1]], dtype=np.int64)
    inside = np.ones(len(read), bool)
    inside[(starts[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    read = read[inside]
    last = read >> np.uint64(56)
    read <<= np.uint64(8)
    read |= last
    return read


def shortened(grams: np.ndarray, by: int = 1) -> np.ndarray:
    """The grams without the ``by`` furthest bytes of their contexts."""
    return (grams >> np.uint64(8 * by) >> np.uint64(8) << np.uint64(8)) | (grams & np.uint64(255))


def _log_gammas(values: np.ndarray, shift: float) -> np.ndarray:
    """log gamma(values + shift), by Stirling's series moved up by eight."""
    x = values + shift
    low = x.copy()
    for i in range(1, 8):
        low *= x + i
    x += 8
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) - np.log(low)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, places = np.unique(keys, return_inverse=True)
    return found, np.bincount(places, values, len(found)).astype(float)


def levels_of(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The grams and counts of each depth, from none to the full one."""
    levels = [(grams, counts)]
    for _ in range(DEPTH):
        levels.append(_summed(shortened(levels[-1][0]), levels[-1][1]))
    return levels[::-1]


def weighted(levels: list[tuple[np.ndarray, np.ndarray]], outside: list[tuple] | None = None) -> list[Level]:
    """The tree over ``levels``; ``outside`` has code lengths of subtrees left out, by context above them."""
    tree: list[Level] = []
    for depth in range(DEPTH, -1, -1):
        grams, counts = levels[depth]
        of_gram = grams >> np.uint64(8)
        new = np.concatenate([np.ones(len(grams[:1]), bool), of_gram[1:] != of_gram[:-1]])
        contexts, node = of_gram[new], np.cumsum(new) - 1
        totals = np.bincount(node, counts, len(contexts))
        own = np.bincount(node, _log_gammas(counts, PRIOR) - math.lgamma(PRIOR), len(contexts)) - _log_gammas(totals, 1.0)
        code, weights = own, np.ones(len(own))
        if tree:
            below = np.bincount(np.searchsorted(contexts, tree[-1].contexts >> np.uint64(8)), tree[-1].coded, len(own))
            if outside:
                below = below + np.bincount(np.searchsorted(contexts, outside[depth][0]), outside[depth][1], len(own))
            code = np.logaddexp(own, below) - math.log(2)
            weights = np.exp(own - math.log(2) - code)
        tree.append(Level(contexts, totals, weights, code, grams, counts))
    return tree[::-1]


def _places(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return places, ordered[places] == wanted


def log_probabilities(tree: list[Level], grams: np.ndarray) -> np.ndarray:
    """The log10 probability of each gram's last byte behind its context."""
    mixed, rest, estimate = np.zeros(len(grams)), np.ones(len(grams)), np.full(len(grams), PRIOR)
    for depth, level in enumerate(tree):
        if not len(level.contexts):
            break
        wanted = shortened(grams, DEPTH - depth)
        node, known = _places(level.contexts, wanted >> np.uint64(8))
        gram, seen = _places(level.grams, wanted)
        here = (np.where(seen, level.counts[gram], 0) + PRIOR) / (level.totals[node] + 1)
        estimate = np.where(known, here, estimate)
        weight = np.where(known, level.weights[node], 0)
        mixed, rest = mixed + rest * weight * estimate, rest * (1 - weight)
    return np.log10(mixed + rest * estimate)


def _ends(bounds: np.ndarray, depth: int) -> np.ndarray:
    """The contexts of ``depth`` bytes that the bounds of parts lie in."""
    return np.unique(shortened(bounds, DEPTH - depth) >> np.uint64(8))


def _with_ends(tree: list[Level], ends: list[Level], bounds: np.ndarray) -> list[Level]:
    """``tree`` of a part between ``bounds`` with the contexts at its ends as they are over all parts."""
    whole = []
    for depth, (own, other) in enumerate(zip(tree, ends, strict=True)):
        at = _ends(bounds, depth)
        columns = []
        # Contexts and what belongs to them, then grams and theirs.
        for first, last, shift in ((0, 4, np.uint64(0)), (4, 6, np.uint64(8))):
            kept, added = ~np.isin(own[first] >> shift, at), np.isin(other[first] >> shift, at)
            order = np.argsort(np.concatenate([own[first][kept], other[first][added]]))
            columns += [np.concatenate([own[i][kept], other[i][added]])[order] for i in range(first, last)]
        whole.append(Level(*columns))
    return whole


def _blocks(texts: Iterator[str]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(coded(text))
        size += len(block[-1])
        if size >= BLOCK_BYTES or len(block) == BLOCK_TEXTS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _packed(values: np.ndarray) -> bytes:
    """How many numbers there are, then all their first bytes, and so on, which compresses well when sorted."""
    # NumPy copies whole planes here; tobytes() of the turned array would go byte by byte.
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(planes, asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little") * width, "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _packed_bytes(joined: bytes) -> bytes:
    return _packed(np.frombuffer(joined, np.uint8))


def _unpacked_bytes(packed: bytes) -> bytes:
    return _unpacked(packed, np.uint8).tobytes()


def _packed_logs(logs: np.ndarray) -> bytes:
    """32-bit floats rounded to 24 bits, which often repeat; the error is at most one in 65,536."""
    rounded = (logs.astype("<f4").view("<u4") + np.uint32(128)) >> np.uint32(8)
    return _packed_bytes(rounded.view(np.uint8).reshape(-1, 4)[:, :3].tobytes())


def _unpacked_logs(packed: bytes) -> np.ndarray:
    kept = _unpacked(packed, np.uint8).reshape(-1, 3)
    return np.hstack([np.zeros((len(kept), 1), np.uint8), kept]).view("<f4").ravel()


def _tokens(joined: bytes) -> pa.DictionaryArray:
    """The tokens of ``joined``, each with the space that ends it."""
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1
    buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(joined)]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).dictionary_encode()


def _words(texts: list[bytes], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens in the order of their parts, those parts, every token's place among them, and tokens per text."""
    found = _tokens(b" ".join([*texts, b""]))
    words = found.dictionary.to_numpy(zero_copy_only=False)
    part = np.fromiter(map(crc32, words), np.int64, len(words)) % parts
    order = np.argsort(part, kind="stable")
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return words[order], part[order], places[found.indices.to_numpy()], np.array([text.count(b" ") + 1 for text in texts])


def text_sums(texts: list[bytes], values: np.ndarray) -> np.ndarray:
    """The sum over the grams of each text, where ``values`` belong to the sorted distinct grams of all."""
    keys = grams_of(texts)
    # Among grams that begin with the same two bytes, these make room for the number of the text.
    begin = (keys >> np.uint64(48)).astype(np.uint16)
    keys <<= np.uint64(16)
    keys |= np.repeat(np.arange(len(texts), dtype=np.uint16), [len(x) for x in texts])
    keys = keys[np.argsort(begin, kind="stable")]
    starts = np.unique(np.append(0, np.cumsum(np.bincount(begin))))
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(keys), CACHED_GRAMS)), len(starts) - 1))
    sums, done = np.zeros(len(texts)), 0
    for first, last in pairwise(cuts.tolist()):
        groups = starts[first : last + 1]
        for start, end in pairwise(groups.tolist()):
            keys[start:end].sort()
        some = keys[groups[0] : groups[-1]]
        grams = some >> np.uint64(16)
        new = np.append(True, grams[1:] != grams[:-1])
        new[groups[:-1] - groups[0]] = True
        times = np.diff(np.flatnonzero(new), append=len(some))
        text = (some & np.uint64(0xFFFF)).astype(np.int64)
        sums += np.bincount(text, np.repeat(values[done : done + len(times)], times), len(texts))
        done += len(times)
    return sums


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct grams and how often each occurs."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate([np.ones(len(grams[:1]), bool), grams[1:] != grams[:-1]]))
    return grams[first], np.diff(first, append=len(grams))


def part_bounds(texts: DataFrame) -> np.ndarray:
    """The first gram of each part, from a sample of the distinct grams of blocks."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(text.as_py() for batch in batches for text in batch["text"]):
            grams = _distinct(grams_of(block))[0]
            step = max(PART_GRAMS // 64 // SAMPLED_TEXTS, 1)
            yield pa.record_batch([grams[int(grams[len(grams) // 2] % np.uint64(step)) :: step].view(np.int64)], ["gram"])

    few = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLED_TEXTS)) == 0)
    found = few.select("text").mapInArrow(sample, "gram long").toArrow()["gram"].to_numpy()
    return np.unique(np.append(np.sort(found.astype(np.int64).view(np.uint64))[64::64], np.uint64(0)))


def text_blocks(texts: DataFrame) -> DataFrame:
    """The coded texts in blocks (``block``, ``ids``, ``learned``, ``sizes``, ``texts``), compressed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, learned = [], []

        def remembered() -> Iterator[str]:
            for batch in batches:
                for doc_id, known, text in zip(batch["doc_id"].to_pylist(), batch["learned"].to_pylist(), batch["text"], strict=True):
                    ids.append(doc_id)
                    learned.append(known)
                    yield text.as_py()

        for block in _blocks(remembered()):
            packed = _packed_bytes(b"".join(block))
            columns = [[list(ids)], [list(learned)], [list(map(len, block))], [packed]]
            types = (pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary())
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["ids", "learned", "sizes", "texts"])
            ids.clear()
            learned.clear()

    packed = texts.mapInArrow(pack, "ids array<long>, learned array<boolean>, sizes array<long>, texts binary")
    return materialize(packed.withColumn("block", F.monotonically_increasing_id()), "text_blocks")


def _texts(sizes: list[int], packed: bytes) -> list[bytes]:
    joined = _unpacked_bytes(packed)
    return [joined[end - size : end] for size, end in zip(sizes, accumulate(sizes), strict=True)]


def _cut(values: np.ndarray, pieces: list) -> list[np.ndarray]:
    """``values`` cut into pieces as long as the given ones."""
    return np.split(values, np.cumsum([len(x) for x in pieces])[:-1])


def model_parts(blocks: DataFrame, bounds: np.ndarray) -> DataFrame:
    """The distinct grams of each part with their counts in learned texts, and what blocks need to know of it.

    ``places`` has the distances between the places of a block's grams, ``known`` the counts of its
    words. ``tokens`` and ``words`` count learned ones. Blocks without ids are only learned from.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            texts, learned = _texts(row["sizes"], row["texts"]), np.array(row["learned"], bool)
            known, times = _distinct(grams_of([texts[i] for i in np.flatnonzero(learned)]))
            other = _distinct(grams_of([texts[i] for i in np.flatnonzero(~learned)]))[0]
            at = np.searchsorted(known, other)
            absent = (at == len(known)) | (np.append(known, np.uint64(0))[at] != other)
            grams, counts = np.insert(known, at[absent], other[absent]), np.insert(times.astype(np.uint32), at[absent], 0)
            words, part, places, sizes = _words(texts, len(bounds))
            used = np.bincount(places[np.repeat(learned, sizes)], minlength=len(words)).astype(np.uint32)
            cuts, word_cuts = np.append(np.searchsorted(grams, bounds), len(grams)), np.searchsorted(part, np.arange(len(bounds) + 1))
            block = row["block"] if any(x is not None for x in row["ids"]) else None
            rows = []
            for i in range(len(bounds)):
                at, word_at = slice(cuts[i], cuts[i + 1]), slice(word_cuts[i], word_cuts[i + 1])
                own = (_packed(grams[at]), _packed(counts[at]), _packed_bytes(b"".join(words[word_at].tolist())), _packed(used[word_at]))
                rows.append((block, i, *own))
            types = (pa.int64(), pa.int64(), *[pa.binary()] * 4)
            columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch(columns, ["block", "part", "grams", "counts", "words", "used"])

    def add(table: pa.Table) -> pa.Table:
        unpacked = lambda name, kind: [_unpacked(x, kind) for x in table[name].to_pylist()]
        asked = unpacked("grams", np.uint64)
        grams, places = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(places, np.concatenate(unpacked("counts", np.uint32)), len(grams)).astype(np.int64)
        found, own_used = _tokens(b"".join(map(_unpacked_bytes, table["words"].to_pylist()))), unpacked("used", np.uint32)
        at = found.indices.to_numpy()
        used = np.bincount(at, np.concatenate(own_used), len(found.dictionary)).astype(np.int64)
        answers = [
            {"block": block, "places": _packed(np.diff(own, prepend=0).astype(np.uint32)), "known": _packed(known)}
            for block, own, known in zip(table["block"].to_pylist(), _cut(places, asked), _cut(used[at], own_used), strict=True)
            if block is not None
        ]
        row = {"part": table["part"][0].as_py(), "grams": _packed(grams), "counts": _packed(counts), "asked": answers}
        row |= {"tokens": int(used.sum()), "words": int(np.count_nonzero(used))}
        kind = pa.struct([("block", pa.int64()), ("places", pa.binary()), ("known", pa.binary())])
        types = {"part": pa.int64(), "grams": pa.binary(), "counts": pa.binary(), "asked": pa.list_(kind)}
        return pa.Table.from_pylist([row], pa.schema(types | {"tokens": pa.int64(), "words": pa.int64()}))

    counted = blocks.mapInArrow(count, "block long, part long, grams binary, counts binary, words binary, used binary")
    schema = (
        "part long, grams binary, counts binary, asked array<struct<block: long, places: binary, known: binary>>, "
        "tokens long, words long"
    )
    return materialize(counted.groupBy("part").applyInArrow(add, schema), "model_parts")


def _tree(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The tree over the grams that occur in learned texts."""
    return weighted(levels_of(grams[counts > 0], counts[counts > 0].astype(float)))


def shared_ends(parts: DataFrame, bounds: np.ndarray) -> list[Level]:
    """The contexts at the ends of parts, added up over all of them."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, grams, counts in zip(*(batch[x].to_pylist() for x in ("part", "grams", "counts")), strict=True):
                tree = _tree(_unpacked(grams, np.uint64), _unpacked(counts, np.int64))
                near = bounds[part : part + 2]
                for depth, level in enumerate(tree):
                    at = np.isin(level.grams >> np.uint64(8), _ends(near, depth))
                    found = [(False, level.grams[at], level.counts[at])]
                    if depth:
                        above = level.contexts >> np.uint64(8)
                        at = np.isin(above, _ends(near, depth - 1)) & ~np.isin(level.contexts, _ends(near, depth))
                        found.append((True, *_summed(above[at], level.coded[at])))
                    for below, keys, values in found:
                        columns = [np.full(len(keys), depth - below), np.full(len(keys), below), keys.view(np.int64), values]
                        yield pa.record_batch(columns, ["depth", "below", "key", "value"])

    shared = parts.select("part", "grams", "counts").mapInArrow(ends, "depth long, below boolean, key long, value double")
    rows = shared.groupBy("depth", "below", "key").agg(F.sum("value").alias("value")).toArrow()
    depth, below, key, value = (rows[x].to_numpy() for x in ("depth", "below", "key", "value"))
    key, below = key.astype(np.int64).view(np.uint64), below.astype(bool)
    pick = lambda d, kind: _summed(key[(depth == d) & (below == kind)], value[(depth == d) & (below == kind)])
    levels, outside = ([pick(d, kind) for d in range(DEPTH + 1)] for kind in (False, True))
    return weighted(levels, outside)


def block_answers(parts: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Per ``block``, by part (``answers``): the log10 probabilities of its distinct grams, and the counts of its words."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            grams, part = _unpacked(row["grams"], np.uint64), row["part"]
            tree = _with_ends(_tree(grams, _unpacked(row["counts"], np.int64)), shared.value, bounds[part : part + 2])
            few = np.array_split(grams, len(grams) // CACHED_GRAMS + 1)
            found = np.concatenate([log_probabilities(tree, x).astype(np.float32) for x in few])
            for x in row["asked"]:
                logs = _packed_logs(found[np.cumsum(_unpacked(x["places"], np.uint32), dtype=np.int64)])
                yield pa.record_batch([[x["block"]], [part], [logs], [x["known"]]], ["block", "part", "logs", "known"])

    shared = parts.sparkSession.sparkContext.broadcast(shared_ends(parts, bounds))
    answers = parts.select("part", "grams", "counts", "asked").mapInArrow(answer, "block long, part long, logs binary, known binary")
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "logs", "known"))).alias("answers"))


def score_texts(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Per document: both models' log10 probability of its text, and what they are made of.

    ``training`` has the texts to learn from, or is the condition that tells them among ``docs``;
    then every text is read for both uses at once. ``score`` is the context tree's,
    ``bits_per_byte`` its code length; ``base_score`` is that of smoothed word frequencies.
    ``n_known`` counts tokens that occur in the training texts, and ``train_tokens`` all tokens
    there. Null and empty texts are just an end sign. Rows repeated under one id are one
    document; rows without an id are left out.
    """
    if isinstance(training, Column):
        texts = corpus(docs, F.coalesce(training, F.lit(False)).alias("learned"))
    else:
        learned = corpus(training).select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("learned"))
        texts = corpus(docs, F.lit(False).alias("learned")).unionByName(learned)
    texts = texts.where("doc_id is not null or learned")
    bounds, blocks = part_bounds(texts), text_blocks(texts)
    parts = model_parts(blocks, bounds)
    total, distinct = parts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    unit = total + WORD_SMOOTHING * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            texts, answers = _texts(row["sizes"], row["texts"]), row["answers"]
            _, _, words, n_tokens = _words(texts, len(bounds))
            used = np.concatenate([_unpacked(x["known"], np.int64) for x in answers])[words]
            starts = np.cumsum(n_tokens) - n_tokens
            base = np.add.reduceat(np.log10((used + WORD_SMOOTHING) / unit), starts)
            n_known = np.add.reduceat((used > 0).astype(np.int64), starts)
            scores = text_sums(texts, np.concatenate([_unpacked_logs(x["logs"]) for x in answers]))
            columns = [pa.array(row["ids"], pa.int64()), n_tokens, n_known, np.array(row["sizes"]), base, scores]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "n_bytes", "base_score", "score"])

    schema = "doc_id long, n_tokens long, n_known long, n_bytes long, base_score double, score double"
    scored = blocks.join(block_answers(parts, bounds), "block").mapInArrow(score, schema)
    return scored.where("doc_id is not null").dropDuplicates(["doc_id"]).select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") / F.col("n_bytes") / math.log10(2)).alias("bits_per_byte"),
    )
