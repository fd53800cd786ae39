"""Packing of tokenized documents into training sequences of fixed length.

Only the histogram of piece lengths decides how sequences are filled. It has at most as
many entries as a sequence has tokens, however large the corpus, so the plan is made from
it on the driver: a configuration is a multiset of lengths that fits a sequence, and a
linear program asks for the fewest configurations that cover the histogram. Multiplicative
weights solve it, with a knapsack by dynamic programming finding the best configuration
under the current weights. The solution is rounded down and what is left is placed by best
fit. Pieces are then numbered within their length and look up their place in the plan.
"""

from __future__ import annotations

import base64
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from orderlens.llm.ranks import number_rows
from orderlens.llm.text import corpus
from orderlens.session import materialize

#: Ends every document.
END_ID = 0
#: Configurations that the linear program's solution is averaged over.
ROUNDS = 400
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: How the byte-level vocabulary cuts texts before merging, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

Plan = list[tuple[int, dict[int, int]]]


def byte_level_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding whose merge ranks are listed in ``ranks``, the contents of a .tiktoken file."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "byte-level", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)}
    )


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int) -> DataFrame:
    """The pieces of at most ``capacity`` tokens that each document is cut into.

    ``ranks`` holds the bytes of a byte-level vocabulary's .tiktoken file. A document is its
    ids and an end id. Only a longer document is cut, and then its first piece takes what
    full pieces leave over.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), np.uint32(END_ID))
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return corpus(docs).mapInArrow(cut, PIECES)


def _knapsack(values: np.ndarray, capacity: int) -> dict[int, int]:
    """The multiset of lengths that fits ``capacity`` with the largest sum of ``values``."""
    best = np.zeros(capacity + 1)
    for room in range(1, capacity + 1):
        # best[room - 1], ..., best[0] go with an item of length 1, ..., room.
        best[room] = max(best[room - 1], (best[room - 1 :: -1][:room] + values[1 : room + 1]).max())
    chosen: Counter[int] = Counter()
    room = capacity
    while room and best[room] > 0:
        if best[room] == best[room - 1]:
            room -= 1
            continue
        item = int((best[room - 1 :: -1][:room] + values[1 : room + 1]).argmax()) + 1
        chosen[item] += 1
        room -= item
    return dict(chosen)


def _configurations(wanted: np.ndarray, capacity: int, rounds: int) -> list[tuple[float, dict[int, int]]]:
    """A fractional cover of the histogram: how often to use each configuration."""
    present = wanted > 0
    covered, sizes = np.zeros(len(wanted)), np.arange(len(wanted))
    used: Counter[tuple[tuple[int, int], ...]] = Counter()
    lower_bound = (sizes * wanted).sum() / capacity
    share = lower_bound / rounds
    rate = np.log(present.sum() + 1.0) * 2
    for _ in range(rounds):
        # A length weighs more the further its cover lags behind, and the longer it is: more than
        # in proportion, as what is left over should be short.
        lag = np.where(present, covered / np.maximum(wanted, 1), 0)
        weight = np.exp(-rate * (lag - lag[present].min()))
        values = np.where(present & (lag < 1), sizes**1.2 * (1 + 0.1 * weight), -1.0)
        if not (configuration := _knapsack(values, capacity)):
            break
        used[tuple(sorted(configuration.items()))] += 1
        for length, copies in configuration.items():
            covered[length] += copies * share
    return [(times * share, dict(items)) for items, times in used.items()]


def _best_fit(left: np.ndarray, capacity: int) -> Plan:
    """Longest first, each into the fullest sequence with room; equal sequences move together."""
    bins: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        room = length
        while count:
            while room < capacity and not bins[room]:
                room += 1
            if room >= capacity:
                fits = capacity // length
                if count >= fits:
                    bins[capacity - fits * length].append((count // fits, {length: fits}))
                if count % fits:
                    bins[capacity - count % fits * length].append((1, {length: count % fits}))
                break
            many, items = bins[room].pop()
            taken = min(many, count)
            if many > taken:
                bins[room].append((many - taken, items))
            bins[room - length].append((taken, items | {length: items.get(length, 0) + 1}))
            count -= taken
            room = length
    return [x for same in bins.values() for x in same]


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> Plan:
    """How many sequences to fill with which lengths, so that every piece has a place."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan: Plan = [(int(left[capacity]), {capacity: 1})] if left[capacity] else []
    left[capacity] = 0
    if left.any():
        for times, items in _configurations(left, capacity, rounds):
            whole = min(int(times), *(int(left[length]) // copies for length, copies in items.items()))
            if whole:
                plan.append((whole, items))
                for length, copies in items.items():
                    left[length] -= whole * copies
        plan += _best_fit(left, capacity)
    return plan


def _places(plan: Plan) -> dict[str, np.ndarray]:
    """The plan as sorted ranges of (length, number within the length)."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for many, items in plan:
        offset = 0
        for length, copies in sorted(items.items(), reverse=True):
            rows.append(((length << 44) + taken[length], many, sequence, offset))
            taken[length] += many * copies
            offset += length * copies
        sequence += many
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("first", "many", "sequence", "offset"), table.T, strict=True))


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int) -> DataFrame:
    """The pieces of ``token_pieces`` with ``sequence_id`` and ``offset``, their place there.

    Null and empty texts are just an end id; repeated rows are packed each; rows without an
    id are packed like others. An empty table gives an empty result.
    """
    pieces = materialize(token_pieces(docs, ranks, capacity), "packing_pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shared = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["_number"].to_numpy()
            at = np.searchsorted(places["first"], (length << 44) + number, "right") - 1
            copy, which = np.divmod(number - (places["first"][at] & ((1 << 44) - 1)), places["many"][at])
            own = [pa.array(places["sequence"][at] + which), pa.array(places["offset"][at] + copy * length)]
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.record_batch([*kept.columns, *own], [*kept.schema.names, "sequence_id", "offset"])

    numbered = number_rows(pieces, "length", ["doc_id", "piece"], "_number")
    return numbered.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
