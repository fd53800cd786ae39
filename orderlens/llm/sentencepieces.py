"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs, best score first, and merges from its
top until no pair forms a piece; the new words of many texts take each step together. Merges never cross from one word into the next, nor from
letters to other characters if no piece of the vocabulary holds both. Each distinct run between
such places is encoded once, and every new one is checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from orderlens.llm.segments import SegmentEncoder
from orderlens.llm.text import corpus

#: How the library writes a space inside pieces.
SPACE = "▁"
#: Segments of more characters are merged one by one.
LONG_SEGMENT = 64
#: Segments that the library gets as one text; its agenda slows down on long ones.
CHECKED_TOGETHER = 200
#: Bytes of texts that are encoded together; a longer text is alone.
BATCH_BYTES = 1 << 21
NO_PIECE = float("inf")
#: Segments are spaces and the word after them, or only its letters or other characters up to the next change.
WORDS = r" *[^ ]+| +"
LETTERS = r"A-Za-z\u00c0-\u1fff\u2c00-\U0010ffff"
LETTER = re.compile(f"[{LETTERS}]")
RUNS = rf" *[{LETTERS}]+| *[^ {LETTERS}]+| +"
GAP, SIGN, IN_WORD = range(3)
#: The kind of a character by its first byte in UTF-8.
KINDS = np.array(
    [GAP if x == 32 else IN_WORD if x > 0xC2 or chr(x) in ascii_letters else SIGN for x in range(256)], np.uint8
)


class MergeEncoder:
    """Encodes single segments, as ``pattern`` finds them, with the vocabulary of ``library``."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor):
        self._library = library
        ids = range(library.get_piece_size())
        normal = [
            i
            for i in ids
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        ]
        self._pieces = {library.id_to_piece(i): i for i in normal}
        #: What merging into a piece costs: the best score is the least cost.
        self._costs = {p: -library.get_score(i) for p, i in self._pieces.items()}.get
        self._bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        self._unknown = library.unk_id()
        self._signs = {sign: library.encode(sign) for sign in ".a"}
        #: The piece of each character, -1 if it has none.
        self._of_character = np.full(sys.maxunicode + 1, -1, np.int64)
        #: The cost of each piece; the last one stands for no piece.
        self._cost_of = np.full(len(ids) + 1, NO_PIECE)
        formed = {}
        for piece, i in self._pieces.items():
            self._cost_of[i] = self._costs(piece)
            if len(piece) == 1:
                self._of_character[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = self._pieces.get(piece[:cut]), self._pieces.get(piece[cut:])
                if left is not None and right is not None:
                    formed[left * len(self._cost_of) + right] = i
        #: The pairs of pieces that form another, in order, and what they form.
        self._pairs = np.array(sorted(formed), np.int64)
        self._formed = np.array([formed[x] for x in self._pairs.tolist()], np.int64)
        crossing = next((p for p in self._pieces if SPACE in p.lstrip(SPACE)), None)
        if crossing:
            raise ValueError(f"the vocabulary has a piece that joins words: {crossing!r}")
        # Without pieces for bytes, the library gives a whole run of unknown characters a single id.
        apart = self._bytes and all(re.fullmatch(RUNS, p.replace(SPACE, " ")) for p in self._pieces)
        #: How to find the segments of a text.
        self.pattern = RUNS if apart else WORDS

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of pieces forms, or the number of pieces if there is none."""
        pairs = left.astype(np.int64) * len(self._cost_of) + right
        places = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[places] == pairs, self._formed[places], len(self._cost_of) - 1)

    def _merge_all(self, characters: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
        """Merge the best pair of every segment again and again; of equal scores, the leftmost.

        ``characters`` has the pieces that the segments begin with, ``sizes`` how many each has. Segments are
        taken up once those with more pieces have been merged down to as many, so a step has equally long rows.
        """
        starts, by_size = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
        cuts = np.searchsorted(sizes[by_size], np.arange(sizes.max(initial=0) + 2))
        rows = np.empty(0, np.int64)
        symbols, joined = (np.empty((0, max(len(cuts) - 2 - less, 0)), np.int64) for less in (0, 1))
        done = []
        for size in range(len(cuts) - 2, 0, -1):
            fresh = by_size[cuts[size] : cuts[size + 1]]
            added = characters[starts[fresh][:, None] + np.arange(size)]
            rows, symbols = np.concatenate([rows, fresh]), np.concatenate([symbols, added])
            joined = np.concatenate([joined, self._joined(added[:, :-1], added[:, 1:])])
            if size == 1:
                done.append((rows, symbols))
                break
            costs = self._cost_of[joined]
            left = costs.argmin(axis=1)
            going = costs[np.arange(len(rows)), left] < NO_PIECE
            done.append((rows[~going], symbols[~going]))
            rows, symbols, joined, left = rows[going], symbols[going], joined[going], left[going]
            every, column = np.arange(len(rows)), np.arange(size)
            symbols[every, left] = joined[every, left]
            symbols = symbols[column != left[:, None] + 1].reshape(len(rows), size - 1)
            joined = joined[column[:-1] != left[:, None]].reshape(len(rows), size - 2)
            for at in (left - 1, left):
                inside = np.flatnonzero((at >= 0) & (at < size - 2))
                at = at[inside]
                joined[inside, at] = self._joined(symbols[inside, at], symbols[inside, at + 1])
        merged: list[list[int]] = [[]] * len(sizes)
        for rows, symbols in done:
            for row, ids in zip(rows.tolist(), symbols.tolist(), strict=True):
                merged[row] = ids
        return merged

    def _merge(self, segment: str) -> list[str]:
        """The same for one segment with a heap, whose cost per merge hardly grows with the length."""
        costs, symbols = self._costs, list(segment)
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda: list[tuple[float, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < end and (cost := costs(pair := symbols[left] + symbols[right])) is not None:
                heapq.heappush(agenda, (cost, left, pair))

        for left in range(end - 1):
            propose(left, left + 1)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            # A symbol that has since been merged is empty or longer, so its pairs no longer match.
            if not symbols[left] or right >= end or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [x for x in symbols if x]

    def _spelt(self, symbol: str) -> list[int]:
        """The id of ``symbol``, or of its bytes if it is a character outside the vocabulary."""
        if symbol in self._pieces:
            return [self._pieces[symbol]]
        return [self._bytes[b] for b in symbol.encode()] if self._bytes else [self._unknown]

    def __call__(self, segments: list[str]) -> list[list[int]]:
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        text = "".join(segments).replace(" ", SPACE)
        characters = self._of_character[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        # Long segments, and characters outside the vocabulary, are left to the heap.
        alone = (sizes > LONG_SEGMENT) | (np.minimum.reduceat(characters, np.cumsum(sizes) - sizes) < 0)
        merged = iter(self._merge_all(characters[np.repeat(~alone, sizes)], sizes[~alone]))
        encoded = [
            [i for x in self._merge(segment.replace(" ", SPACE)) for i in self._spelt(x)] if by_heap else next(merged)
            for segment, by_heap in zip(segments, alone.tolist(), strict=True)
        ]
        for first in range(0, len(segments), CHECKED_TOGETHER):
            self._check(*(x[first : first + CHECKED_TOGETHER] for x in (segments, encoded)))
        return encoded

    def _check(self, segments: list[str], encoded: list[list[int]]) -> None:
        """Raise an error if the library does not make ``encoded`` of ``segments``."""
        # One text of many segments is much faster than a text for each. Only spaces at the end of a text are a
        # segment of their own; here they would join the next one.
        parts, ids, rest = [], [], []
        for segment, own in zip(segments, encoded, strict=True):
            if segment[0] != " ":
                sign = self._other_kind(segment)
                parts.append(" " + sign)
                ids += self._signs[sign]
            elif segment[-1] == " ":
                rest.append((segment, own))
                continue
            parts.append(segment)
            ids += own
        if self._library.encode("".join(parts)[1:], num_threads=1) != ids:
            rest = list(zip(segments, encoded, strict=True))
        for (segment, own), expected in zip(rest, self._expected([x for x, _ in rest]), strict=True):
            if own != expected and segment != " ":  # which would be an empty text to the library
                raise ValueError(f"{segment!r} is {own} by merging, but {expected} in the library")

    @staticmethod
    def _other_kind(segment: str) -> str:
        """A character that ``segment`` may follow without a space."""
        return "." if LETTER.match(segment) else "a"

    def _expected(self, segments: list[str]) -> list[list[int]]:
        """What the library makes of ``segments``."""
        # It puts a space before each text. Segments without one follow a character of the other kind, which has one id.
        texts = [x[1:] if x[0] == " " else self._other_kind(x) + x for x in segments]
        found = self._library.encode(texts, num_threads=1)
        return [ids if x[0] == " " else ids[1:] for x, ids in zip(segments, found, strict=True)]


@lru_cache(maxsize=1)
def segment_encoder(model: bytes) -> SegmentEncoder:
    """The encoder of ``model``; a Python process keeps it, and what it remembers, for later tasks."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = MergeEncoder(library)
    return SegmentEncoder(encoder.pattern, encoder)


def cut_texts(texts: pa.StringArray, apart: bool) -> tuple[pa.StringArray, np.ndarray]:
    """The segments of all ``texts``, each behind a space, and the first one of each text, with the end of all.

    They are those that ``RUNS`` finds, or ``WORDS`` if letters are not ``apart`` from other characters.
    """
    spaced = pc.replace_substring(texts, SPACE, " ")
    spaced = pc.if_else(pc.equal(spaced, ""), "", pc.binary_join_element_wise("", spaced, " "))
    _, offsets, content = spaced.buffers()
    limits = np.frombuffer(offsets, np.int32)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(content or b"", np.uint8)[: limits[-1]]
    # The first byte of a character tells its kind, but for those from U+2000 to U+2FFF.
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = KINDS[data[at]]
    shared = np.flatnonzero(data[at] == 0xE2)
    kinds[shared] = np.where(data[at[shared] + 1] < 0xB0, SIGN, IN_WORD)
    space = kinds == GAP
    new = np.ones(len(at), bool)
    new[1:] = space[1:] & ~space[:-1]
    if apart:
        new[1:] |= ~space[1:] & ~space[:-1] & (kinds[1:] != kinds[:-1])
    new[np.searchsorted(at, limits[:-1][np.diff(limits) > 0])] = True
    starts = np.append(at[new], limits[-1]).astype(np.int32)
    segments = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), content)
    return segments, np.searchsorted(starts, limits)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, the whole text in the pieces of ``model``.

    ``model`` holds the bytes of a sentencepiece model file of type BPE. No begin or end ids
    are added. Null and empty texts have no ids; repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = segment_encoder(shared.value)
        for whole in batches:
            part = np.cumsum(pc.binary_length(whole["text"]).to_numpy(), dtype=np.int64) // BATCH_BYTES
            for first, end in pairwise([*np.unique(part, return_index=True)[1].tolist(), whole.num_rows]):
                batch = whole.slice(first, end - first)
                segments, texts = cut_texts(batch["text"], encoder.pattern == RUNS)
                ids, begins = encoder.encode_segments(segments)
                lists = pa.ListArray.from_arrays(begins[texts].astype(np.int32), ids.view(np.int32))
                yield pa.record_batch([batch["doc_id"], lists], ["doc_id", "ids"])

    return corpus(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``text``, what the library decodes from the ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            texts = [library.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch["ids"]]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
