"""Encoding of texts segment by segment, each distinct segment once.

Tokenizers that never join characters across certain places encode a text exactly as the
sequence of its segments between those places. Words repeat a lot, so most segments of a
batch have been encoded before.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

#: Segments that are remembered, in two halves. Once the newer half is full, the older one is forgotten
#: but for the segments that have occurred since.
MAX_REMEMBERED = 400_000


class SegmentEncoder:
    """Encode texts given how to find their segments and how to encode new ones.

    ``encode`` gets a list of segments not seen before and returns their ids in order.
    """

    def __init__(self, pattern: str, encode: Callable[[list[str]], Sequence[Sequence[int]]]):
        self.pattern = pattern
        self._find = re.compile(pattern).findall
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def __call__(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        segments = self._find(text)
        return np.frombuffer(b"".join(self.spelt(segments, set(segments))), np.uint32)

    def encode_segments(self, segments: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many segments, one after another, and where those of each begin, with the end of all."""
        coded = segments.dictionary_encode()
        words, order = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        spelt = self.spelt(words, words)
        sizes = np.fromiter(map(len, spelt), np.int64, len(spelt)) // 4
        first, ends = np.cumsum(sizes) - sizes, np.cumsum(sizes[order])
        begins = np.append(0, ends)
        places = np.repeat(first[order] - begins[:-1], sizes[order]) + np.arange(begins[-1])
        return np.frombuffer(b"".join(spelt), np.uint32)[places], begins

    def spelt(self, segments: list[str], distinct: Iterable[str]) -> list[bytes]:
        """The ids of each of ``segments``, whose different ones are ``distinct``; new ones are encoded and remembered."""
        if len(self._known) > MAX_REMEMBERED // 2:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        unseen = [segment for segment in distinct if segment not in known]
        # The few segments of the text are looked up in the many remembered ones, not the other way round.
        known.update((segment, older[segment]) for segment in unseen if segment in older)
        new = [segment for segment in unseen if segment not in older]
        if new:
            for segment, ids in zip(new, self._encode(new), strict=True):
                known[segment] = array("I", ids).tobytes()
        return list(map(known.__getitem__, segments))
