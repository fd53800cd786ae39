"""Hashes of words and of five-word shingles for whole Arrow batches at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed at a time; a longer document is hashed alone.
CHUNK_BYTES = 1 << 21

_SPACE = 32
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_WORD_FACTORS = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits each depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def chunks(texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, bytes, bounds)``: lower-cased UTF-8 with white space as spaces, several texts at a time.

    Text ``first + i`` lies in ``bytes[bounds[i]:bounds[i + 1]]``.
    """
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES)) - 1)
        start, end = int(bounds[first]), int(bounds[last])
        chunk = data[start:end].to_pybytes().translate(_NORMAL) if end > start else b""
        yield first, np.frombuffer(chunk, np.uint8), bounds[first : last + 1] - start
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and for each text where its words begin (and the last end)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = data != _SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    of_text = bounds[:-1][bounds[:-1] < len(data)]
    begins[of_text] = inside[of_text]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    # How far into its word each byte is; spaces count on, but weigh nothing.
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    factors = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    tail = data[starts[0] :]
    values = np.where(inside[starts[0] :], _BYTE_VALUES[tail] * factors[place], np.uint64(0))
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A text of fewer words has one shingle, the whole sequence, and one without words has none.
    """
    for _, data, bounds in chunks(texts):
        words, begins = word_hashes(data, bounds)
        full = max(len(words) - SHINGLE_WORDS + 1, 0)
        sums = np.zeros(full, np.uint64)
        for i, factor in enumerate(_WORD_FACTORS):
            sums += words[i : i + full] * factor
        shingles = mix(sums)
        for start, end in zip(begins[:-1], begins[1:], strict=True):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
            elif end > start:
                yield mix((words[start:end] * _WORD_FACTORS[: end - start]).sum(keepdims=True))
            else:
                yield np.empty(0, np.uint64)
