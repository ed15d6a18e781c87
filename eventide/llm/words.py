"""Words of many texts at once, as positions and fingerprints in numpy arrays.

Texts stay in the byte buffer in which Arrow delivers them. Separators are ASCII characters, which never occur inside
another UTF-8 character, so words are found byte by byte. A word's fingerprint and that of a run of words are
polynomials modulo 2^64, taken from prefix sums (Rabin-Karp), and mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

BYTES_AT_ONCE = 1 << 21
#: Longer words are hashed one by one.
LONG_WORD = 1 << 12
TERMS = 1 << 18
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of ``count`` texts that follow each other in ``data``: first and last byte (exclusive), number of the text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    count: int


def characters(listed: str) -> np.ndarray:
    """A table of all bytes that marks the listed ASCII characters."""
    table = np.zeros(256, bool)
    table[list(listed.encode("ascii"))] = True
    return table


def text_groups(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, data, offsets)`` for groups of whole texts of about ``size`` bytes; a null text is empty."""
    wide = pa.types.is_large_string(texts.type)
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[stop]], offsets[first:stop + 1] - offsets[first]
        first = stop


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """All runs of bytes without separators, which end where a text ends."""
    inside = ~separators[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    finishes[edge] = inside[edge]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(finishes) + 1, np.searchsorted(offsets, start, "right") - 1, len(offsets) - 1)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base from 0 on, and those of its inverse modulo 2^64."""
    up, down = np.full(TERMS + LONG_WORD, BASE, np.uint64), np.full(TERMS + LONG_WORD, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over their whole range, one to one."""
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> np.uint64(33)


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


def word_fingerprints(words: Words) -> np.ndarray:
    """One unsigned 64-bit value for each word; equal words have equal ones."""
    up, down = _powers()
    found = np.empty(len(words.start), np.uint64)
    long = np.flatnonzero(words.end - words.start > LONG_WORD)
    first = 0
    while first < len(found):
        low = words.start[first]
        stop = max(first + 1, int(np.searchsorted(words.end, low + TERMS, "right")))
        part = words.data[low:min(words.end[stop - 1], low + TERMS)]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values()[part] * up[:len(part)])))
        begin = words.start[first:stop] - low
        found[first:stop] = (sums[np.minimum(words.end[first:stop] - low, len(part))] - sums[begin]) * down[begin]
        first = stop
    for i in long.tolist():
        found[i] = xxhash.xxh64_intdigest(words.data[words.start[i]:words.end[i]])
    return mix(found)


def run_fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of every run of ``length`` words, from those of the words; ``length`` is at most 4096."""
    up, down = _powers()
    found = np.empty(max(0, len(words) - length + 1), np.uint64)
    for i in range(0, len(found), TERMS):
        part = words[i:i + TERMS + length - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)])))
        found[i:i + TERMS] = (sums[length:] - sums[:-length]) * down[:len(part) - length + 1]
    return mix(found + np.uint64(length))


def word_numbers(words: Words, fingerprints: np.ndarray) -> np.ndarray:
    """A number from 0 for each word. Equal numbers mean equal texts: every word is compared with the first of its fingerprint."""
    _, first, number = np.unique(fingerprints, return_index=True, return_inverse=True)
    length = words.end - words.start
    model = first[number]
    same = length == length[model]
    at = np.flatnonzero(same)
    byte = 0
    while len(at := at[length[at] > byte]):
        equal = words.data[words.start[at] + byte] == words.data[words.start[model[at]] + byte]
        same[at[~equal]] = False
        at, byte = at[equal], byte + 1
        if byte > 64:  # few words are longer; their ends are compared at once
            for i in at.tolist():
                same[i] = np.array_equal(words.data[words.start[i]:words.end[i]], words.data[words.start[model[i]]:words.end[model[i]]])
            break
    others: dict[bytes, int] = {}
    for i in np.flatnonzero(~same).tolist():
        number[i] = others.setdefault(words.data[words.start[i]:words.end[i]].tobytes(), len(first) + len(others))
    return number
