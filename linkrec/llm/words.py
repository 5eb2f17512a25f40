"""Words and word shingles of Arrow string columns, as 64-bit hashes computed with numpy.

Texts stay in their UTF-8 buffers: a batch is cut into pieces of a few megabytes, every byte
is looked up in a table that says whether it belongs to a word, and each word is hashed eight
bytes at a time. A text is never split, so a piece holds at least one whole text. Bytes of
multi-byte characters are above 0x7F and therefore never taken for ASCII separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

PIECE_BYTES = 1 << 20
LONG_WORD = 64

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Lower-case ASCII letters, digits and every character beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_K1, _K2, _K3 = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _K2
    h = (h ^ (h >> np.uint64(27))) * _K3
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts: byte spans in ``data`` (lower case), hashes, and for text
    ``i`` its words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, i: int) -> str:
        """Word ``i``."""
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")

    def joined(self, i: int, j: int) -> str:
        """Words ``i`` to ``j - 1``, separated by single spaces."""
        return " ".join(self.text(k) for k in range(i, j))


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``size`` bytes each, and at least one row."""
    n = len(texts)
    if not n:
        return
    offsets = _offsets(texts)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def find_words(texts: pa.Array, is_word: np.ndarray) -> Words:
    """Words of every text after lower-casing A-Z; a null text has none."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = _offsets(texts)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    data, offsets = LOWER[data], offsets - offsets[0]
    inside = is_word[data]
    cuts = offsets[offsets < len(data)]
    begins, stops = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    stops[1:] = inside
    stops[1:-1] &= ~inside[1:]
    after = offsets[offsets > 0]
    stops[after] = inside[after - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, _hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    length = ends - starts
    h = length.astype(np.uint64) * _K1
    if not len(starts):
        return h
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    rows = slice(None)
    for at in range(0, LONG_WORD, 8):
        left = length[rows] - at
        h[rows] = mix(h[rows] ^ (eights[starts[rows] + at] & _MASKS[np.minimum(left, 8)]))
        rows = np.flatnonzero(length > at + 8)
        if not len(rows):
            break
    for i in np.flatnonzero(length > LONG_WORD):
        h[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]].tobytes())
    return h


def shingles(words: Words, size: int, whole_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, text by text, and where each text's begin.

    A text of fewer words, but not none, has one shingle of all its words, unless
    ``whole_short`` is false; then it has none.
    """
    counts = np.diff(words.first)
    long = np.maximum(counts - size + 1, 0)
    short = (counts > 0) & (counts < size) if whole_short else np.zeros(len(counts), bool)
    first = np.concatenate([[0], np.cumsum(long + short)])
    out = np.empty(first[-1], np.uint64)
    h = words.hashes
    if len(h) >= size:
        rolled = np.zeros(len(h) - size + 1, np.uint64)
        for j in range(size):
            rolled = rolled * _K1 + h[j:len(h) - size + 1 + j]
        owner = np.repeat(np.arange(len(counts)), counts)
        inner = owner[:len(rolled)] == owner[size - 1:]
        target = np.ones(len(out), bool)
        target[first[:-1][short]] = False
        out[target] = mix(rolled[inner])
    for i in np.flatnonzero(short):
        value = np.uint64(0)
        with np.errstate(over="ignore"):
            for w in h[words.first[i]:words.first[i + 1]]:
                value = value * _K1 + w
        out[first[i]] = mix(np.array([value ^ np.uint64(counts[i])]))[0]
    return out, first
