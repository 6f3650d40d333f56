"""Whole columns of text as NumPy arrays, for Arrow batches inside Spark tasks.

A batch of documents becomes one byte array plus the positions of its words, so
hashing, shingling and chunking run as array operations instead of Python loops.
Words are runs of bytes other than space and 0x09-0x0D, after A-Z is lower-cased;
null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
"""Text handled at once; a single longer document forms its own chunk."""
CHUNK_ROWS = 2_000
"""Documents handled at once."""

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(value: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every other."""
    value = value ^ (value >> np.uint64(33))
    value *= np.uint64(0xFF51AFD7ED558CCD)
    value ^= value >> np.uint64(33)
    value *= np.uint64(0xC4CEB9FE1A85EC53)
    value ^= value >> np.uint64(33)
    return value


@dataclass
class Texts:
    """Consecutive documents: their bytes and where each one starts (n + 1 offsets)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_bytes(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """The words of consecutive documents.

    ``start``/``end`` are byte positions, ``first[i]:first[i + 1]`` are the words of
    document i, ``doc`` is each word's document, ``hash`` a 64-bit hash of its bytes.
    """

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    kind = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = column.cast(kind).fill_null(b"" if pa.types.is_binary(column.type) else "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[at[0] : at[-1]], at - at[0])


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """(first row, end row, texts) for runs of rows with about ``limit`` bytes at most."""
    if not len(column):
        return
    whole = texts_of(column)
    row = 0
    while row < len(whole):
        end = int(np.searchsorted(whole.offsets, whole.offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), row + CHUNK_ROWS, len(whole))
        at = whole.offsets[row : end + 1]
        yield row, end, Texts(whole.data[at[0] : at[-1]], at - at[0])
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def words_of(texts: Texts, lower: bool = True, gaps: np.ndarray = _SPACE) -> Words:
    """Words of all texts; ``gaps`` marks the byte values that part them."""
    start, end = runs_of(texts, ~gaps[texts.data])
    first = np.searchsorted(start, texts.offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(start, end, first, doc, hash_spans(lower_ascii(texts.data) if lower else texts.data, start, end))


def runs_of(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the longest runs of marked bytes; a document's edge ends a run as well."""
    n = len(texts.data)
    before = np.empty(n + 1, dtype=bool)
    before[0] = True
    before[1:] = ~inside
    after = np.empty(n + 1, dtype=bool)
    after[:n] = ~inside
    after[n] = True
    before[texts.offsets] = True
    after[texts.offsets] = True
    return np.flatnonzero(before[:n] & inside), np.flatnonzero(after[1:] & inside) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time over all spans at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    left = end - start
    out = mix(left.astype(np.uint64) * _GOLDEN)
    rows, at = np.arange(len(start)), start
    while len(rows):
        value = lanes[at] & _MASKS[np.minimum(left, 8)]
        out[rows] = mix((out[rows] ^ value) + _GOLDEN)
        more = left > 8
        if not more.any():
            break
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every run of ``size`` words; a shorter document gives its whole
    word sequence as one shingle, and a document without words gives none."""
    counts = np.diff(words.first)
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    length = np.minimum(counts, size)[words.doc]
    place = np.arange(n) - words.first[words.doc]
    keep = np.flatnonzero(place <= counts[words.doc] - length)
    length = length[keep]
    value = mix(length.astype(np.uint64))
    for step in range(size):
        on = length > step
        value[on] = mix((value[on] ^ words.hash[keep[on] + step]) + _GOLDEN)
    return words.doc[keep], value


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)
