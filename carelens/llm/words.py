"""Whole texts as arrays of word hashes.

A block of texts is one byte buffer, so words are found and hashed with a few
numpy passes instead of one Python object per word. Hashes depend on the bytes
alone and agree between processes and runs. Empty and null texts have no words.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Bytes that belong to words: everything but ASCII white space.
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
# Only letters, digits and bytes of non-ASCII characters.
LETTERS_DIGITS = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD6E8FEB86659FD93)


_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


class Powers:
    """The first powers of the hash base and their inverses modulo 2**64, kept within a process."""

    def __init__(self):
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __reduce__(self):  # tasks make their own instead of receiving these
        return Powers, ()

    def __call__(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < count:
            for k, base in enumerate((_STEP, _BACK)):
                table = np.full(count + count // 4, base, np.uint64)
                table[0] = 1
                self.tables[k] = np.multiply.accumulate(table)
        return self.tables[0][:count], self.tables[1][:count]


powers = Powers()


@dataclass
class Words:
    """The words of some texts, in order. ``start`` and ``end`` are byte positions in ``data`` (lower case)."""

    n_texts: int
    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def bounds(self) -> np.ndarray:
        """Position of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all runs of ``n`` words inside one text, and their hashes."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:count] == self.text[n - 1 :])
        total = np.zeros(len(at), np.uint64)
        for k in range(n):
            total = (total + self.hash[at + k]) * _STEP
        return at, mix(total)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text begins and the last one ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def words_of(texts: pa.Array, belongs: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words: longest runs of bytes that ``belongs`` marks, with A-Z in lower case."""
    raw, offsets = buffer_of(texts)
    data = _LOWER[raw]
    inside = np.append(belongs[data], False)
    first, last = inside[:-1].copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(len(texts), data, offsets, none, none, none, np.zeros(0, np.uint64))
    # A word's hash is a difference of running sums, shifted back to the word's own start.
    scale, back = powers(len(data))
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(_CODES[data] * scale, out=total[1:])
    hashed = mix((total[end] - total[start]) * back[start])
    return Words(len(texts), data, offsets, np.searchsorted(offsets, start, "right") - 1, start, end, hashed)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most`` bytes of text, so that memory doesn't depend on a batch's size."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def kept_by_worker(name: str, version, make):
    """An object that a Python worker keeps from task to task, until another version is asked for."""
    store = vars(sys.modules.setdefault("_carelens_kept", types.ModuleType("_carelens_kept")))
    if store.get(name, (None,))[0] != version:
        store[name] = (version, make())
    return store[name][1]


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed long."""
    return x.view(np.int64)
