"""Word and shingle hashes of many texts at once, as numpy arrays.

The texts of an Arrow batch lie in one byte buffer, so words are found and
hashed for a few megabytes of text at a time without a loop over rows.
Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Workers get these functions by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Texts are handled in slices of about this many bytes, to bound memory.
SLICE_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least."""
    column = batch.column(batch.schema.get_field_index(text))
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else [0]
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the row of each; A-Z count as a-z.

    Words are divided by ASCII white space, with ``letters_only`` by any ASCII
    character but letters and digits.  Null texts have no words.
    """
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    code = np.arange(256)
    lower = np.where((code >= 65) & (code <= 90), code + 32, code).astype(np.uint8)
    apart = (code == 32) | ((code >= 9) & (code <= 13))
    if letters_only:
        apart = (code < 128) & ~(((lower >= 97) & (lower <= 122)) | ((code >= 48) & (code <= 57)))

    inside = ~apart[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    start = np.flatnonzero(first)
    if len(start) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    end = np.flatnonzero(last)

    # A word's hash is a polynomial in its bytes: a difference of running
    # sums, shifted back to the word's start by the inverse power.
    base, inverse = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    powers = np.full(len(data), base, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    total = np.cumsum((lower[data].astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)
    before = np.where(start > 0, total[start - 1], np.uint64(0))
    powers[:] = inverse
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    value = (total[end] - before) * powers[start]
    return mix(value + (end - start).astype(np.uint64)), np.searchsorted(offsets, start, "right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows and their rows; a row with fewer words has one of them all."""
    def joined(at: np.ndarray, k: int) -> np.ndarray:
        out = np.full(len(at), k, np.uint64)
        for i in range(k):
            out = mix(out * np.uint64(0x100000001B3) + words[at + i])
        return out

    if len(words) == 0:
        return words, rows
    at = np.flatnonzero(rows[n - 1 :] == rows[: len(rows) - n + 1]) if len(rows) >= n else np.zeros(0, np.int64)
    found, owners = [joined(at, n)], [rows[at]]
    start = np.flatnonzero(np.diff(rows, prepend=-1))
    length = np.diff(start, append=len(rows))
    for k in range(1, n):
        short = start[length == k]
        found.append(joined(short, k))
        owners.append(rows[short])
    return np.concatenate(found), np.concatenate(owners)


def distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once per row, sorted by row and hash."""
    order = np.argsort(hashes)
    # Narrow integers are sorted by counting.
    narrow = np.uint16 if len(rows) and rows.max() < 1 << 16 else np.int64
    order = order[np.argsort(rows[order].astype(narrow), kind="stable")]
    hashes, rows = hashes[order], rows[order]
    keep = np.ones(len(rows), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[keep], rows[keep]
