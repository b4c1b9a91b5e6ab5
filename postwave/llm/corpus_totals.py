"""Totals over the whole corpus for the keys that blocks of texts hold.

A block is a few megabytes of texts that one task handles at once.  It sends
each distinct key once with its own count, however many of its texts hold it,
so no frequent key makes one task busier than others.  The keys are dealt into
parts; each part adds up its keys over all blocks and answers every block in
the order of the keys it sent.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of text in one block.
BLOCK_BYTES = 16_000_000


def block_count(text_bytes: int, least: int = 16) -> int:
    """How many blocks, and parts, for so much text.

    Blocks grow with the square root of very large corpora, to keep the rows
    between blocks and parts fewer than the keys in them.
    """
    return max(least, int(text_bytes / max(BLOCK_BYTES, 10 * text_bytes**0.5)))


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from zero on as bytes: first all lowest bytes, then the next, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def distinct_keys(keys: np.ndarray) -> np.ndarray:
    """The sorted keys without repeats."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def questions(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """One row for each part: the block's keys there, which are sorted and distinct, and their counts."""
    cuts = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts))
    return pa.table({
        "block": np.full(parts, block), "part": np.arange(parts),
        "keys": pa.array([pack_sorted(k) for k in np.split(keys, cuts)], pa.binary()),
        "counts": pa.array([pack(c) for c in np.split(counts, cuts)], pa.binary())})


QUESTIONS = "block long, part long, keys binary, counts binary"
Extra = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]


def answer(asked: DataFrame, extra: Extra | None = None, columns: str = "") -> DataFrame:
    """Rows ``block, part, totals`` with the packed totals of the block's keys in each part.

    ``extra`` gets all keys of a part and their totals, and returns more
    numbers: a single one, added as a column to all rows, or one for each key,
    packed like the totals.  ``columns`` declares them.
    """
    def run(table: pa.Table) -> pa.Table:
        keys = [unpack_sorted(k) for k in table["keys"].to_pylist()]
        known = distinct_keys(np.concatenate(keys))
        totals = np.zeros(len(known), np.uint64)
        places = [np.searchsorted(known, k) for k in keys]
        for at, counts in zip(places, table["counts"].to_pylist(), strict=True):
            totals[at] += unpack(counts)
        out = {"block": table["block"], "part": table["part"], "totals": pa.array([pack(totals[at]) for at in places], pa.binary())}
        for name, value in (extra(known, totals) if extra else {}).items():
            out[name] = pa.array([pack(value[at]) for at in places], pa.binary()) if value.ndim else np.full(len(table), value)
        return pa.table(out)

    return asked.groupBy("part").applyInArrow(run, "block long, part long, totals binary" + columns)


def answers_of_block(answers: pa.Table, name: str = "totals") -> np.ndarray:
    """The numbers for all keys of a block, in the order of its keys."""
    order = np.argsort(answers["part"].to_numpy())
    packed = answers[name].to_pylist()
    return np.concatenate([unpack(packed[i]) for i in order]) if len(order) else np.zeros(0, np.uint64)


def parts_of(table: pa.Table, cut: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """The slices of all batches of a table."""
    for batch in table.to_batches():
        yield from cut(batch)
