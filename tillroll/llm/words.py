"""Hashes of words and of runs of words, for whole Arrow columns at a time.

Words are what stands between ASCII white space (``[^\\x20\\x09-\\x0D]+``). They are
hashed from the column's bytes with numpy, so no text is split in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; they take about forty times that memory.
SLICE_BYTES = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(5).integers(1, 2 ** 63, 256, np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        room = max(size, SLICE_BYTES + 1)
        for name, factor in (("_powers", int(_FACTOR)), ("_inverses", pow(int(_FACTOR), -1, 2 ** 64))):
            table = np.full(room, factor, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``SLICE_BYTES``; gives (first row, rows).

    A row is never cut, so a longer text makes a slice of its own.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield at, texts.slice(at, to - at)
        at = to


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and bounds: row i has the words ``bounds[i]:bounds[i + 1]``.

    NULL texts have no words.
    """
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    offsets = offsets - offsets[0]
    blank = (data == 32) | ((data - np.uint8(9)) < 5)
    edge = np.zeros(size + 1, bool)  # rows begin and end here
    edge[offsets] = True
    edge[1:] |= blank
    starts = np.flatnonzero(edge[:-1] & ~blank)
    edge[:-1] = blank
    edge[offsets] = True
    ends = np.flatnonzero(edge[1:] & ~blank) + 1
    powers, inverses = _power_tables(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.searchsorted(starts, offsets)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; shorter by ``length - 1`` (or empty)."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * _FACTOR + hashes[k:k + count]
    return mix(out)


def whole_runs(bounds: np.ndarray, length: int) -> np.ndarray:
    """Marks, for each value of ``run_hashes``, whether its words belong to one row."""
    count = max(0, int(bounds[-1]) - length + 1)
    inside = np.ones(count, bool)
    for back in range(1, length):
        cut = bounds[1:-1] - back
        inside[cut[(cut >= 0) & (cut < count)]] = False
    return inside
