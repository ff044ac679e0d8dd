"""Runs of repeated words: stretches that say the same few words over and over.

A run is a stretch of words whose smallest period q fits into it at least twice, and
which cannot be made longer without breaking the period. Short periods are found by
comparing all words with those a fixed lag behind. Longer ones are sought scale by
scale: at the scale of periods from P to 2P, every window of P / 2 blocks of P / 2 words
names its smallest block (its minimizer). Inside a run a window and its repetition lie
one period apart and name the same block, so equal minimizers at such a distance are
the seeds. Each seed is extended to both sides by hashes of blocks of doubling length.

Where a short period fills a long stretch, the same block is named every few words, and
most pairs of these only repeat the pair before them on the same diagonal. They are
skipped, so a text of n words has about n log n seeds at most, whatever it says.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.words import mix, slices, word_hashes

#: Words in the shortest run.
LEAST_WORDS = 12
#: Periods below this are found by direct comparison. A power of two.
SHORT_PERIODS = 16
RUNS = "array<struct<start: long, length: long, period: long>>"


def _short_runs(words: np.ndarray) -> Iterator[np.ndarray]:
    for lag in range(1, min(SHORT_PERIODS, len(words))):
        equal = np.zeros(len(words) - lag + 2, bool)
        equal[1:-1] = words[lag:] == words[:-lag]
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        yield np.stack([edges[::2], edges[1::2] - edges[::2] + lag, np.full(len(edges) // 2, lag)])


def _minimizers(blocks: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest block of each window (a power of two); of equal ones the first."""
    place = np.uint64((1 << int(len(blocks)).bit_length()) - 1)
    least = (blocks & ~place) | np.arange(len(blocks), dtype=np.uint64)
    width = 1
    while width < window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    found = (least & place).astype(np.int64)
    return found[np.diff(found, prepend=-1) != 0]


def _seeds(blocks: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal minimizers that are ``period`` to ``2 * period - 1`` words apart, the earlier one first."""
    places = _minimizers(blocks, period // 2)
    places = places[np.argsort(blocks[places], kind="stable")]
    new = np.diff(blocks[places], prepend=~blocks[places[:1]]) != 0
    group = np.cumsum(new) - 1
    gap = np.diff(places, prepend=0)
    gap[new | (gap > period // 4)] = len(blocks)
    # a pair whose both members follow their like at the same gap repeats the pair before it
    own = gap != np.minimum.reduceat(gap, np.flatnonzero(new))[group]
    own |= gap == len(blocks)
    key = group * (len(blocks) + 2 * period) + places
    starts = np.flatnonzero(own)
    pairs = []
    for low, high in ((period, 2 * period), (1 - 2 * period, 1 - period)):
        first, last = (np.searchsorted(key, key[starts] + x) for x in (low, high))
        count = last - first
        other = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        pairs.append(np.sort([places[np.repeat(starts, count)], places[other]], axis=0))
    return tuple(np.concatenate(pairs, axis=1))


def _extended(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The longest stretches that agree around the places ``one < other``: start, length and period."""
    ends, starts = (one.copy(), other.copy()), (one.copy(), other.copy())
    for level in range(len(levels) - 1, -1, -1):
        size, hashes = 1 << level, levels[level]
        for (a, b), back in ((ends, 0), (starts, size)):
            fits = (a >= back) & (b - back < len(hashes))
            fits[fits] = hashes[a[fits] - back] == hashes[b[fits] - back]
            for x in (a, b):
                x[fits] += -size if back else size
    return np.stack([starts[0], ends[1] - starts[0], other - one])


def find_runs(words: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in 64-bit word hashes, by start and period.

    ``longest`` bounds the length of a run where that is known. Takes about
    ``16 * log2(longest)`` bytes for each word.
    """
    longest = len(words) if longest is None else longest
    found = list(_short_runs(words))
    levels, period = [words], SHORT_PERIODS
    while (1 << len(levels)) <= longest:
        half, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(mix(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + last[half:]))
    while 2 * period <= longest:
        one, other = _seeds(levels[period.bit_length() - 2], period)
        found.append(_extended(levels, one, other))
        period *= 2
    runs = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    runs = runs[:, runs[1] >= np.maximum(LEAST_WORDS, 2 * runs[2])]
    # multiples of a run's period find the same stretch again: the smallest one counts
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    runs = runs[:, (np.diff(runs[:2], axis=1, prepend=-1) != 0).any(0)]
    start, length, period = runs[:, np.lexsort((runs[2], runs[0]))]
    return start, length, period


def _texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at, texts in slices(batch["text"]):
        hashes, bounds = word_hashes(texts)
        count = np.diff(bounds)
        # words of different texts are kept apart by a mark of its own behind each text
        begins = bounds[:-1] + np.arange(len(texts))
        words = np.empty(len(hashes) + len(texts), np.uint64)
        words[np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), count)] = hashes
        words[begins + count] = mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(0xD1B54A32D192ED03))
        start, length, period = find_runs(words, int(count.max(initial=0)))
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, start + period, 1)
        np.add.at(gone, start + length, -1)
        kept = np.cumsum(gone) == 0
        row = np.searchsorted(begins, start, "right") - 1
        touched = np.bincount(row, minlength=len(texts)) > 0
        collapsed = []
        for k, text in enumerate(pc.cast(texts, pa.binary()).to_pylist()):
            own = (text or b"").split()  # bytes are split at ASCII white space only
            collapsed.append(b" ".join(compress(own, kept[begins[k]:begins[k] + count[k]].tolist()) if touched[k] else own))
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - begins[row], length, period)],
                                          ["start", "length", "period"])
        ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].slice(at, len(texts)), pa.array(count, pa.int64()), pa.ListArray.from_arrays(ends, runs),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for every row, whatever its doc_id.

    ``runs`` lists start (word number from 0), length and period of each run, by start and
    period; ``collapsed`` is the text with each run cut to its first period, and one space
    between words. NULL texts count as empty: no words, no runs and an empty text.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: (done for batch in batches for done in _texts(batch)),
        f"doc_id long, n_words long, runs {RUNS}, collapsed string")
