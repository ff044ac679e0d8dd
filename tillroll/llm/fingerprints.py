"""Document fingerprints by one-permutation MinHash, in column functions only.

Each run of five words is hashed once. The hash's upper bits choose one of 128 bins,
and a bin keeps its smallest hash. An empty bin borrows from a full one: it ranks the
bins by a hash of both numbers and takes the first that is full (optimal
densification), so short texts stay comparable. Of every bin only the lowest 8 bits
are stored. Two fingerprints agree in a bin when the texts share its shingle, and by
chance in 1 of 256 cases, which the likeness is corrected for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.columns import worked_out_once

SHINGLE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
BLANK = " \t\n\x0b\x0c\r"


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words; of all words together if there are fewer."""
    return worked_out_once(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE - 1), F.lit(1))),
        lambda first, at: F.xxhash64(first, *(F.get(hashes, at + k) for k in range(1, SHINGLE)))))


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin that has one."""
    return worked_out_once(F.sort_array(hashes), lambda ordered: F.filter(
        ordered, lambda value, at: (at == 0) | (_bin(value) != _bin(F.get(ordered, at - 1)))))


def _densified(smallest: Column) -> Column:
    """One hash for each bin, borrowed where the bin is empty."""
    full = F.transform(smallest, _bin)
    borrowed = lambda number: F.array_min(F.transform(smallest, lambda value, at: F.shiftleft(
        F.xxhash64(number, _bin(value)), BIN_BITS).bitwiseOR(at.cast("long")))).bitwiseAND(BINS - 1).cast("int")
    return worked_out_once(full, lambda bins: F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
        lambda number: worked_out_once(F.array_position(bins, number), lambda at: F.get(
            smallest, F.when(at > 0, at.cast("int") - 1).otherwise(borrowed(number))))))


def fingerprint(text: Column) -> Column:
    """256 hexadecimal digits, two for each bin. NULL counts as empty; equal texts agree."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANK)), r"[\x20\x09-\x0D]+")
    return worked_out_once(_smallest(_shingles(words)), lambda smallest: F.array_join(F.transform(
        _densified(smallest), lambda value: F.substring(F.hex(value.bitwiseAND(255).bitwiseOR(256)), 2, 2)), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles of two fingerprinted texts, from 0 to 1."""
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2)),
                            lambda at: F.substring(one, at, F.lit(2)) == F.substring(other, at, F.lit(2))))
    return F.greatest(F.lit(0.0), (equal / BINS - 1 / 256) / (1 - 1 / 256))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_chars, fingerprint)`` of every row, whatever its doc_id; a NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.char_length(text).cast("long").alias("n_chars"), fingerprint(text).alias("fingerprint"))
