"""Removing passages that occur in an earlier document, by fixed-block anchors.

Every run of 13 words contains one whole block of 7 words that starts at a multiple
of 7. So it is enough to index each document's non-overlapping blocks and to look up
every run of 7 words in that index: two documents that share 13 words always meet.
Hits are then extended to all runs of 13 words that contain them, and such a run is
removed wherever an earlier document has it. Overlapping runs cover a passage whole,
which gives the maximal exact repeats.

No pairs of documents are formed. Documents are dealt into homes of bounded size, and a
home sends each distinct hash once, however many of its documents have it. The index is
dealt into parts by hash and answers homes, so a passage that a third of all documents
share costs a few bytes for each home. Hashes travel packed, four bytes for a block.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.storage import read_table
from tillroll.llm.words import run_hashes, slices, whole_runs, word_hashes

RUN = 13
BLOCK = 7
#: Bytes of text that make one home, and one part of the index: about 3 million words.
TEXT_PER_HOME = 16_000_000


def _words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a home, their bounds for each document, and each word's row."""
    found = [word_hashes(part) for chunk in texts.chunks for _, part in slices(chunk)]
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in found]))])
    return np.concatenate([h for h, _ in found]), bounds, np.repeat(np.arange(len(texts)), np.diff(bounds))


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal values together, where each begins in it, and how many there are."""
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), bool)
    new[1:] = values[order[1:]] != values[order[:-1]]
    first = np.flatnonzero(new)
    return order, first, np.diff(np.append(first, len(values)))


def _packed(to: str, keys: np.ndarray, columns: dict[str, np.ndarray], **constant: int) -> pa.Table:
    """One row for each key, with the bytes of its values in every column."""
    order, first, _ = _grouped(keys)
    out = {name: pa.array(np.full(len(first), value), pa.int32()) for name, value in constant.items()}
    out[to] = pa.array(keys[order][first], pa.int32())
    for name, values in columns.items():
        ends = np.append(first, len(keys)).astype(np.int32) * values.itemsize
        out[name] = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(values[order])])
    return pa.table(out)


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _homes(table: pa.Table) -> np.ndarray:
    """The home that sent each hash of a part."""
    width = 4 if "documents" not in table.column_names else 8
    return np.repeat(table["home"].to_numpy(), pc.binary_length(table["hashes"]).to_numpy() // width)


def _probe(parts: int):
    """Each distinct run of 7 words of a home, marked if it is one of a document's own blocks
    (bit 0) and if several documents have it (bit 1)."""
    def probe(table: pa.Table) -> pa.Table:
        words, bounds, rows = _words(table["text"])
        runs = np.flatnonzero(whole_runs(bounds, BLOCK))
        hashes, rows = run_hashes(words, BLOCK)[runs], rows[runs]
        own = (runs - bounds[rows]) % BLOCK == 0
        order, first, _ = _grouped(hashes)
        if not len(first):
            return _packed("part", hashes.astype(np.int32), {"hashes": hashes.astype(np.uint32)}, home=0)
        own = np.logical_or.reduceat(own[order], first)
        several = np.minimum.reduceat(rows[order], first) < np.maximum.reduceat(rows[order], first)
        hashes = hashes[order][first]
        values = ((hashes >> np.uint64(34)) << np.uint64(2)).astype(np.uint32) | own | (several.astype(np.uint32) << 1)
        return _packed("part", (hashes % np.uint64(parts)).astype(np.int32), {"hashes": values}, home=table["home"][0].as_py())

    return probe


def _look_up(table: pa.Table) -> pa.Table:
    """The runs of 7 words that are a block somewhere and occur in several documents."""
    values, homes = _unpacked(table, "hashes", np.uint32), _homes(table)
    blocks = values >> 2
    order, first, times = _grouped(blocks)
    hit = np.zeros(len(values), bool)
    if len(first):
        marks = np.bitwise_or.reduceat(values[order] & 3, first)
        hit[order] = np.repeat((marks & 1 > 0) & ((marks & 2 > 0) | (times > 1)), times)
    return _packed("home", homes[hit], {"hashes": blocks[hit]})


def _extend(parts: int):
    """All runs of 13 words of a home around its hits, with the first document that has each."""
    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        wanted = _unpacked(hits, "hashes", np.uint32)
        words, bounds, rows = _words(table["text"]) if len(table) else (np.zeros(0, np.uint64), np.zeros(1, int), None)
        near = np.concatenate([[0], np.cumsum(np.isin((run_hashes(words, BLOCK) >> np.uint64(34)).astype(np.uint32), wanted))])
        runs = np.flatnonzero(whole_runs(bounds, RUN))
        runs = runs[near[runs + RUN - BLOCK + 1] > near[runs]]
        if not len(runs):
            nothing = np.zeros(0, np.int64)
            return _packed("part", nothing, {"hashes": nothing, "documents": nothing}, home=0)
        hashes, ids = run_hashes(words, RUN)[runs], table["doc_id"].to_numpy()[rows[runs]]
        order, first, _ = _grouped(hashes)
        hashes, least = hashes[order][first], np.minimum.reduceat(ids[order], first)
        return _packed("part", (hashes % np.uint64(parts)).astype(np.int32), {"hashes": hashes, "documents": least},
                       home=table["home"][0].as_py())

    return extend


def _earlier(table: pa.Table) -> pa.Table:
    """For each home, the runs that an earlier document of another home has."""
    hashes, documents, homes = _unpacked(table, "hashes", np.uint64), _unpacked(table, "documents", np.int64), _homes(table)
    late = _after_first(hashes, documents)
    return _packed("home", homes[late], {"hashes": hashes[late]})


def _after_first(hashes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Marks the hashes that a smaller document has too."""
    order, first, times = _grouped(hashes)
    late = np.zeros(len(hashes), bool)
    if len(first):
        late[order] = documents[order] > np.repeat(np.minimum.reduceat(documents[order], first), times)
    return late


def _cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
    """The documents of a home without the words that repeats cover."""
    ids = table["doc_id"].to_numpy()
    words, bounds, rows = _words(table["text"])
    runs = np.flatnonzero(whole_runs(bounds, RUN))
    hashes = run_hashes(words, RUN)[runs]
    runs = runs[np.isin(hashes, _unpacked(repeats, "hashes", np.uint64)) | _after_first(hashes, ids[rows[runs]])]
    change = np.zeros(len(words) + 1, np.int64)
    change[runs] += 1
    change[runs + RUN] -= 1
    kept = np.cumsum(change)[:-1] == 0
    count, left = np.diff(bounds), np.diff(np.concatenate([[0], np.cumsum(kept)])[bounds])
    out = []
    for row, text in enumerate(pc.cast(table["text"], pa.binary()).to_pylist()):
        found = (text or b"").split()
        out.append(b" ".join(found if left[row] == count[row] else compress(found, kept[bounds[row]:bounds[row + 1]])))
    return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(count, pa.int64()),
                     "n_removed": pa.array(count - left, pa.int64()), "text": pa.array(out, pa.binary()).cast(pa.string())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: each text without the passages of earlier documents.

    A passage of 13 or more words is removed where a document with a smaller doc_id
    has it. What is left is joined by single spaces. NULL texts have no words. Rows
    with the same doc_id count as one document, and rows without one are left out.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    size, = texts.agg(F.sum(F.octet_length("text"))).first()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (size or 0) // TEXT_PER_HOME + 1)
    # the three steps below that need texts read this one shuffle
    texts = texts.withColumn("home", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).repartition(parts, "home")
    answer = "home int, hashes binary"
    hits = (texts.groupBy("home").applyInArrow(_probe(parts), "home int, part int, hashes binary")
            .groupBy("part").applyInArrow(_look_up, answer))
    repeats = (texts.groupBy("home").cogroup(hits.groupBy("home"))
               .applyInArrow(_extend(parts), "home int, part int, hashes binary, documents binary")
               .groupBy("part").applyInArrow(_earlier, answer))
    return (texts.groupBy("home").cogroup(repeats.groupBy("home"))
            .applyInArrow(_cut, "doc_id long, n_words long, n_removed long, text string"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, with a digest of the words it keeps."""
    return (without_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
