"""Near-duplicate documents by ProbMinHash.

A document is a weighted set of five-word shingles; a repeated shingle weighs a
little more. Every shingle sends arrivals of a Poisson process, whose rate is its
weight, to the registers of a signature, each register once at most. A register
keeps the shingle that came first, so two signatures agree in a register with the
probability Jaccard similarity of the documents. A shingle stops once it is later
than every register's first arrival.

Bands of registers give candidates: documents that agree in a whole band meet in a
bucket. Its members are first compared with one of them, chosen at random; other bands
choose other members. So large groups of copies cost one comparison for each member and
band. Where these links leave a bucket in several parts, the members outside the largest
part are compared with the whole bucket in blocks of bounded size, which return only the
links that connect parts, not all pairs. Comparisons use the low bytes of all registers,
corrected for chance agreement; where these are too near the threshold to tell, the
shingles of the two texts decide. Linked documents are then joined to classes. Equal texts
are found by their digest first and take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tillroll.llm.storage import read_table, stored
from tillroll.llm.words import mix, run_hashes, slices, whole_runs, word_hashes
from tillroll.operators.components import connected

SHINGLE = 5
REGISTERS = 256
BAND = 8
SIMILARITY = 0.8
#: Members of a bucket that are compared in one task, with as many others.
BLOCK = 1000
#: Bytes of their texts, about.
BLOCK_BYTES = 16_000_000
#: Five standard errors of an estimate at the threshold. Within it the shingles decide.
DOUBT = 0.125
SIGNED = "doc_id long, digest binary, size long, bands array<long>, sketch binary"


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: hashes, weights and row numbers.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words, bounds = word_hashes(texts)
    count = np.diff(bounds)
    rows = np.repeat(np.arange(len(texts)), count)
    inside = whole_runs(bounds, SHINGLE)
    found = [run_hashes(words, SHINGLE)[inside]]
    owner = [rows[:len(inside)][inside]]
    for short in range(1, SHINGLE):
        few = np.flatnonzero(count == short)
        if len(few):
            found.append(run_hashes(words, short)[bounds[few]])
            owner.append(few)
    hashes, owner = np.concatenate(found), np.concatenate(owner)
    _, first, times = np.unique(hashes + mix(owner.astype(np.uint64) + np.uint64(1)),
                                return_index=True, return_counts=True)
    return hashes[first], 1 + np.log(times), owner[first]


def weighted_sets(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted shingle hashes of each text, and their weights."""
    hashes, weights, rows = shingles(texts)
    order = np.lexsort((hashes, rows))
    bounds = np.searchsorted(rows[order], np.arange(1, len(texts)))
    return list(zip(np.split(hashes[order], bounds), np.split(weights[order], bounds)))


def alike(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether the probability Jaccard similarity of two weighted sets reaches the threshold.

    It is the sum of 1 / sum_j max(x_j / x_i, y_j / y_i) over the shared elements i. With
    elements in the order of x / y, the first ratio is the larger one from i on.
    """
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    x, y = one[1][i], other[1][j]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    from_here = one[1].sum() - np.cumsum(x) + x
    before = other[1].sum() - y.sum() + np.cumsum(y) - y
    return bool((1 / (from_here / x + before / y)).sum() >= SIMILARITY - 1e-9)


def signatures(hashes: np.ndarray, weights: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """``count`` signatures of ``REGISTERS`` shingle hashes each; 0 where a row has no shingle."""
    first = np.full(count * REGISTERS, np.inf)
    winner = np.zeros(count * REGISTERS, np.uint64)
    key = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    at = (key & np.uint64(REGISTERS - 1)).astype(np.int64)
    stride = ((key >> np.uint64(20)) & np.uint64(REGISTERS - 1)).astype(np.int64) | 1
    time = np.zeros(len(hashes))
    for turn in range(REGISTERS):
        key = mix(key + np.uint64(turn + 1))
        uniform = ((key >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53
        time = time - np.log(uniform) / (weights * (1 - turn / REGISTERS))
        register = rows * REGISTERS + at
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = hashes[won]
        going = time < first.reshape(count, REGISTERS).max(1)[rows]
        if not going.any():
            break
        hashes, weights, rows, key, stride, time = (x[going] for x in (hashes, weights, rows, key, stride, time))
        at = (at[going] + stride) & (REGISTERS - 1)
    return winner.reshape(count, REGISTERS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch["text"]):
            signed = signatures(*shingles(texts), len(texts))
            has_words = signed.any(1)
            bands = np.zeros((len(texts), REGISTERS // BAND), np.uint64)
            for k in range(BAND):
                bands = mix(bands + signed[:, k::BAND] + np.uint64(k + 1))
            bands += np.arange(bands.shape[1], dtype=np.uint64)
            ends = np.concatenate([[0], np.cumsum(has_words * bands.shape[1])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(at, len(texts)), batch["digest"].slice(at, len(texts)),
                pc.binary_length(texts).cast(pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(bands[has_words].ravel().view(np.int64))),
                pa.array([x.tobytes() for x in (signed & np.uint64(255)).astype(np.uint8)], pa.binary()),
            ], ["doc_id", "digest", "size", "bands", "sketch"])


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated similarity of two sketches: the share of equal bytes, less what chance adds."""
    if not len(one):
        return pd.Series([], dtype="float64")
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), REGISTERS) for x in (one, other))
    return pd.Series(((a == b).mean(1) - 1 / 256) / (1 - 1 / 256))


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch["text"]):
            pairs = batch.slice(at, len(texts))
            similar = [alike(*x) for x in zip(weighted_sets(texts), weighted_sets(pairs["other"]))]
            yield pairs.select(["u", "v"]).filter(pa.array(similar, pa.bool_()))


def _met(members: DataFrame, distinct: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare each bucket's members with one of them: links found, all members but that one, and the texts of all.

    Most documents meet no other one. The texts of those that do are picked out of the corpus once.
    """
    centres = (members.groupBy("bucket")
               .agg(F.min(F.struct(F.xxhash64("doc_id", "bucket"), "doc_id")).alias("least"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", F.col("least.doc_id").alias("centre")))
    met = stored(members.join(centres, "bucket").where("doc_id <> centre"), "near-met")
    meeting = met.select(F.explode(F.array("doc_id", "centre")).alias("doc_id")).distinct()
    texts = stored(texts.join(meeting, "doc_id", "left_semi"), "near-texts")
    sketches = distinct.select("doc_id", "sketch")
    judged = stored(
        met.select(F.col("doc_id").alias("u"), F.col("centre").alias("v")).distinct()
        .join(sketches.toDF("u", "sketch"), "u").join(sketches.toDF("v", "other"), "v")
        .select("u", "v", likeness("sketch", "other").alias("likeness")).where(F.col("likeness") >= SIMILARITY - DOUBT),
        "near-judged")
    clear = F.col("likeness") >= SIMILARITY + DOUBT
    doubtful = judged.where(~clear).select("u", "v").distinct()
    asked = doubtful.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct()
    asked = stored(texts.join(asked, "doc_id", "left_semi").select("doc_id", "text"), "near-asked")
    decided = stored(doubtful.join(asked.toDF("u", "text"), "u").join(asked.toDF("v", "other"), "v")
                     .mapInArrow(_decide, "u long, v long"), "near-decided")
    return judged.where(clear).select("u", "v").union(decided), met.drop("centre"), texts


def _connect(group: pa.Table) -> pa.Table:
    """Links between similar documents of one block that connect its parts."""
    ids = group["doc_id"].to_numpy()
    part = np.unique(group["part"].to_numpy(), return_inverse=True)[1]
    sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(ids), REGISTERS)
    least, clear = (REGISTERS * (x * (1 - 1 / 256) + 1 / 256) for x in (SIMILARITY - DOUBT, SIMILARITY + DOUBT))
    texts = group["text"].combine_chunks()
    shingled = cache(lambda row: weighted_sets(texts.slice(row, 1))[0])
    asked, links = np.flatnonzero(~group["asks"].to_numpy()), []
    for row in np.flatnonzero(group["asks"].to_numpy()):
        apart = asked[part[asked] != part[row]]
        equal = (sketches[apart] == sketches[row]).sum(1)
        near = np.flatnonzero(equal >= least)
        for k in near[np.argsort(-equal[near])]:  # clear cases come first and save others of their parts
            other = apart[k]
            if part[other] != part[row] and (equal[k] >= clear or alike(shingled(row), shingled(other))):
                links.append((ids[row], ids[other]))
                part[part == part[other]] = part[row]
    return pa.table({"u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())})


def _blocks(members: DataFrame, links: DataFrame, distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """What is still to compare in the buckets whose members ``links`` leave in several parts.

    Members outside a bucket's largest part ask all its members, in blocks of bounded size.
    """
    placed = (members.join(connected(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("bucket", "doc_id", "size", F.coalesce("component", "doc_id").alias("part")))
    blocks = lambda n, size: F.ceil(F.greatest(n / BLOCK, size / BLOCK_BYTES)).cast("int")
    sizes = (placed.groupBy("bucket", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
             .groupBy("bucket").agg(F.max(F.struct("n", "part", "size")).alias("most"), F.sum("n").alias("n"),
                                    F.sum("size").alias("size"), F.count("*").alias("parts"))
             .where("parts > 1").select("bucket", F.col("most.part").alias("largest"),
                                        blocks(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.size")).alias("asking"),
                                        blocks(F.col("n"), F.col("size")).alias("asked")))
    apart = stored(placed.drop("size").join(sizes, "bucket"), "near-apart")
    contents = (distinct.join(apart.select("doc_id").distinct(), "doc_id", "left_semi")
                .join(texts, ["doc_id", "digest"]).select("doc_id", "sketch", "text"))
    own = lambda count: F.pmod(F.xxhash64("doc_id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    ask = apart.where("part <> largest").withColumn("one", own("asking")).withColumn("other", every("asked"))
    answer = apart.withColumn("other", own("asked")).withColumn("one", every("asking"))
    columns = ["bucket", "one", "other", "doc_id", "part"]
    return ask.select(*columns, F.lit(True).alias("asks")).union(answer.select(*columns, F.lit(False))).join(contents, "doc_id")


def _links(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (u, v) of similar documents that connect every bucket's similar members."""
    members = stored(distinct.select("doc_id", "size", F.explode("bands").alias("bucket")), "near-members")
    links, members, texts = _met(members, distinct, texts)
    return links.union(_blocks(members, links, distinct, texts)
                       .groupBy("bucket", "one", "other").applyInArrow(_connect, "u long, v long"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)``: the smallest doc_id among all documents connected by similarity.

    NULL texts count as empty. Equal texts, empty ones too, share a class; a text
    without words is similar to no other. Rows that repeat a doc_id count as one
    document with several texts; rows without one are left out.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.where("doc_id is not null").select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("digest"))
    signed = stored(texts.mapInArrow(_sign, SIGNED), "near-signed")
    firsts = signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = stored(signed.select("doc_id", "digest").join(firsts, "digest").select("doc_id", "first_id"), "near-copies")
    distinct = stored(signed.join(copies.where("doc_id = first_id").select("doc_id").distinct(), "doc_id", "left_semi"),
                      "near-distinct")
    joined = connected(_links(distinct, texts)).select(F.col("node").alias("first_id"), "component")
    return copies.join(joined, "first_id", "left").groupBy("doc_id").agg(
        F.min(F.coalesce("component", "first_id")).alias("class_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and whether it is the one to keep."""
    return (duplicate_classes(read_table(spark, folder, "documents"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))
