"""Packing documents into training sequences of fixed length.

Texts become token ids, and documents longer than a sequence are cut into full
sequences and a rest. Only the histogram of piece lengths, which has at most as
many entries as a sequence has tokens, is packed on the Spark driver: lengths are
placed longest first into the shortest packs that are open ("shortest pack
first"), for all pieces of a length at once. The result says which ranks of each
length go where; the pieces find their place by their rank among the pieces of
their length.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.storage import read_table, stored
from tillroll.llm.tokens import encoder, tokenizer_path

SEQUENCE = 4096
#: Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 1000
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pieces(docs: DataFrame, tokenizer: str, end_id: int, sequence: int = SEQUENCE) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut to ``sequence`` ids at most.

    NULL texts count as empty and give the end id alone. ``ids`` holds
    little-endian unsigned 32-bit integers; ``start`` counts the document's ids
    before the piece, ``doc_tokens`` all its ids.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * sequence

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), pc.cast(batch["text"], pa.binary()).to_pylist()):
                    ids = encode(text or b"") + end
                    rows += [(doc_id, i // 4, len(part) // 4, len(ids) // 4, part)
                             for i in range(0, len(ids), width) for part in [ids[i:i + width]]]
                columns = [pa.array(x, pa.binary() if k == 4 else pa.int64()) for k, x in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_histogram(counts: dict[int, int], sequence: int) -> list[tuple[int, int, int, int]]:
    """Places for all pieces: ``(length, first rank, first sequence id, offset)``.

    Each place holds until the next first rank of its length; ranks and sequence
    ids go up together from there. ``counts`` maps lengths from 1 to ``sequence``
    to their numbers of pieces.
    """
    packs: list[tuple[int, int, int, tuple]] = []  # tokens used, a number against ties, how many, lengths held
    made = 0

    def put(used: int, many: int, held: tuple) -> None:
        nonlocal made
        made += 1
        heapq.heappush(packs, (used, made, many, held))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and packs and packs[0][0] + length <= sequence:
            used, _, many, held = heapq.heappop(packs)
            now = min(left, many)
            put(used + length, now, (held, length))
            if many > now:
                put(used, many - now, held)
            left -= now
        each = sequence // length
        for copies, many in ((each, left // each), (left % each, 1)):
            if copies and many:
                held = ()
                for _ in range(copies):
                    held = (held, length)
                put(copies * length, many, held)
    places, ranks, sequences = [], dict.fromkeys(counts, 0), 0
    for used, _, many, held in sorted(packs):
        while held:
            held, length = held
            used -= length
            places.append((length, ranks[length], sequences, used))
            ranks[length] += many
        sequences += many
    return places


def _placing(places: list[tuple[int, int, int, int]]) -> Callable:
    length, rank, first, offset = np.array(sorted(places) or [(0, 0, 0, 0)], np.int64).T
    keys = (length << 48) + rank

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (lengths.to_numpy() << 48) + ranks.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": first[at] + ranks.to_numpy() - rank[at], "offset": offset[at]})

    return place


def pack(cut: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have doc_id, start and length.

    ``cut`` is read several times, so hand in a stored table. Other columns are
    kept. Pieces that agree in doc_id and start are told apart only by their order.
    """
    counts = cut.groupBy("length").count()
    places = pack_histogram({r["length"]: r["count"] for r in counts.collect()}, sequence)
    # a length may hold most pieces: its ranks are counted in parts
    parts = counts.select(F.col("length").alias("_length"), F.ceil(F.col("count") / RANKED_TOGETHER).alias("_parts"))
    dealt = (cut.join(F.broadcast(parts), F.col("length") == F.col("_length"))  # at most `sequence` rows
             .withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), "_parts")).drop("_length", "_parts"))
    before = Window.partitionBy("_length").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy(F.col("length").alias("_length"), F.col("_part").alias("_in")).count()
             .select("_length", "_in", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "start")
    return (dealt.withColumn("_rank", F.row_number().over(within) - 1)
            .join(sizes, (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_in")))
            .withColumn("_place", _placing(places)("length", F.col("_rank") + F.col("_before")))
            .select(*cut.columns, "_place.sequence_id", "_place.offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """Join packed pieces to ``(sequence_id, ids, doc_ids, offsets)``, unpadded, in order of their offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))  # one sequence at most
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id",
                    F.aggregate("parts", F.lit(b"").cast("binary"), lambda done, x: F.concat(done, x["ids"])).alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets")))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    cut = pieces(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pack(stored(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))
