"""Exact search for the highest inner products, with a table of distances to pivots.

Vectors get one more component that makes them all equally long. The nearest vectors are
then those with the highest inner products, and the triangle inequality holds: a vector is
at least as far from the query as their distances to any pivot differ. These distances are
worked out once and stored with the vectors. For each query the pivots rule out vector
after vector, the pivots nearest to the query first. Those that remain are scored in order
of their bounds, until the next bound is beyond the last of the best found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.storage import read_table, stored
from tillroll.llm.vector_blocks import in_blocks, matrix, products, quantized

PIVOTS = 32
#: Vectors that pivots are chosen from. They also give every query its first bound.
SAMPLE = 1000
#: Vectors that are scored together at first; each further batch is twice as large.
BATCH = 128


def spread_out(sample: np.ndarray) -> np.ndarray:
    """Up to PIVOTS rows of the sample, each one farthest from those before it."""
    chosen, apart = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(PIVOTS, len(sample)):
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]).astype(np.float64) ** 2).sum(1))
        if not apart.max():
            break
        chosen.append(int(apart.argmax()))
    return sample[chosen]


def _squares(vectors: np.ndarray) -> np.ndarray:
    return (vectors.astype(np.float64) ** 2).sum(1)


def _distances(vectors: np.ndarray, added: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Distances of all vectors to all pivots; ``added`` is the vectors' additional component."""
    squares = _squares(pivots)
    apart = _squares(vectors)[:, None] + squares - 2.0 * products(vectors, pivots)
    return np.sqrt(np.maximum(apart + (added[:, None] - np.sqrt(np.maximum(longest - squares, 0))) ** 2, 0))


def best_scores(query: np.ndarray, own_id: int, distances: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                table: np.ndarray, longest: float, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (ids, scores) of one shard for one query; scores below ``floor`` are of no interest.

    ``table`` has a row for each pivot, ``distances`` those of the query, ``longest`` the
    square of the length of all vectors.
    """
    square = float(_squares(query[None])[0])
    # half a point and a millionth of all lengths stand against rounding
    reach = lambda score: np.sqrt(max(square + longest - 2 * score + 1, 0)) + 1e-6 * np.sqrt(square + longest)
    alive, bound = np.flatnonzero(ids != own_id), 0.0
    for pivot in np.argsort(distances):
        bound = np.maximum(bound, np.abs(table[pivot][alive] - distances[pivot]))
        near = bound <= reach(floor)
        alive, bound = alive[near], bound[near]
    order = np.argsort(bound) if len(distances) else np.arange(len(alive))
    alive, bound = alive[order], bound[order] if len(distances) else np.zeros(len(alive))
    found, scores, at, size = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, BATCH
    while at < len(alive) and bound[at] <= reach(floor):
        batch = alive[at:at + size]
        found, scores = np.concatenate([found, ids[batch]]), np.concatenate([scores, products(vectors[batch], query[None])[:, 0]])
        best = np.lexsort((found, -scores))[:k]
        found, scores = found[best], scores[best]
        floor = max(floor, scores[-1]) if len(best) == k else floor
        at, size = at + size, 2 * size
    return found, scores


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, scale: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest scores for each query.

    Both tables have vec_id and embedding. A score is the inner product of the vectors after
    ``floor(scale * x)`` of each component and must fit 64 bits. Equal scores are ranked by
    vec_id. A row with the query's own vec_id is no match. Rows without a vec_id take no part,
    nor do vectors that are NULL, empty or not finite throughout; vectors of different lengths
    don't match. Of rows that share a vec_id the one with the smallest vector counts.
    """
    usable = lambda df: (df.where("vec_id is not null").select("vec_id", quantized(F.col("embedding"), scale).alias("vector"))
                         .where("vector is not null"))
    rows = stored(usable(vectors), "search-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = {r.width: r.longest for r in rows.groupBy(F.size("vector").alias("width")).agg(F.max(squares).alias("longest")).collect()}
    sample: dict[int, list] = {}
    for row in rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).collect():
        sample.setdefault(len(row.vector), []).append((row.vec_id, row.vector))
    known = {width: (np.array([i for i, _ in found]), np.array([v for _, v in found], np.int64)) for width, found in sample.items()}
    pivots = {width: spread_out(values) for width, (_, values) in known.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch["vector"].offsets.to_numpy())
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                values, most = matrix(part["vector"]), longest[width]
                apart = _distances(values, np.sqrt(np.maximum(most - _squares(values), 0)), pivots.get(width, values[:0]), most)
                ends = np.arange(len(part) + 1, dtype=np.int32) * apart.shape[1]
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["vector"], pa.ListArray.from_arrays(ends, pa.array(apart.ravel()))],
                                                 ["vec_id", "vector", "distances"])

    table = stored(rows.mapInArrow(measure, "vec_id long, vector array<long>, distances array<double>"), "search-table")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids, values, asking = shard["vec_id"].to_numpy(), matrix(shard["vector"]), matrix(block["vector"])
        width, distances = values.shape[1], np.ascontiguousarray(matrix(shard["distances"]).T)
        apart = _distances(asking, np.zeros(len(asking)), pivots.get(width, values[:0]), longest[width])
        seen, sampled = known.get(width, (ids[:0], values[:0]))
        found = []
        for row, own_id in enumerate(block["vec_id"].to_numpy()):
            others = np.unique(seen[seen != own_id], return_index=True)[1]
            scores = np.sort(products(sampled[seen != own_id][others], asking[row][None])[:, 0])
            floor = float(scores[-k]) if len(scores) >= k else -np.inf
            best = best_scores(asking[row], own_id, apart[row], ids, values, distances, longest[width], floor, k)
            found.append((np.full(len(best[0]), own_id), *best))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))

    found = in_blocks(table, stored(usable(queries), "search-queries"), search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)
