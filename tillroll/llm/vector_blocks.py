"""Exact scores between a set of query vectors and all vectors, in blocks.

Vectors become integers first, so that inner products are exact, ties are real ties and
every machine finds the same. Rows are dealt into shards and queries into blocks; each
task holds one shard and one block. Shards and blocks have bounded sizes, and blocks are
large, so the rows are copied once for every 20,000 queries and never more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

ROWS_PER_SHARD = 10_000
QUERIES_PER_BLOCK = 20_000
#: Shards that even a small table is dealt into, to use more than one task.
LEAST_SHARDS = 6


def quantized(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL where a component is NULL or not finite, or none is there."""
    usable = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exact as long as they fit 64 bits."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * one.shape[1]
    if largest < 2 ** 53:  # whole numbers up to here are exact in doubles, which are multiplied much faster
        return (one.astype(np.float64) @ other.T.astype(np.float64)).astype(np.int64)
    return one @ other.T


def one_row_per_id(rows: pa.Table) -> pa.Table:
    """Rows in order of their vec_id. Of rows that share one, that with the smallest vector, then label, stays."""
    ids = rows["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        labels = [rows["label"].to_numpy()] if "label" in rows.column_names else []
        order = np.lexsort([*labels, *matrix(rows["vector"]).T[::-1], ids])
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return rows.take(pa.array(order))


def in_blocks(rows: DataFrame, queries: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``answer(shard, block)`` gives for every shard of ``rows`` with every block of ``queries``.

    Both are read more than once, so hand in stored tables. They have ``vec_id`` and
    ``vector``; only vectors of the same length meet. Both arguments of ``answer`` hold
    each vec_id once, in ascending order, and are never empty.
    """
    shards = max(LEAST_SHARDS, -(-rows.count() // ROWS_PER_SHARD))
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    key = ["_width", "_shard", "_block"]
    dealt = lambda df: df.withColumn("_width", F.size("vector"))
    rows = dealt(rows).withColumn("_shard", own(shards)).withColumn("_block", every(blocks))
    queries = dealt(queries).withColumn("_block", own(blocks)).withColumn("_shard", every(shards))
    empty = pa.schema(pa.field(f.name, _ARROW[f.dataType.typeName()]) for f in rows.sparkSession.createDataFrame([], schema).schema)

    def meet(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return empty.empty_table()
        return answer(one_row_per_id(shard), one_row_per_id(block)).cast(empty)

    return rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(meet, schema)


_ARROW = {"long": pa.int64(), "integer": pa.int32()}
