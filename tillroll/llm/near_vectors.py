"""Near-duplicate embeddings: graphs per shard, asked by every vector.

Vectors are dealt into shards of bounded size. The task of a shard builds a navigable graph
of its vectors, widens the beam until an audit finds what lies at the threshold, and answers
all queries as they stream by: it holds one graph and one batch of queries, and no graph is
ever moved. Found pairs are verified in double precision. A query reports how many vectors it is linked to, and of each group of close
vectors only the leader, to which all of the group are linked. So thousands of copies
make thousands of rows, not millions, and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.columns import worked_out_once
from tillroll.llm.storage import read_table, stored
from tillroll.llm.vector_blocks import matrix
from tillroll.llm.vector_graph import VectorGraph
from tillroll.operators.components import connected

THRESHOLD = 0.9
#: A graph of so many vectors of 64 components takes about 100 MB. Every query is copied once for each shard.
VECTORS_PER_SHARD = 50_000
LEAST_SHARDS = 6


def unit_vector(vector: Column) -> Column:
    """The vector at length 1 in double precision; NULL if it is NULL, zero or not finite throughout."""
    def scaled(values: Column) -> Column:  # the largest becomes 1, which keeps squares in range
        return worked_out_once(F.array_max(F.transform(values, F.abs)), lambda largest: F.when(
            (F.size(values) > 0) & ~F.exists(values, lambda x: x.isNull()) & (largest > 0) & (largest < float("inf")),
            F.transform(values, lambda x: x / largest)))  # NaN counts as largest

    def shortened(values: Column) -> Column:
        return worked_out_once(F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)),
                               lambda length: F.transform(values, lambda x: x / length))

    return worked_out_once(worked_out_once(F.transform(vector, lambda x: x.cast("double")), scaled), shortened)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut where the shard, the length of vectors or the kind of row changes."""
    for batch in batches:
        kinds = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "width", "asks")])
        ends = [*np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(0)) + 1, batch.num_rows]
        for start, end in zip([0, *ends], ends):
            if end > start:
                yield batch.slice(start, end - start)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each shard's graph from its vectors, which come first, then answer its queries as they pass."""
    place, vectors, graph = None, [], None
    for rows in _stretches(batches):
        here = rows["shard"][0].as_py(), rows["width"][0].as_py()
        if here != place:
            place, vectors, graph = here, [], None
        if not rows["asks"][0].as_py():
            vectors.append(rows)
            continue
        if vectors:
            graph, vectors = _build(pa.Table.from_batches(vectors)), []
        if graph is not None:
            yield _ask(*graph, rows)


def _build(table: pa.Table) -> tuple[VectorGraph, np.ndarray, np.ndarray]:
    return VectorGraph(matrix(table["unit"]), THRESHOLD), table["vec_id"].to_numpy(), table["copies"].to_numpy()


def _ask(graph: VectorGraph, ids: np.ndarray, copies: np.ndarray, queries: pa.RecordBatch) -> pa.RecordBatch:
    links, pairs = np.zeros(len(queries), np.int64), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for node, who, marks in graph.within(matrix(queries["unit"])):
        links[who] += marks @ copies[graph.members[node]]
        pairs.append((who, np.full(len(who), ids[graph.nodes[node]])))
    who, leaders = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
    order = np.argsort(who, kind="stable")
    ends = np.searchsorted(who[order], np.arange(len(queries) + 1)).astype(np.int32)
    found = pa.RecordBatch.from_pydict({"vec_id": queries["vec_id"], "links": pa.array(links), "leaders": pa.ListArray.from_arrays(
        pa.array(ends), pa.array(leaders[order]))})
    return found.filter(pa.array(links > 0))


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row with a vec_id.

    Vectors with a cosine of 0.9 or more are linked; those that are NULL, zero or not
    finite, or of different lengths, are not. Equal vectors are looked up once. The
    component is the smallest vec_id that links lead to. vec_ids must be unique.
    """
    units = stored(vectors.where("vec_id is not null").select("vec_id", unit_vector(F.col("embedding")).alias("unit"))
                   .withColumn("same", F.when(F.col("unit").isNotNull(), F.md5(F.to_json("unit")))), "vector-units")
    firsts = (units.where("unit is not null").groupBy("same")
              .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    distinct = stored(units.drop("same").join(firsts, F.col("vec_id") == F.col("first_id"))
                      .select("vec_id", "unit", "copies", F.size("unit").alias("width")), "vector-distinct")
    shards = max(LEAST_SHARDS, -(-distinct.count() // VECTORS_PER_SHARD))
    own, every = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = (distinct.withColumn("shard", own).withColumn("asks", F.lit(False))
            .union(distinct.withColumn("copies", F.lit(None)).withColumn("shard", every).withColumn("asks", F.lit(True))))
    answers = stored(rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "width", "asks", "vec_id")
                     .mapInArrow(_answer, "vec_id long, links long, leaders array<long>"), "vector-answers")
    counts = answers.groupBy("vec_id").agg((F.sum("links") - 1).alias("links"))  # less the vector itself
    joined = connected(answers.select(F.col("vec_id").alias("u"), F.explode("leaders").alias("v")))
    found = (firsts.select("same", "first_id").join(counts, F.col("first_id") == F.col("vec_id")).drop("vec_id")
             .join(joined.withColumnRenamed("node", "first_id"), "first_id", "left"))
    component = F.coalesce("component", "first_id", "vec_id")
    return units.select("vec_id", "same").join(found, "same", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and survivor of every embedding."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
