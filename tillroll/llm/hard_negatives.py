"""Hard negatives for contrastive training: rows of another label, almost as close as a positive.

An anchor's positives are the closest rows of its label. Each positive accepts negatives
with scores from a share of its own score up to that score, so the windows of an anchor's
positives overlap. Their upper limits split all scores into disjoint slots. A negative
belongs to one slot only, and every shard keeps just the best few of each slot. A window
begins at its own slot and takes in all lower ones, so its best negatives are among the
best of these slots, and merging them answers all windows without another search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.llm.storage import stored
from tillroll.llm.vector_blocks import in_blocks, matrix, products, quantized

#: Scores that are worked out together: 32 MB.
SCORES = 4_000_000


def best_per_slot(scores: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` highest scores in each slot, earlier places first among equals, and their slots.

    ``limits`` descend. Slot s holds the scores up to its limit and above the next one's;
    those above all limits are in no slot.
    """
    order = np.flatnonzero(scores <= limits[0])
    order = order[np.argsort(-scores[order], kind="stable")]
    slots = np.searchsorted(-limits, -scores[order], "right") - 1
    rank = np.arange(len(order)) - np.searchsorted(slots, slots)
    return order[rank < k], slots[rank < k]


def _chunks(rows: np.ndarray, queries: np.ndarray):
    """Scores of each query with all rows."""
    step = max(1, SCORES // len(rows))
    for at in range(0, len(queries), step):
        yield from products(queries[at:at + step], rows)


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, scale: int, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has vec_id, label and embedding; ``anchors`` has the vec_ids of the anchors.
    A score is the inner product with the anchor after ``floor(scale * x)`` of each component
    and must fit 64 bits; equal ones are ranked by vec_id. Each of an anchor's ``positives``
    best rows of its own label gets the ``negatives`` best rows of other labels whose scores
    are at least ``least_percent`` % of its own and no higher. So positives with a negative
    score get none. Rows without vec_id or label take no part, nor do vectors that are NULL,
    empty or not finite throughout; vectors of different lengths have no score. Of rows that
    share a vec_id the one with the smallest vector, then label, counts.
    """
    rows = stored(vectors.where("vec_id is not null and label is not null")
                  .select("vec_id", F.col("label").cast("long").alias("label"), quantized(F.col("embedding"), scale).alias("vector"))
                  .where("vector is not null"), "negatives-vectors")
    asking = stored(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "negatives-anchors")

    def closest(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids, labels = shard["vec_id"].to_numpy(), shard["label"].to_numpy()
        found = []
        for scores, own_id, label in zip(_chunks(matrix(shard["vector"]), matrix(block["vector"])),
                                         block["vec_id"].to_numpy(), block["label"].to_numpy()):
            same = np.flatnonzero((labels == label) & (ids != own_id))
            best = same[np.argsort(-scores[same], kind="stable")[:positives]]
            found.append((np.full(len(best), own_id), ids[best], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = stored(in_blocks(rows, asking, closest, "anchor_id long, positive_id long, positive_score long")
                    .withColumn("slot", F.row_number().over(by_score) - 1).where(F.col("slot") < positives), "negatives-positives")
    limits = (chosen.groupBy(F.col("anchor_id").alias("vec_id"))  # at most `positives` scores each
              .agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("limits")))
    asking = stored(asking.join(limits, "vec_id"), "negatives-limits")

    def in_slots(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids, labels = shard["vec_id"].to_numpy(), shard["label"].to_numpy()
        found = []
        for scores, own_id, label, upto in zip(_chunks(matrix(shard["vector"]), matrix(block["vector"])),
                                               block["vec_id"].to_numpy(), block["label"].to_numpy(), block["limits"].to_pylist()):
            other = np.flatnonzero(labels != label)
            best, slots = best_per_slot(scores[other], np.array(upto), negatives)
            found.append((np.full(len(best), own_id), slots, ids[other[best]], scores[other[best]]))
        return _table(found, ["anchor_id", "found_in", "negative_id", "negative_score"])

    in_slot = Window.partitionBy("anchor_id", "found_in").orderBy(F.desc("negative_score"), "negative_id")
    slots = (in_blocks(rows, asking, in_slots, "anchor_id long, found_in int, negative_id long, negative_score long")
             .withColumn("place", F.row_number().over(in_slot)).where(F.col("place") <= negatives).drop("place"))
    in_window = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (chosen.join(slots, "anchor_id")  # a few slots of a few rows for each anchor
            .where((F.col("found_in") >= F.col("slot"))
                   & (100 * F.col("negative_score") >= least_percent * F.col("positive_score")))
            .withColumn("rank", F.row_number().over(in_window)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
