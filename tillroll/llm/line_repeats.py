"""Removing repeated lines, found by overlapping windows of three lines.

Single lines repeat by chance; three in a row hardly do. Every three consecutive
lines are hashed, and hashes that occur again anywhere in the corpus are repeats. All
but the first occurrence go. Overlapping windows merge: a longer repeated passage
loses all its lines, and each line is removed once. A text of one or two lines is
compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.columns import worked_out_once
from tillroll.llm.storage import read_table, stored

WINDOW = 3


def _windows(lines: Column) -> Column:
    """Hash of each line with the two behind it, or of all lines if they are fewer; NULL where all are blank."""
    def window(line: Column, at: Column) -> Column:
        three = [line, *(F.get(lines, at + k) for k in range(1, WINDOW))]
        return F.when(F.trim(F.concat_ws("", *three)) != "", F.xxhash64(*three))

    return F.transform(F.slice(lines, 1, F.greatest(F.size(lines) - (WINDOW - 1), F.lit(1))), window)


def _without(lines: Column, starts: Column) -> Column:
    """``lines`` without the windows at the sorted positions ``starts`` (from 0)."""
    behind = lambda at: F.coalesce(F.get(starts, at - 1) + WINDOW, F.lit(0))
    gaps = F.transform(F.concat(starts, F.array(F.size(lines))), lambda start, at: F.struct(
        behind(at).alias("start"), (start - behind(at)).alias("size")))
    return F.flatten(F.transform(F.filter(gaps, lambda gap: gap["size"] > 0),
                                 lambda gap: F.slice(lines, gap["start"] + 1, gap["size"])))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and ``n_removed``, the lines cut.

    The first occurrence is the one in the smallest doc_id, and in it the earliest.
    A text of fewer than three lines is one window. NULL texts stay. All other
    columns are kept; an ``n_removed`` of the input is replaced. Rows that
    repeat a doc_id count as one document: each loses what any of them loses.
    """
    hashed = docs.select("doc_id", F.posexplode(worked_out_once(F.split("text", "\n"), _windows)).alias("start", "window"))
    hashed = stored(hashed.where("window is not null and doc_id is not null"), "line-windows")
    repeated = (hashed.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    later = hashed.join(repeated, "window").where(F.struct("doc_id", "start") != F.col("first"))
    cuts = later.groupBy("doc_id").agg(F.sort_array(F.collect_set("start")).alias("starts"))

    kept = F.when(F.col("cut.starts").isNotNull(), worked_out_once(
        F.split("doc.text", "\n"), lambda lines: _without(lines, F.col("cut.starts"))))
    edited = (docs.alias("doc").join(cuts.alias("cut"), F.col("doc.doc_id") == F.col("cut.doc_id"), "left")
              .select(F.struct("doc.*").alias("doc"), kept.alias("kept")))
    text = F.when(F.col("kept").isNull(), F.col("doc.text")).otherwise(F.array_join("kept", "\n"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.size(F.split("doc.text", "\n")) - F.size("kept"))
    return edited.select(*(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c)
                           for c in docs.columns if c != "n_removed"), removed.cast("long").alias("n_removed"))


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat from an earlier place in the corpus."""
    return without_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "n_removed", "text")
