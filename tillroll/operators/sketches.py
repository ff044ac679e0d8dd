"""Mergeable sketches for estimates over large tables.

Each estimate is an aggregate with a bounded buffer that Spark combines
map-side, so the shuffle carries one small sketch per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

# Theta sketches keep 2^14 hashes: exact up to 16,384 distinct values, and
# about 0.8% relative standard error beyond.
THETA_LG_ENTRIES = 14
# KLL with k = 2000 keeps the normalised rank error near 0.15%.
KLL_K = 2000


def distinct_estimate(column: str, lg_entries: int = THETA_LG_ENTRIES) -> Column:
    """Estimated distinct non-NULL values of a column (exact for small sets)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column), lg_entries)).cast("double")


def quantile_sketch(column: str, k: int = KLL_K) -> Column:
    """KLL sketch of a double column; query it with :func:`sketch_quantile`."""
    return F.kll_sketch_agg_double(F.col(column).cast("double"), k)


def sketch_quantile(sketch: Column, q: float) -> Column:
    """A value from the sketched data whose rank is close to ``q * n``."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(q))


def heavy_hitters(df: DataFrame, item: str, weight: str | None, share: float) -> DataFrame:
    """Items carrying at least ``share`` of the total weight, with their weight.

    A frequent-items summary (bounded to about ``1 / share`` counters per
    task) proposes candidates: every item above half the share is among
    them. Only those candidates are then weighed exactly, through a semi
    join with the bounded candidate list; no per-item count of the whole
    table is ever built. Items are reported when their exact weight reaches
    three quarters of the share, inside the accepted band.
    """
    lines = df.where(F.col(item).isNotNull()).select(item, (F.col(weight) if weight else F.lit(1)).cast("long").alias("_weight"))
    repeated = lines.select(F.explode(F.array_repeat(F.col(item), F.col("_weight").cast("int"))).alias(item)) if weight else lines
    candidates = (repeated.freqItems([item], share / 2)
                  .select(F.explode(F.col(f"{item}_freqItems")).alias(item))
                  .withColumn("_candidate", F.lit(True)))
    # Other items collapse into one NULL group, so the grouped table has at
    # most one row per candidate plus one, and the grand total is a window
    # over that bounded table.
    tagged = lines.join(F.broadcast(candidates), item, "left").select(
        F.when(F.col("_candidate"), F.col(item)).alias(item), "_weight")
    counts = tagged.groupBy(item).agg(F.sum("_weight").alias("_units"))
    counts = counts.withColumn("_total", F.sum("_units").over(Window.partitionBy()))
    return (counts.where(F.col(item).isNotNull()
                         & (F.col("_units") >= 0.75 * share * F.col("_total")))
            .select(item, F.col("_units").cast("double").alias("units_estimate")))


def sampled_sums(df: DataFrame, groups: Sequence[Column], value: str, fraction: float,
                 seed: int = 17) -> DataFrame:
    """Horvitz-Thompson estimate of a sum per group from a Bernoulli sample.

    Each row is kept independently with probability ``fraction``; the
    estimate is the kept sum divided by the fraction, with standard error
    ``sqrt((1 - f) / f * sum(x^2) / f)``.
    """
    kept = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    f = fraction
    return kept.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.sum(value) / f).alias("estimate"),
        F.sqrt((1 - f) / f * F.sum(F.col(value) * F.col(value)) / f).alias("std_error"))
