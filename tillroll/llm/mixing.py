"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight. A document is
expected ``target / source size`` times in the mix (times its own weight, if
given). The whole part of that number is certain; the rest is its inclusion
probability p for one more copy. Documents are ranked by the random odds
``u / (1 - u)`` divided by the inclusion odds ``p / (1 - p)``, and taken in that
order until the source's target is met. The random numbers are hashes of the
document id, so a rerun takes the same documents.

No source is ordered as a whole: the ranks are first summed in fixed intervals,
which shows the interval where the target is met, and only its documents are
put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillroll.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
INTERVALS = 1024
#: Rounds in which each source may take or leave one more document to come nearer to its target.
SETTLING_ROUNDS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_copies: int) -> DataFrame:
    """``(source, source_size, target)``, one row per source, NULL being one.

    Sources in order of their names (by code point, NULL last) take the weights
    in turn. ``share`` times all words is dealt out by weight. A target stops at
    ``most_copies`` times the source's size, and the excess goes to the others
    by weight. Sources sorted by size per weight reach that limit first, so one
    pass over running sums settles them all. There is one row per source here.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    levels = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
              .withColumn("room", F.col("source_size") * float(most_copies))
              .withColumn("level", (F.sum("source_size").over(everything) * float(share)
                                    - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onwards))
              .withColumn("full", F.col("weight") * F.col("level") >= F.col("room")))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    # the first source that does not fill up sets the final level; those behind it show lower ones
    return levels.select("source", "source_size",
                         F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * level).alias("target"))


def _uniform(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11).cast("double")
    return (bits + 0.5) / float(2 ** 53)


def take_to_targets(sizes: DataFrame, targets: DataFrame, most_copies: int, seed: int = 17) -> DataFrame:
    """Add ``copies``, the times each document is taken, and its source's columns.

    ``sizes`` has doc_id, source, size, weight (a preference within the source;
    NULL or negative: 0) and row, a unique number. Documents of size 0 are taken
    0 times. Rows with the same doc_id share their random number and are ordered
    by size, then by row; each counts as a document of its own.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    means = (sizes.groupBy("source").agg(F.sum(weight * F.col("size")).alias("weighted"))
             .withColumnRenamed("source", "_source"))
    targets = targets.join(means, targets.source.eqNullSafe(means["_source"])).drop("_source")
    by_source = targets.withColumnRenamed("source", "_source")
    u = _uniform(seed)
    p = F.col("expected") - F.col("whole")
    ranked = (sizes.join(by_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("expected", F.when(F.col("weighted") > 0, F.least(
                  F.lit(float(most_copies)), F.col("target") * weight / F.col("weighted"))).otherwise(0.0))
              .withColumn("whole", F.when(F.col("size") > 0, F.floor(F.col("expected") + 1e-9)).otherwise(0))
              .withColumn("odds", F.when((p > 1e-9) & (F.col("size") > 0), (u / (1 - u)) / (p / (1 - p))))
              .withColumn("interval", F.floor(F.col("odds") / (1 + F.col("odds")) * INTERVALS)))
    ranked = stored(ranked.drop("expected", "weighted", "weight"), "mix")

    # the interval in which each source's running sum passes what is left of its target
    running = Window.partitionBy("source").orderBy(F.asc_nulls_first("interval"))
    sums = (ranked.groupBy("source", "interval")
            .agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"),
                 F.first("target").alias("target"))
            .withColumn("left", F.col("target") - F.sum("certain").over(Window.partitionBy("source")))
            .where("interval is not null")
            .withColumn("upto", F.sum("words").over(running))
            .select("source", "interval", "left", (F.col("upto") - F.col("words")).alias("before"), "upto"))
    sums = sums.select(F.col("source").alias("_source"), F.col("interval").alias("_interval"), "left", "before", "upto")
    dealt = (ranked.join(sums, ranked.source.eqNullSafe(sums["_source"]) & (ranked.interval == sums["_interval"]), "left")
             .drop("_source", "_interval"))
    inside = F.col("before") < F.col("left")
    split = stored(dealt.where(inside & (F.col("upto") > F.col("left"))), "mix-border")
    order = Window.partitionBy("source").orderBy("odds", "doc_id", "size", "row")
    border = (split.withColumn("upto", F.col("before") + F.sum("size").over(
                  order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("extra", (F.col("upto") <= F.col("left")).cast("int")))
    rest = (dealt.where(F.coalesce(~(inside & (F.col("upto") > F.col("left"))), F.lit(True)))
            .withColumn("extra", F.coalesce((F.col("upto") <= F.col("left")).cast("int"), F.lit(0))))
    taken = stored(rest.unionByName(border).withColumn("copies", (F.col("whole") + F.col("extra")).cast("long"))
                   .select("row", "doc_id", "source", "size", "source_size", "target", "copies", "extra",
                           (F.col("odds").isNotNull()).alias("open")), "mix-taken")
    return _settle(taken)


def _settle(taken: DataFrame) -> DataFrame:
    """Take or leave one more document in each source where that comes nearer to its target."""
    step = F.when(F.col("extra") == 0, F.col("size")).otherwise(-F.col("size"))
    for _ in range(SETTLING_ROUNDS):
        gaps = (taken.groupBy("source")
                .agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
                .withColumnRenamed("source", "_source"))
        moves = (taken.where("open").withColumn("step", step)
                 .join(gaps, F.col("source").eqNullSafe(F.col("_source"))
                       & (F.abs(F.col("gap") - F.col("step")) < F.abs(F.col("gap")))))
        best = (moves.groupBy("source")
                .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("step")), "doc_id", "size", "extra", "row")).alias("best"))
                .select("best.row", (1 - 2 * F.col("best.extra")).alias("more")))
        more = F.coalesce("more", F.lit(0))
        taken = (taken.join(best, "row", "left")
                 .withColumns({"extra": F.col("extra") + more, "copies": F.col("copies") + more}).drop("more"))
    return taken.drop("row", "extra", "open")


def mix(docs: DataFrame, weights: list[float], share: float, most_copies: int = 2,
        preference: str | None = None) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    A document's size is its number of words (NULL text: 0). Sources take
    ``weights`` in turn and share ``share`` times all words, see
    ``source_targets``. ``preference`` names a column of weights within a
    source. Every row is a document, also where doc_ids repeat or are NULL. An
    empty table gives an empty mix.
    """
    weight = F.col(preference).cast("double") if preference else F.lit(1.0)
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               weight.alias("weight"), F.monotonically_increasing_id().alias("row")), "mix-sizes")
    return take_to_targets(sizes, source_targets(sizes, weights, share, most_copies), most_copies)


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document."""
    taken = mix(read_table(spark, folder, "documents"), weights=[3, 1, 2], share=1.5)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
