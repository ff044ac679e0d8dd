"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is written
to the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm import line_repeats, mixing, near_duplicates, packing, quality
from tillroll.llm.storage import only_last_kept, read_table, stored
from tillroll.llm.tokens import tokenizer_path


def identified(docs: DataFrame) -> DataFrame:
    """Give each row whose doc_id is NULL or repeats one of its own, behind all others."""
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select("doc_id")
    if unclear.isEmpty():
        return docs
    last = docs.agg(F.max("doc_id")).first()[0]
    number = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
    unclear = unclear.withColumnRenamed("doc_id", "_unclear")
    same = F.col("doc_id").eqNullSafe(F.col("_unclear"))
    # stored, so that every later use sees the same numbers
    added = stored(docs.join(unclear, same, "left_semi").withColumn("doc_id", number), "added-ids")
    return docs.join(unclear, same, "left_anti").unionByName(added)


def decided(decision: Callable[[], DataFrame], spark: SparkSession) -> DataFrame:
    """Store what ``decision()`` returns and delete the tables that it was worked out from."""
    with only_last_kept(spark):
        return stored(decision(), "corpus-decision")


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality score is below the accepted one.

    NULL texts are judged as empty ones. Rows without a doc_id of their own get one here,
    which the later stages need to keep them.
    """
    docs = identified(docs)
    accepted = decided(lambda: quality.scored(docs, read_table(spark, folder, "labels"))
                       .where(F.col("score") >= quality.ACCEPTED).select("doc_id"), spark)
    return docs.join(accepted, "doc_id", "left_semi")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat from an earlier place; drop documents of which nothing is left.

    NULL texts stay, as there is nothing to cut.
    """
    cut = line_repeats.without_repeated_lines(docs)
    return (cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near duplicates. NULL and empty texts are one class."""
    firsts = decided(lambda: near_duplicates.duplicate_classes(docs).where("doc_id = class_id").select("doc_id"), spark)
    return docs.join(firsts, "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice.

    Texts without words, NULL ones too, are never taken.
    """
    taken = decided(lambda: mixing.mix(docs, weights=[3, 1, 2], share=1.5).where("copies > 0").select("doc_id", "copies"), spark)
    return (docs.join(taken, "doc_id").withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens at most.

    A NULL text gives the token between documents alone.
    """
    pieces = packing.pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return packing.sequences(packing.pack(stored(pieces, "pieces")))


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed training sequences of the corpus in ``sf_dir``.

    Only the last finished stage stays on disk, along with what the stage at work needs.
    """
    docs, finished = read_table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        with only_last_kept(spark) as made:
            made.extend(finished)
            docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
        finished = made[-1:]
    return docs
