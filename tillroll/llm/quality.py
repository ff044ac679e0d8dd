"""Document quality by a sparse ensemble of rules.

Every text is summed up in a few statistics. Small trees, grown on labelled documents,
propose rules: each path from the root is a conjunction of bounds on statistics. A
logistic regression with a lasso penalty gives most rules no weight. What remains is
compiled to a Spark column expression, so scoring is arithmetic on columns, and the
model can be read and reviewed as text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.storage import read_table, stored
from tillroll.llm.tokens import forget_words
from tillroll.llm.words import run_hashes, slices, whole_runs, word_hashes

#: Most labelled documents that a model is fitted on; more are sampled by a hash of their id.
MOST_EXAMPLES = 20_000
TREES = 30
DEPTH = 3
PENALTY = 0.002
ACCEPTED = 0.3

CHARACTERS = {
    "letters": b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)),
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'\"()-",
    "exclamations": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = ["words", "word_length", "line_words", "distinct_words", "distinct_runs", "longest_line", *CHARACTERS]


def _distinct(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Share of distinct values in each row; 1 for rows without any."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    total = np.bincount(rows, minlength=count)
    return np.where(total, np.bincount(rows[new], minlength=count) / np.maximum(total, 1), 1.0)


def _summed(texts: pa.Array) -> list[np.ndarray]:
    """The columns of STATISTICS for each text."""
    count = len(texts)
    hashes, bounds = word_hashes(texts)
    words = np.diff(bounds)
    rows = np.repeat(np.arange(count), words)
    inside = np.flatnonzero(whole_runs(bounds, 5))
    data = [np.frombuffer(x or b"", np.uint8) for x in pc.cast(texts, pa.binary()).to_pylist()]
    histogram = np.stack([np.bincount(x, minlength=256) for x in data])
    solid = np.maximum(histogram.sum(1) - histogram[:, [32, *range(9, 14)]].sum(1), 1)
    breaks = [np.flatnonzero(x == 10) for x in data]
    longest = [np.diff(np.concatenate([[-1], at, [len(x)]])).max() - 1 for at, x in zip(breaks, data)]
    return [np.log1p(words), solid / np.maximum(words, 1), words / (histogram[:, 10] + 1.0),
            _distinct(hashes, rows, count), _distinct(run_hashes(hashes, 5)[inside], rows[inside], count), np.log1p(longest),
            *(histogram[:, list(kind)].sum(1) / solid for kind in CHARACTERS.values())]


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text; a NULL text counts as empty."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            for at, texts in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), *(pa.array(x, pa.float64()) for x in _summed(texts))],
                    ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(summarise, "doc_id long, " + ", ".join(f"{x} double" for x in STATISTICS))


Rule = tuple[tuple[str, str, float], ...]


def tree_rules(description: str) -> list[Rule]:
    """All paths of the trees in a Spark ML forest's debug string, each once."""
    rules, path = {}, []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3], float(found[4])))]
            rules[tuple(sorted({step for _, step in path}))] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(rules)


def _holds(rule: Rule) -> Column:
    held = F.lit(True)
    for name, sign, bound in rule:
        held = held & (F.col(name) <= bound if sign == "<=" else F.col(name) > bound)
    return held


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of good quality, from the statistics columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(examples: DataFrame) -> RuleModel:
    """Fit rules to ``examples``, which have the statistics and ``label`` (0 or 1).

    With fewer than two kinds of label the score is the same for all documents: the
    share of good ones, with one good and one bad added.
    """
    examples = examples.select(array_to_vector(F.array(*STATISTICS)).alias("features"), F.col("label").cast("double"), *STATISTICS)
    bad, good = (examples.where(f"label = {x}").count() for x in (0, 1))
    if not (bad and good):
        return RuleModel(math.log((good + 1) / (bad + 1)), {})
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird").fit(examples)
    rules = tree_rules(forest.toDebugString)
    held = examples.select("label", array_to_vector(F.array(*(_holds(r).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held)
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, weights) if abs(w) > 1e-6})


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, which no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def examples(summed: DataFrame, sample: DataFrame) -> DataFrame:
    """Statistics of the labelled documents in one partition, in a fixed order, so that each fit is the same.

    All tasks look for them; only what they find is moved.
    """
    return summed.join(F.broadcast(sample), "doc_id").repartition(1).sortWithinPartitions("doc_id", "label")


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every document, by a model fitted to ``labels.quality``.

    Learns from labelled documents outside the held-out fifth, at most MOST_EXAMPLES of
    them. Labels that are neither 0 nor 1 are ignored.
    """
    summed = stored(statistics(docs), "quality-statistics")
    sample = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
              .select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MOST_EXAMPLES))
    model = fit(stored(examples(summed, sample), "quality-examples"))
    return summed.select("doc_id", model.score().alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    found = scored(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
