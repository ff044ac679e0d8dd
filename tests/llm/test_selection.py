"""Quality scores and source mixing."""

from __future__ import annotations

import math

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import WORD, invented, rows
from tillroll.llm import mixing, quality
from tillroll.llm.storage import read_table
from tillroll.llm.tokens import tokenizer_path


def test_mix_meets_the_targets(spark, corpus_folder):
    found = {r.doc_id: r for r in mixing.mixed_words(spark, corpus_folder).collect()}
    again = {r.doc_id: r for r in mixing.mixed_words(spark, corpus_folder).collect()}
    assert found == again
    sources = {}
    for doc_id, text, _, source, *_ in rows():
        assert found[doc_id]["size"] == len(WORD.findall(text or ""))
        assert found[doc_id].taken <= 2 * found[doc_id]["size"]
        sources.setdefault(source, []).append(found[doc_id])
    targets = {name: x[0].target for name, x in sources.items()}
    assert abs(sum(targets.values()) - 1.5 * sum(r["size"] for r in found.values())) < 1e-6
    for name, own in sources.items():
        assert own[0].target <= 2 * own[0].source_size
        # documents are taken whole, so half the largest one may be missing
        near = max(0.05 * targets[name], max(r["size"] for r in own) / 2)
        assert abs(sum(r.taken for r in own) - targets[name]) <= near


def test_excess_is_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, [3, 1, 2], 1.5, 2).collect()}
    # 3015 words: a stops at 20; of the other 2995, b gets a third and c the rest
    assert found["a"] == 20 and abs(found["b"] - 2995 / 3) < 1e-6 and abs(found["c"] - 2995 * 2 / 3) < 1e-6


def test_quality_is_learned_from_the_other_documents(spark, sf_medium):
    found = quality.document_quality(spark, sf_medium)
    labels = read_table(spark, sf_medium, "labels")
    judged = found.where("held_out").join(labels.where("quality is not null"), "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    assert found.count() == read_table(spark, sf_medium, "documents").count()


def test_examples_are_looked_for_by_all_tasks(spark):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    summed = spark.range(0, 40, 1, 4).select(F.col("id").alias("doc_id"), task("id").alias("task"))
    found = quality.examples(summed, spark.range(40).select(F.col("id").alias("doc_id"), F.lit(1).alias("label")))
    assert found.rdd.getNumPartitions() == 1
    rows = found.collect()
    assert [r.doc_id for r in rows] == list(range(40)) and len({r.task for r in rows}) == 4


def test_quality_without_labels_is_even(docs, spark):
    found = quality.scored(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert {r.score for r in found} == {0.5} and len(found) == len(rows())


def test_documents_without_an_id_stay_in_the_pipeline(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    # made-up texts; without labels all are accepted
    texts = [(7, "first text of some words"), (None, "second text of other words"), (None, "third one"), (None, "third one")]
    docs = spark.createDataFrame([(i, x, "en", "s", len(x)) for i, x in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    accepted = corpus_pipeline.accept_quality(spark, docs, str(tmp_path))
    assert accepted.columns == docs.columns
    rows = accepted.collect()
    assert sorted(r.text for r in rows) == sorted(x for _, x in texts)
    assert len({r.doc_id for r in rows}) == 4 and min(r.doc_id for r in rows) == 7
    kept = corpus_pipeline.keep_one_of_each(spark, accepted, str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted({x for _, x in texts})


def test_tree_paths_become_rules():
    text = "  Tree 0 (weight 1.0):\n    If (feature 0 <= 1.5)\n     Predict: 0.0\n    Else (feature 0 > 1.5)\n     If (feature 1 <= 2.0)\n      Predict: 1.0\n"
    first, second = quality.STATISTICS[:2]
    assert quality.tree_rules(text) == [((first, "<=", 1.5),), ((first, ">", 1.5),),
                                        tuple(sorted([(first, ">", 1.5), (second, "<=", 2.0)]))]


def test_preferred_documents_are_taken_more_often(spark):
    # each document has ten words; by weight, those of weight 3 are due 0.75 times and those of weight 1 a quarter
    docs = spark.range(2000).selectExpr("id as doc_id", "'s' as source", "repeat('w ', 10) as text", "if(id % 2 = 0, 3, 1) as liking")
    taken = {r.liked: r.copies for r in mixing.mix(docs, [1], 0.5, preference="liking")
             .groupBy((F.col("doc_id") % 2 == 0).alias("liked")).agg(F.sum("copies").alias("copies")).collect()}
    assert sum(taken.values()) == 1000 and abs(taken[True] - 750) < 45


def test_repeated_rows_are_mixed_as_documents_of_their_own(spark, nothing):
    docs = [(i % 4 if i < 40 else None, "a" if i % 2 else None, "some words here") for i in range(60)] * 2
    found = mixing.mix(spark.createDataFrame(docs, "doc_id long, source string, text string"), [3, 1], 0.9).collect()
    assert len(found) == len(docs)
    for source in ("a", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 1.5
    assert mixing.mix(nothing, [1], 1.5).count() == 0


def test_statistics_of_texts(spark):
    text = "Two words, two WORDS!\nA third line 42 two words, two WORDS! x"
    found = quality.statistics(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    row, solid = found[0], sum(not x.isspace() for x in text)
    words = text.split()
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    plain = {"words": math.log1p(len(words)), "word_length": solid / len(words), "line_words": len(words) / 2,
             "distinct_words": len(set(words)) / len(words), "distinct_runs": len(set(runs)) / len(runs),
             "longest_line": math.log1p(max(map(len, text.split("\n")))), "letters": sum(x.isalpha() for x in text) / solid,
             "capitals": sum(x.isupper() for x in text) / solid, "digits": 2 / solid, "stops": 2 / solid,
             "exclamations": 2 / solid, "symbols": 0}
    assert {k: round(row[k], 9) for k in quality.STATISTICS} == {k: round(v, 9) for k, v in plain.items()}
    assert tuple(found[1])[1:] == tuple(found[2])[1:]


def test_compiled_score_equals_the_rules(spark):
    first, second = quality.STATISTICS[:2]
    model = quality.RuleModel(-0.5, {((first, "<=", 1.0),): 2.0, ((first, ">", 1.0), (second, "<=", 4.0)): -1.25})
    points = [(a, b) for a in (0.0, 1.0, 1.5) for b in (4.0, 4.5)]
    found = spark.createDataFrame(points, f"{first} double, {second} double").select(first, second, model.score()).collect()
    for a, b, score in found:
        total = -0.5 + (2.0 if a <= 1 else 0) - (1.25 if a > 1 and b <= 4 else 0)
        assert abs(score - 1 / (1 + math.exp(-total))) < 1e-12


def test_whole_pipeline(spark, tmp_path):
    """Made-up documents, some of which repeat, have no text or share an id."""
    texts = [invented(200 + i, 60).replace("\n", "") for i in range(30)]  # one line each, so that none is cut
    texts += [None, "", texts[5], texts[6] + " more"]
    docs = [(i if i < 33 else 7, x, "en", f"s{i % 3}", len(x or "")) for i, x in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    known = {tuple([*tokenizer.encode(x or "", add_special_tokens=False).ids, 2]) for x in texts}
    found = []
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) <= 4096 and len(row.doc_ids) == len(row.offsets)
        found += [tuple(ids[a:b]) for a, b in zip(row.offsets, [*row.offsets[1:], len(ids)])]
    assert set(found) <= known
    # 150% of all words: nearly all documents are there, some of them twice, none more often
    assert len(set(found)) >= 28 and max(found.count(x) for x in found) == 2
