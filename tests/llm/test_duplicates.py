"""Fingerprints and the duplicate operators against plain versions over the same rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import WORD, rows, shingles, similarity
from tillroll.llm import fingerprints, line_repeats, near_duplicates, near_vectors, repeats
from tillroll.operators.components import connected


def test_repeated_passages_go_from_later_documents(spark, corpus_folder):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows():
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        gone = {at + k for at, run in enumerate(runs) if run in seen for k in range(13)}
        seen.update(runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = repeats.repeats_removed(spark, corpus_folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_repeated_lines_go_from_later_places(docs):
    seen, expected = set(), {}
    for doc_id, text, *_ in rows():
        lines = (text or "").split("\n")
        gone = set()
        for at in range(max(1, len(lines) - 2)):
            window = tuple(lines[at:at + 3])
            if "".join(window).strip(" "):
                gone |= {at, at + 1, at + 2} if window in seen else set()
                seen.add(window)
        expected[doc_id] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    found = line_repeats.without_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_copies_of_one_or_two_lines_go_as_a_whole(spark):
    texts = ["one", "one\ntwo", "one", "one\ntwo", "one\ntwo\nthree", "two", "", "", " \n", " \n", None]
    found = line_repeats.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    cut = {2: ("", 1), 3: ("", 2)}
    assert {r.doc_id: (r.text, r.n_removed) for r in found.collect()} == {k: cut.get(k, (x, 0)) for k, x in enumerate(texts)}


def test_near_duplicates_share_a_class(docs):
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    texts = {r[0]: r[1] or "" for r in rows()}
    assert found.keys() == texts.keys()
    sets = {k: shingles(x) for k, x in texts.items()}
    for one in texts:
        for other in texts:
            alike = similarity(sets[one], sets[other])
            if texts[one] == texts[other] or alike > 0.9:
                assert found[one] == found[other], (one, other)
            elif alike < 0.6:
                assert found[one] != found[other], (one, other)


def test_blocks_return_links_that_connect_and_not_all_pairs():
    import pyarrow as pa

    same, other = bytes(256), bytes([7]) * 256
    group = pa.table({"doc_id": [*range(40)] * 2, "part": [*range(40)] * 2, "sketch": ([same] * 30 + [other] * 10) * 2,
                      "asks": [True] * 40 + [False] * 40, "text": [""] * 80})
    links = near_duplicates._connect(group)
    assert len(links) == 29 + 9
    assert all((u < 30) == (v < 30) for u, v in zip(links["u"].to_pylist(), links["v"].to_pylist()))


def test_copies_are_linked_by_an_original_that_is_not_the_centre(spark):
    # made-up texts: two copies of each original, edited in other places, are less like each other than like it
    texts = []
    for k in range(10):
        words = [f"w{k}x{n}" for n in range(204)]
        for edited in ((), (20, 50, 80), (110, 140, 170)):
            texts.append((len(texts), " ".join("edited" if n in edited else w for n, w in enumerate(words))))
    texts = spark.createDataFrame(texts, "doc_id long, text string").withColumn("digest", F.unhex(F.md5("text")))
    signed = (texts.mapInArrow(near_duplicates._sign, near_duplicates.SIGNED)
              .withColumn("bands", F.array(F.floor(F.col("doc_id") / 3))))  # one bucket for all three
    found = {r.node: r.component for r in connected(near_duplicates._links(signed, texts)).collect()}
    assert found == {k: k - k % 3 for k in range(30) if k % 3}


def test_pairs_near_the_threshold_are_told_apart(spark):
    # made-up texts: four edited words of 204 leave a similarity of 0.818, of 164 one of 0.778
    texts = []
    for k in range(60):
        words = [f"w{k}x{n}" for n in range(204 if k % 2 else 164)]
        texts += [(2 * k, " ".join(words)), (2 * k + 1, " ".join("edited" if n in (20, 50, 80, 110) else w for n, w in enumerate(words)))]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 * (i // 2 % 2) for i in range(120)}


def test_similarity_of_weighted_sets():
    rng = np.random.default_rng(3)
    for _ in range(200):
        x, y = (np.where(rng.random(30) < 0.95, rng.choice([1, 1, 1.7], 30), 0) for _ in range(2))
        exact = sum(1 / sum(max(a / x[i], b / y[i]) for a, b in zip(x, y)) for i in np.flatnonzero(x * y))
        one, other = ((np.flatnonzero(w).astype(np.uint64), w[w > 0]) for w in (x, y))
        assert near_duplicates.alike(one, other) == (exact >= 0.8)


def test_fingerprints_estimate_similarity(spark, docs):
    found = {r.doc_id: r for r in fingerprints.fingerprints(docs).collect()}
    texts = {r[0]: r[1] or "" for r in rows()}
    assert {k: r.n_chars for k, r in found.items()} == {k: len(x) for k, x in texts.items()}
    assert found[1].fingerprint == found[4].fingerprint  # NULL and empty
    edited = {k: x[:len(x) - len(x) // n] + "other words" for n in (2, 3, 9) for k, x in texts.items() if len(x.split()) >= 5}
    compared = (spark.createDataFrame(list(edited.items()), "doc_id long, other string").join(docs, "doc_id")
                .select("doc_id", fingerprints.likeness(fingerprints.fingerprint(F.col("text")), fingerprints.fingerprint(F.col("other")))))
    errors = [near - similarity(shingles(texts[k]), shingles(edited[k])) for k, near in compared.collect()]
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.25


def test_vectors_link_as_in_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 16))
    vectors[300:360] = vectors[7] + 0.12 * rng.normal(size=(60, 16))
    vectors[360:380] = vectors[8] * 3
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = units @ units.T >= 0.9
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1e308] * 16]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors.linked_vectors(
        spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(table)
    assert sum(found[i].n_links == links[i].sum() - 1 for i in range(400)) >= 396
    assert all(found[i].component_id == found[7].component_id for i in range(300, 360) if links[i, 7])
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(5))


def test_queries_are_answered_as_they_stream_by():
    vectors = np.random.default_rng(2).normal(size=(60, 8))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    taken = []

    def batches():
        for asks, start, end in [(False, 0, 30), (False, 30, 60), (True, 0, 30), (True, 30, 60)]:
            taken.append(start)
            ids = list(range(start, end))
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids, "unit": units[start:end].tolist(), "copies": [1] * len(ids), "shard": [0] * len(ids),
                "width": [8] * len(ids), "asks": [asks] * len(ids)})

    answers = near_vectors._answer(batches())
    first = next(answers)
    assert len(taken) == 3  # the last queries are not held in memory yet
    assert first["vec_id"].to_pylist() + next(answers)["vec_id"].to_pylist() == list(range(60))


def test_empty_tables_give_empty_results(nothing):
    assert repeats.without_repeats(nothing).count() == 0
    assert line_repeats.without_repeated_lines(nothing).count() == 0
    assert near_duplicates.duplicate_classes(nothing).count() == 0
    assert fingerprints.fingerprints(nothing).count() == 0
