"""Runs of words, exact search and hard negatives against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import WORD, rows
from tillroll.llm import hard_negatives, top_search
from tillroll.llm.periodic import find_runs, periodic_runs
from tillroll.llm.words import mix


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same, start = [a == b for a, b in zip(words, words[period:])] + [False], None
        for at, equal in enumerate(same):
            if equal and start is None:
                start = at
            elif not equal and start is not None:
                if at - start + period >= max(12, 2 * period):
                    found.setdefault((start, at - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randint(1, 220))]
    part = [*words[:rng.randint(1, 4)] * rng.randint(1, 30), *[1] * rng.randint(0, 3)]
    return rng.choice([words, (words[:rng.randint(1, 99)] * 40)[:220], (part * 30)[:250], words[:9] + part * 3 + words[:5]])


def test_runs_equal_a_search_of_all_periods():
    rng, fibonacci, last = random.Random(8), [0, 1], [0]
    while len(fibonacci) < 300:
        fibonacci, last = fibonacci + last, fibonacci
    for words in [*(repetitive(rng) for _ in range(300)), fibonacci, [i.bit_count() % 2 for i in range(300)]]:
        found = find_runs(mix(np.array(words, np.uint64) + np.uint64(9)))
        assert sorted(zip(*(x.tolist() for x in found))) == plain_runs(words)


def test_runs_of_documents_are_cut_to_one_period(spark, docs, nothing):
    chorus = "la li lu le lo " * 9 + "end"  # made-up texts that repeat themselves
    texts = [(r[0], r[1]) for r in rows() if len(r[1] or "") < 20_000] + [(5, chorus), (5, chorus), (None, "x\n" * 40), (900, "é " * 12)]
    found = periodic_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for (doc_id, text), row in zip(texts, found):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert (row.doc_id, row.n_words) == (doc_id, len(words))
        assert sorted(map(tuple, row.runs)) == runs
        assert row.collapsed == " ".join(x for at, x in enumerate(words) if at not in gone)
    assert found[-1].collapsed == "é" and found[-4].collapsed == "la li lu le lo end"
    assert periodic_runs(docs).count() == len(rows()) and periodic_runs(nothing).count() == 0


VECTORS = "vec_id long, embedding array<double>, label int, score string, rank int"


@pytest.fixture(scope="module")
def table():
    """Clusters, copies, ties and rows that take no part; the last two columns only clash by name."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 8)) + 3 * rng.normal(size=(6, 8))[np.arange(400) % 6]
    vectors[40:80] = vectors[3]
    vectors[90] *= 1000
    found = [(i, v.tolist(), int(i * 7 % 4)) for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] * 8, [0.0] * 8, [1.0, 2.0], [3.0, -1.0]]
    found += [(1000 + i, v, i % 2) for i, v in enumerate(odd)] + [(None, [1.0] * 8, 1), (7, [99.0] * 8, 3), (8, found[8][1], 0)]
    return [(*row, "x", 1) for row in [*found, (2000, [1.0] * 8, None)]]


def whole(table: list[tuple], scale: int) -> dict[int, tuple]:
    """(vector, label) of every row that takes part, by vec_id."""
    found = {}
    for vec_id, vector, label, *_ in table:
        if vec_id is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            vector = [int(np.floor(scale * x)) for x in vector]
            found[vec_id] = min(found.get(vec_id, (vector, label)), (vector, label), key=lambda x: x[0])
    return found


def scores(found: dict[int, tuple], query: int) -> list[tuple[int, int]]:
    """(-score, vec_id) of all rows but the query's own, best first."""
    own = found[query][0]
    return sorted((-sum(a * b for a, b in zip(own, v)), i) for i, (v, _) in found.items() if i != query and len(v) == len(own))


def test_top_matches_equal_a_full_comparison(spark, table):
    vectors = spark.createDataFrame(table, VECTORS)
    found = whole(table, 100)
    asked = [i for i in found if i % 10 == 0 or i > 999 or i in (7, 90)]
    queries = vectors.where(f"vec_id in ({','.join(map(str, asked))})")
    expected = [(q, k, i, -s) for q in asked for k, (s, i) in enumerate(scores(found, q)[:10], 1)]
    result = top_search.top_matches(vectors, queries, k=10, scale=100)
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    assert top_search.top_matches(vectors, queries.limit(0), k=10, scale=100).count() == 0
    assert top_search.top_matches(vectors.limit(0), queries.limit(0), k=10, scale=100).count() == 0


def test_pivots_rule_out_most_of_a_clustered_table():
    rng = np.random.default_rng(2)
    vectors = np.floor(1000 * (rng.normal(size=(40, 16))[np.arange(4000) % 40] + 0.01 * rng.normal(size=(4000, 16)))).astype(np.int64)
    longest = float((vectors ** 2).sum(1).max())
    pivots = top_search.spread_out(vectors[:500])
    added = np.sqrt(longest - (vectors ** 2).sum(1))
    distances = top_search._distances(vectors, added, pivots, longest)
    asked = top_search._distances(vectors[:1], np.zeros(1), pivots, longest)[0]
    exact = vectors @ vectors[0]
    apart = np.sqrt((vectors[0] ** 2).sum() + longest - 2 * exact)
    bounds = np.abs(distances - asked).max(1)
    assert (bounds <= apart + 1e-3).all()
    assert (bounds <= np.sort(apart)[10]).mean() < 0.5


def test_hard_negatives_equal_a_full_comparison(spark, table):
    vectors = spark.createDataFrame(table, VECTORS)
    found = {i: x for i, x in whole(table, 100).items() if x[1] is not None}
    asked = [i for i in found if i % 5 == 0 or i > 999]
    expected = []
    for anchor in asked:
        ranked = scores(found, anchor)
        for best, positive in [x for x in ranked if found[x[1]][1] == found[anchor][1]][:5]:
            close = [x for x in ranked if found[x[1]][1] != found[anchor][1] and 80 * -best <= 100 * -x[0] <= 100 * -best]
            expected += [(anchor, positive, k, i, -best, -s) for k, (s, i) in enumerate(close[:5], 1)]
    anchors = vectors.where(f"vec_id in ({','.join(map(str, asked))})")
    result = hard_negatives.hard_negatives(vectors, anchors, scale=100).collect()
    assert sorted(map(tuple, result)) == sorted(expected) and len(expected) > 300
    assert hard_negatives.hard_negatives(vectors.limit(0), anchors, scale=100).count() == 0


def test_slots_hold_the_best_of_disjoint_ranges():
    scores, limits = np.array([9, 7, 7, 5, 5, 3, 1, 7, 8]), np.array([8, 7, 7, 3])
    places, slots = hard_negatives.best_per_slot(scores, limits, 2)
    # 9 is above all limits; the second of the equal limits takes what both allow
    assert list(zip(places.tolist(), slots.tolist())) == [(8, 0), (1, 2), (2, 2), (5, 3), (6, 3)]
