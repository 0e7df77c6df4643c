"""Neighbour search and hard negatives against all scores computed one by one."""

import numpy as np

from filingscope.llm.hard_negatives import mine_hard_negatives
from filingscope.llm.hashed_neighbours import nearest_neighbours, perturbations

VECTORS = "vec_id long, vector array<double>"


def _nearest(rows, query_id, query, k):
    scores = sorted((-float(np.dot(v, query)), i) for i, v in rows if i != query_id)
    return [i for _, i in scores[:k]]


def _by_query(found):
    out = {}
    for r in found.collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return {q: [i for _, i, _ in sorted(rows)] for q, rows in out.items()}


def test_recall_of_vectors_of_any_length(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(3000, 16)) * random.uniform(0.2, 3, (3000, 1))
    rows = list(enumerate(points.tolist()))
    table = spark.createDataFrame(rows, VECTORS).repartition(4)
    found = _by_query(nearest_neighbours(table, table.where("vec_id % 30 = 0"), k=10))
    assert len(found) == 100 and all(len(x) == 10 for x in found.values())
    hits = sum(len({*found[q]} & {*_nearest(rows, q, points[q], 10)}) for q in found)
    assert hits >= 900


def test_copies_and_odd_vectors(spark):
    """Many copies of one vector, and rows that take no part."""
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(40, [0.9, 0.1]), (41, [-1.0, 0.5])]
    odd = [(50, None), (51, [0.0, 0.0]), (52, [nan, 1.0]), (53, [inf, 1.0]), (54, [None, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows + odd + rows[:3], VECTORS)
    found = _by_query(nearest_neighbours(table, table, k=5))
    assert set(found) == set(range(42))
    assert found[0] == [1, 2, 3, 4, 5] and found[30] == found[40] == [0, 1, 2, 3, 4]
    assert found[41] == [40, 0, 1, 2, 3]


def test_few_vectors_give_all_candidates(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0]), (3, [-1.0, 0.0])], VECTORS)
    assert _by_query(nearest_neighbours(table, table)) == {1: [2, 3], 2: [1, 3], 3: [1, 2]}
    assert nearest_neighbours(table.limit(1), table.limit(1)).collect() == []
    assert nearest_neighbours(table.limit(0), table.limit(0)).collect() == []
    assert nearest_neighbours(table.limit(0), table).collect() == []


def test_perturbations_start_with_the_own_slot_and_never_cross_both_borders():
    found = perturbations(4, 1000)
    assert found[:2] == [(), (0,)] and len(found) == len(set(found)) == 3**4
    assert not any(7 - b in borders for borders in found for b in borders)
    assert perturbations(0, 10) == [()]


def test_hard_negatives_of_every_window(spark):
    random = np.random.default_rng(8)
    points = random.integers(-4, 5, size=(400, 3))
    points[:120] = points[0]  # a large group of copies, with all labels
    labels = random.integers(0, 3, 400)
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, points))]
    odd = [(None, 1, [1, 1, 1]), (500, None, [9, 9, 9]), (501, 1, None)]
    table = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, label int, vector array<long>").repartition(3)
    found = sorted(tuple(r) for r in mine_hard_negatives(table, table.where("vec_id % 20 = 0"), positives=4, negatives=3, share=70).collect())
    expected = []
    for a in range(0, 400, 20):
        order = sorted((-int(points[a] @ points[i]), i) for i in range(400) if i != a)
        for p, i in [x for x in order if labels[x[1]] == labels[a]][:4]:
            near = [(s, j) for s, j in order if labels[j] != labels[a] and -p * 70 <= -s * 100 <= -p * 100][:3]
            expected += [(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(near, 1)]
    assert found == sorted(expected) and found
    assert mine_hard_negatives(table.limit(0), table).collect() == []
    assert mine_hard_negatives(table, table.limit(0)).collect() == []
