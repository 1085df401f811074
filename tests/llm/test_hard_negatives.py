"""Hard negatives against a ranking of all rows, on made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from pipewise.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string, score long"


def by_hand(rows, every):
    usable = [(i, l, [math.floor(256 * x) for x in np.float32(v).astype(float)]) for i, l, v in rows
              if None not in (i, l, v) and None not in v and np.isfinite(v).all()]
    out = []
    for i, label, v in sorted({(i, l, tuple(v)) for i, l, v in usable if i % every == 0}):
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in usable if j != i)
        for s, j, _ in [r for r in ranked if r[2] == label][:5]:
            below = [(n, t) for t, n, m in ranked if m != label and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(i, j, k, n, -s, -t) for k, (n, t) in enumerate(below[:3], 1)]
    return sorted(out)


def test_result_equals_a_ranking_of_all_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(4)), (rng.normal(size=6) / 2).round(1 + i % 2).tolist()) for i in range(500)]
    same = [0.5, -0.5, 0.25, 0.0, 0.0, 1.0]
    rows += [(i, int(i % 3), same) for i in range(500, 700)]  # ties
    rows += [(700, 9, same), (710, None, same), (720, 1, None), (730, 1, [None] * 6), (740, 1, [math.nan] + same[1:]),
             (750, 1, [math.inf] + same[1:]), (760, 2, [0.0] * 6), (770, 2, []), (780, 2, [0.75, 0.5]), (790, 1, [-0.5] * 6), (None, 1, same)]
    rows += [rows[0], rows[0], rows[41]]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    assert got == by_hand(rows, 10) and len(got) > 500


def test_no_vectors_and_no_partners(spark):
    for rows in ([], [(0, 1, [1.0, 0.5], "a", 1)], [(0, 1, [1.0], "a", 1), (1, 1, [1.0], "a", 1)], [(0, None, None, None, None)]):
        assert hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_unread_rows_never_score_above_the_bound():
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * rng.normal(size=(3000, 3)) * [3, 1, 0.1])
    lists, anchor = hn.SortedLists(np.arange(3000), np.zeros(3000), vectors), np.array([700.0, -90.0, 0.0])
    scores = vectors @ anchor
    reading = lists.rounds(anchor)
    read, bound = next(reading)
    while bound > -np.inf:
        assert (scores[read == -np.inf] <= bound).all() and (read[read > -np.inf] == scores[read > -np.inf]).all()
        read, bound = reading.send(bound - 1)
    best = hn.best(lists, anchor, np.ones(3000, bool), [(-np.inf, np.inf)], 5)[0]
    assert best.tolist() == np.argsort(-scores, kind="stable")[:5].tolist()


def test_reading_stops_early_where_few_components_decide():
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * rng.normal(size=(20_000, 4)) * [4, 0.1, 0.1, 0.1])
    lists = hn.SortedLists(np.arange(20_000), np.zeros(20_000), vectors)
    reading = lists.rounds(np.array([900.0, 3.0, -2.0, 1.0]))
    read, bound = next(reading)
    assert bound < np.sort(read)[-5] and (read > -np.inf).mean() < 0.2
