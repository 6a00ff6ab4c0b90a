import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score string, slot int, positives int"
LARGEST = 2**63 - 1


def one_by_one(rows, positives=5, negatives=10, least=30, most=90, scale=256):
    """Every score with Python's integers, every window by going through all rows."""
    usable = [
        (v, label, [int(np.floor(scale * x)) for x in e]) for v, label, e in rows
        if None not in (v, label, e) and all(x is not None and np.isfinite(x) for x in e)
    ]
    anchors = {}
    for v, label, e in sorted(r for r in usable if r[0] % 10 == 0):
        anchors.setdefault(v, (label, e))
    for anchor, (label, e) in anchors.items():
        scores = [(x, sum(a * b for a, b in zip(e, x[2]))) for x in usable if x[0] != anchor]
        scored = sorted((-max(min(s, LARGEST), -LARGEST), x[0], x[1]) for x, s in scores)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= most * -p]
            for rank, (s, negative, _) in enumerate(window[:negatives], 1):
                yield anchor, positive, rank, negative, -p, -s


def made_up_vectors(n=2600, seed=3):
    """Invented vectors of a few directions: copies, ties, one very common row, and rows that can't take part."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, rng.randrange(3), [round(c + rng.gauss(0, 0.4), 1) for c in centres[rng.randrange(3)]]) for i in range(n)]
    rows += [(n + i, i % 3, centres[0]) for i in range(900)]
    odd = [None, [], [0.5], [1.0, None], [1.0, float("nan")], [float("inf")] * 6, [0.0] * 6, [-x for x in centres[1]], [0.5] * 9]
    rows += [(10 * (n + i), 1, e) for i, e in enumerate(odd, 900)]
    return rows + [(None, 1, centres[0]), (20, None, centres[0]), (30, 2, centres[1]), rows[40], rows[41]]


def found(spark, rows, parts=3, **options):
    vectors = spark.createDataFrame([(*r, "s", 1, 2) for r in rows], SCHEMA).repartition(parts)
    return Counter(tuple(r) for r in hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0, **options).collect())


def test_equals_a_search_through_all_rows(spark):
    rows = made_up_vectors()
    assert found(spark, rows) == Counter(one_by_one(rows))


def test_other_limits_few_rows_and_scores_beyond_64_bits(spark):
    rows = made_up_vectors(60)[:70]
    options = {"positives": 3, "negatives": 4, "least": 50, "most": 100, "scale": 2.0}
    assert found(spark, rows, **options) == Counter(one_by_one(rows, **options))
    large = [(i, i % 2, [3.0**i, 1e15 * i]) for i in range(40)]
    assert found(spark, large, parts=1) == Counter(one_by_one(large))


@pytest.mark.parametrize("rows", [[], [(10, 1, [1.0])], [(10, 1, None)], [(10, 1, [1.0]), (11, 1, [1.0])]])
def test_without_negatives_there_is_no_row(spark, rows):
    assert not found(spark, rows, parts=1)


def test_blocks_are_never_broadcast(spark):
    vectors = spark.createDataFrame([(*r, "s", 1, 2) for r in made_up_vectors(200)], SCHEMA)
    blocks = hn.blocks(hn.usable(vectors, 256.0), F.array(F.lit(LARGEST)), 256.0)
    blocks = hn.stored(blocks, "vectors")
    plan = hn.best_matches(blocks, blocks, True, 5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_slots_are_disjoint_and_sorted():
    scores = np.array([[5, 9, 9, 1, 7, 3, 9]])
    slots = hn.best_in_slots(scores, 9, np.array([[1, 1, 1, 1, 1, 1, 0]], dtype=bool), np.array([[9, 7, 7, 2]]), 2)
    assert [(s.tolist(), row.tolist(), score.tolist()) for _, s, row, score in slots] == [
        ([0, 0], [1, 2], [9, 9]), ([], [], []), ([2, 2], [4, 0], [7, 5]), ([3], [3], [1]),
    ]
