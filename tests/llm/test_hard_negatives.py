import random

import numpy as np
from pyspark.sql import functions as F

from riskspark.llm import hard_negatives
from riskspark.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, positives=5, negatives=10):
    """The answer by scoring every anchor with every row."""
    usable = {}
    for vec_id, vector, label in sorted((r for r in rows if None not in r and None not in r[1] and np.isfinite(r[1]).all()), reverse=True,
                                        key=lambda r: (r[0], r[2], [int(np.floor(np.float32(x) * 256)) for x in r[1]])):
        usable[vec_id] = (label, [int(np.floor(float(np.float32(x)) * 256)) for x in vector])
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:negatives]
            out += [(anchor, positive, rank, i, -score, -value) for rank, (value, i, _) in enumerate(hard, 1)]
    return sorted(out)


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(1)
    for dims, top in [(1, 1), (7, 100), (8, 1 << 19), (21, 300)]:
        a, b = rng.integers(-top, top, (50, dims)), rng.integers(-top, top, (9, dims))
        assert (scores(bit_planes(a), subset_sums(b)) == a @ b.T).all()
    assert (scores(bit_planes(np.zeros((2, 3), np.int64)), subset_sums(np.ones((1, 3), np.int64))) == 0).all()


def test_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    rng = random.Random(3)
    # Made-up vectors: clusters, ties, repeated rows and ids, nulls, infinities and a label with a third of all rows.
    centres = [[rng.uniform(-0.4, 0.4) for _ in range(12)] for _ in range(6)]
    rows = [(i, [x + rng.uniform(-0.1, 0.1) for x in rng.choice(centres)], 0 if i % 3 == 0 else rng.randrange(5)) for i in range(300)]
    rows += [(300 + i, rows[i][1], rng.randrange(5)) for i in range(40)] + rows[:5] + [(10, rows[7][1], 1)]
    rows += [(400, None, 1), (410, [None] + [0.1] * 11, 1), (420, [float("inf")] * 12, 2), (430, [float("nan")] * 12, 2),
             (440, rows[0][1], None), (None, rows[0][1], 1), (450, [0.0] * 12, 3)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("a clashing name"))
    found = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_without_rows_or_partners(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1), (1, [1.0, 2.0], 1), (2, [0.5], 2), (3, [], 1)], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0
