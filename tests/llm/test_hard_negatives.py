"""Hard negatives against brute force, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from trustlens.llm import hard_negatives
from trustlens.llm.hard_negatives import Bucket, hard_negatives as mine

SCHEMA = "vec_id long, label int, vector array<long>, id string"


def plain(rows: list[tuple], anchor) -> set[tuple]:
    out = set()
    for a, label, v, _ in rows:
        if not anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w, _ in rows if b != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:5]
            out |= {(a, positive, k + 1, b, -score, -s) for k, (s, b, _) in enumerate(near)}
    return out


def test_results_equal_brute_force_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6)) * 60
    rows = [(k, k % 3, (np.floor(centres[k % 4] * rng.uniform(0.2, 2) + rng.normal(size=6) * 8)).astype(int).tolist(), "x") for k in range(300)]
    rows += [(1000 + k, k % 3, rows[k][2], "x") for k in range(30)] + [(2000, 1, [0] * 6, "x"), (2010, 2, [-5, 0, 0, 0, 0, 0], "x")]
    odd = [(5000, None, [1] * 6, "x"), (5010, 1, None, "x"), (5020, 1, [1, None, 1, 1, 1, 1], "x"), (None, 1, [9] * 6, "x"), (5030, 1, [900], "x")]
    found = mine(spark.createDataFrame(rows + odd + rows[:3], SCHEMA), F.col("vec_id") % 10 == 0)
    want = plain(rows, lambda k: k % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(want) > 300 and len(got) == len(want) and set(got) == want


def test_nothing_feasible_is_pruned():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-300, 300, (500, 8)) * (rng.random((500, 1)) > 0.05)
    bucket, pruned = Bucket(vectors), 0
    for anchor in vectors[:60]:
        scores = vectors @ anchor
        for least in np.quantile(scores, [0.5, 0.9, 0.99, 1]).astype(int).tolist():
            near = set(bucket.feasible(anchor.astype(float), least).tolist())
            assert set(np.flatnonzero(scores >= least).tolist()) <= near
            pruned += len(vectors) - len(near)
    assert pruned > 20_000


def test_an_empty_table_and_very_large_values(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine(empty, F.lit(True)).count() == 0
    rows = [(0, 1, [3 << 28, 1], "x"), (1, 1, [3 << 28, 3], "x"), (2, 2, [3 << 28, 2], "x")]
    found = mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, (9 << 56) + 3, (9 << 56) + 2)]
