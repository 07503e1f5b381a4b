"""Trust and rings of reviewers against plain computations (all reviews made up)."""

import itertools
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trustlens import jobs
from trustlens.operators import reviewers
from trustlens.operators.reviewers import agreeing_reviewers, reviewer_rings, reviewer_trust

RATED = "user_id string, parent_asin string, user_rating double"
TIMED = "user_id string, parent_asin string, rating double, timestamp long"


def plain_trust(rows, rounds):
    trust = {u: 1.0 for u, _, _ in rows}
    for _ in range(rounds):
        top, bottom, off = defaultdict(float), defaultdict(float), defaultdict(list)
        for u, p, r in rows:
            top[p] += trust[u] * r
            bottom[p] += trust[u]
        for u, p, r in rows:
            off[u].append(abs(r - top[p] / bottom[p]) / 4)
        trust = {u: 1 - (sum(d) + 1) / (len(d) + 2) for u, d in off.items()}
    return {u: (len(off[u]), trust[u]) for u in trust}, {p: top[p] / bottom[p] for p in top}


@pytest.mark.parametrize("rounds", [1, 7])
def test_trust_equals_a_plain_version(spark, rounds):
    rng = random.Random(3)
    rows = [(f"u{min(rng.randrange(60), rng.randrange(60))}", f"p{min(rng.randrange(9), rng.randrange(9))}", float(rng.randint(1, 5)))
            for _ in range(150)] + [(f"single{k}", "p0", float(k % 2 * 4 + 1)) for k in range(20)] + [("twice", "p0", 2.0)] * 2
    unusable = [(None, "p0", 1.0), ("u1", None, 1.0), ("u1", "p0", None), ("u1", "p0", float("nan")), ("u1", "p0", 6.0), ("u99", "p0", 0.0)]
    found, rated = reviewer_trust(spark.createDataFrame(rows + unusable, RATED), rounds, rounds_per_table=3)
    people, products = plain_trust(rows, rounds)
    got = {r["user_id"]: (r["reviews"], r["trust"]) for r in found.collect()}
    assert got.keys() == people.keys()
    assert all(got[u][0] == people[u][0] and got[u][1] == pytest.approx(people[u][1], abs=1e-12) for u in people)
    assert {r["parent_asin"]: r["rating"] for r in rated.collect()} == pytest.approx(products)


def plain_links(rows, within, least):
    agreed = defaultdict(set)
    for (u, p, r, t), (v, q, s, w) in itertools.combinations(rows, 2):
        if u != v and p == q and r == s and abs(t - w) <= within:
            agreed[min(u, v), max(u, v)].add(p)
    return {k: len(v) for k, v in agreed.items() if len(v) >= least}


@pytest.mark.parametrize("least", [1, 2, 3])
def test_links_equal_all_pairs(spark, least):
    rng = random.Random(least)
    rows = [(f"u{rng.randrange(25)}", f"p{min(rng.randrange(12), rng.randrange(12))}", float(rng.choice([1, 5])), rng.randrange(-40, 60))
            for _ in range(260)]
    rows += [("x", "p1", 3.0, 0), ("y", "p1", 3.0, 10), ("x", "p2", 3.0, 7), ("y", "p2", 3.0, -3), ("x", "p3", 3.0, 0), ("y", "p3", 3.0, 11)]
    rows += rows[:30]
    unusable = [(None, "p1", 3.0, 0), ("z", None, 3.0, 0), ("z", "p1", None, 0), ("z", "p1", float("nan"), 0), ("x", "p3", 3.0, None)]
    got = agreeing_reviewers(spark.createDataFrame(rows + unusable, TIMED), within_ms=10, min_products=least).collect()
    want = plain_links(rows, 10, least)
    assert {(r[0], r[1]): r[2] for r in got} == want and len(got) == len(want) > 0


def test_a_crowd_that_meets_on_one_product_forms_no_pairs(spark, monkeypatch):
    """Made-up reviewers share a day on one product and rate a more popular one on days of their own."""
    rows = [(f"u{k}", "popular", 5.0, k * 10 * reviewers.DAY_MS) for k in range(150)] + [(f"u{k}", "lesser", 5.0, k) for k in range(120)]
    rows += [("u1", "third", 4.0, 0), ("u2", "third", 4.0, 5)]
    written, write = [], reviewers.materialize

    def counted(df):
        out = write(df)
        written.append(out.count())
        return out

    monkeypatch.setattr(reviewers, "materialize", counted)
    assert [tuple(r) for r in agreeing_reviewers(spark.createDataFrame(rows, TIMED)).collect()] == [("u1", "u2", 2)]
    assert max(written) <= 2 * len(rows)


@pytest.mark.parametrize("listed", [0, 6])
def test_reviewers_with_many_ratings_are_compared_alike(spark, listed):
    rng = random.Random(listed)
    rows = [(f"u{min(rng.randrange(30), rng.randrange(30))}", f"p{rng.randrange(15)}", float(rng.choice([1, 5])), rng.randrange(-90, 90))
            for _ in range(300)]
    got = agreeing_reviewers(spark.createDataFrame(rows, TIMED), within_ms=10, listed=listed).collect()
    assert {(r[0], r[1]): r[2] for r in got} == plain_links(rows, 10, 2)


def test_rings_follow_chains_of_links(spark):
    links = spark.createDataFrame([("b", "c", 2), ("c", "d", 3), ("a", "d", 2), ("x", "y", 2)], "user_a string, user_b string, products long")
    assert {tuple(r) for r in reviewer_rings(links).collect()} == {
        ("a", "a", 4, 1), ("b", "a", 4, 1), ("c", "a", 4, 2), ("d", "a", 4, 2), ("x", "x", 2, 1), ("y", "x", 2, 1)}
    assert reviewer_rings(links.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_keep_their_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rings = jobs.reviewer_rings(spark, d)
    assert rings.where("members < 2 or partners < 1 or partners >= members or ring > user_id").isEmpty()
    assert rings.groupBy("ring").agg(F.count("*").alias("n"), F.max("members").alias("m")).where("n != m").isEmpty()
    trust = jobs.reviewer_trust(spark, d)
    assert trust.where("trust is null or trust <= 0 or trust >= 1 or reviews < 1").isEmpty()
    assert trust.count() == trust.select("user_id").distinct().count() > 0
