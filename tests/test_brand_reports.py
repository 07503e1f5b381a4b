"""Breakdowns, sketches, credible ratings and consensus against plain computations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trustlens import jobs
from trustlens.operators import approx
from trustlens.operators.consensus import consensus_sentiment
from trustlens.sources.tables import load_table


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


def test_every_level_equals_its_own_query(spark, small):
    found = jobs.brand_year_breakdown(spark, small).collect()
    by_brand = {r["product_store"]: r for r in jobs.reliability_breakdown(spark, small).collect()}
    brands = {r["product_store"]: r for r in found if r["level"] == "brand"}
    assert brands.keys() == by_brand.keys()
    for store, r in brands.items():
        assert all(r[c] == pytest.approx(by_brand[store][c]) for c in ("products", "reviews", "diversity", "short_share", "richness"))
    rows = jobs._population(spark, small).withColumn("year", F.year("date_reviewed")).collect()
    for level, years in (("year", defaultdict(list)), ("all", defaultdict(list))):
        for r in rows:
            years[r["year"] if level == "year" else None].append(r)
        got = {r["year"]: r for r in found if r["level"] == level}
        assert got.keys() == years.keys()
        for year, mine in years.items():
            pairs = {(r["parent_asin"], r["user_id"]) for r in mine}
            assert (got[year]["reviews"], got[year]["products"]) == (len(mine), len({p for p, _ in pairs}))
            assert got[year]["diversity"] == pytest.approx(len(pairs) / len(mine))
    totals = Counter()
    for r in found:
        totals[r["level"]] += r["reviews"]
    assert set(totals.values()) == {len(rows)}


def test_sketches_answer_any_period(spark):
    rng = random.Random(3)
    day = 86_400_000
    rows = [(rng.choice("ab"), f"u{int(rng.paretovariate(0.4)) % 5000}", rng.randrange(0, 900) * day) for _ in range(20_000)]
    sketches = approx.reviewer_sketches(spark.createDataFrame(rows, "product_store string, user_id string, timestamp long")).cache()
    users = defaultdict(set)
    for store, user, t in rows:
        for name in (store, "both"):
            users[name, t // day].add(user)
    for r in approx.brand_reviewer_reach(sketches).collect():
        last = next(d for d in range(900, -1, -1) if (spark_month(d)) == (r["month"].year, r["month"].month))
        for column, months in (("month_users", 1), ("year_users", 12), ("total_users", 999)):
            exact = set().union(*[u for (s, d), u in users.items() if s == r["product_store"] and d <= last
                                  and (r["month"].year - spark_month(d)[0]) * 12 + r["month"].month - spark_month(d)[1] < months])
            assert abs(r[column] - len(exact)) <= max(2, 0.05 * len(exact))
    everyone = len({u for _, u, _ in rows})
    assert approx.reviewers_in(sketches).first()["users"] == pytest.approx(everyone, rel=0.05)


def spark_month(days: int) -> tuple[int, int]:
    import datetime as dt

    d = dt.date(1970, 1, 1) + dt.timedelta(days)
    return d.year, d.month


def test_credible_ratings_leave_out_flagged_reviews(spark, small):
    found = {r["parent_asin"]: r for r in jobs.credible_ratings(spark, small).collect()}
    kept = defaultdict(list)
    for r in jobs.review_drilldown(spark, small).collect():
        kept[r["parent_asin"]] += [r["user_rating"]] if r["user_rating"] is not None and 1 <= r["user_rating"] <= 5 and not (
            r["duplicate_text"] or r["repeat_reviewer"] or r["burst_day"]) else []
    assert found.keys() == kept.keys()
    for product, ratings in kept.items():
        r = found[product]
        assert r["credible_count"] == len(ratings) <= r["ratings"]
        assert r["credible_avg"] == (pytest.approx(sum(ratings) / len(ratings)) if ratings else None)


def plain_consensus(votes, rounds):
    names = ("positive", "negative", "neutral")
    trusted = {a: 0.8 for _, a, _ in votes}
    for _ in range(rounds):
        p = {}
        for review in {r for r, _, _ in votes}:
            weights = [math.prod(trusted[a] if s == name else (1 - trusted[a]) / 2 for r, a, s in votes if r == review) for name in names]
            p[review] = {name: w / sum(weights) for name, w in zip(names, weights)}
        trusted = {a: (8 + sum(p[r][s] for r, b, s in votes if a == b)) / (10 + sum(a == b for _, b, _ in votes)) for a in trusted}
    return p, trusted


def test_consensus_equals_a_plain_version_and_beats_majorities(spark):
    rng = random.Random(5)
    truth = {r: rng.choice(("positive", "negative", "neutral")) for r in range(150)}
    quality = {"good": 0.95, "fair": 0.8, "bad1": 0.34, "bad2": 0.34, "bad3": 0.34}  # made-up annotators
    votes = [(r, a, t if rng.random() < q else rng.choice([s for s in ("positive", "negative", "neutral") if s != t]))
             for r, t in truth.items() for a, q in quality.items()]
    rows = [(r, a, f" {s.upper()}\t") for r, a, s in votes] * 2 + [(999, "good", "unsure"), (999, "good", None)]
    labels = spark.createDataFrame(rows, "review_seq long, annotator string, sentiment string").withColumn("labeled_at", F.current_timestamp())
    found, annotators = consensus_sentiment(labels, rounds=6)
    p, trusted = plain_consensus(votes, 6)
    got = {r["review_seq"]: r for r in found.collect()}
    assert {r["annotator"]: r["accuracy"] for r in annotators.collect()} == pytest.approx(trusted)
    assert {r: g["probability"] for r, g in got.items()} == pytest.approx({r: max(s.values()) for r, s in p.items()})
    majority = {r: Counter(s for q, _, s in votes if q == r).most_common(1)[0][0] for r in truth}
    assert sum(got[r]["sentiment"] == t for r, t in truth.items()) > sum(majority[r] == t for r, t in truth.items()) + 10


def test_both_sides_of_the_merge(spark, small):
    side = {r["parent_asin"]: r for r in jobs.prepare_for_merge(spark, small).collect()}
    records = defaultdict(list)
    for r in sorted(load_table(spark, small, "product_meta").collect(), key=lambda r: r["meta_seq"]):
        records[r["parent_asin"]].append(r)
    records.pop(None, None)
    assert side.keys() == records.keys()
    for product, mine in records.items():
        assert side[product]["total_ratings"] == sum(r["rating_number"] or 0 for r in mine)
        assert side[product]["product_title"] == next((r["title"] for r in mine if r["title"] is not None), None)
