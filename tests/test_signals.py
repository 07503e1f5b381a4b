"""Drilldown, store spellings and delivered files against plain recomputation."""

import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trustlens import jobs
from trustlens.operators.signals import brand_alias_candidates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drilldown_agrees_with_the_feature_table(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = jobs.review_drilldown(spark, d)
    assert rows.count() == rows.select("review_seq").distinct().count()
    flags = ["verified", "short_text", "duplicate_text", "repeat_reviewer", "burst_day"]
    assert rows.where(" OR ".join(f"{c} IS NULL" for c in [*flags, "badge"])).isEmpty()
    per = {r[0]: (r[1], r[2]) for r in rows.groupBy("parent_asin").agg(F.count("*"), F.count_if("verified")).collect()}
    assert per == {r[0]: (r[1], r[2]) for r in jobs.product_review_features(spark, d).select(
        "parent_asin", "review_count", "verified_purchases").collect()}
    users = Counter((r[0], r[1]) for r in rows.select("parent_asin", "user_id").collect())
    assert all(r["repeat_reviewer"] == (r["user_id"] is not None and users[r["parent_asin"], r["user_id"]] > 1) for r in rows.collect())


def near(a, b):
    if a.startswith(b + " ") or b.startswith(a + " "):
        return True
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_alias_candidates_equal_all_pairs(spark):
    # Made-up store names.
    stores = (["Luma"] * 3 + ["Luma Paris", "Luma  Paris", "Lumas", "Verdé Lab", "Verde Lab", "Verdé Labs", "Abcd", "Abce", "Solen", "Sole",
                             "Solem", "Solem", "", "Nordic", "Nordci", "Orla Care Shop", "Orla Care", "Orla"])
    linked = [("Orla Care", "Orla"), ("Solem", "Solen")]
    got = brand_alias_candidates(spark.createDataFrame([(s,) for s in stores], "product_store string"),
                                 spark.createDataFrame(linked, "alias string, canonical string")).collect()
    n = Counter(s for s in stores if s)
    want = set()
    for a, b in itertools.combinations(n, 2):
        if near(a, b) and (a, b) not in linked and (b, a) not in linked:
            first, second = sorted((a, b), key=lambda s: (-n[s], len(s), s.encode()))
            want.add((second, first, n[second], n[first]))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_delivered_files_score_like_their_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = jobs.score_delivered_files(spark, d)
    assert got.where("NOT (0 <= reliability_score AND reliability_score <= confidence_score AND confidence_score <= 5)").isEmpty()
    reviews, records = jobs.ingest_review_json(spark, d), jobs.ingest_meta_json(spark, d)
    keys = reviews.select("parent_asin").join(records.select("parent_asin"), "parent_asin", "left_semi").distinct()
    assert got.count() == got.select("parent_asin").distinct().count() > 0
    assert got.join(keys, "parent_asin", "left_anti").isEmpty()


def test_scores_move_only_with_the_delivery(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    moved = jobs.delivery_score_changes(spark, d)
    old = {r[0]: r[1] for r in jobs.reliability_score(spark, d).select("parent_asin", "confidence_score").collect()}
    for r in moved.collect():
        assert (r["confidence_before"] is None) == (r["review_count"] == r["added_reviews"])
        assert r["confidence_before"] == pytest.approx(old.get(r["parent_asin"]))


def test_brand_confidence_lies_between_zero_and_one(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = jobs.brand_normalized_confidence(spark, d).collect()
    catalogued = jobs.left_join_reviews_meta(spark, d).where("parent_asin IS NOT NULL AND meta_seq IS NOT NULL").count()
    assert sum(r["reviews"] for r in rows) == catalogued
    for r in rows:
        parts = [r[c] for c in ("diversity", "richness", "consistency") if r[c] is not None]
        assert all(0 <= p <= 1 for p in parts)
        assert r["normalized_confidence"] == pytest.approx(sum(parts) / len(parts))
