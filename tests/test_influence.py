"""Scores without a reviewer against scoring everything again."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trustlens import jobs
from trustlens.plans import scoring
from trustlens.sources.tables import load_table


def test_equals_scoring_again_without_the_reviewer(spark, data_root):
    d = f"{data_root}/sf0.001"
    reviews, meta = load_table(spark, d, "reviews"), load_table(spark, d, "product_meta")
    found = {r["user_id"]: r for r in jobs.reviewer_score_influence(spark, d, min_reviews=4).collect()}
    first = {r["parent_asin"]: r for r in scoring.scored_products(reviews, meta).collect()}
    rows = scoring.review_population(reviews, meta).select("user_id", "parent_asin").collect()
    busiest = sorted(found, key=lambda u: (-found[u]["reviews"], u))
    for user in [*busiest[:3], busiest[-1]]:
        again = {r["parent_asin"]: r for r in scoring.scored_products(reviews.where(F.col("user_id").isNull() | (F.col("user_id") != user)), meta).collect()}
        own = [r["parent_asin"] for r in rows if r["user_id"] == user]
        kept = [p for p in set(own) if p in again]
        got = found[user]
        assert (got["reviews"], got["products"], got["lost_products"]) == (len(own), len(set(own)), len(set(own)) - len(kept))
        change = {c: [first[p][c] - again[p][c] for p in kept] for c in ("confidence_score", "reliability_score")}
        if kept:
            assert got["confidence_change"] == pytest.approx(np.mean(change["confidence_score"]), abs=2e-9)
            assert got["reliability_change"] == pytest.approx(np.mean(change["reliability_score"]), abs=2e-9)
            assert got["max_reliability_change"] == pytest.approx(np.abs(change["reliability_score"]).max(), abs=2e-9)
        else:
            assert got["confidence_change"] is None
