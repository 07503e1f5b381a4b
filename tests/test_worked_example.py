"""The worked example: expected values follow from the scoring formulas by hand."""

from datetime import datetime, timezone

import pytest

from tests.builders import WORKED_META, WORKED_REVIEWS, meta, reviews
from trustlens.config import Settings
from trustlens.plans.cleaning import clean_reviews_and_meta
from trustlens.plans.scoring import score_cleaned_products, scored_products

AS_OF = Settings(as_of=datetime(2024, 1, 1, tzinfo=timezone.utc))

EXPECTED = {
    "A": dict(review_count=5, helpful_votes=3.96, verified_ratio=0.8, avg_rating=4.0, rating_std=1.549193,
              rating_skew=-1.924501, rating_kurtosis=3.666667, review_age_days=730, recent_review_ratio=0.6,
              review_velocity=0.205479, unique_users=4, repeat_reviewer_ratio=0.25,
              confidence_score=4.982028, reliability_score=3.736521),
    "B": dict(review_count=1, helpful_votes=0.0, verified_ratio=1.0, avg_rating=4.0, rating_std=0.0,
              rating_skew=0.0, rating_kurtosis=0.0, review_age_days=30, recent_review_ratio=1.0,
              review_velocity=1.0, unique_users=1, repeat_reviewer_ratio=0.0,
              confidence_score=3.638629, reliability_score=0.909657),
    "C": dict(review_count=2, helpful_votes=2.0, verified_ratio=0.0, avg_rating=3.0, rating_std=2.0,
              rating_skew=0.0, rating_kurtosis=-2.0, review_age_days=0, recent_review_ratio=1.0,
              review_velocity=None, unique_users=2, repeat_reviewer_ratio=0.0,
              confidence_score=2.109861, reliability_score=0.0),
}


def _check(rows):
    assert sorted(rows) == ["A", "B", "C"]
    for key, exp in EXPECTED.items():
        for col, v in exp.items():
            got = rows[key][col]
            if v is None:
                assert got is None, (key, col)
            else:
                assert got == pytest.approx(v, abs=1e-6), (key, col, got)


def test_scores_from_rows(spark):
    df = scored_products(reviews(spark, WORKED_REVIEWS), meta(spark, WORKED_META), AS_OF)
    _check({r["parent_asin"]: r.asDict() for r in df.collect()})


def test_scores_from_bundles_equal_rows(spark):
    cleaned = clean_reviews_and_meta(reviews(spark, WORKED_REVIEWS), meta(spark, WORKED_META), AS_OF)
    df = score_cleaned_products(cleaned, AS_OF)
    _check({r["parent_asin"]: r.asDict() for r in df.collect()})


def test_cleaned_products(spark):
    cleaned = clean_reviews_and_meta(reviews(spark, WORKED_REVIEWS), meta(spark, WORKED_META), AS_OF)
    rows = {r["parent_asin"]: r for r in cleaned.collect()}
    assert rows["A"]["product_title"] == "Shampoo"
    assert rows["B"]["product_title"] == "Unknown Product"
    assert rows["A"]["product_store"] == "L'Oreal"
    assert rows["B"]["product_store"] == "Unknown Brand"
    assert rows["C"]["product_store"] == "Loreal"
    assert [rows[k]["product_price"] for k in "ABC"] == [9.5, 0.0, 0.0]
    assert [rows[k]["price_unavailable"] for k in "ABC"] == [False, True, True]
    assert [rows[k]["total_ratings"] for k in "ABC"] == [10, 0, 2]
    assert rows["A"]["review_text"] == ["Great", "ok", "", "Bad", "Again"]
    assert rows["A"]["helpful_votes"] == pytest.approx(3.96)
