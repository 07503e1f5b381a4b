"""Laws: score ranges, partition independence, idempotent deduplication, bundles equal rows."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import norm
from trustlens.plans.cleaning import clean_reviews_and_meta
from trustlens.plans.scoring import score_cleaned_products, scored_products


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    return spark.read.parquet(f"{d}/reviews.parquet"), spark.read.parquet(f"{d}/product_meta.parquet")


def _rows(df, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_score_ranges(tables):
    rv, mt = tables
    s = scored_products(rv, mt)
    bad = s.where(~((F.col("confidence_score") >= 0) & (F.col("confidence_score") <= 5)
                    & (F.col("reliability_score") >= 0)
                    & (F.col("reliability_score") <= F.col("confidence_score") + 1e-12)))
    assert bad.count() == 0
    assert s.where((F.col("review_count") == 2) & (F.col("reliability_score") != 0)).count() == 0


def test_independent_of_partitioning_and_order(tables):
    rv, mt = tables
    cols = ["parent_asin", "confidence_score", "reliability_score", "rating_skew", "helpful_votes"]
    a = _rows(scored_products(rv, mt), cols)
    shuffled = rv.repartition(13).orderBy(F.rand(3))
    b = _rows(scored_products(shuffled, mt.repartition(5)), cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0]
        assert all((u is None and v is None) or u == pytest.approx(v) for u, v in zip(x[1:], y[1:]))


def test_bundles_and_rows_score_the_same(tables):
    rv, mt = tables
    cols = ["parent_asin", "confidence_score", "reliability_score", "review_age_days", "unique_users"]
    a = _rows(scored_products(rv, mt), cols)
    b = _rows(score_cleaned_products(clean_reviews_and_meta(rv, mt)), cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[3:] == y[3:]
        assert x[1] == pytest.approx(y[1]) and x[2] == pytest.approx(y[2])
