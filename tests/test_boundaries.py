"""Both sides of every threshold: titles, moments, outliers, dates and scores."""

from datetime import datetime, timedelta, timezone

import pytest

from tests.builders import meta, reviews
from trustlens.config import Settings
from trustlens.operators.cleaning import clean_product_titles, dedup_reviews, normalize_brand
from trustlens.operators.features import review_features
from trustlens.operators.outliers import flag_iqr, flag_outliers, flag_zscore
from trustlens.operators.scoring import add_confidence_score, add_reliability_score
from trustlens.plans.cleaning import clean_review_rows

AS_OF = Settings(as_of=datetime(2024, 1, 1, tzinfo=timezone.utc))


def test_title_lengths(spark):
    t50, t51 = "x" * 50, "y" * 51
    rows = [(1, "P", t50, None, None, None), (2, "P", t51, None, None, None), (3, "P", "   ", None, None, None),
            (4, "P", "\t Tab ", None, None, None), (5, "P", None, None, None, None)]
    df = clean_product_titles(meta(spark, rows).withColumnRenamed("title", "product_title"))
    got = [r[0] for r in df.orderBy("meta_seq").select("product_title").collect()]
    assert got == [t50, "y" * 47 + "...", "", "Tab", "Unknown Product"]


def test_dedup_outer_space_and_null_text(spark):
    rows = [(1, "P", "u", 5.0, "Great", None, 0, True), (2, "P", "u", 5.0, " Great ", None, 0, True),
            (3, "P", "u", 5.0, None, None, 0, True), (4, "Q", "u", 5.0, "", None, 0, True),
            (5, "Q", None, 5.0, "x", None, 0, True), (6, "Q", None, 5.0, "x", None, 0, True)]
    kept = clean_review_rows(reviews(spark, rows))
    assert sorted(r[0] for r in kept.select("review_seq").collect()) == [1, 2, 3, 5]
    from trustlens.operators.cleaning import REVIEW_FILL, fill_missing
    from trustlens.sources.tables import rename_reviews

    once = dedup_reviews(fill_missing(rename_reviews(reviews(spark, rows)), REVIEW_FILL))
    twice = dedup_reviews(once)
    assert sorted(r[0] for r in twice.select("review_seq").collect()) == [1, 2, 3, 5]


def _features(spark, ratings, dates=None):
    dates = dates or ["2023-12-01"] * len(ratings)
    rows = [(i + 1, "P", f"u{i}", r, f"t{i}", d, 0, True) for i, (r, d) in enumerate(zip(ratings, dates))]
    rv = clean_review_rows(reviews(spark, rows), AS_OF)
    return review_features(rv, AS_OF).collect()[0].asDict()


@pytest.mark.parametrize("ratings,skew,kurt", [
    ([5.0], 0.0, 0.0),
    ([5.0, 1.0], 0.0, -2.0),
    ([5.0, 1.0, 3.0], 0.0, -1.5),
    ([4.0, 4.0, 4.0, 4.0], 0.0, 0.0),
    ([5.0, None, 1.0], None, None),
])
def test_moment_guards(spark, ratings, skew, kurt):
    f = _features(spark, ratings)
    assert f["rating_skew"] == (pytest.approx(skew) if skew is not None else None)
    assert f["rating_kurtosis"] == (pytest.approx(kurt) if kurt is not None else None)


def test_four_ratings_match_scipy_formula(spark):
    import numpy as np

    x = np.array([5.0, 4.0, 1.0, 5.0])
    n = len(x)
    m = x.mean()
    m2, m3, m4 = ((x - m) ** 2).mean(), ((x - m) ** 3).mean(), ((x - m) ** 4).mean()
    g1, g2 = m3 / m2 ** 1.5, m4 / m2 ** 2 - 3
    f = _features(spark, [float(v) for v in x])
    assert f["rating_skew"] == pytest.approx(g1 * np.sqrt(n * (n - 1)) / (n - 2))
    assert f["rating_kurtosis"] == pytest.approx(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    assert f["rating_std"] == pytest.approx(x.std())


def test_all_ratings_missing(spark):
    f = _features(spark, [None, None])
    assert f["avg_rating"] is None and f["rating_std"] is None and f["rating_skew"] is None


def _days_before_as_of(days):
    return (datetime(2024, 1, 1) - timedelta(days=days)).isoformat()


def test_recency_edges(spark):
    d = _days_before_as_of
    f = _features(spark, [5.0, 5.0, 5.0], [d(90), d(366), (datetime(2025, 1, 1)).isoformat()])
    assert f["review_age_days"] == 366
    assert f["recent_review_ratio"] == pytest.approx(2 / 3)
    f = _features(spark, [5.0], [d(0)])
    assert f["review_age_days"] == 0 and f["review_velocity"] is None


def test_outlier_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    iqr = [r[0] for r in flag_iqr(df, "x", "o").orderBy("x").select("o").collect()]
    assert iqr == [False, False, False, False, True]
    fence = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 7.0]], "x double")
    # q1 = 1.25, q3 = 3.75, upper fence 7.5: 7 is inside.
    assert not any(r[0] for r in flag_iqr(fence, "x", "o").select("o").collect())
    flat = spark.createDataFrame([(2.0,), (2.0,), (None,)], "x double")
    assert [r[0] for r in flag_zscore(flat, "x", "o").select("o").collect()] == [False] * 3
    assert [r[0] for r in flag_outliers(flat, "x", "o", method="other").select("o").collect()] == [False] * 3


def _score(spark, **cols):
    base = dict(avg_rating=4.0, helpful_votes=0.0, verified_purchases=0, unique_users=5, verified_ratio=0.5,
                review_age_days=100, review_count=6, repeat_reviewer_ratio=0.0, recent_review_ratio=0.0,
                review_velocity=1.0, rating_outlier=False, helpful_outlier=False)
    base.update(cols)
    df = spark.createDataFrame([tuple(base.values())], list(base.keys()))
    return add_reliability_score(add_confidence_score(df, AS_OF), AS_OF).collect()[0]


@pytest.mark.parametrize("cols,delta", [
    (dict(unique_users=10), 0.0), (dict(unique_users=11), 0.5),
    (dict(verified_ratio=0.7), 0.0), (dict(verified_ratio=0.71), 0.5),
    (dict(review_age_days=365), 0.0), (dict(review_age_days=366), 0.5),
    (dict(review_count=5), 0.0), (dict(review_count=4), -1.0),
    (dict(recent_review_ratio=0.8, review_velocity=11.0), 0.0),
    (dict(recent_review_ratio=0.81, review_velocity=10.0), 0.0),
    (dict(recent_review_ratio=0.81, review_velocity=10.1), -0.5),
])
def test_confidence_thresholds(spark, cols, delta):
    assert _score(spark, **cols)["confidence_score"] == pytest.approx(4.0 + delta)


@pytest.mark.parametrize("cols,expected", [
    (dict(unique_users=2), 0.0),
    (dict(unique_users=3), 4.0),
    (dict(review_count=1, unique_users=1, rating_outlier=True), 1.0),
    (dict(helpful_outlier=True), 0.0),
    (dict(repeat_reviewer_ratio=0.25), 4.0 * 0.75 - 0.0),
])
def test_reliability_gates(spark, cols, expected):
    r = _score(spark, **cols)
    conf = r["confidence_score"]
    if "repeat_reviewer_ratio" in cols:
        expected = conf * 0.75
    if cols.get("review_count") == 1:
        expected = conf * 0.25
    assert r["reliability_score"] == pytest.approx(expected)
    assert 0 <= r["reliability_score"] <= conf <= 5


def test_brand_aliases_table_and_builtin(spark):
    rows = [(1, "P", "t", " loreal paris ", None, None), (2, "Q", "t", "LOREAL", None, None),
            (3, "R", "t", "fabo OFFICIAL store", None, None), (4, "S", "t", None, None, None)]
    aliases = spark.createDataFrame([("Fabo Official Store", "Fabo")], "alias string, canonical string")
    df = normalize_brand(meta(spark, rows).withColumnRenamed("store", "product_store"), aliases)
    got = [r[0] for r in df.orderBy("meta_seq").select("product_store").collect()]
    assert got == ["L'Oreal", "Loreal", "Fabo", "Unknown Brand"]
