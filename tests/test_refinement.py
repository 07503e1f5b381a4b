"""Product refinement chain, merge preparation and helper-column removal on built rows."""

import pytest

from tests.builders import WORKED_META, WORKED_REVIEWS, meta, reviews
from trustlens.operators.cleaning import drop_intermediates
from trustlens.operators.refinement import refine_products
from trustlens.plans.cleaning import prepare_for_merge


def test_refine_products_runs_each_step_present(spark):
    # Made-up product rows covering clipping, missing ratings and rounding ties.
    df = spark.createDataFrame(
        [("A", " loreal paris ", 6, 12, 4.0, 10.0, "9.5", 0.0005, 12.3455),
         ("B", None, 0, 0, None, 1.0, None, 0.0015, 1.0),
         ("C", "acme", 3, 1, 5.0, 100.0, "$3", 0.5, 0.25)],
        "parent_asin string, product_store string, verified_purchases long, review_count long, "
        "avg_rating double, helpful_votes double, product_price string, recent_review_ratio double, "
        "review_velocity double")
    rows = {r.parent_asin: r for r in refine_products(df).collect()}
    assert rows["A"].product_store == "L'Oreal" and rows["B"].product_store == "Unknown Brand"
    assert rows["A"].verified_ratio == 0.5 and rows["B"].verified_ratio == 0.0 and rows["C"].verified_ratio == 1.0
    assert rows["B"].confidence_score is None
    assert rows["C"].confidence_score == pytest.approx(min(5.0, 0.6931471805599453 * 5.0))
    assert [rows[k].low_volume_flag for k in "ABC"] == [False, True, True]
    assert [rows[k].price_unavailable for k in "ABC"] == [False, True, True]
    assert rows["A"].recent_review_ratio == 0.0 and rows["B"].recent_review_ratio == 0.002
    assert max(r.helpful_votes for r in rows.values()) <= 100.0


def test_prepare_for_merge_sides(spark):
    r, m = prepare_for_merge(reviews(spark, WORKED_REVIEWS), meta(spark, WORKED_META))
    assert sorted(x.parent_asin for x in r.collect()) == ["A", "B", "C", "Z"]
    a = {x.parent_asin: x for x in m.collect()}["A"]
    assert a.product_title == "Shampoo" and a.total_ratings == 109 and a.product_price == 9.5


def test_drop_intermediates(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a long, x_array long, user_rating long, parsed_dates long")
    assert drop_intermediates(df).columns == ["a"]


def test_scale_settings_grow_with_input():
    from trustlens.session import scale_settings

    small, big = scale_settings(1 << 20), scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 10_240
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
