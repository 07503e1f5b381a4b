"""Plan shape: no Python in the scoring path, pruned scans, map-side limits and aggregation."""

import os

from trustlens.plans.scoring import scored_products
from trustlens.plans.cleaning import clean_review_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_scoring_plan_is_jvm_only(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    df = scored_products(spark.read.parquet(f"{d}/reviews.parquet"), spark.read.parquet(f"{d}/product_meta.parquet"))
    plan = _formatted(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "collect_list", "FlatMapGroupsInPandas"):
        assert marker not in plan
    from trustlens.operators.features import review_features

    upstream = _formatted(review_features(clean_review_rows(spark.read.parquet(f"{d}/reviews.parquet"))))
    assert "WindowGroupLimit" in upstream
    for marker in ("BatchEvalPython", "ArrowEvalPython", "collect_list"):
        assert marker not in upstream


def test_dedup_limits_before_shuffle_and_prunes_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = clean_review_rows(spark.read.parquet(f"{d}/reviews.parquet")).select("review_seq", "parent_asin")
    plan = _formatted(rows)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    read = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert read and all("title" not in line and "asin:" not in line.replace("parent_asin", "") for line in read)


def test_feature_aggregation_is_partial(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from trustlens.operators.features import review_features

    rows = clean_review_rows(spark.read.parquet(f"{d}/reviews.parquet"))
    plan = _formatted(review_features(rows))
    assert plan.count("HashAggregate") >= 4 or "ObjectHashAggregate" in plan
    assert "partial_" in plan


def test_drilldown_moves_no_cleaned_text(spark):
    from trustlens.operators.signals import review_drilldown

    reviews = spark.createDataFrame([("a",)], "text string")
    population = spark.createDataFrame([(1, "p", "u", 5.0, None, "a", True)], "review_seq long, parent_asin string, user_id string, user_rating double, "
                                           "date_reviewed timestamp, review_text string, verified_purchases boolean")
    scored = spark.createDataFrame([("p", 1.0, 1, 1.0)], "parent_asin string, confidence_score double, review_count long, reliability_score double")
    bursts = spark.createDataFrame([("p", None)], "parent_asin string, day date")
    parts = _formatted(review_drilldown(population, reviews, scored, bursts)).split("\n\n")
    moved = [part for part in parts if ") Exchange" in part and "Input" in part]
    assert any("review_text#" in part for part in moved) and not any(" _text#" in part or "[_text#" in part for part in moved)
