"""Confidence and reliability scores: single projections over the product table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings

# Columns the confidence score cannot do without.
REQUIRED_FOR_CONFIDENCE = (
    "avg_rating", "review_count", "rating_outlier", "helpful_outlier", "unique_users",
    "verified_ratio", "review_age_days",
)


def _num(df: DataFrame, name: str) -> Column:
    """A numeric input that defaults to 0 when absent or NULL."""
    if name not in df.columns:
        return F.lit(0.0)
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c).cast("boolean"), F.lit(False))


def _bonus(cond: Column, value: float) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(value)).otherwise(F.lit(0.0))


def confidence_expr(df: DataFrame, settings: Settings = DEFAULT) -> Column:
    missing = [c for c in REQUIRED_FOR_CONFIDENCE if c not in df.columns]
    if missing:
        raise ValueError(f"confidence score needs columns: {', '.join(missing)}")
    s = settings
    total = (
        _num(df, "avg_rating")
        + F.lit(s.helpful_bonus_weight) * F.log1p(_num(df, "helpful_votes"))
        + F.lit(s.verified_bonus_weight) * F.log1p(_num(df, "verified_purchases"))
        + _bonus(F.col("unique_users") > s.diversity_min_users, s.diversity_reward)
        + _bonus(F.col("verified_ratio") > s.verified_ratio_min, s.verified_reward)
        + _bonus(F.col("review_age_days") > s.longevity_min_days, s.longevity_reward)
        - _bonus(F.col("review_count") < s.low_volume_reviews, s.low_volume_penalty)
        - F.lit(s.repeat_penalty_weight) * _num(df, "repeat_reviewer_ratio")
        - _bonus((_num(df, "recent_review_ratio") > s.burst_recent_ratio)
                 & (F.col("review_velocity") > s.burst_velocity)
                 if "review_velocity" in df.columns else F.lit(False), s.burst_penalty)
        - _bonus(_flag("rating_outlier"), s.outlier_penalty)
        - _bonus(_flag("helpful_outlier"), s.outlier_penalty)
    )
    return F.least(F.greatest(total, F.lit(s.score_min)), F.lit(s.score_max))


def add_confidence_score(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Additive score: rating plus vote, verification, diversity and age terms,
    minus volume, repeat, burst and outlier penalties, clipped to [0, 5]."""
    return df.withColumn("confidence_score", confidence_expr(df, settings))


def add_reliability_score(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Gated score: a single review earns a quarter of confidence; outliers or
    too few reviewers earn 0; otherwise confidence scaled down by repeats."""
    s = settings
    if "confidence_score" not in df.columns:
        return df.withColumn("reliability_score", F.lit(0.0))
    conf = F.col("confidence_score")
    value = conf
    if "repeat_reviewer_ratio" in df.columns:
        rr = F.coalesce(F.col("repeat_reviewer_ratio"), F.lit(0.0))
        value = conf * (F.lit(1.0) - F.least(F.greatest(rr, F.lit(0.0)), F.lit(1.0)))
    gate = F.lit(False)
    if "helpful_outlier" in df.columns:
        gate = gate | _flag("helpful_outlier")
    if "rating_outlier" in df.columns:
        gate = gate | _flag("rating_outlier")
    if "unique_users" in df.columns:
        gate = gate | F.coalesce(F.col("unique_users") < s.min_unique_users, F.lit(False))
    value = F.when(gate, F.lit(0.0)).otherwise(value)
    if "review_count" in df.columns:
        value = F.when(F.col("review_count") == 1, F.lit(s.single_review_factor) * conf).otherwise(value)
    clipped = F.least(F.greatest(value, F.lit(s.score_min)), F.lit(s.score_max))
    return df.withColumn("reliability_score", clipped)
