"""Product-table refinement steps and per-review product statistics.

The refinement steps each run only when their input columns exist, so the
same chain serves product tables at different stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.functions.numbers import clip, nan_to_null, round_half_even
from trustlens.operators import cleaning
from trustlens.operators.outliers import cap_at_quantile


def product_counts(reviews: DataFrame) -> DataFrame:
    """Per non-NULL product: review_count, verified count and mean usable rating."""
    r = nan_to_null("user_rating")
    return reviews.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.coalesce(F.col("verified_purchases"), F.lit(False))).alias("verified_purchases"),
        F.avg(r).alias("avg_rating"),
    )


def clipped_verified_ratio(df: DataFrame) -> DataFrame:
    """Verified count / review_count clipped to [0, 1]; 0 when undefined."""
    if not {"verified_purchases", "review_count"} <= set(df.columns):
        return df
    ratio = F.try_divide(F.col("verified_purchases").cast("double"), F.col("review_count"))
    return df.withColumn("verified_ratio", F.coalesce(clip(ratio, 0.0, 1.0), F.lit(0.0)))


def baseline_confidence(df: DataFrame, settings: Settings = DEFAULT, out: str = "baseline_confidence") -> DataFrame:
    """``ln(1 + review_count) * avg_rating`` clipped to [0, 5]; NULL rating stays NULL."""
    if not {"review_count", "avg_rating"} <= set(df.columns):
        return df
    v = F.log1p(F.col("review_count")) * F.col("avg_rating")
    return df.withColumn(out, clip(v, settings.score_min, settings.score_max))


def low_volume_flag(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``review_count < 5``, never NULL."""
    if "review_count" not in df.columns:
        return df
    return df.withColumn(
        "low_volume_flag",
        F.coalesce(F.col("review_count") < settings.low_volume_reviews, F.lit(False)))


def round_ratios(df: DataFrame, columns=("recent_review_ratio", "review_velocity"), places: int = 3) -> DataFrame:
    """Round ratio columns to ``places`` decimals, ties to even."""
    present = {c: round_half_even(c, places) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def refine_products(df: DataFrame, settings: Settings = DEFAULT, aliases: DataFrame | None = None) -> DataFrame:
    """Brand normalisation, clipped verified ratio, vote cap, baseline
    confidence, price flag, low-volume flag and rounding, each only where
    its columns exist."""
    df = cleaning.normalize_brand(df, aliases, settings)
    df = clipped_verified_ratio(df)
    if "helpful_votes" in df.columns:
        df = cap_at_quantile(df, "helpful_votes", settings.helpful_cap_quantile)
    df = baseline_confidence(df, settings, out="confidence_score")
    df = cleaning.price_flag(df)
    df = low_volume_flag(df, settings)
    return round_ratios(df)


def attach_product_stats(reviews: DataFrame) -> DataFrame:
    """Every review row with its product's review count and mean usable rating.

    Computed as a per-product aggregate joined back on the key rather than
    as a window over the product: partial aggregation and the adaptive
    skew join split a product that holds a large share of the rows, where a
    window would put all of them in one task. NULL keys get NULLs.
    """
    stats = product_counts(reviews).select("parent_asin", "review_count", "avg_rating")
    return reviews.join(stats, "parent_asin", "left")
