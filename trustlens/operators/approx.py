"""Approximate aggregates for review tables too large for exact distinct counts or quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_unique_reviewers(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per product, a HyperLogLog++ estimate of distinct non-NULL reviewers.

    Each group keeps a fixed-size sketch (about 4 KB at 2% relative error),
    merged on the map side, so memory does not grow with reviews.
    """
    return reviews.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("est_users"))


def approx_helpful_vote_cap(reviews: DataFrame, q: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Exact product count and an approximate ``q`` quantile of per-product vote totals.

    ``percentile_approx`` keeps a bounded summary (rank error 1/accuracy)
    instead of one entry per distinct total.
    """
    totals = reviews.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.sum(F.coalesce(F.col("helpful_vote"), F.lit(0))).alias("total"))
    return totals.agg(
        F.count(F.lit(1)).alias("products"),
        F.percentile_approx(F.col("total").cast("double"), q, accuracy).cast("double").alias("cap"),
    )


def reviewer_sketches(rows: DataFrame, size_log2: int = 13) -> DataFrame:
    """Reviews, and a mergeable sketch of their reviewers, per ``product_store`` and month.

    A sketch takes at most ``2 ** size_log2`` bytes; estimates from any number of
    merged ones err by about 1.2% at 13.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400_000).cast("int")), "month")
    return rows.groupBy("product_store", month.alias("month")).agg(
        F.count("*").alias("reviews"), F.hll_sketch_agg("user_id", size_log2).alias("sketch"))


def reviewers_in(sketches: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct reviewers of the chosen ``sketches`` (any months and brands), in total or by columns."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))


def brand_reviewer_reach(sketches: DataFrame) -> DataFrame:
    """Estimated reviewers of every brand in each month, the twelve months up to it, and all months up to it."""
    brand = Window.partitionBy("product_store").orderBy(F.year("month") * 12 + F.month("month"))
    frames = {"month_users": brand.rangeBetween(0, 0), "year_users": brand.rangeBetween(-11, 0),
              "total_users": brand.rangeBetween(Window.unboundedPreceding, 0)}
    return sketches.select("product_store", "month", "reviews", *[
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(frame)).alias(name) for name, frame in frames.items()])
