"""Per-product reliability features computed from cleaned review rows.

All features come from one two-level aggregation:

1. ``groupBy(parent_asin, user_id)`` builds additive partials (counts, power
   sums of ratings, first date, recent count, vote sum). A product with a
   large share of all reviews is spread over its reviewers here, and Spark
   combines partials on the map side before the shuffle.
2. ``groupBy(parent_asin)`` merges the partials and counts reviewers, which
   gives distinct-reviewer and repeat-reviewer figures without a separate
   distinct aggregation.

Rating moments use power sums of ``rating - 3`` (the middle of the star
scale). For whole and half star ratings those sums are exact in double
precision, so the moments equal the textbook two-pass values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.functions.numbers import nan_to_null

_SHIFT = 3.0
_DAY_MICROS = 86_400_000_000


def as_of_micros(settings: Settings) -> int:
    ts = settings.as_of
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def as_of_column(settings: Settings) -> Column:
    return F.timestamp_micros(F.lit(as_of_micros(settings)))


def recent_cutoff(settings: Settings) -> Column:
    """Reviews dated at or after this instant are recent."""
    return F.timestamp_micros(F.lit(as_of_micros(settings) - settings.recent_days * _DAY_MICROS))


def reviewer_partials(rows: DataFrame, settings: Settings = DEFAULT, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Level 1: additive partials per (product, reviewer) and the columns ``also_by``."""
    r = nan_to_null("user_rating")
    d = r - F.lit(_SHIFT)
    verified = F.coalesce(F.col("verified_purchases").cast("boolean"), F.lit(False))
    return rows.groupBy("parent_asin", "user_id", *also_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(verified).alias("verified"),
        F.count(r).alias("rated"),
        F.sum(d).alias("s1"),
        F.sum(d * d).alias("s2"),
        F.sum(d * d * d).alias("s3"),
        F.sum(d * d * d * d).alias("s4"),
        F.min(r).alias("rmin"),
        F.max(r).alias("rmax"),
        F.min("review_seq").alias("first_seq"),
        F.min_by(r, F.col("review_seq")).alias("first_rating"),
        F.sum(F.coalesce(F.col("helpful_votes").cast("double"), F.lit(0.0))).alias("helpful_total"),
        F.min("date_reviewed").alias("first_date"),
        F.count_if(F.col("date_reviewed") >= recent_cutoff(settings)).alias("recent"),
    )


def product_partials(user_level: DataFrame) -> DataFrame:
    """Level 2: merge reviewer partials into one row per product."""
    return user_level.groupBy("parent_asin").agg(
        F.sum("n").alias("review_count"),
        F.sum("verified").alias("verified_purchases"),
        F.sum("rated").alias("rated"),
        F.sum("s1").alias("s1"),
        F.sum("s2").alias("s2"),
        F.sum("s3").alias("s3"),
        F.sum("s4").alias("s4"),
        F.min("rmin").alias("rmin"),
        F.max("rmax").alias("rmax"),
        F.min_by("first_rating", F.col("first_seq")).alias("first_rating"),
        F.sum("helpful_total").alias("helpful_total"),
        F.min("first_date").alias("first_date"),
        F.sum("recent").alias("recent"),
        F.count(F.lit(1)).alias("unique_users"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("n") > 1)).alias("repeaters"),
    )


def _moment_columns(settings: Settings) -> dict[str, Column]:
    n = F.col("review_count").cast("double")
    k = F.col("rated").cast("double")
    mu = F.col("s1") / k
    e2, e3, e4 = F.col("s2") / k, F.col("s3") / k, F.col("s4") / k
    m2 = e2 - mu * mu
    m3 = e3 - F.lit(3.0) * mu * e2 + F.lit(2.0) * mu * mu * mu
    m4 = e4 - F.lit(4.0) * mu * e3 + F.lit(6.0) * mu * mu * e2 - F.lit(3.0) * mu * mu * mu * mu
    first = F.col("first_rating")
    tol = F.lit(settings.constant_atol) + F.lit(settings.constant_rtol) * F.abs(first)
    constant = ((F.col("rmax") - first) <= tol) & ((first - F.col("rmin")) <= tol)
    g1 = m3 / F.pow(m2, 1.5)
    g2 = m4 / (m2 * m2) - F.lit(3.0)
    skew = F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2)).otherwise(g1)
    kurt = F.when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))).otherwise(g2)
    has_null = F.col("rated") < F.col("review_count")
    single = F.col("review_count") <= 1

    def guarded(v):
        return (F.when(single, F.lit(0.0))
                .when(has_null, F.lit(None).cast("double"))
                .when(constant, F.lit(0.0))
                .otherwise(v))

    return {
        "avg_rating": F.when(F.col("rated") > 0, F.lit(_SHIFT) + mu),
        "rating_std": (F.when(single, F.lit(0.0))
                       .when(F.col("rated") == 0, F.lit(None).cast("double"))
                       .when(F.col("rmax") == F.col("rmin"), F.lit(0.0))
                       .otherwise(F.sqrt(F.greatest(m2, F.lit(0.0))))),
        "rating_skew": guarded(skew),
        "rating_kurtosis": guarded(kurt),
    }


def finish_features(products: DataFrame, settings: Settings = DEFAULT, as_of: Column | None = None) -> DataFrame:
    """Turn merged partials into the named per-product features.

    ``as_of`` (microseconds) replaces that of ``settings`` where rows have their own.
    """
    now = F.lit(as_of_micros(settings)) if as_of is None else as_of
    age = F.floor((now - F.unix_micros("first_date")) / F.lit(float(_DAY_MICROS))).cast("long")
    out = products.withColumns(_moment_columns(settings)).withColumns({
        "verified_ratio": F.col("verified_purchases") / F.col("review_count"),
        "review_age_days": age,
        "recent_review_ratio": F.col("recent") / F.col("review_count"),
        "user_products_reviewed": F.col("unique_users"),
        "repeat_reviewer_ratio": F.col("repeaters") / F.col("unique_users"),
    })
    return out.withColumn(
        "review_velocity",
        F.when(F.col("review_age_days") > 0,
               F.col("review_count") / (F.col("review_age_days") / F.lit(settings.velocity_days))),
    )


FEATURE_COLUMNS = (
    "parent_asin", "review_count", "verified_purchases", "verified_ratio", "avg_rating", "rating_std",
    "rating_skew", "rating_kurtosis", "review_age_days", "recent_review_ratio", "review_velocity",
    "unique_users", "user_products_reviewed", "repeat_reviewer_ratio",
)


def review_features(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per-product features of review rows (no global statistics yet).

    Keeps ``helpful_total`` (the uncapped vote sum) for the cap step.
    """
    rows = rows.where(F.col("parent_asin").isNotNull())
    merged = product_partials(reviewer_partials(rows, settings))
    return finish_features(merged, settings).select(*FEATURE_COLUMNS, "helpful_total")
