"""The scoring stage: cleaned reviews to per-product features, flags and scores.

The scored population is every product that has cleaned reviews and a
catalogue record. All global statistics (vote cap, quartiles, rating mean
and spread) are taken over exactly that population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.operators import bundles
from trustlens.operators.features import FEATURE_COLUMNS, finish_features, product_partials, \
    reviewer_partials, review_features
from trustlens.operators.outliers import flag_iqr
from trustlens.operators.scoring import add_confidence_score, add_reliability_score
from trustlens.plans.cleaning import clean_review_rows, first_catalog_records
from trustlens.session import materialize

# Columns of the product feature table, in order.
PRODUCT_FEATURE_COLUMNS = (*FEATURE_COLUMNS, "helpful_votes", "helpful_outlier", "rating_outlier")


def catalog_keys(meta: DataFrame) -> DataFrame:
    """Distinct non-NULL product keys of the catalogue."""
    m = meta if "parent_asin" in meta.columns else meta.withColumn("parent_asin", F.lit(None).cast("string"))
    return m.select("parent_asin").where(F.col("parent_asin").isNotNull()).distinct()


def review_population(reviews: DataFrame, meta: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned review rows of products that have a catalogue record."""
    rows = clean_review_rows(reviews, settings).where(F.col("parent_asin").isNotNull())
    return rows.join(catalog_keys(meta), "parent_asin", "left_semi")


def add_global_flags(products: DataFrame, settings: Settings = DEFAULT,
                     votes: str = "helpful_total", cap_votes: bool = True) -> DataFrame:
    """Cap vote totals at their quantile, then flag IQR vote and z-score rating outliers.

    The vote cap and the rating mean and spread come from one pass over the
    product table; the quartiles of the capped votes need the cap, so they
    take a second pass.
    """
    v = F.coalesce(F.col(votes).cast("double"), F.lit(0.0))
    stats = products.select(F.struct(
        F.percentile(v, settings.helpful_cap_quantile).alias("cap"),
        F.avg("avg_rating").alias("m"),
        F.stddev_pop("avg_rating").alias("s"),
    ).alias("v")).scalar()
    products = products.withColumn("helpful_votes", F.least(v, stats["cap"]) if cap_votes else v)
    products = flag_iqr(products, "helpful_votes", "helpful_outlier", settings.iqr_multiplier)
    z = F.try_divide(F.abs(F.col("avg_rating") - stats["m"]), stats["s"])
    return products.withColumn("rating_outlier", F.coalesce(z > F.lit(settings.zscore_threshold), F.lit(False)))


def features_from_rows(rows: DataFrame, keys: DataFrame | None, settings: Settings = DEFAULT) -> DataFrame:
    """Feature table of cleaned review rows, limited to products in ``keys``."""
    feats = review_features(rows, settings)
    if keys is not None:
        feats = feats.join(keys, "parent_asin", "inner")
    return add_global_flags(materialize(feats), settings).select(*PRODUCT_FEATURE_COLUMNS)


def product_review_features(reviews: DataFrame, meta: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All per-product reliability features, one row per scored product.

    Products are aggregated before they meet the catalogue, so the join is
    between two per-product tables.
    """
    rows = clean_review_rows(reviews, settings)
    return features_from_rows(rows, catalog_keys(meta), settings)


def score_products(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add confidence, then reliability."""
    return add_reliability_score(add_confidence_score(features, settings), settings)


def scored_products(reviews: DataFrame, meta: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Feature table plus both scores."""
    return score_products(product_review_features(reviews, meta, settings), settings)


def scored_with_catalog(reviews: DataFrame, meta: DataFrame, aliases: DataFrame | None = None,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Scored products with the display title and normalised store of their first record."""
    from trustlens.plans.cleaning import clean_catalog_records

    catalog = clean_catalog_records(meta, aliases, settings).select(
        "parent_asin", "product_title", "product_store", "product_price", "price_unavailable",
        "total_ratings",
    )
    return scored_products(reviews, meta, settings).join(catalog, "parent_asin", "inner")


def score_cleaned_products(cleaned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Score a cleaned product (bundle) table.

    Bundles are exploded back to review rows and aggregated like any review
    table; their helpful-vote total is already capped, so it is used as is.
    Catalogue fields of the bundle are carried through.
    """
    rows = bundles.explode_review_lists(
        cleaned.select("parent_asin", "user_id", "user_rating", "date_reviewed", "verified_purchases"),
        columns=("user_id", "user_rating", "date_reviewed", "verified_purchases"),
    ).withColumnRenamed("pos", "review_seq").withColumn("helpful_votes", F.lit(0.0))
    merged = finish_features(product_partials(reviewer_partials(rows, settings)), settings)
    carried = [c for c in ("product_title", "product_store", "product_price", "price_unavailable",
                           "total_ratings") if c in cleaned.columns]
    feats = merged.select(*FEATURE_COLUMNS).join(
        cleaned.select("parent_asin", F.col("helpful_votes").cast("double").alias("helpful_votes"),
                       *carried),
        "parent_asin", "inner")
    feats = add_global_flags(materialize(feats), settings, votes="helpful_votes", cap_votes=False)
    return score_products(feats, settings).select(
        "parent_asin", *carried, *PRODUCT_FEATURE_COLUMNS[1:], "confidence_score", "reliability_score")


__all__ = [
    "PRODUCT_FEATURE_COLUMNS", "add_global_flags", "catalog_keys", "features_from_rows",
    "first_catalog_records", "product_review_features", "review_population", "score_cleaned_products",
    "score_products", "scored_products", "scored_with_catalog",
]
