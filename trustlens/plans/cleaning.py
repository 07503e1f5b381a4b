"""The cleaning stage: raw review and catalogue tables to cleaned rows and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.operators import bundles, cleaning
from trustlens.operators.outliers import cap_at_quantile
from trustlens.session import materialize
from trustlens.sources.tables import rename_meta, rename_reviews

# Columns of a cleaned review row, in order.
CLEAN_REVIEW_COLUMNS = (
    "review_seq", "parent_asin", "user_id", "user_rating", "review_text", "images_link",
    "date_reviewed", "verified_purchases", "helpful_votes",
)

# Columns of a cleaned product (bundle) row, in order.
CLEAN_PRODUCT_COLUMNS = (
    "parent_asin", "user_id", "user_rating", "review_text", "date_reviewed", "verified_purchases",
    "images_link", "helpful_votes", "product_title", "product_features", "product_images",
    "product_store", "product_price", "total_ratings", "price_unavailable",
)

# Columns of a cleaned catalogue record, in order.
CLEAN_CATALOG_COLUMNS = (
    "parent_asin", "meta_seq", "product_title", "product_store", "product_price",
    "price_unavailable", "image_count", "total_ratings",
)


def _renamed_reviews(df: DataFrame) -> DataFrame:
    return df if "review_text" in df.columns else rename_reviews(df)


def _renamed_meta(df: DataFrame) -> DataFrame:
    return df if "product_title" in df.columns or "title" not in df.columns else rename_meta(df)


def clean_review_rows(reviews: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rename, fill, keep-first on (user, exact text), convert times, strip text.

    Deduplication runs on the unstripped text, after NULL text became '',
    and spans products; rows with a NULL product key are kept. The text is
    compared through its SHA-256 digest: the shuffle is keyed by reviewer
    and digest, so when later steps do not use the text (the whole scoring
    path), Spark drops it before the shuffle instead of moving every review
    body across the network.
    """
    df = _renamed_reviews(reviews)
    df = cleaning.fill_missing(df, cleaning.REVIEW_FILL)
    df = df.withColumn("_text_key", F.unhex(F.sha2(F.col("review_text"), 256)))
    df = cleaning.dedup_reviews(df, keys=("user_id", "_text_key")).drop("_text_key")
    df = cleaning.convert_timestamp(df, "date_reviewed", settings.timestamp_unit)
    df = cleaning.strip_text(df, "review_text")
    return df.select(*[c for c in CLEAN_REVIEW_COLUMNS if c in df.columns])


def first_catalog_records(meta: DataFrame) -> DataFrame:
    """The lowest-sequence catalogue record of each non-NULL product key."""
    df = cleaning.ensure_parent_asin(_renamed_meta(meta))
    return cleaning.dedup_meta(df.where(F.col("parent_asin").isNotNull()))


def clean_catalog_records(meta: DataFrame, aliases: DataFrame | None = None,
                          settings: Settings = DEFAULT) -> DataFrame:
    """One cleaned record per product: display title, normalised store, numeric
    price with its availability flag, image count and rating count (0 if NULL)."""
    df = first_catalog_records(meta)
    df = cleaning.clean_product_titles(df, settings)
    df = cleaning.normalize_brand(df, aliases, settings)
    df = cleaning.meta_metrics(df)
    df = cleaning.price_flag(df)
    df = df.withColumn("total_ratings", F.coalesce(F.col("total_ratings"), F.lit(0)).cast("long"))
    return df.select(*CLEAN_CATALOG_COLUMNS)


def clean_reviews_and_meta(reviews: DataFrame, meta: DataFrame, settings: Settings = DEFAULT,
                           aliases: DataFrame | None = None) -> DataFrame:
    """The whole cleaning stage: one cleaned product row per product present in
    both tables, with bundled review lists, refined catalogue fields and
    helpful votes capped at the 99th percentile over these products."""
    rows = clean_review_rows(reviews, settings).where(F.col("parent_asin").isNotNull())
    review_bundles = bundles.aggregate_reviews(rows)

    m = first_catalog_records(meta)
    m = cleaning.clean_product_titles(m, settings)
    m = cleaning.fill_missing(m, cleaning.META_FILL)
    m = cleaning.meta_metrics(m)
    m = bundles.aggregate_meta(m.select(
        "parent_asin", "meta_seq", "product_title", "product_store", "product_price",
        "product_features", "product_images", "total_ratings",
    ))

    joined = materialize(review_bundles.join(m, "parent_asin", "inner"))
    joined = cleaning.normalize_brand(joined, aliases, settings)
    joined = cap_at_quantile(joined, "helpful_votes", settings.helpful_cap_quantile)
    joined = cleaning.price_flag(joined)
    return joined.select(*CLEAN_PRODUCT_COLUMNS)


def prepare_for_merge(reviews: DataFrame, meta: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Both sides of the product join, before any deduplication: review bundles
    built from stripped review rows, and catalogue records (with numeric
    rating counts and prices) collapsed to one row per product."""
    rows = cleaning.strip_text(_renamed_reviews(reviews), "review_text")
    rows = cleaning.convert_timestamp(rows, "date_reviewed", settings.timestamp_unit)
    review_side = bundles.aggregate_reviews(rows)
    m = cleaning.meta_metrics(cleaning.ensure_parent_asin(_renamed_meta(meta)))
    return review_side, bundles.aggregate_meta(m)
