"""Readers for the review, catalogue, label and alias tables.

Raw tables keep the delivered field names; ``rename_reviews`` and
``rename_meta`` map them to the engine's names used by every later job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw review field -> engine column.
REVIEW_RENAMES = {
    "rating": "user_rating",
    "text": "review_text",
    "images": "images_link",
    "timestamp": "date_reviewed",
    "verified_purchase": "verified_purchases",
    "helpful_vote": "helpful_votes",
}

# Raw catalogue field -> engine column.
META_RENAMES = {
    "title": "product_title",
    "features": "product_features",
    "images": "product_images",
    "store": "product_store",
    "price": "product_price",
    "rating_number": "total_ratings",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(table_path(data_dir, name))


def _rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def rename_reviews(df: DataFrame) -> DataFrame:
    """Raw review fields to engine names; absent fields are skipped."""
    return _rename(df, REVIEW_RENAMES)


def rename_meta(df: DataFrame) -> DataFrame:
    """Raw catalogue fields to engine names; absent fields are skipped."""
    return _rename(df, META_RENAMES)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table with engine column names."""
    return rename_reviews(load_table(spark, data_dir, "reviews"))


def read_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue table with engine column names."""
    return rename_meta(load_table(spark, data_dir, "product_meta"))
