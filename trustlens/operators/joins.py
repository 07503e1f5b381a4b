"""Joins between review-side and catalogue-side tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustlens.functions.arrays import align_list


def join_reviews_meta(reviews: DataFrame, meta: DataFrame, on: str = "parent_asin") -> DataFrame:
    """Inner equi-join of per-product review and catalogue tables."""
    return reviews.join(meta, on, "inner")


def left_join_reviews_meta(reviews: DataFrame, meta: DataFrame, how: str = "left",
                           on: str = "parent_asin") -> DataFrame:
    """Join where keys are equal or both NULL; clashing names get ``_x``/``_y``.

    ``how`` picks the join type (left by default); the key is that of whichever
    side has the row.
    """
    clash = (set(reviews.columns) & set(meta.columns)) - {on}
    lhs = reviews.withColumnsRenamed({c: f"{c}_x" for c in clash}) if clash else reviews
    rhs = meta.withColumnsRenamed({c: f"{c}_y" for c in clash}) if clash else meta
    rhs = rhs.withColumnRenamed(on, "_rkey")
    cond: Column = lhs[on].eqNullSafe(rhs["_rkey"])
    joined = lhs.join(rhs, cond, how)
    if "_rkey" not in joined.columns:
        return joined
    return joined.withColumn(on, F.coalesce(on, "_rkey")).drop("_rkey")


def align_list_columns(df: DataFrame, columns: Sequence[str], target_length: int, pad="") -> DataFrame:
    """Truncate or right-pad each named list column to ``target_length``.

    Unknown names are ignored; a missing list becomes all padding.
    """
    present = {c: align_list(c, target_length, pad) for c in columns if c in df.columns}
    return df.withColumns(present) if present else df


def merge_and_align(reviews: DataFrame, meta: DataFrame, list_columns: Sequence[str],
                    target_length: int, pad="", how: str = "left") -> DataFrame:
    """Join review bundles to catalogue records, then force lists to one length."""
    return align_list_columns(left_join_reviews_meta(reviews, meta, how=how), list_columns,
                              target_length, pad)
