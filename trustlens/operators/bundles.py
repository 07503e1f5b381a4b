"""Per-product bundles: position-aligned review lists and collapsed catalogue records.

Bundles are an output format (the cleaned product table). Scoring never
needs them: it aggregates review rows directly, so a very popular product is
never materialised as one huge row unless a bundle is explicitly asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustlens.functions.arrays import count_true
from trustlens.functions.numbers import nan_to_null

# Review columns bundled into aligned lists, in output order.
REVIEW_LIST_COLUMNS = (
    "user_id", "user_rating", "review_text", "images_link", "date_reviewed", "verified_purchases",
)


def _ordered_lists(key: str, order_col: str, cols: Sequence[str]):
    """``array_sort(collect_list(struct(order, cols...)))`` keeps NULL fields and order."""
    packed = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_o"), *cols)))
    return packed


def aggregate_reviews(rows: DataFrame, columns: Sequence[str] = REVIEW_LIST_COLUMNS,
                      order_col: str = "review_seq") -> DataFrame:
    """One row per non-NULL product: aligned lists in sequence order, summed votes."""
    cols = [c for c in columns if c in rows.columns]
    src = rows.where(F.col("parent_asin").isNotNull())
    if "user_rating" in cols:
        src = src.withColumn("user_rating", nan_to_null("user_rating"))
    aggs = [_ordered_lists("parent_asin", order_col, cols).alias("_b")]
    if "helpful_votes" in rows.columns:
        aggs.append(F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("long").alias("helpful_votes"))
    out = src.groupBy("parent_asin").agg(*aggs)
    return out.select(
        "parent_asin", *[F.col(f"_b.{c}").alias(c) for c in cols],
        *(["helpful_votes"] if "helpful_votes" in rows.columns else []),
    )


def first_k_lists(rows: DataFrame, columns: Sequence[str], k: int,
                  order_col: str = "review_seq") -> DataFrame:
    """Like ``aggregate_reviews`` but keeping only each product's first ``k`` rows.

    The group limit runs before the shuffle, so the work per product is
    bounded by ``k`` however many reviews it has.
    """
    src = rows.where(F.col("parent_asin").isNotNull())
    w = Window.partitionBy("parent_asin").orderBy(F.col(order_col).asc())
    top = src.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    out = top.groupBy("parent_asin").agg(_ordered_lists("parent_asin", order_col, columns).alias("_b"))
    return out.select("parent_asin", *[F.col(f"_b.{c}").alias(c) for c in columns])


def aggregate_meta(meta: DataFrame, order_col: str = "meta_seq") -> DataFrame:
    """One row per non-NULL product: first non-NULL title, store and price (in
    sequence order), ordered lists of the records' feature and image lists,
    and the summed rating count (0 if all missing)."""
    src = meta.where(F.col("parent_asin").isNotNull())

    def first_non_null(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c)

    aggs = [first_non_null(c) for c in ("product_title", "product_store", "product_price")
            if c in meta.columns]
    lists = [c for c in ("product_features", "product_images") if c in meta.columns]
    if lists:
        aggs.append(_ordered_lists("parent_asin", order_col, lists).alias("_b"))
    if "total_ratings" in meta.columns:
        aggs.append(F.coalesce(F.sum("total_ratings"), F.lit(0)).cast("long").alias("total_ratings"))
    out = src.groupBy("parent_asin").agg(*aggs)
    return out.select(
        "parent_asin",
        *[c for c in ("product_title", "product_store", "product_price") if c in meta.columns],
        *[F.col(f"_b.{c}").alias(c) for c in lists],
        *(["total_ratings"] if "total_ratings" in meta.columns else []),
    )


def review_positions(rows: DataFrame, order_col: str = "review_seq", span: int = 100_000) -> DataFrame:
    """Rows of non-NULL products with ``pos``, their 1-based place in the product by ``order_col``.

    Rows are numbered within stretches of ``span`` sequence numbers, and each
    stretch starts after the rows before it, so a product with a large share of
    all rows is numbered by many tasks.
    """
    rows = rows.where(F.col("parent_asin").isNotNull()).withColumn("_part", F.floor(F.col(order_col) / span))
    before = Window.partitionBy("parent_asin").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("parent_asin", "_part").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = F.row_number().over(Window.partitionBy("parent_asin", "_part").orderBy(order_col))
    return rows.join(starts, ["parent_asin", "_part"]).withColumn("pos", (F.col("_before") + place).cast("int")).drop(
        "_part", "_before")


def explode_bundle(bundles: DataFrame, column: str = "user_rating", key: str = "parent_asin") -> DataFrame:
    """One row per list element (NULL elements included) with its 1-based ``pos``."""
    return bundles.select(key, F.posexplode(column).alias("pos", column)).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def explode_review_lists(bundles: DataFrame, columns: Sequence[str] = REVIEW_LIST_COLUMNS,
                         key: str = "parent_asin") -> DataFrame:
    """Bundles back to review rows: the aligned lists zipped and exploded.

    Scalar product columns (such as an already-capped ``helpful_votes``)
    are carried on every row.
    """
    cols = [c for c in columns if c in bundles.columns]
    others = [c for c in bundles.columns if c not in cols]
    zipped = F.arrays_zip(*[F.col(c) for c in cols])
    return bundles.select(*others, F.posexplode(zipped).alias("pos", "_r")).select(
        *others, (F.col("pos") + 1).cast("int").alias("pos"),
        *[F.col(f"_r.{c}").alias(c) for c in cols],
    )


def collapse_to_number(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List cells become their sum (true counts for booleans); scalars stay; NULL is 0.

    Integer and boolean inputs give whole numbers (truncated), others doubles.
    """
    from pyspark.sql import types as T

    out = {}
    for c in columns:
        if c not in df.columns:
            continue
        dt = df.schema[c].dataType
        if isinstance(dt, T.ArrayType):
            et = dt.elementType
            if isinstance(et, T.BooleanType):
                out[c] = count_true(c)
            elif isinstance(et, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
                out[c] = F.coalesce(F.aggregate(c, F.lit(0).cast("long"),
                                                lambda a, x: a + F.coalesce(x.cast("long"), F.lit(0))),
                                    F.lit(0).cast("long"))
            else:
                out[c] = F.coalesce(F.aggregate(c, F.lit(0.0),
                                                lambda a, x: a + F.coalesce(x.cast("double"), F.lit(0.0))),
                                    F.lit(0.0))
        elif isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.BooleanType)):
            out[c] = F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long"))
        else:
            out[c] = F.coalesce(F.col(c).try_cast("double"), F.lit(0.0))
    return df.withColumns(out) if out else df
