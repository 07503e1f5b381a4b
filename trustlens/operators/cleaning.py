"""Row-level cleaning of reviews and catalogue records.

Each function is ``DataFrame -> DataFrame`` and is meant to be chained with
``DataFrame.transform``. Steps whose column is absent leave the frame as it is,
so the same chain accepts narrower inputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustlens.config import DEFAULT, Settings
from trustlens.functions.numbers import parse_decimal
from trustlens.functions.text import strip_whitespace, title_case, to_text

# Review defaults of the cleaning stage: empty text, empty image list.
REVIEW_FILL = {"review_text": "", "images_link": []}
# Catalogue defaults of the cleaning stage: empty feature and image lists.
META_FILL = {"product_features": [], "product_images": []}


def fill_missing(df: DataFrame, fill_map: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULLs with per-column defaults; names absent from ``df`` are ignored.

    A list default is typed as the column's array type. Without a map every
    string column's NULLs become ''.
    """
    if not fill_map:
        return df.na.fill("")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for name, value in fill_map.items():
        if name not in types:
            continue
        if isinstance(value, (list, tuple)):
            lit = F.array(*[F.lit(v) for v in value]).cast(types[name])
        else:
            lit = F.lit(value).cast(types[name])
        out[name] = F.coalesce(F.col(name), lit)
    return df.withColumns(out) if out else df


def keep_first(df: DataFrame, keys: Sequence[str] | None, order_by: str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key; NULL keys group together.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so every map task sends at most one row per key: a key holding
    a large share of the rows cannot overload the task that owns it.
    ``keys=None`` compares all other columns.
    """
    keys = list(keys) if keys else [c for c in df.columns if c != order_by]
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_reviews(df: DataFrame, keys: Sequence[str] = ("user_id", "review_text"),
                  order_by: str = "review_seq") -> DataFrame:
    """Keep the first review (by sequence) per user and exact text, across products."""
    return keep_first(df, keys, order_by)


def dedup_meta(df: DataFrame, keys: Sequence[str] = ("parent_asin",),
               order_by: str = "meta_seq") -> DataFrame:
    """Keep the first catalogue record (by sequence) per product key."""
    return keep_first(df, keys, order_by)


def convert_timestamp(df: DataFrame, column: str = "date_reviewed", unit: str = "ms") -> DataFrame:
    """Epoch numbers (``unit`` ms or s) or text to UTC timestamps; bad values become NULL."""
    if column not in df.columns:
        return df
    dt = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return df
    if isinstance(dt, T.StringType):
        conv = F.try_to_timestamp(c)
    elif unit == "s":
        conv = F.timestamp_seconds(c.cast("long"))
    else:
        conv = F.timestamp_millis(c.cast("long"))
    return df.withColumn(column, conv)


def strip_text(df: DataFrame, column: str = "review_text") -> DataFrame:
    """Cast to text (a NULL shows as 'None') and strip outer Unicode white space."""
    if column not in df.columns:
        return df
    return df.withColumn(column, strip_whitespace(to_text(column)))


def clean_product_titles(df: DataFrame, settings: Settings = DEFAULT,
                         column: str = "product_title") -> DataFrame:
    """Display titles: default for NULL, stripped, long ones cut with an ellipsis."""
    if column not in df.columns:
        return df
    t = strip_whitespace(F.coalesce(F.col(column).cast("string"), F.lit(settings.unknown_title)))
    short = F.concat(F.substring(t, 1, settings.title_keep_chars), F.lit(settings.title_ellipsis))
    return df.withColumn(
        column, F.when(F.char_length(t) > settings.title_max_chars, short).otherwise(t)
    )


def ensure_parent_asin(df: DataFrame) -> DataFrame:
    """Add an all-NULL ``parent_asin`` when the table has no product key."""
    if "parent_asin" in df.columns:
        return df
    return df.withColumn("parent_asin", F.lit(None).cast("string"))


def meta_metrics(df: DataFrame) -> DataFrame:
    """Image count (0 for a missing list) and numeric rating count and price."""
    out = {}
    if "product_images" in df.columns:
        out["image_count"] = F.coalesce(F.array_size("product_images"), F.lit(0)).cast("long")
    if "total_ratings" in df.columns:
        dt = df.schema["total_ratings"].dataType
        if isinstance(dt, T.StringType):
            out["total_ratings"] = parse_decimal("total_ratings").cast("long")
        else:
            out["total_ratings"] = F.col("total_ratings").cast("long")
    if "product_price" in df.columns:
        out["product_price"] = parse_decimal("product_price")
    return df.withColumns(out) if out else df


def normalize_brand(df: DataFrame, aliases: DataFrame | None = None, settings: Settings = DEFAULT,
                    column: str = "product_store") -> DataFrame:
    """Store names: default for NULL, strip, title-case letter runs, then whole-value aliases.

    ``aliases`` (columns ``alias``, ``canonical``; alias unique) extends the
    built-in pairs in ``settings.brand_aliases`` and wins over them.
    """
    if column not in df.columns:
        return df
    norm = title_case(strip_whitespace(F.coalesce(F.col(column), F.lit(settings.unknown_brand))))
    out = df.withColumn(column, norm)
    builtin = settings.brand_aliases
    if builtin:
        pairs = [x for k, v in builtin.items() for x in (F.lit(k), F.lit(v))]
        mapped = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(column)), F.col(column))
    else:
        mapped = F.col(column)
    if aliases is None:
        return out.withColumn(column, mapped)
    table = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = out.join(table, F.col(column) == F.col("_alias"), "left")
    return joined.withColumn(column, F.coalesce(F.col("_canonical"), mapped)).drop(
        "_alias", "_canonical"
    )


def price_flag(df: DataFrame, column: str = "product_price") -> DataFrame:
    """Numeric price plus ``price_unavailable``; unavailable prices become 0."""
    if column not in df.columns:
        return df
    dt = df.schema[column].dataType
    num = F.col(column).cast("double") if isinstance(dt, T.NumericType) else parse_decimal(column)
    return df.withColumn("_p", num).withColumns(
        {"price_unavailable": F.col("_p").isNull(), column: F.coalesce(F.col("_p"), F.lit(0.0))}
    ).drop("_p")


def drop_intermediates(df: DataFrame, extra: Sequence[str] = ("user_rating", "parsed_dates")) -> DataFrame:
    """Drop helper columns: every ``*_array`` column plus the named ones."""
    names = [c for c in df.columns if c.endswith("_array")] + [c for c in extra if c in df.columns]
    return df.drop(*names)
