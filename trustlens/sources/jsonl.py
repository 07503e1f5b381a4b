"""Raw JSON-lines ingestion: delivered review and catalogue lines to typed rows.

Each line is parsed once into Spark's VARIANT type (``try_parse_json``), which
returns NULL for empty or truncated lines; those lines go to quarantine.
Fields are then read by raw name with their JSON type checked, so a value
of the wrong type becomes NULL instead of being coerced (a number where
text is expected does not turn into text). The only coercions are the
documented ones: a rating written as a decimal numeral string is read as
its number, and a catalogue price keeps text as written and numbers as
their literal text.

A line counts only if it is one JSON object and nothing else. Of a field that an
object names twice, the last value counts.

Gzipped files cannot be split, so each is read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trustlens.functions.numbers import parse_decimal
from trustlens.session import materialize

_BOM = "﻿"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _vtype(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _string(v: Column, field: str) -> Column:
    return F.when(_vtype(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def _integral(v: Column, field: str) -> Column:
    t = _vtype(v, field)
    ok = t.isin(*_INTEGRAL) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(ok, F.try_variant_get(v, f"$.{field}", "bigint"))


def _number(v: Column, field: str) -> Column:
    t = _vtype(v, field)
    ok = F.lit(False)
    for p in _NUMERIC_PREFIXES:
        ok = ok | t.startswith(p)
    return F.when(ok, F.try_variant_get(v, f"$.{field}", "double"))


def _boolean(v: Column, field: str) -> Column:
    return F.when(_vtype(v, field) == "BOOLEAN", F.try_variant_get(v, f"$.{field}", "boolean"))


def _string_array(v: Column, field: str) -> Column:
    # An empty list, or one of nulls only, has elements of type VOID.
    return F.when(_vtype(v, field).isin("ARRAY<STRING>", "ARRAY<VOID>"),
                  F.try_variant_get(v, f"$.{field}", "array<string>"))


def _number_or_numeral(v: Column, field: str) -> Column:
    return F.coalesce(_number(v, field), parse_decimal(_string(v, field)))


def _text_or_number_text(v: Column, field: str, line: Column) -> Column:
    """Text as it is; a number as it is written in ``line``.

    Parsing loses how a number was written (``12.50``, ``1e5``), so its text is
    taken from the line: the first value after the field's name that equals it.
    """
    number = _number(v, field)
    written = F.regexp_extract_all(line, F.lit(rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    same = F.get(F.filter(written, lambda text: text.try_cast("double") == number), F.lit(0))
    return F.coalesce(_string(v, field), same, F.when(number.isNotNull(), F.try_variant_get(v, f"$.{field}", "string")))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_v`` (the parsed object, NULL unless the line is one JSON object).

    The line is parsed as the only element of a list: text after the object
    then makes the list invalid or longer.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.regexp_replace(F.col(line_col), f"^{_BOM}", "")
    listed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    only = F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))
    return lines.withColumn("_v", F.when(F.schema_of_variant(only).startswith("OBJECT"), only))


def review_fields(v: Column) -> dict[str, Column]:
    """Typed review columns (engine names) from a parsed line."""
    return {
        "parent_asin": _string(v, "parent_asin"),
        "user_id": _string(v, "user_id"),
        "user_rating": _number_or_numeral(v, "rating"),
        "review_text": _string(v, "text"),
        "images_link": _string_array(v, "images"),
        "date_reviewed": _integral(v, "timestamp"),
        "verified_purchases": _boolean(v, "verified_purchase"),
        "helpful_votes": _integral(v, "helpful_vote"),
    }


def meta_fields(v: Column, line: Column) -> dict[str, Column]:
    """Typed catalogue columns (engine names) from a parsed line and its text."""
    return {
        "parent_asin": _string(v, "parent_asin"),
        "main_category": _string(v, "main_category"),
        "product_title": _string(v, "title"),
        "average_rating": _number(v, "average_rating"),
        "total_ratings": _integral(v, "rating_number"),
        "product_features": _string_array(v, "features"),
        "product_images": _string_array(v, "images"),
        "product_store": _string(v, "store"),
        "product_price": _text_or_number_text(v, "price", line),
    }


def ingest_lines(lines: DataFrame, kind: str, keep=("line_id", "file_name")) -> tuple[DataFrame, DataFrame]:
    """Split delivered lines into (typed rows, quarantined lines).

    ``kind`` is ``"review"`` or ``"meta"``; ``keep`` columns of the input are
    carried to the typed rows.
    """
    parsed = parse_lines(lines)
    fields = review_fields(F.col("_v")) if kind == "review" else meta_fields(F.col("_v"), F.col("line"))
    good = parsed.where(F.col("_v").isNotNull()).select(
        *keep, *[c.alias(n) for n, c in fields.items()])
    bad = parsed.where(F.col("_v").isNull()).drop("_v")
    return good, bad


def feed_lines_of(feed: DataFrame, prefix: str) -> DataFrame:
    """Lines of delivered files whose name starts with ``prefix``."""
    return feed.where(F.col("file_name").startswith(prefix))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of (possibly gzipped) JSON-lines files with their file and ``line_id``.

    Ids number the lines by file name and then by place in the file, whatever
    order Spark reads the files in: lines are numbered within each piece of a
    file that one task read, and pieces get the number of lines before them.
    """
    piece = ["file_name", "piece"]
    lines = materialize(spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("_at")))
    before = Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*piece).agg(F.min("_at").alias("_first"), F.count("*").alias("_lines")).withColumn(
        "_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    return lines.join(starts, piece).select(
        "line", F.regexp_extract("file_name", "[^/]*$", 0).alias("file_name"),
        (F.col("_before") + F.col("_at") - F.col("_first")).alias("line_id"))
