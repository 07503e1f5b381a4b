"""Validity checks on raw review rows, with per-check counts and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.operators.features import as_of_micros

# Lowest plausible review time (2000-01-01 UTC) in epoch milliseconds.
MIN_TIMESTAMP_MS = 946_684_800_000

# Check names, in report order; all but the last quarantine a row.
CHECKS = (
    "null_parent_asin", "null_user_id", "missing_rating", "rating_out_of_range", "missing_timestamp",
    "timestamp_too_early", "timestamp_after_as_of", "orphan_product", "repeat_user_text",
)


def flag_rows(reviews: DataFrame, catalog_keys: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every review row with one boolean column per check."""
    as_of_ms = as_of_micros(settings) // 1000
    keys = catalog_keys.select(F.col("parent_asin").alias("_k"), F.lit(True).alias("_known"))
    df = reviews.join(keys, reviews["parent_asin"] == keys["_k"], "left").drop("_k")
    # First sequence per (user, text), joined back null-safely: partial
    # aggregation and the skew join cope with a key that repeats very often.
    # Texts travel as SHA-256 digests (NULL stays NULL), never as bodies.
    digest = F.unhex(F.sha2(F.col("text"), 256))
    df = df.withColumn("_d", digest)
    firsts = reviews.withColumn("_d", digest).groupBy("user_id", "_d").agg(
        F.min("review_seq").alias("_first")).select(F.col("user_id").alias("_u"), F.col("_d").alias("_t"), "_first")
    df = df.join(firsts, df["user_id"].eqNullSafe(firsts["_u"]) & df["_d"].eqNullSafe(firsts["_t"]),
                 "left").drop("_u", "_t", "_d")
    r, ts = F.col("rating"), F.col("timestamp")
    flags = {
        "null_parent_asin": F.col("parent_asin").isNull(),
        "null_user_id": F.col("user_id").isNull(),
        "missing_rating": r.isNull() | F.isnan(r),
        "rating_out_of_range": r.isNotNull() & ~F.isnan(r) & ((r < 1) | (r > 5)),
        "missing_timestamp": ts.isNull(),
        "timestamp_too_early": F.coalesce(ts < MIN_TIMESTAMP_MS, F.lit(False)),
        "timestamp_after_as_of": F.coalesce(ts > as_of_ms, F.lit(False)),
        "orphan_product": F.col("parent_asin").isNotNull() & F.col("_known").isNull(),
        "repeat_user_text": F.col("review_seq") > F.col("_first"),
    }
    return df.withColumns(flags).drop("_known", "_first")


def check_counts(flagged: DataFrame) -> DataFrame:
    """One row per check: failing rows and total rows."""
    agg = flagged.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(c) for c in CHECKS])
    stack = ", ".join(f"'{c}', {c}" for c in CHECKS)
    return agg.selectExpr(f"stack({len(CHECKS)}, {stack}) as (check, bad_rows)", "total as total_rows")


def quarantine(flagged: DataFrame) -> DataFrame:
    """Rows failing any of the first eight checks, with the names of the failed checks."""
    names = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in CHECKS[:-1]]))
    return flagged.withColumn("failed_checks", names).where(F.size("failed_checks") > 0).select(
        "review_seq", "failed_checks")
