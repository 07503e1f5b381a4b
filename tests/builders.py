"""Small review and catalogue tables built inside tests (all values made up)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

REVIEW_DDL = ("review_seq long, parent_asin string, user_id string, rating double, text string, "
              "images array<string>, timestamp long, verified_purchase boolean, helpful_vote long")
META_DDL = "meta_seq long, parent_asin string, title string, store string, price string, rating_number long"


def ms(s: str) -> int:
    return int(datetime.fromisoformat(s).replace(tzinfo=timezone.utc).timestamp() * 1000)


def reviews(spark, rows):
    """rows: (seq, product, user, rating, text, date text or None, votes, verified)."""
    data = [(a, b, c, d, e, None, ms(f) if f else None, h, g) for a, b, c, d, e, f, g, h in rows]
    return spark.createDataFrame(data, REVIEW_DDL)


def meta(spark, rows):
    return (spark.createDataFrame(rows, META_DDL)
            .withColumn("features", F.lit(None).cast("array<string>"))
            .withColumn("images", F.lit(None).cast("array<string>")))


# The worked example: ten reviews of three catalogued products and an orphan.
WORKED_REVIEWS = [
    (1, "A", "u1", 5.0, "Great", "2022-01-01", 3, True),
    (2, "A", "u2", 4.0, "ok", "2023-12-01", 0, True),
    (3, "A", "u3", 5.0, None, "2023-12-15", 1, True),
    (4, "A", "u4", 1.0, "Bad", "2023-06-01", 0, False),
    (5, "A", "u1", 5.0, "Again", "2023-12-20", 0, True),
    (6, "B", "u1", 5.0, "Great", "2023-01-01", 9, True),
    (7, "B", "u5", 4.0, "Fine", "2023-12-02", 0, True),
    (8, "C", "u6", 5.0, "x", "2023-12-31 12:00:00", 2, False),
    (9, "C", "u7", 1.0, "y", "2023-12-31 18:00:00", 0, False),
    (10, "Z", "u8", 3.0, "orphan", "2023-01-01", 50, True),
]
WORKED_META = [
    (1, "A", "Shampoo", "loreal paris", "9.5", 10),
    (2, "A", "Duplicate", "other", "1", 99),
    (3, "B", None, None, None, None),
    (4, "C", "Cream", "LOREAL", "from 3", 2),
    (5, "D", "Unreviewed", "acme", "4", 1),
]
