"""Content-quality and label-consistency metrics, and the normalised 0..1 confidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustlens.functions.numbers import nan_to_null
from trustlens.functions.text import clean_text, strip_whitespace, words
from trustlens.session import materialize

# The three sentiment classes.
SENTIMENTS = ("positive", "negative", "neutral")


def clean_labels(labels: DataFrame) -> DataFrame:
    """Sentiment stripped and lower-cased; other values and NULLs dropped; exact
    repeats counted once."""
    s = F.lower(strip_whitespace("sentiment"))
    return (labels.withColumn("sentiment", s)
            .where(F.col("sentiment").isin(*SENTIMENTS))
            .select("review_seq", "sentiment", "annotator", "labeled_at")
            .distinct())


def expected_sentiment(rating_col: str = "rating") -> F.Column:
    """Sentiment implied by stars: 4+ positive, 2 or less negative, else neutral."""
    r = nan_to_null(rating_col)
    return F.when(r >= 4, "positive").when(r <= 2, "negative").when(r.isNotNull(), "neutral")


def content_quality(reviews: DataFrame, min_words: int = 5, text_col: str = "text") -> DataFrame:
    """Per product: share of short reviews, share of texts duplicated anywhere in
    the table, and mean lexical richness of reviews with words.

    Word figures are computed where each row is read; rows are then counted
    per (product, text digest), so only digests and small numbers cross the
    network. That aggregate is written once (it feeds both the text totals and
    the per-product sums), and every figure is weighted by row counts.
    """
    cleaned = reviews.select("parent_asin", clean_text(text_col).alias("_c"))
    c = F.col("_c")
    w = words(c)
    per_row = cleaned.select(
        "parent_asin", F.unhex(F.sha2(c, 256)).alias("d"), (c != "").alias("nonempty"),
        F.size(w).alias("nw"),
        F.when(F.size(w) > 0, F.size(F.array_distinct(w)) / F.size(w)).alias("rich"))
    pc_all = materialize(per_row.groupBy("parent_asin", "d", "nonempty", "nw", "rich").agg(
        F.count(F.lit(1)).alias("cnt")))
    per_text = pc_all.groupBy("d").agg(F.sum("cnt").alias("total"))
    pc = pc_all.where(F.col("parent_asin").isNotNull())
    j = pc.join(per_text, "d", "inner")
    cnt = F.col("cnt")
    return j.groupBy("parent_asin").agg(
        F.sum(cnt).alias("review_count"),
        (F.sum(F.when(F.col("nw") < min_words, cnt).otherwise(0)) / F.sum(cnt)).alias("short_share"),
        (F.sum(F.when(F.col("nonempty") & (F.col("total") > 1), cnt).otherwise(0)) / F.sum(cnt))
        .alias("duplicate_share"),
        (F.sum(F.when(F.col("nw") > 0, cnt * F.col("rich"))) / F.sum(F.when(F.col("nw") > 0, cnt)))
        .alias("richness"),
    )


def sentiment_consistency(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Per product: labels, labels agreeing with the star rating, and their share."""
    lab = clean_labels(labels)
    rv = reviews.where(F.col("parent_asin").isNotNull()).select(
        "review_seq", "parent_asin", expected_sentiment("rating").alias("expected"))
    j = lab.join(rv, "review_seq", "inner").where(F.col("expected").isNotNull())
    return j.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(F.col("sentiment") == F.col("expected")).alias("agree"),
    ).withColumn("consistency", F.col("agree") / F.col("labels"))


def normalized_confidence(reviews: DataFrame, labels: DataFrame,
                          weights: Sequence[float] = (1 / 3, 1 / 3, 1 / 3)) -> DataFrame:
    """Per product confidence in [0, 1]: weighted mean of reviewer diversity,
    content richness and label consistency over the components present."""
    wd, wr, wc = (float(x) for x in weights)
    div = reviews.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        (F.count_distinct("user_id") / F.count(F.lit(1))).alias("diversity"))
    rich = content_quality(reviews).select("parent_asin", "richness")
    cons = sentiment_consistency(reviews, labels).select("parent_asin", "consistency")
    j = div.join(rich, "parent_asin", "left").join(cons, "parent_asin", "left")
    parts = [(F.col("diversity"), wd), (F.col("richness"), wr), (F.col("consistency"), wc)]
    num = sum((F.coalesce(c * F.lit(w), F.lit(0.0)) for c, w in parts), F.lit(0.0))
    den = sum((F.when(c.isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for c, w in parts), F.lit(0.0))
    return j.withColumn("normalized_confidence", F.when(den > 0, num / den)).select(
        "parent_asin", "diversity", "richness", "consistency", "normalized_confidence")


def label_agreement(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Per annotator: labels, those with a rated review, agreement with stars,
    and labels on reviews where another annotator disagreed.

    Labels are first counted per (review, annotator, sentiment); a review has
    at most three such groups per annotator, so the per-review windows stay
    small however many label rows one review collects. A label is contested
    when the review has labels with another sentiment that are not all from
    the same annotator.
    """
    groups = clean_labels(labels).groupBy("review_seq", "annotator", "sentiment").agg(
        F.count(F.lit(1)).alias("n"))
    by_r = Window.partitionBy("review_seq")
    by_rs = Window.partitionBy("review_seq", "sentiment")
    by_ra = Window.partitionBy("review_seq", "annotator")
    n = F.col("n")
    groups = groups.withColumn(
        "contested",
        (F.sum(n).over(by_r) - F.sum(n).over(by_rs)) - (F.sum(n).over(by_ra) - n) > 0,
    )
    rv = reviews.select("review_seq", expected_sentiment("rating").alias("expected"))
    j = groups.join(rv, "review_seq", "left")
    with_rating = F.sum(F.when(F.col("expected").isNotNull(), n).otherwise(0))
    agree = F.sum(F.when(F.col("expected") == F.col("sentiment"), n).otherwise(0))
    return j.groupBy("annotator").agg(
        F.sum(n).alias("labels"),
        with_rating.alias("with_rating"),
        F.try_divide(agree, with_rating).alias("agree_rating"),
        F.sum(F.when(F.col("contested"), n).otherwise(0)).alias("contested"),
    )
