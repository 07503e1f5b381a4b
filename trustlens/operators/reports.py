"""Dashboard and investigation tables built on scored products and review rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustlens.functions.numbers import nan_to_null
from trustlens.functions.text import clean_text, words
from trustlens.operators.outliers import flag_iqr
from trustlens.session import materialize

_DAY_MICROS = 86_400_000_000


def utc_day(ts_col) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_MICROS)).cast("int"))


def _rank_order(desc_score: str = "reliability_score"):
    return [F.col(desc_score).desc(), F.col("review_count").desc(), F.col("parent_asin").asc()]


def brand_confidence(scored: DataFrame) -> DataFrame:
    """Per brand: products, reviews and review-weighted mean of both scores."""
    rc = F.col("review_count").cast("double")
    return scored.groupBy("product_store").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("review_count").cast("long").alias("reviews"),
        (F.sum(F.col("confidence_score") * rc) / F.sum(rc)).alias("avg_confidence"),
        (F.sum(F.col("reliability_score") * rc) / F.sum(rc)).alias("avg_reliability"),
    )


def review_text_quality(rows: DataFrame, min_words: int = 5, text_col: str = "review_text") -> DataFrame:
    """Per review: word count of the cleaned text, short flag and lexical richness."""
    w = words(clean_text(text_col))
    return rows.withColumn("_w", w).withColumns({
        "n_words": F.size("_w"),
        "is_short": F.size("_w") < min_words,
        "richness": F.when(F.size("_w") > 0, F.size(F.array_distinct("_w")) / F.size("_w")),
    }).drop("_w")


def reliability_breakdown(scored: DataFrame, population_rows: DataFrame, min_words: int = 5) -> DataFrame:
    """Per brand: volume, reviewer diversity and content quality of its reviews.

    Review-level quality is summed per product first, then rolled up per
    brand, so the brand join only sees one row per product.
    """
    q = review_text_quality(population_rows, min_words).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("is_short").alias("_short"),
        F.sum("richness").alias("_rich_sum"),
        F.count("richness").alias("_rich_n"),
    )
    per_product = scored.select("parent_asin", "product_store", "review_count", "unique_users").join(
        q, "parent_asin", "left")
    return per_product.groupBy("product_store").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("review_count").cast("long").alias("reviews"),
        (F.sum("unique_users") / F.sum("review_count")).alias("diversity"),
        (F.sum("_short") / F.sum("_rows")).alias("short_share"),
        (F.sum("_rich_sum") / F.sum("_rich_n")).alias("richness"),
    )


def confidence_badge() -> F.Column:
    """high (confidence 4 or more), medium (2 or more) or low."""
    conf = F.col("confidence_score")
    return F.when(conf >= 4, "high").when(conf >= 2, "medium").otherwise("low")


def example_review_badges(population_rows: DataFrame, scored: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` reviews per product by helpful votes (ties by sequence), with
    the product's confidence badge: high (4+), medium (2+) or low."""
    votes = F.coalesce(F.col("helpful_votes"), F.lit(0)).cast("long")
    w = Window.partitionBy("parent_asin").orderBy(votes.desc(), F.col("review_seq").asc())
    top = population_rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(scored.select("parent_asin", "confidence_score"), "parent_asin", "inner").select(
        "parent_asin", F.col("rank").cast("int").alias("rank"), "review_seq",
        votes.alias("helpful_votes"), "review_text", confidence_badge().alias("badge"),
    )


def most_reliable_products(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most reliable products, ranked 1..k.

    Each partition keeps its own top ``k`` before the final merge
    (take-ordered), so only ``k`` rows per partition cross the network.
    """
    top = scored.orderBy(*_rank_order()).limit(k)
    w = Window.orderBy(*_rank_order())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "parent_asin", "product_title", "product_store", "review_count", "confidence_score",
        "reliability_score",
    )


def top_products_per_brand(scored: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most reliable products of every brand."""
    w = Window.partitionBy("product_store").orderBy(*_rank_order())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "product_store", F.col("rank").cast("int").alias("rank"), "parent_asin", "review_count",
        "reliability_score",
    )


def review_count_outliers(features: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Products whose review count lies outside the interquartile fences."""
    return flag_iqr(features.select("parent_asin", "review_count"), "review_count",
                    "review_count_outlier", multiplier)


def orphan_reviews(reviews: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Reviewed products without a catalogue record, with their raw review volume.

    Aggregated per product first, so the anti-join compares per-product tables.
    """
    per_product = reviews.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("users"),
        F.min("review_seq").alias("first_seq"),
        F.max("review_seq").alias("last_seq"),
    )
    return per_product.join(catalog_keys, "parent_asin", "left_anti")


def repeated_review_texts(reviews: DataFrame, text_col: str = "text") -> DataFrame:
    """Cleaned review texts used by at least two rows, with row, reviewer and product counts.

    Rows are counted by text digest, so reviewers and products are told apart without moving texts.
    """
    c = materialize(reviews.select(clean_text(text_col).alias("clean_text"), "user_id", "parent_asin").where(
        F.col("clean_text") != "").withColumn("digest", F.unhex(F.sha2("clean_text", 256))))
    repeated = c.groupBy("digest").agg(F.count(F.lit(1)).alias("rows"), F.first("clean_text").alias("clean_text")) \
        .where(F.col("rows") >= 2)
    users = c.select("digest", "user_id").distinct().groupBy("digest").agg(F.count("user_id").alias("users"))
    products = c.select("digest", "parent_asin").distinct().groupBy("digest").agg(F.count("parent_asin").alias("products"))
    return repeated.join(users, "digest").join(products, "digest").select("clean_text", "rows", "users", "products")


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: volume, product spread, rating habits, verification, active period."""
    r = nan_to_null("rating")
    ts = F.timestamp_millis(F.col("timestamp"))
    n = F.count(F.lit(1))
    return reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        n.alias("reviews"),
        F.count_distinct("parent_asin").alias("products"),
        F.avg(r).alias("avg_rating"),
        (F.count_if(F.col("rating") == 5.0) / n).alias("five_star_share"),
        (F.count_if(F.coalesce(F.col("verified_purchase"), F.lit(False))) / n).alias("verified_share"),
        F.min(ts).alias("first_review"),
        F.max(ts).alias("last_review"),
    )


def review_burst_detection(rows: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Product days with at least ``min_reviews`` cleaned reviews."""
    src = rows.where(F.col("parent_asin").isNotNull() & F.col("date_reviewed").isNotNull())
    n = F.count(F.lit(1))
    return src.groupBy("parent_asin", utc_day("date_reviewed").alias("day")).agg(
        n.alias("reviews"),
        (F.count_if(F.col("user_rating") == 5.0) / n).alias("five_star_share"),
        F.count_distinct("user_id").alias("users"),
    ).where(F.col("reviews") >= min_reviews)


def rating_polarization(rows: DataFrame, min_rated: int = 5) -> DataFrame:
    """Per product: share of one- and five-star ratings among usable ratings, and
    whether the product has both extremes and nothing in between (with at
    least ``min_rated`` ratings), a pattern of rating campaigns."""
    r = nan_to_null("user_rating")
    per = rows.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.count(r).alias("rated"),
        F.count_if(r == 1.0).alias("ones"),
        F.count_if(r == 5.0).alias("fives"),
    )
    extreme = F.col("ones") + F.col("fives")
    return per.withColumns({
        "extreme_share": F.when(F.col("rated") > 0, extreme / F.col("rated")),
        "polarized": (F.col("rated") >= min_rated) & (F.col("ones") > 0) & (F.col("fives") > 0)
        & (extreme == F.col("rated")),
    })


def prolific_stock_reviewers(reviews: DataFrame, min_reviews: int = 10, stock_users: int = 3) -> DataFrame:
    """Reviewers with at least ``min_reviews`` reviews: their five-star share and
    the share of their reviews whose text (stripped, lower case) is also used
    by ``stock_users`` or more distinct reviewers. ``suspicious`` marks mostly
    five-star reviewers who mostly post such stock texts.

    Text usage is counted per distinct text with partial aggregation and
    joined back per (reviewer, text) group, never per row.
    """
    from trustlens.functions.text import strip_whitespace

    src = reviews.where(F.col("user_id").isNotNull()).select(
        "user_id", F.lower(strip_whitespace(F.coalesce(F.col("text"), F.lit("")))).alias("t"),
        (F.col("rating") == 5.0).alias("five"))
    per_user_text = src.groupBy("user_id", "t").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("five").alias("fives"))
    text_users = per_user_text.where(F.col("t") != "").groupBy("t").agg(
        F.count(F.lit(1)).alias("users"))
    j = per_user_text.join(text_users, "t", "left")
    stock = F.coalesce(F.col("users") >= stock_users, F.lit(False))
    out = j.groupBy("user_id").agg(
        F.sum("n").alias("reviews"),
        (F.sum("fives") / F.sum("n")).alias("five_star_share"),
        (F.sum(F.when(stock, F.col("n")).otherwise(0)) / F.sum("n")).alias("stock_text_share"),
    ).where(F.col("reviews") >= min_reviews)
    return out.withColumn("suspicious", (F.col("five_star_share") >= 0.9) & (F.col("stock_text_share") >= 0.5))


def score_backtest(rows: DataFrame, scored: DataFrame, as_of: datetime, following_days: int = 365) -> DataFrame:
    """Compare products' mean ratings up to ``as_of`` with those of the days after it, by band of reliability.

    A band holds scores above the next lower whole number; band 0 only zeros.
    Means over products count each product once and only those rated both before and after.
    """
    rating, since = nan_to_null("user_rating"), F.unix_micros("date_reviewed") - int(as_of.timestamp()) * 1_000_000
    later = (since > 0) & (since <= following_days * _DAY_MICROS)
    means = rows.groupBy("parent_asin").agg(
        F.avg(F.when(since <= 0, rating)).alias("before"), F.avg(F.when(later, rating)).alias("after"), F.count(F.when(later, rating)).alias("n"))
    followed = F.col("before").isNotNull() & F.col("after").isNotNull()
    return scored.select("parent_asin", F.ceil(F.round("reliability_score", 9)).cast("int").alias("band")).join(means, "parent_asin").groupBy("band").agg(
        F.count("*").alias("products"), F.count_if(followed).alias("followed"), F.sum(F.when(followed, F.col("n")).otherwise(0)).alias("later_ratings"),
        F.avg(F.when(followed, F.col("before"))).alias("avg_before"), F.avg(F.when(followed, F.col("after"))).alias("avg_after"),
        F.round(F.avg(F.when(followed, F.abs(F.col("after") - F.col("before")))), 9).alias("mean_gap"))


def brand_year_breakdown(rows: DataFrame, stores: DataFrame, min_words: int = 5) -> DataFrame:
    """Volume, reviewer diversity and content quality by brand and year, by brand, by year and overall.

    ``rows`` are the cleaned reviews of scored products, ``stores`` has the
    ``product_store`` of each. One pass: rows are counted once for their year and
    once for all years by product and reviewer, then by product, then by brand and
    for all brands. Undated reviews are a year of their own, null.
    """
    sums = ("reviews", "short", "rich_sum", "rich_n")
    counted = review_text_quality(rows, min_words).groupBy("parent_asin", "user_id", F.year(utc_day("date_reviewed")).alias("year")).agg(
        F.count("*").alias("reviews"), F.count_if("is_short").alias("short"), F.sum("richness").alias("rich_sum"), F.count("richness").alias("rich_n"))
    reviewer, year, store = [F.col("parent_asin"), F.col("user_id")], F.col("year"), F.col("product_store")
    pairs = counted.groupingSets([[*reviewer, year], reviewer], *reviewer, year).agg(
        F.grouping("year").alias("all_years"), *[F.sum(c).alias(c) for c in sums])
    products = pairs.groupBy("parent_asin", "year", "all_years").agg(F.count("*").alias("pairs"), *[F.sum(c).alias(c) for c in sums])
    view = [year, F.col("all_years")]
    levels = products.join(stores.select("parent_asin", "product_store"), "parent_asin").groupingSets([[store, *view], view], store, *view).agg(
        F.grouping("product_store").alias("all_brands"), F.count("*").alias("products"), F.sum("pairs").alias("pairs"), *[F.sum(c).alias(c) for c in sums])
    by_year, by_brand = F.col("all_years") == 0, F.col("all_brands") == 0
    level = F.when(by_year & by_brand, "brand_year").when(by_brand, "brand").when(by_year, "year").otherwise("all")
    return levels.select(level.alias("level"), "product_store", "year", "products", "reviews", (F.col("pairs") / F.col("reviews")).alias("diversity"),
                         (F.col("short") / F.col("reviews")).alias("short_share"), F.try_divide("rich_sum", "rich_n").alias("richness"))


def credible_ratings(flagged: DataFrame, records: DataFrame) -> DataFrame:
    """Star rating of every product with and without its doubtful reviews, beside the one its listing shows.

    ``flagged`` comes from ``review_drilldown``. Copied texts, reviewers who
    reviewed the product before, and days with a burst of reviews make a rating
    doubtful. ``records`` has each product's ``average_rating``.
    """
    rating = F.when(F.col("user_rating").between(1, 5), F.col("user_rating"))
    credible = F.when(~(F.col("duplicate_text") | F.col("repeat_reviewer") | F.col("burst_day")), rating)
    found = flagged.groupBy("parent_asin").agg(
        F.count(rating).alias("ratings"), F.avg(rating).alias("avg_rating"), F.count(credible).alias("credible_count"), F.avg(credible).alias("credible_avg"))
    listed = records.select("parent_asin", nan_to_null("average_rating").alias("listed_rating"))
    return found.join(listed, "parent_asin").withColumn("overstated_by", F.round(F.col("listed_rating") - F.col("credible_avg"), 9))
