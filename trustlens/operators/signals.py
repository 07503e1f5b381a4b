"""Signals beside the scores: late lines, reviewer bursts, verified gaps, single reviews and store spellings."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.functions.numbers import nan_to_null
from trustlens.functions.text import clean_text, words
from trustlens.operators.features import as_of_micros
from trustlens.operators.reports import confidence_badge, utc_day

DAY_MS = 86_400_000
YEAR_2000_MS = int(datetime(2000, 1, 1, tzinfo=timezone.utc).timestamp()) * 1000


def _utc_day(ms: str):
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(ms) / DAY_MS).cast("int"))


def late_review_lines(reviews: DataFrame, settings: Settings = DEFAULT, late_days: int = 1,
                      span: int = 100_000) -> DataFrame:
    """Per UTC day of the reviews' own times: lines, late lines and the greatest lag.

    A line's lag is how far it lies behind the latest time among the lines up to
    it; lines dated before 2000 or after ``as_of`` don't count. The latest time
    so far is taken over stretches of ``span`` lines and then within each, so no
    task sees the whole file.
    """
    lines = reviews.select("review_seq", "timestamp").where(
        F.col("timestamp").between(YEAR_2000_MS, as_of_micros(settings) // 1000)).withColumn(
        "part", F.floor(F.col("review_seq") / span))
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lines.groupBy("part").agg(F.max("timestamp").alias("top")).select("part", F.max("top").over(so_far).alias("before"))
    within = Window.partitionBy("part").orderBy("review_seq").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lagged = lines.join(earlier, "part").withColumn(
        "lag", F.greatest("before", F.max("timestamp").over(within)) - F.col("timestamp"))
    return lagged.groupBy(_utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("lag") > late_days * DAY_MS).alias("late_reviews"),
        F.count_if(F.col("lag") > settings.recent_days * DAY_MS).alias("missed_recent"), F.max("lag").alias("max_lag_ms"))


def reviewer_burst_accounts(reviews: DataFrame, min_products: int = 5) -> DataFrame:
    """Reviewer days with five stars for at least ``min_products`` products.

    Rows count as delivered: such accounts reuse stock texts, so repeats stay.
    """
    rows = reviews.where((F.col("rating") == 5) & F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull()
                         & F.col("timestamp").isNotNull())
    per_product = rows.groupBy("user_id", _utc_day("timestamp").alias("day"), "parent_asin").agg(F.count(F.lit(1)).alias("n"))
    return per_product.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("products"), F.sum("n").alias("reviews")).where(F.col("products") >= min_products)


def verified_gap(population: DataFrame) -> DataFrame:
    """Per product: usable ratings and their mean for verified and other reviews, and the gap.

    ``population`` has cleaned review rows; null and NaN ratings are not usable.
    """
    rating = nan_to_null("user_rating")
    verified = F.coalesce(F.col("verified_purchases"), F.lit(False))
    return population.groupBy("parent_asin").agg(
        F.count(F.when(verified, rating)).alias("verified_ratings"), F.count(F.when(~verified, rating)).alias("unverified_ratings"),
        F.avg(F.when(verified, rating)).alias("verified_avg"), F.avg(F.when(~verified, rating)).alias("unverified_avg"),
    ).withColumn("rating_gap", F.col("verified_avg") - F.col("unverified_avg"))


def review_drilldown(population: DataFrame, reviews: DataFrame, scored: DataFrame, bursts: DataFrame,
                     min_words: int = 5) -> DataFrame:
    """Every scored review with the signals for and against it and its product's badge.

    ``population`` has the cleaned rows of scored products, ``reviews`` all raw
    rows (a text counts as duplicate if any other of them has it), ``bursts`` the
    product days with a burst of reviews.
    """
    text, key = F.col("_text"), F.unhex(F.sha2("_text", 256))
    copies = reviews.select(clean_text("text").alias("_text")).where(text != "").select(key.alias("_copy")).groupBy(
        "_copy").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).drop("_copies")
    repeaters = population.where(F.col("user_id").isNotNull()).groupBy("parent_asin", "user_id").agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("parent_asin", "user_id", F.lit(True).alias("_repeat"))
    days = bursts.select("parent_asin", F.col("day").alias("_day"), F.lit(True).alias("_burst"))
    badges = scored.select("parent_asin", confidence_badge().alias("badge"))
    # The cleaned text ends here: the joins move only its digest and length flag.
    rows = population.withColumn("_text", clean_text("review_text")).withColumns({
        "_copy": key, "short_text": F.size(words("_text")) < min_words, "_day": utc_day("date_reviewed")}).drop("_text")
    rows = rows.join(copies.withColumn("_copied", F.lit(True)), "_copy", "left").join(
        repeaters, ["parent_asin", "user_id"], "left").join(days, ["parent_asin", "_day"], "left").join(badges, "parent_asin")

    def known(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    return rows.select(
        "review_seq", "parent_asin", "user_id", nan_to_null("user_rating").alias("user_rating"), "date_reviewed", "review_text",
        known("verified_purchases").alias("verified"), "short_text",
        known("_copied").alias("duplicate_text"), known("_repeat").alias("repeat_reviewer"), known("_burst").alias("burst_day"), "badge")


def brand_alias_candidates(stores: DataFrame, aliases: DataFrame, min_chars: int = 5) -> DataFrame:
    """Pairs of store names that are nearly the same and not yet linked by ``aliases``.

    ``stores`` has one normalised ``product_store`` per record. A pair differs by a
    trailing word or more, or by one character if both have ``min_chars``. Names
    are matched on what a pair must share: a leading part that ends at a space,
    or the name with one character left out. The name with more records is
    canonical, then the shorter, then the first in binary order.
    """
    names = stores.where(F.col("product_store") != "").groupBy(F.col("product_store").alias("name")).agg(
        F.count(F.lit(1)).alias("records"))
    parts, chars = F.split("name", " "), F.char_length("name")
    leading = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, F.lit(1), k), " ")))
    shorter = names.select("name", F.explode(leading).alias("other")).join(names.select(F.col("name").alias("other")), "other")
    cut = F.transform(F.sequence(F.lit(1), chars), lambda k: F.concat(F.substring("name", F.lit(1), k - 1), F.substring("name", k + 1, chars)))
    keys = names.where(chars >= min_chars).select("name", F.explode(F.array_distinct(F.array_append(cut, F.col("name")))).alias("key"))
    close = keys.join(keys.withColumnRenamed("name", "other"), "key").where(
        (F.col("name") != F.col("other")) & (F.levenshtein("name", "other") == 1))
    pairs = shorter.select("name", "other").union(close.select("name", "other")).select(
        F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(names.select(F.col("name").alias(side), F.struct(
            (-F.col("records")).alias("r"), chars.alias("c"), F.col("name").alias("n")).alias(f"_{side}")), side)
    first, second = F.least("_a", "_b"), F.greatest("_a", "_b")
    found = pairs.select(second["n"].alias("alias"), first["n"].alias("canonical"), (-second["r"]).alias("alias_records"),
                         (-first["r"]).alias("canonical_records"))
    known = aliases.select("alias", "canonical").union(aliases.select("canonical", "alias"))
    return found.join(known, ["alias", "canonical"], "left_anti")
