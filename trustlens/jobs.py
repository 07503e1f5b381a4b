"""Ready-to-run jobs over a data folder of Parquet tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``reviews``, ``product_meta``, ``review_labels``,
``store_aliases``, ``feed_lines``) and returns a lazy DataFrame. Jobs that
produce a durable table write it under the session's work folder
(``spark.checkpoint.dir``) and return the rows read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.functions.arrays import clean_list_text
from trustlens.functions.numbers import nan_to_null
from trustlens.functions.text import clean_text as clean_text_col
from trustlens.functions.text import remove_special_chars as remove_special_chars_col
from trustlens.operators import approx, bundles, cleaning, consensus, graph, quality, refinement, reports, similarity
from trustlens.operators import reviewers, signals, validation
from trustlens.operators import joins
from trustlens.operators.features import review_features
from trustlens.operators.outliers import cap_at_quantile
from trustlens.plans import cleaning as clean_plan
from trustlens.plans import history, influence, intake
from trustlens.plans import scoring as score_plan
from trustlens.session import materialize, new_output_dir
from trustlens.sources import jsonl
from trustlens.sources.sinks import roundtrip, write_table
from trustlens.sources.tables import load_table, rename_meta, rename_reviews


def _reviews(spark, d):
    return load_table(spark, d, "reviews")


def _meta(spark, d):
    return load_table(spark, d, "product_meta")


def _aliases(spark, d):
    return load_table(spark, d, "store_aliases")


def _labels(spark, d):
    return load_table(spark, d, "review_labels")


def _raw_bundle_rows(spark, d) -> DataFrame:
    """Raw review rows with engine names and UTC timestamps (no fill or dedup)."""
    return cleaning.convert_timestamp(rename_reviews(_reviews(spark, d)))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- cleaning steps

def fill_missing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null review text becomes '' and a null image list becomes []."""
    df = cleaning.fill_missing(_reviews(spark, data_dir), {"text": "", "images": []})
    return df.select("review_seq", "text", "images")


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """First review per (user, exact text) across products, null text read as ''."""
    df = cleaning.fill_missing(_reviews(spark, data_dir), {"text": ""})
    return cleaning.dedup_reviews(df, keys=("user_id", "text")).select("review_seq", "user_id", "text")


def dedup_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """First catalogue record per product key (a null key is one key)."""
    return cleaning.dedup_meta(_meta(spark, data_dir)).select(
        "meta_seq", "parent_asin", "title", "store", "price", "rating_number")


def convert_review_timestamps(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Epoch review times to UTC timestamps."""
    df = rename_reviews(_reviews(spark, data_dir))
    return cleaning.convert_timestamp(df, "date_reviewed", settings.timestamp_unit).select(
        "review_seq", "date_reviewed")


def strip_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text as a string without outer Unicode white space."""
    df = rename_reviews(_reviews(spark, data_dir))
    return cleaning.strip_text(df, "review_text").select("review_seq", "review_text")


def clean_product_titles(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Display title of every catalogue record."""
    df = rename_meta(_meta(spark, data_dir))
    return cleaning.clean_product_titles(df, settings).select("meta_seq", "product_title")


def meta_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image count and numeric rating count and price of every catalogue record."""
    df = cleaning.meta_metrics(rename_meta(_meta(spark, data_dir)))
    return df.select("meta_seq", "image_count", "total_ratings", "product_price")


def normalize_brand(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Normalised store name of every catalogue record."""
    df = rename_meta(_meta(spark, data_dir))
    return cleaning.normalize_brand(df, _aliases(spark, data_dir), settings).select(
        "meta_seq", "product_store")


def price_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric price (0 when unavailable) and its availability flag."""
    df = cleaning.price_flag(rename_meta(_meta(spark, data_dir)))
    return df.select("meta_seq", "product_price", "price_unavailable")


def clean_catalog_records(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The cleaned catalogue table (written), one record per product."""
    df = clean_plan.clean_catalog_records(_meta(spark, data_dir), _aliases(spark, data_dir), settings)
    return _written(spark, df, "clean_catalog_records")


def clean_review_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The cleaned review table (written), one row per kept review."""
    return _written(spark, clean_plan.clean_review_rows(_reviews(spark, data_dir), settings),
                    "clean_review_rows")


def clean_reviews_and_meta(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The cleaned product table (written, sorted by product key)."""
    df = clean_plan.clean_reviews_and_meta(_reviews(spark, data_dir), _meta(spark, data_dir), settings)
    return _written(spark, df, "clean_reviews_and_meta").orderBy("parent_asin")


def cleaned_products_roundtrip(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The cleaned product table written, rewritten in place, and read back."""
    df = clean_plan.clean_reviews_and_meta(_reviews(spark, data_dir), _meta(spark, data_dir), settings)
    path = new_output_dir(spark, "cleaned_products")
    roundtrip(df, path)
    return roundtrip(df, path, mode="overwrite")


# ---------------------------------------------------------------- product statistics

def _counts(spark, d):
    return refinement.product_counts(rename_reviews(_reviews(spark, d)))


def clipped_verified_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified share per product clipped to [0, 1]."""
    return refinement.clipped_verified_ratio(_counts(spark, data_dir)).select("parent_asin", "verified_ratio")


def baseline_confidence(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """``ln(1 + reviews) * mean rating`` per product, clipped to [0, 5]."""
    return refinement.baseline_confidence(_counts(spark, data_dir), settings).select(
        "parent_asin", "baseline_confidence")


def low_volume_flag(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Products with fewer than five reviews."""
    return refinement.low_volume_flag(_counts(spark, data_dir), settings).select(
        "parent_asin", "review_count", "low_volume_flag")


def cap_helpful_votes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-product vote totals capped at their 99th percentile, with the cap."""
    totals = _reviews(spark, data_dir).where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.sum(F.coalesce(F.col("helpful_vote"), F.lit(0))).alias("helpful_votes"))
    return cap_at_quantile(totals, "helpful_votes", settings.helpful_cap_quantile, cap_column="cap")


def review_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its product's review count."""
    df = refinement.attach_product_stats(rename_reviews(_reviews(spark, data_dir)))
    return df.select("review_seq", "review_count")


def avg_rating_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with its product's mean usable rating."""
    df = refinement.attach_product_stats(rename_reviews(_reviews(spark, data_dir)))
    return df.select("review_seq", "avg_rating")


def aggregate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product aligned review lists in file order, with summed votes."""
    return bundles.aggregate_reviews(_raw_bundle_rows(spark, data_dir))


def aggregate_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue records collapsed to one row per product."""
    return bundles.aggregate_meta(rename_meta(_meta(spark, data_dir)))


def collapse_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified reviews and helpful votes of every product as whole numbers."""
    verified = F.coalesce(F.col("verified_purchase"), F.lit(False))
    return _reviews(spark, data_dir).where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.count_if(verified).alias("verified_purchases"),
        F.sum(F.coalesce(F.col("helpful_vote"), F.lit(0))).cast("long").alias("helpful_votes"))


def explode_review_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its position among its product's reviews, in file order."""
    rows = rename_reviews(_reviews(spark, data_dir))
    return bundles.review_positions(rows).select("parent_asin", "pos", nan_to_null("user_rating").alias("user_rating"))


def join_reviews_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product review counts joined to first catalogue records (inner)."""
    counts = _reviews(spark, data_dir).where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("review_count"))
    first = clean_plan.first_catalog_records(_meta(spark, data_dir)).select(
        "parent_asin", "meta_seq", F.col("product_title").alias("title"))
    return counts.join(first, "parent_asin", "inner")


def left_join_reviews_meta(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    """Review rows joined to first catalogue records; null keys match null keys."""
    first = cleaning.dedup_meta(_meta(spark, data_dir)).select("parent_asin", "meta_seq", "title")
    rv = _reviews(spark, data_dir).select("review_seq", "parent_asin")
    return joins.left_join_reviews_meta(rv, first, how=how).select("review_seq", "parent_asin", "meta_seq", "title")


def merge_and_align(spark: SparkSession, data_dir: str, target_length: int = 5, pad: str = "") -> DataFrame:
    """Review bundles left-joined to catalogue records, lists forced to a length.

    Only each product's first ``target_length`` reviews can survive the
    alignment, so the bundle is built from those alone.
    """
    rows = rename_reviews(_reviews(spark, data_dir))
    b = bundles.first_k_lists(rows, ("user_id", "review_text"), max(target_length, 0))
    if target_length <= 0:
        b = rows.where(F.col("parent_asin").isNotNull()).select("parent_asin").distinct().withColumns(
            {"user_id": F.lit(None).cast("array<string>"), "review_text": F.lit(None).cast("array<string>")})
    first = cleaning.dedup_meta(_meta(spark, data_dir)).select("parent_asin", "meta_seq")
    joined = b.join(first, "parent_asin", "left")
    return joins.align_list_columns(joined, ["user_id", "review_text"], target_length, pad).select(
        "parent_asin", "user_id", "review_text", "meta_seq")


# ---------------------------------------------------------------- features and scores

def _features(spark, d, settings=DEFAULT):
    return score_plan.product_review_features(_reviews(spark, d), _meta(spark, d), settings)


def product_review_features(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The product feature table (written)."""
    return _written(spark, _features(spark, data_dir, settings), "product_review_features")


def verified_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified count and share per scored product."""
    return _features(spark, data_dir).select("parent_asin", "verified_purchases", "verified_ratio")


def rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation, corrected skewness and kurtosis of ratings."""
    return _features(spark, data_dir).select(
        "parent_asin", "avg_rating", "rating_std", "rating_skew", "rating_kurtosis")


def rating_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose mean rating is a z-score outlier."""
    return _features(spark, data_dir).select("parent_asin", "avg_rating", "rating_outlier")


def helpful_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose capped vote total is an IQR outlier."""
    return _features(spark, data_dir).select("parent_asin", "helpful_votes", "helpful_outlier")


def review_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the earliest review, share of recent reviews and velocity."""
    return _features(spark, data_dir).select(
        "parent_asin", "review_age_days", "recent_review_ratio", "review_velocity")


def reviewer_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers and repeat-reviewer share."""
    return _features(spark, data_dir).select(
        "parent_asin", "unique_users", "user_products_reviewed", "repeat_reviewer_ratio")


def review_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose review count is an IQR outlier."""
    return reports.review_count_outliers(_features(spark, data_dir))


def confidence_score(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Confidence score per scored product."""
    return score_plan.scored_products(_reviews(spark, data_dir), _meta(spark, data_dir), settings).select(
        "parent_asin", "confidence_score")


def reliability_score(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Confidence and reliability score per scored product."""
    return score_plan.scored_products(_reviews(spark, data_dir), _meta(spark, data_dir), settings).select(
        "parent_asin", "confidence_score", "reliability_score")


def _scored_catalog(spark, d, settings=DEFAULT):
    return score_plan.scored_with_catalog(_reviews(spark, d), _meta(spark, d), _aliases(spark, d), settings)


def most_reliable_products(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most reliable products, ranked."""
    return reports.most_reliable_products(_scored_catalog(spark, data_dir), k)


def top_products_per_brand(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most reliable products of every brand."""
    return reports.top_products_per_brand(_scored_catalog(spark, data_dir), k)


def brand_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand products, reviews and review-weighted mean scores."""
    return reports.brand_confidence(_scored_catalog(spark, data_dir))


def _population(spark, d, settings=DEFAULT):
    return score_plan.review_population(_reviews(spark, d), _meta(spark, d), settings)


def _population_and_scores(spark, d, settings=DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Cleaned reviews of scored products, prepared once, and the scores made from them."""
    rows = materialize(_population(spark, d, settings).drop("images_link"))
    return rows, score_plan.score_products(score_plan.features_from_rows(rows, None, settings), settings)


def reliability_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand volume, reviewer diversity and content quality."""
    rows, scored = _population_and_scores(spark, data_dir)
    stores = clean_plan.clean_catalog_records(_meta(spark, data_dir), _aliases(spark, data_dir)).select(
        "parent_asin", "product_store")
    return reports.reliability_breakdown(scored.join(stores, "parent_asin"), rows)


def example_review_badges(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` helpful reviews per product with the product's confidence badge."""
    return reports.example_review_badges(*_population_and_scores(spark, data_dir), k)


# ---------------------------------------------------------------- investigations

def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed products without a catalogue record."""
    return reports.orphan_reviews(_reviews(spark, data_dir), score_plan.catalog_keys(_meta(spark, data_dir)))


def repeated_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts used by two or more review rows."""
    return reports.repeated_review_texts(_reviews(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-reviewer activity profile."""
    return reports.reviewer_activity(_reviews(spark, data_dir))


def review_burst_detection(spark: SparkSession, data_dir: str, min_reviews: int = 10) -> DataFrame:
    """Product days with a burst of cleaned reviews."""
    return reports.review_burst_detection(clean_plan.clean_review_rows(_reviews(spark, data_dir)), min_reviews)


def reviewer_overlap_pairs(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Product pairs sharing many reviewers."""
    return graph.reviewer_overlap_pairs(_reviews(spark, data_dir), min_shared)


def reviewer_product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the reviewer-product graph."""
    return graph.reviewer_product_components(_reviews(spark, data_dir))


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review pairs with nearly, not exactly, equal cleaned texts."""
    return similarity.near_duplicate_reviews(_reviews(spark, data_dir))


def approx_unique_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per product."""
    return approx.approx_unique_reviewers(_reviews(spark, data_dir))


def approx_helpful_vote_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 99th-percentile cap of product vote totals."""
    return approx.approx_helpful_vote_cap(_reviews(spark, data_dir))


def validate_review_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Failure counts per validity check; failing rows are written to quarantine."""
    flagged = validation.flag_rows(_reviews(spark, data_dir), score_plan.catalog_keys(_meta(spark, data_dir)),
                                   settings)
    flagged = materialize(flagged.select("review_seq", *validation.CHECKS))
    write_table(validation.quarantine(flagged), new_output_dir(spark, "review_quarantine"))
    return validation.check_counts(flagged)


# ---------------------------------------------------------------- text and lists

def clean_text_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain lower-case review text."""
    return _reviews(spark, data_dir).select("review_seq", clean_text_col("text").alias("clean_text"))


def remove_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text reduced to ASCII letters, digits and white space."""
    return _reviews(spark, data_dir).select("review_seq", remove_special_chars_col("text").alias("plain_text"))


def normalize_list_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text cleaning of every catalogue feature bullet."""
    return _meta(spark, data_dir).select("meta_seq", clean_list_text("features").alias("features_clean"))


def align_list_columns(spark: SparkSession, data_dir: str, target_length: int = 4, pad: str = "") -> DataFrame:
    """Catalogue feature and image lists forced to a fixed length."""
    df = joins.align_list_columns(_meta(spark, data_dir), ["features", "images"], target_length, pad)
    return df.select("meta_seq", "features", "images")


# ---------------------------------------------------------------- content and labels

def content_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product short, duplicate and richness figures of review texts."""
    return quality.content_quality(_reviews(spark, data_dir))


def sentiment_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product share of annotator labels agreeing with the stars."""
    return quality.sentiment_consistency(_reviews(spark, data_dir), _labels(spark, data_dir))


def normalized_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product confidence in [0, 1] from diversity, richness and consistency."""
    return quality.normalized_confidence(_reviews(spark, data_dir), _labels(spark, data_dir))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator label volume and agreement."""
    return quality.label_agreement(_reviews(spark, data_dir), _labels(spark, data_dir))


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment model on labels of reviews outside the evaluation
    fold (``review_seq % 5 == 0``), save it, and write predictions for every
    review with text."""
    from trustlens.operators import sentiment

    reviews = _reviews(spark, data_dir)
    train = sentiment.training_rows(reviews, _labels(spark, data_dir), holdout=(F.col("review_seq") % 5 == 0))
    model = sentiment.fit_sentiment(train)
    sentiment.save_model(model, new_output_dir(spark, "sentiment_model"))
    return _written(spark, sentiment.predict_sentiment(model, reviews), "sentiment_predictions")


# ---------------------------------------------------------------- ingestion

def ingest_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows parsed from delivered review lines (written); bad
    lines are written to a quarantine table."""
    lines = jsonl.feed_lines_of(load_table(spark, data_dir, "feed_lines"), "reviews-")
    good, bad = jsonl.ingest_lines(lines, "review")
    write_table(bad.select("line_id", "file_name", "line"), new_output_dir(spark, "review_lines_quarantine"))
    return _written(spark, good, "review_rows")


def ingest_meta_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue rows parsed from delivered catalogue lines (written);
    bad lines are written to a quarantine table."""
    lines = jsonl.feed_lines_of(load_table(spark, data_dir, "feed_lines"), "meta-")
    good, bad = jsonl.ingest_lines(lines, "meta")
    write_table(bad.select("line_id", "file_name", "line"), new_output_dir(spark, "meta_lines_quarantine"))
    return _written(spark, good, "meta_rows")


# ---------------------------------------------------------------- composed runs

def score_cleaned_products(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The scoring stage (written) on cleaned tables handed over as Parquet:
    review rows and one row per product become features, flags and both scores."""
    rows = clean_review_rows(spark, data_dir, settings)
    catalog = _written(spark, clean_plan.clean_catalog_records(_meta(spark, data_dir), None, settings), "clean_catalog_records")
    feats = score_plan.features_from_rows(rows, catalog.select("parent_asin"), settings)
    carried = ["product_title", "product_store", "product_price", "price_unavailable", "total_ratings"]
    scored = score_plan.score_products(feats, settings).join(catalog.select("parent_asin", *carried), "parent_asin")
    return _written(spark, scored.select("parent_asin", *carried, *score_plan.PRODUCT_FEATURE_COLUMNS[1:],
                                         "confidence_score", "reliability_score"), "scored_products")


def review_reliability_run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Raw tables to committed cleaned and scored tables; returns the scored table.

    Rerunning into the same folder resumes from the stages already committed.
    """
    from trustlens.plans import runs

    out = runs.review_reliability_run(spark, _reviews(spark, data_dir), _meta(spark, data_dir),
                                      new_output_dir(spark, "reliability_run"), _aliases(spark, data_dir),
                                      settings)
    return out["scored_products"]


def dashboard_refresh(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rebuild the brand confidence, reliability breakdown and review badge
    tables from one scoring run; returns each table's name and row count."""
    from functools import reduce

    from trustlens.plans import runs

    tables = runs.dashboard_refresh(spark, _reviews(spark, data_dir), _meta(spark, data_dir),
                                    _aliases(spark, data_dir), new_output_dir(spark, "dashboard"), settings)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- further investigations

def rating_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored product: one- and five-star share and the all-extremes flag."""
    return reports.rating_polarization(_population(spark, data_dir))


def prolific_stock_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent reviewers with their five-star and stock-text shares."""
    return reports.prolific_stock_reviewers(_reviews(spark, data_dir))


def refine_products(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One refined row per scored product: brand, ratios, capped votes, baseline confidence, price and flags."""
    first = clean_plan.first_catalog_records(_meta(spark, data_dir)).select("parent_asin", "product_store", "product_price")
    features = review_features(clean_plan.clean_review_rows(_reviews(spark, data_dir), settings), settings)
    products = materialize(features.withColumnRenamed("helpful_total", "helpful_votes").join(first, "parent_asin"))
    return refinement.refine_products(products, settings, _aliases(spark, data_dir)).select(
        "parent_asin", "product_store", "review_count", "verified_ratio", "helpful_votes", "confidence_score",
        "product_price", "price_unavailable", "low_volume_flag", "recent_review_ratio", "review_velocity")


def brand_normalized_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand confidence in [0, 1] over all reviews of its products."""
    first = clean_plan.first_catalog_records(_meta(spark, data_dir)).select("parent_asin", "product_store")
    brands = cleaning.normalize_brand(first, _aliases(spark, data_dir))
    rows = _reviews(spark, data_dir).join(brands, "parent_asin").withColumn("parent_asin", F.col("product_store"))
    rows = materialize(rows.select("review_seq", "parent_asin", "user_id", "rating", "text"))
    volume = rows.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("reviews"))
    return volume.join(quality.normalized_confidence(rows, _labels(spark, data_dir)), "parent_asin").select(
        F.col("parent_asin").alias("product_store"), "reviews", "diversity", "richness", "consistency", "normalized_confidence")


def late_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, review lines that arrived long after later ones."""
    return signals.late_review_lines(_reviews(spark, data_dir))


def _delivered(spark, d) -> DataFrame:
    """Reviews of all deliveries; later ones have higher sequence numbers."""
    return _reviews(spark, d).unionByName(load_table(spark, d, "new_reviews"))


def reviewer_burst_accounts(spark: SparkSession, data_dir: str, min_products: int = 5) -> DataFrame:
    """Reviewers who give many products five stars within one day."""
    return signals.reviewer_burst_accounts(_delivered(spark, data_dir), min_products)


def verified_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored product, mean rating of verified minus other reviews."""
    return signals.verified_gap(_population(spark, data_dir))


def delivery_score_changes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                           after_as_of: datetime = datetime(2023, 11, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Scores of every product before and after the next delivery; the scores after are also written."""
    reviews, meta, everything = _reviews(spark, data_dir), _meta(spark, data_dir), _delivered(spark, data_dir)
    scores = ["confidence_score", "reliability_score"]
    before = score_plan.scored_products(reviews, meta, settings).select(
        "parent_asin", F.col("review_count").alias("_old"), *[F.col(c).alias(f"{c.split('_')[0]}_before") for c in scores])
    later = settings.with_(as_of=after_as_of)
    after = _written(spark, score_plan.scored_products(everything, meta, later), "scored_products")
    return after.join(before, "parent_asin", "left").select(
        "parent_asin", "review_count", (F.col("review_count") - F.coalesce("_old", F.lit(0))).alias("added_reviews"),
        "confidence_before", F.col("confidence_score").alias("confidence_after"),
        "reliability_before", F.col("reliability_score").alias("reliability_after"))


def review_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored review with its signals and its product's badge (written)."""
    reviews = _reviews(spark, data_dir)
    rows, scored = _population_and_scores(spark, data_dir)
    return _written(spark, signals.review_drilldown(rows, reviews, scored, review_burst_detection(spark, data_dir)), "review_drilldown")


def brand_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store spellings that look like one store but have no alias yet."""
    aliases = _aliases(spark, data_dir)
    stores = rename_meta(_meta(spark, data_dir)).where(F.col("product_store").isNotNull()).select("product_store")
    return signals.brand_alias_candidates(materialize(cleaning.normalize_brand(stores, aliases)), aliases)


def score_delivered_files(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Delivered JSON lines to scored products: unreadable lines, cleaned tables and scores are all written."""
    reviews = ingest_review_json(spark, data_dir).withColumnRenamed("line_id", "review_seq")
    records = ingest_meta_json(spark, data_dir).withColumnRenamed("line_id", "meta_seq")
    rows = _written(spark, clean_plan.clean_review_rows(reviews, settings), "clean_review_rows")
    catalog = _written(spark, clean_plan.clean_catalog_records(records, _aliases(spark, data_dir), settings), "clean_catalog_records")
    scored = score_plan.score_products(score_plan.features_from_rows(rows, catalog.select("parent_asin"), settings), settings)
    return _written(spark, scored.join(catalog.select("parent_asin", "product_title", "product_store"), "parent_asin").select(
        "parent_asin", "product_title", "product_store", "review_count", "avg_rating", "confidence_score", "reliability_score"),
        "scored_products")


# ---------------------------------------------------------------- scores through time

def reliability_history(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Both scores of every product at the start of each quarter (written)."""
    rows = clean_plan.clean_review_rows(_reviews(spark, data_dir), settings)
    scored = history.scores_over_time(rows, score_plan.catalog_keys(_meta(spark, data_dir)), history.quarter_starts(), settings)
    return _written(spark, scored.select(F.date_from_unix_date((F.col("as_of") / 86_400_000_000).cast("int")).alias("as_of"),
                                         "parent_asin", "review_count", "confidence_score", "reliability_score"), "reliability_history")


def score_backtest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                   as_of: datetime = datetime(2022, 10, 1, tzinfo=timezone.utc), following_days: int = 365) -> DataFrame:
    """Per band of reliability at ``as_of``, how far mean ratings moved in the days that followed."""
    rows = materialize(_population(spark, data_dir, settings).select(
        "parent_asin", "user_id", "review_seq", "user_rating", "date_reviewed", "verified_purchases", "helpful_votes"))
    scored = history.scores_over_time(rows, rows.select("parent_asin").distinct(), [as_of], settings)
    return reports.score_backtest(rows, scored, as_of, following_days)


def reviewer_score_influence(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, min_reviews: int = 10) -> DataFrame:
    """Per reviewer of ``min_reviews`` or more, how the scores of their products change without them; scores of each product are written."""
    reviews = _reviews(spark, data_dir)
    prolific = reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_reviews)
    pairs = influence.scores_without(_population(spark, data_dir, settings), prolific.select("user_id"), settings)
    return influence.reviewer_influence(_written(spark, pairs, "scores_without_reviewer"))


def delivery_intake(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Take the next delivery into a review table published from all earlier ones; returns each new line's status."""
    folder = new_output_dir(spark, "published_reviews")
    intake.take_delivery(spark, _reviews(spark, data_dir), folder, settings)
    return intake.take_delivery(spark, load_table(spark, data_dir, "new_reviews"), folder, settings)


def prepare_for_merge(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Catalogue side of the merge, one row per product; the review side is written."""
    review_side, catalog_side = clean_plan.prepare_for_merge(_reviews(spark, data_dir), _meta(spark, data_dir), settings)
    write_table(review_side, new_output_dir(spark, "merge_reviews"))
    return catalog_side


def consensus_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely true sentiment of every labelled review; annotators' accuracies are written."""
    found, annotators = consensus.consensus_sentiment(_labels(spark, data_dir))
    write_table(annotators, new_output_dir(spark, "annotator_accuracy"))
    return found


def _brands(spark, d) -> DataFrame:
    first = clean_plan.first_catalog_records(_meta(spark, d)).select("parent_asin", "product_store")
    return cleaning.normalize_brand(first, _aliases(spark, d))


def brand_year_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability breakdown by brand and year, with subtotals for brands, years and everything."""
    return reports.brand_year_breakdown(_population(spark, data_dir), _brands(spark, data_dir))


def brand_reviewer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated reviewers of every brand by month, year and in total; the monthly sketches are written."""
    rows = _reviews(spark, data_dir).where("user_id is not null and timestamp is not null").select("parent_asin", "user_id", "timestamp")
    sketches = approx.reviewer_sketches(rows.join(_brands(spark, data_dir), "parent_asin"))
    return approx.brand_reviewer_reach(_written(spark, sketches, "reviewer_sketches"))


def credible_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star ratings without doubtful reviews, beside the listed ones (written)."""
    records = cleaning.dedup_meta(_meta(spark, data_dir).where("parent_asin is not null"))
    return _written(spark, reports.credible_ratings(review_drilldown(spark, data_dir), records), "credible_ratings")


def reviewer_trust(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """How far every reviewer can be trusted, by agreement with other trusted ones; products' weighted ratings are written."""
    found, rated = reviewers.reviewer_trust(clean_plan.clean_review_rows(_reviews(spark, data_dir), settings))
    write_table(rated, new_output_dir(spark, "trusted_ratings"))
    return found


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of reviewers who rate the same products alike within a day; the linked pairs are written."""
    columns = ["user_id", "parent_asin", "rating", "timestamp"]
    rows = _reviews(spark, data_dir).select(columns).union(load_table(spark, data_dir, "new_reviews").select(columns))
    return reviewers.reviewer_rings(_written(spark, reviewers.agreeing_reviewers(rows), "reviewer_links"))
