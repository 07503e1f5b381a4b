"""End-to-end runs: the reliability run, the dashboard refresh and incremental rescoring.

Each stage's table is committed by Spark's write protocol (a ``_SUCCESS``
marker) under a fingerprint of the inputs' rows and the settings. Rerunning a run
into the same output folder reuses every stage that committed for the same
inputs and settings and recomputes the rest, so a stopped run resumes and a run
on other reviews never returns old scores. Nothing is ever deleted: an
interrupted stage is rewritten into a new attempt folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.operators import reports
from trustlens.operators.features import finish_features, product_partials, recent_cutoff, reviewer_partials
from trustlens.plans import cleaning as clean_plan
from trustlens.plans import scoring as score_plan
from trustlens.session import materialize
from trustlens.sources.commits import write_once


def fingerprint(settings: Settings, *tables: DataFrame | None) -> str:
    """A digest of the settings and of all rows of ``tables``, in any order; one scan each."""
    parts = [repr(settings)]
    for t in tables:
        if t is not None:
            row = F.xxhash64(*t.columns).cast("decimal(38,0)")
            parts += [t.schema.simpleString(), str(tuple(t.agg(F.count(F.lit(1)), F.sum(row)).first()))]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def review_reliability_run(spark: SparkSession, reviews: DataFrame, meta: DataFrame, out_dir: str,
                           aliases: DataFrame | None = None, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """Raw tables to committed cleaned and scored tables.

    Stages: cleaned review rows, cleaned catalogue records, scored products. A
    product's reviews stay rows throughout, however many it has.
    """
    out, key = out_dir.rstrip("/"), fingerprint(settings, reviews, meta, aliases)
    rows = write_once(spark, lambda: clean_plan.clean_review_rows(reviews, settings), f"{out}/clean_review_rows", key)
    catalog = write_once(spark, lambda: clean_plan.clean_catalog_records(meta, aliases, settings),
                          f"{out}/clean_catalog_records", key)
    result = {"clean_review_rows": rows, "clean_catalog_records": catalog}

    def scored():
        keys = catalog.select("parent_asin")
        feats = score_plan.features_from_rows(rows, keys, settings)
        cat = catalog.select("parent_asin", "product_title", "product_store", "product_price",
                             "price_unavailable", "total_ratings")
        return score_plan.score_products(feats, settings).join(cat, "parent_asin", "inner")

    result["scored_products"] = write_once(spark, scored, f"{out}/scored_products", key)
    return result


def dashboard_refresh(spark: SparkSession, reviews: DataFrame, meta: DataFrame, aliases: DataFrame | None,
                      out_dir: str, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """The three dashboard tables from one scoring run (scores computed once)."""
    out, key = out_dir.rstrip("/"), fingerprint(settings, reviews, meta, aliases)
    run = review_reliability_run(spark, reviews, meta, f"{out}/run", aliases, settings)
    scored = run["scored_products"]
    population = run["clean_review_rows"].where(F.col("parent_asin").isNotNull()).join(
        scored.select("parent_asin"), "parent_asin", "left_semi")
    return {
        "brand_confidence": write_once(spark, lambda: reports.brand_confidence(scored),
                                        f"{out}/brand_confidence", key),
        "reliability_breakdown": write_once(
            spark, lambda: reports.reliability_breakdown(scored, population), f"{out}/reliability_breakdown", key),
        "example_review_badges": write_once(
            spark, lambda: reports.example_review_badges(population, scored), f"{out}/example_review_badges", key),
    }


# ---------------------------------------------------------------- incremental rescoring

def merge_reviewer_partials(partials: DataFrame) -> DataFrame:
    """Combine reviewer partials of the same (product, reviewer) from several batches."""
    return partials.groupBy("parent_asin", "user_id").agg(
        F.sum("n").alias("n"), F.sum("verified").alias("verified"), F.sum("rated").alias("rated"),
        F.sum("s1").alias("s1"), F.sum("s2").alias("s2"), F.sum("s3").alias("s3"), F.sum("s4").alias("s4"),
        F.min("rmin").alias("rmin"), F.max("rmax").alias("rmax"), F.min("first_seq").alias("first_seq"),
        F.min_by("first_rating", F.col("first_seq")).alias("first_rating"),
        F.sum("helpful_total").alias("helpful_total"), F.min("first_date").alias("first_date"),
        F.sum("recent").alias("recent"),
    )


def _dedup_keys(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("text_key"),
                       "review_seq")


def _recent_dates(rows: DataFrame, settings: Settings) -> DataFrame:
    """How many reviews of each product bear each date that is recent at ``as_of``.

    What is no longer recent never is again, as ``as_of`` only moves forward.
    """
    count = F.sum("n") if "n" in rows.columns else F.count(F.lit(1))
    return rows.where(F.col("date_reviewed") >= recent_cutoff(settings)).groupBy("parent_asin", "date_reviewed").agg(
        count.alias("n"))


def build_feature_state(spark: SparkSession, reviews: DataFrame, state_dir: str,
                        settings: Settings = DEFAULT) -> str:
    """Store what later batches need: reviewer partials of the kept reviews, the
    dates of recent ones, and the first sequence of every (reviewer, text) key."""
    kept = clean_plan.clean_review_rows(reviews, settings).where(F.col("parent_asin").isNotNull())
    version = f"{state_dir.rstrip('/')}/version={uuid.uuid4().hex[:12]}"
    reviewer_partials(kept, settings).write.parquet(f"{version}/partials")
    _recent_dates(kept, settings).write.parquet(f"{version}/recent")
    _dedup_keys(reviews).groupBy("user_id", "text_key").agg(F.min("review_seq").alias("first_seq")) \
        .write.parquet(f"{version}/keys")
    return version


def incremental_score_refresh(spark: SparkSession, state_version: str, new_reviews: DataFrame,
                              meta: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, str]:
    """Fold a batch of later review lines into stored features and rescore.

    Lines whose (reviewer, text) key was already seen are dropped, the rest
    are deduplicated among themselves, turned into reviewer partials and
    merged with the stored ones (an upsert by product and reviewer); product
    features, global statistics and scores are then recomputed from the
    per-product table, which equals a full rerun on all lines. ``as_of`` in
    ``settings`` may lie later than at the last refresh, never earlier. Returns
    the scored products and the new state version.
    """
    partials = spark.read.parquet(f"{state_version}/partials")
    keys = spark.read.parquet(f"{state_version}/keys")
    if keys.schema["text_key"].dataType.typeName() == "string":  # states stored with digests as hex text
        keys = keys.withColumn("text_key", F.unhex("text_key"))
    seen = keys.select(F.col("user_id").alias("_u"), F.col("text_key").alias("_k"))
    cand = _dedup_keys(new_reviews)
    batch = cand.join(seen, cand["user_id"].eqNullSafe(seen["_u"]) & (cand["text_key"] == seen["_k"]),
                      "left_anti")
    fresh = new_reviews.join(batch.select("review_seq"), "review_seq", "left_semi")
    kept = clean_plan.clean_review_rows(fresh, settings).where(F.col("parent_asin").isNotNull())
    merged = merge_reviewer_partials(partials.unionByName(reviewer_partials(kept, settings)))
    new_keys = keys.unionByName(_dedup_keys(fresh).groupBy("user_id", "text_key").agg(
        F.min("review_seq").alias("first_seq")))
    version = f"{state_version.rsplit('/', 1)[0]}/version={uuid.uuid4().hex[:12]}"
    merged.write.parquet(f"{version}/partials")
    new_keys.write.parquet(f"{version}/keys")
    _recent_dates(spark.read.parquet(f"{state_version}/recent").unionByName(_recent_dates(kept, settings)), settings) \
        .write.parquet(f"{version}/recent")
    recent = spark.read.parquet(f"{version}/recent").groupBy("parent_asin").agg(F.sum("n").alias("recent"))
    stored = product_partials(spark.read.parquet(f"{version}/partials")).drop("recent").join(recent, "parent_asin", "left")
    feats = finish_features(stored.na.fill(0, ["recent"]), settings).select(
        *score_plan.FEATURE_COLUMNS, "helpful_total").join(score_plan.catalog_keys(meta), "parent_asin", "inner")
    feats = score_plan.add_global_flags(materialize(feats), settings).select(*score_plan.PRODUCT_FEATURE_COLUMNS)
    return score_plan.score_products(feats, settings), version
