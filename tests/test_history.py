"""Scores through time against full runs at single dates."""

import pytest
from pyspark.sql import functions as F

from trustlens import jobs
from trustlens.config import DEFAULT
from trustlens.plans import history
from trustlens.plans import scoring
from trustlens.plans.cleaning import clean_review_rows
from trustlens.sources.tables import load_table

SCORES = ["review_count", "confidence_score", "reliability_score"]


def by_product(df):
    return {r["parent_asin"]: (r["review_count"], *(pytest.approx(r[c], abs=1e-9) for c in SCORES[1:])) for r in df.collect()}


def test_every_date_equals_a_run_of_its_own(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = clean_review_rows(load_table(spark, d, "reviews")).drop("images_link", "review_text")
    keys = scoring.catalog_keys(load_table(spark, d, "product_meta"))
    found = jobs.reliability_history(spark, d).cache()
    for instant in history.quarter_starts()[0::9]:
        settings = DEFAULT.with_(as_of=instant)
        until = rows.where(F.unix_micros("date_reviewed") <= int(instant.timestamp()) * 1_000_000)
        want = scoring.score_products(scoring.features_from_rows(until, keys, settings), settings)
        got = found.where(F.col("as_of") == F.lit(instant.date()))
        assert got.count() > 10
        assert by_product(got) == by_product(want)


def test_a_review_on_the_date_itself_counts_and_ninety_days_later_is_recent(spark):
    day, quarters = 86_400_000_000, history.quarter_starts((2022, 1), (2022, 4))
    start = int(quarters[0].timestamp()) * 1_000_000
    rows = spark.createDataFrame(
        [(1, "a", "u", start, 5.0), (2, "a", "u", start + 1, 4.0), (3, "a", None, start + 100 * day, 3.0), (4, "a", None, None, 1.0), (5, None, "u", start, 1.0)],
        "review_seq long, parent_asin string, user_id string, t long, user_rating double")
    rows = rows.select("*", F.timestamp_micros("t").alias("date_reviewed"), F.lit(True).alias("verified_purchases"), F.lit(1).alias("helpful_votes"))
    found = history.totals_over_time(rows, quarters).orderBy("as_of").select("review_count", "recent", "unique_users", "repeaters").collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, 0), (2, 2, 1, 1), (3, 1, 2, 1), (3, 0, 2, 1)]
