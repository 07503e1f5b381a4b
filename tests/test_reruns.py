"""Reruns into one folder and incremental refreshes equal fresh full runs."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import WORKED_META, WORKED_REVIEWS, meta, reviews
from tests.compare import norm
from trustlens.config import DEFAULT
from trustlens.plans import runs
from trustlens.plans.scoring import scored_products

SETTINGS = DEFAULT.with_(as_of=datetime(2024, 1, 1, tzinfo=timezone.utc))


def rows(df):
    return sorted(tuple(norm(v) for v in r) for r in df.select(sorted(df.columns)).collect())


def test_a_rerun_follows_its_inputs(spark, tmp_path):
    out = str(tmp_path / "run")
    rv, mt = reviews(spark, WORKED_REVIEWS), meta(spark, WORKED_META)

    def run(r, settings=SETTINGS):
        return runs.review_reliability_run(spark, r, mt, out, None, settings)["scored_products"]

    first = rows(run(rv))
    assert rows(run(rv.repartition(3))) == first and len(os.listdir(f"{out}/scored_products")) == 1
    assert len(run(rv.where("parent_asin != 'B'")).collect()) == len(first) - 1
    later = run(rv, SETTINGS.with_(as_of=SETTINGS.as_of + timedelta(days=100)))
    assert rows(later.select("review_age_days")) != rows(run(rv).select("review_age_days"))
    assert rows(run(rv)) == first and len(os.listdir(f"{out}/scored_products")) == 3


def test_refreshes_with_a_later_date_equal_a_full_run(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    rv = spark.read.parquet(f"{folder}/reviews.parquet")
    mt = spark.read.parquet(f"{folder}/product_meta.parquet")
    first, second = rv.selectExpr("percentile_approx(review_seq, array(0.5, 0.8))").first()[0]
    early = DEFAULT.with_(as_of=datetime(2022, 3, 1, tzinfo=timezone.utc))
    state = runs.build_feature_state(spark, rv.where(F.col("review_seq") <= first), str(tmp_path / "state"), early)
    _, state = runs.incremental_score_refresh(
        spark, state, rv.where(F.col("review_seq").between(first + 1, second)), mt, early.with_(as_of=datetime(2022, 9, 1, tzinfo=timezone.utc)))
    got, _ = runs.incremental_score_refresh(spark, state, rv.where(F.col("review_seq") > second), mt, DEFAULT)
    want = scored_products(rv, mt, DEFAULT).select(got.columns)
    for a, b in zip(rows(got), rows(want), strict=True):
        assert all(x == y if not isinstance(x, float) else y == pytest.approx(x, abs=1e-9) for x, y in zip(a, b))


def test_stored_text_keys_are_bytes_and_older_hex_ones_still_count(spark, tmp_path):
    old = reviews(spark, WORKED_REVIEWS)
    again = reviews(spark, [(11, "A", "u2", 4.0, "ok", "2023-12-01", 0, True), (12, "B", "u9", 2.0, "new", "2023-12-01", 0, True)])
    records = meta(spark, WORKED_META)
    state = runs.build_feature_state(spark, old, str(tmp_path / "state"))
    keys = spark.read.parquet(f"{state}/keys")
    assert keys.schema["text_key"].dataType.typeName() == "binary"
    hexed = str(tmp_path / "older" / "version=1")
    for table in ("partials", "recent"):
        spark.read.parquet(f"{state}/{table}").write.parquet(f"{hexed}/{table}")
    keys.withColumn("text_key", F.lower(F.hex("text_key"))).write.parquet(f"{hexed}/keys")
    found = [sorted(tuple(r) for r in runs.incremental_score_refresh(spark, s, again, records)[0].select(
        "parent_asin", "review_count").collect()) for s in (state, hexed)]
    assert found[0] == found[1] == [("A", 5), ("B", 2), ("C", 2)]
