"""A third of all reviews on one product and one reviewer: results still equal the SQL."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import compare, duck
from trustlens.reference_sql import ORACLE_SQL
from trustlens import jobs


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="skewed-")
    rv = spark.read.parquet(f"{src}/reviews.parquet")
    # Made-up skew: every third review moves to one product, every fifth to one reviewer.
    hot = (rv.withColumn("parent_asin", F.when(F.col("review_seq") % 3 == 0, F.lit("B0HOTHOTHO"))
                         .otherwise(F.col("parent_asin")))
             .withColumn("user_id", F.when(F.col("review_seq") % 5 == 0, F.lit("AHOTREVIEWER"))
                         .otherwise(F.col("user_id"))))
    hot.write.parquet(f"{out}/reviews.parquet")
    meta = spark.read.parquet(f"{src}/product_meta.parquet")
    extra = meta.limit(1).withColumn("parent_asin", F.lit("B0HOTHOTHO")).withColumn("meta_seq", F.lit(10**12))
    meta.unionByName(extra).write.parquet(f"{out}/product_meta.parquet")
    for t in ("store_aliases", "review_labels"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("name", ["product_review_features", "reliability_score", "reviewer_overlap_pairs",
                                  "example_review_badges", "review_count_window", "validate_review_rows"])
def test_skewed_tables_match_sql(spark, skewed_dir, name):
    problems = compare(getattr(jobs, name)(spark, skewed_dir), duck(skewed_dir), ORACLE_SQL[name])
    assert not problems, "\n".join(problems)
