"""Streaming jobs on small made-up review files, stopped and resumed between files."""

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import ms
from trustlens.sources.commits import committed
from trustlens.streaming import review_stream as rs

DAY = "2023-05-01 10:00:00"
# The second file repeats line 1's user and text; product P has most lines.
FIRST = [(i, "P", f"u{i}", 5.0, f"text {i}", None, ms(DAY) + i, True, 1) for i in range(1, 7)]
SECOND = [(7, "P", "u1", 5.0, "text 1", None, ms(DAY), True, 1), (12, "Q", None, float("nan"), None, None, None, None, None)] + \
         [(i, "P", f"u{i}", 4.0, f"text {i}", None, ms(DAY) + i, False, None) for i in range(8, 12)]
THIRD = [(13, "P", "u13", 3.0, "more", None, ms(DAY), True, 0), (14, "Q", None, 1.0, "", None, ms(DAY), True, 0)]


def _run(spark, folder, start):
    """Each file arrives after the query has stopped."""
    out = str(folder / "out")
    for rows in (FIRST, SECOND, THIRD):
        df = spark.createDataFrame(rows, "review_seq long, parent_asin string, user_id string, rating double, text string, "
                                         "images array<string>, timestamp long, verified_purchase boolean, helpful_vote long")
        df.withColumn("asin", F.col("parent_asin")).withColumn("title", F.lit(None).cast("string")).coalesce(1).write.mode(
            "append").parquet(str(folder / "in"))
        start(rs.review_stream(spark, str(folder / "in")), out, str(folder / "checkpoint")).awaitTermination()
    return out


def test_ingest_keeps_the_first_of_each_text(spark, tmp_path):
    rows = rs.ingested_reviews(spark, _run(spark, tmp_path, rs.start_review_ingest)).collect()
    assert sorted(r.review_seq for r in rows) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13]


@pytest.mark.parametrize("merge_every", [1, 2, 100])
def test_totals_are_one_current_table(spark, tmp_path, merge_every):
    out = _run(spark, tmp_path, lambda s, *to: rs.start_totals(rs.product_totals(s), *to, merge_every=merge_every))
    got = {r.parent_asin: tuple(r)[1:] for r in rs.current_totals(spark, out).collect()}
    assert got == {"P": (12, 12, 54.0, 8, 7, 13), "Q": (2, 1, 1.0, 1, 0, 14)}
    changes = committed(spark, f"{out}/changes")
    assert [spark.read.parquet(changes[k]).count() for k in sorted(changes)] == [1, 2, 2]
    assert len(committed(spark, f"{out}/merged")) == 3 // merge_every


def test_one_alert_per_product_day(spark, tmp_path):
    out = _run(spark, tmp_path, rs.start_burst_alerts)
    assert [(r.parent_asin, r.alert_seq) for r in rs.burst_alerts(spark, out).collect()] == [("P", 10)]


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    out = _run(spark, tmp_path, rs.start_review_ingest)
    before = rs.ingested_reviews(spark, out).count()
    # A version that was cut short has no marker and does not count.
    os.makedirs(os.path.join(out, "versions", "attempt=000000000004-unfinished"))
    assert len(committed(spark, f"{out}/versions")) == 3 and rs.ingested_reviews(spark, out).count() == before
    # All lines come once more, as after a stop between publishing and the checkpoint.
    rs.start_review_ingest(rs.review_stream(spark, str(tmp_path / "in")), out, str(tmp_path / "lost")).awaitTermination()
    assert rs.ingested_reviews(spark, out).count() == before
