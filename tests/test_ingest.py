"""Delivered JSON lines: what counts as a line, how values are read, and the order of files. All lines are made up."""

import pytest
from pyspark.sql import functions as F

from trustlens.functions.text import clean_text
from trustlens.operators.joins import left_join_reviews_meta
from trustlens.sources import jsonl


def parsed(spark, kind, *lines):
    frame = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    good, bad = jsonl.ingest_lines(frame, kind, keep=("line_id",))
    return {r["line_id"]: r for r in good.collect()}, sorted(r["line_id"] for r in bad.collect())


def test_a_line_is_one_object_and_nothing_else(spark):
    good, bad = parsed(spark, "review", '{"user_id": "a"}', '{"user_id": "a"} more', '{"user_id": "a"}{"user_id": "b"}',
                       '{"user_id": "a"},{"user_id": "b"}', "[]", "", '{"user_id": "a", "user_id": "b"}', '﻿ {"user_id": "c"} ', "{}")
    assert sorted(good) == [0, 6, 7, 8] and bad == [1, 2, 3, 4, 5]
    assert good[6]["user_id"] == "b" and good[7]["user_id"] == "c" and good[8]["user_id"] is None


def test_prices_keep_their_text(spark):
    values = ["4.0", "12.50", "1e5", "12", "-3.10", '"from 9.99"', '"4.0"', "true", "null", "[4.0]"]
    good, _ = parsed(spark, "meta", *[f'{{"details": {{"price": 7}}, "price": {v}}}' for v in values])
    assert [good[k]["product_price"] for k in range(len(values))] == [
        "4.0", "12.50", "1e5", "12", "-3.10", "from 9.99", "4.0", None, None, None]


def test_lists_hold_text_or_are_missing(spark):
    values = ['["a", null]', "[]", "[1, 2]", '["a", 1]', '[{"x": 1}]', '"a"']
    good, _ = parsed(spark, "review", *[f'{{"images": {v}}}' for v in values])
    assert [good[k]["images_link"] for k in range(len(values))] == [["a", None], [], None, None, None, None]


def test_lines_are_numbered_by_file_name_whatever_their_size(spark, tmp_path):
    (tmp_path / "reviews-1.jsonl").write_text("first\nsecond\n")
    (tmp_path / "reviews-2.jsonl").write_text("".join(f"later {k}\n" for k in range(5000)))
    lines = jsonl.read_json_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [r["line_id"] for r in lines] == list(range(5002))
    assert [r["line"] for r in lines] == ["first", "second"] + [f"later {k}" for k in range(5000)]


@pytest.mark.parametrize("markup, plain", [
    ('<a title="x > y">hello</a>', "hello"), ("<a title='x > y'>hello</a>", "hello"), ('<p class="a>hi</p>', "hi"),
    ("<b>it's</b> \"fine\"", 'it\'s "fine"'), ("1 < 2 > 0", "1 < 2 > 0"), (f'<img alt="{"x" * 50_000}">end', "end"),
    ("<i " + 'a="1" ' * 1500 + ">end", "end")])
def test_tags_with_quoted_brackets(spark, markup, plain):
    assert spark.createDataFrame([(markup,)], "t string").select(clean_text("t")).first()[0] == plain


def test_joined_rows_keep_their_key(spark):
    reviews = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "parent_asin string, review_seq long")
    meta = spark.createDataFrame([("a", 7), ("c", 8), (None, 9)], "parent_asin string, meta_seq long")
    keys = {how: sorted((r["parent_asin"] or "-", r["review_seq"], r["meta_seq"]) for r in left_join_reviews_meta(reviews, meta, how).select(
        "parent_asin", F.coalesce("review_seq", F.lit(0)).alias("review_seq"), F.coalesce("meta_seq", F.lit(0)).alias("meta_seq")).collect())
        for how in ("left", "right", "outer")}
    assert keys["left"] == [("-", 2, 9), ("a", 1, 7), ("b", 3, 0)]
    assert keys["right"] == [("-", 2, 9), ("a", 1, 7), ("c", 0, 8)]
    assert keys["outer"] == [("-", 2, 9), ("a", 1, 7), ("b", 3, 0), ("c", 0, 8)]


def test_the_last_value_of_a_field_named_twice_counts(spark):
    lines = spark.createDataFrame([(1, "reviews-1", '{"rating": 1, "text": "a", "rating": 4.0}'), (2, "reviews-1", '{"text": "a"')],
                                  "line_id long, file_name string, line string")
    good, bad = jsonl.ingest_lines(lines, "review")
    assert [(r["line_id"], r["user_rating"], r["review_text"]) for r in good.collect()] == [(1, 4.0, "a")]
    assert [r["line_id"] for r in bad.collect()] == [2]
