"""Gzipped JSON lines to committed cleaned and scored tables through the command line."""

import gzip
import os
import tempfile

from trustlens.__main__ import main

# Made-up delivered lines: valid, truncated, and one with a byte-order mark and a numeral rating.
REVIEW_LINES = [
    '{"parent_asin": "B0X", "user_id": "A1", "rating": 5.0, "text": "ok", "timestamp": 1600000000000, '
    '"verified_purchase": true, "helpful_vote": 2}',
    '{"parent_asin": "B0X", "user_id": "A2", "rat',
    '﻿{"parent_asin": "B0Y", "user_id": "A3", "rating": "4", "text": "fine", "timestamp": 1600000000001}',
]
META_LINES = [
    '{"parent_asin": "B0X", "title": "T", "store": "acme", "price": 5.38, "rating_number": 3}',
    '{"parent_asin": "B0Y", "title": null, "price": "from 2"}',
]


def test_json_lines_end_to_end(spark, capsys):
    d = tempfile.mkdtemp(prefix="cli-test-")
    for name, lines in (("reviews-00.jsonl.gz", REVIEW_LINES), ("meta-00.jsonl.gz", META_LINES)):
        with gzip.open(os.path.join(d, name), "wt", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    args = ["run", "--reviews", os.path.join(d, "reviews-00.jsonl.gz"), "--meta", os.path.join(d, "meta-00.jsonl.gz"),
            "--out", os.path.join(d, "out"), "--as-of", "2021-01-01"]
    main(args)
    first = capsys.readouterr().out
    assert "scored_products 2" in first and "clean_review_rows 2" in first
    main(args)
    assert capsys.readouterr().out == first
    stages = os.listdir(os.path.join(d, "out", "scored_products"))
    assert len(stages) == 1
    scored = {r.parent_asin: r for r in spark.read.parquet(os.path.join(d, "out", "scored_products", stages[0])).collect()}
    assert scored["B0X"].avg_rating == 5.0 and scored["B0Y"].avg_rating == 4.0
    assert scored["B0Y"].product_title == "Unknown Product" and scored["B0Y"].price_unavailable
