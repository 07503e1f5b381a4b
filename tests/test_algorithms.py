"""Jobs without exact SQL, checked against brute force, exact recomputation or held-out accuracy."""

import json
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.test_text import reference_clean
from trustlens import jobs


def _dir(data_root, name):
    return os.path.join(data_root, name)


def _shingles(c):
    w = c.split()
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}, len(w)


def test_near_duplicates_against_brute_force(spark, data_root):
    d = _dir(data_root, "sf0.001")
    got = {(r.seq_a, r.seq_b): r.similarity for r in jobs.near_duplicate_reviews(spark, d).collect()}
    rows = spark.read.parquet(os.path.join(d, "reviews.parquet")).select("review_seq", "text").collect()
    texts = {}
    for r in rows:
        c = reference_clean(r.text)
        s, n = _shingles(c)
        if n >= 8:
            texts[r.review_seq] = (c, s)
    truth = {}
    for (a, (ca, sa)), (b, (cb, sb)) in combinations(sorted(texts.items()), 2):
        if ca != cb:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                truth[(a, b)] = j
    assert len(got) == len(set(got))
    for pair, sim in got.items():
        ca, sa = texts[pair[0]]
        cb, sb = texts[pair[1]]
        assert ca != cb and sim >= 0.7
        assert sim == pytest.approx(len(sa & sb) / len(sa | sb))
    if truth:
        assert len(set(truth) & set(got)) >= 0.9 * len(truth)


def test_components_against_union_find(spark, data_root):
    d = _dir(data_root, "sf0.01")
    got = {r.parent_asin: (r.component, r.component_products)
           for r in jobs.reviewer_product_components(spark, d).collect()}
    rows = spark.read.parquet(os.path.join(d, "reviews.parquet")).select("parent_asin", "user_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r.parent_asin is not None:
            parent.setdefault(("p", r.parent_asin), ("p", r.parent_asin))
            if r.user_id is not None:
                parent.setdefault(("u", r.user_id), ("u", r.user_id))
                a, b = find(("p", r.parent_asin)), find(("u", r.user_id))
                if a != b:
                    parent[a] = b
    groups = defaultdict(list)
    for node in parent:
        if node[0] == "p":
            groups[find(node)].append(node[1])
    expected = {}
    for members in groups.values():
        m = min(members)
        for p in members:
            expected[p] = (m, len(members))
    assert got == expected


def test_approx_unique_reviewers_error_bound(spark, data_root):
    d = _dir(data_root, "sf0.01")
    est = {r.parent_asin: r.est_users for r in jobs.approx_unique_reviewers(spark, d).collect()}
    exact = {r.parent_asin: r.n for r in spark.read.parquet(os.path.join(d, "reviews.parquet"))
             .where(F.col("parent_asin").isNotNull()).groupBy("parent_asin")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    ok = sum(abs(est[p] - exact[p]) <= max(2, 0.05 * exact[p]) for p in exact)
    assert ok >= 0.99 * len(exact)
    assert all(est[p] >= 1 for p in exact if exact[p] >= 1)


def test_approx_cap_rank_bound(spark, data_root):
    d = _dir(data_root, "sf0.01")
    row = jobs.approx_helpful_vote_cap(spark, d).collect()[0]
    totals = [r.t for r in spark.read.parquet(os.path.join(d, "reviews.parquet"))
              .where(F.col("parent_asin").isNotNull()).groupBy("parent_asin")
              .agg(F.sum(F.coalesce("helpful_vote", F.lit(0))).alias("t")).collect()]
    assert row.products == len(totals)
    assert sum(t <= row.cap for t in totals) >= 0.98 * len(totals)
    assert sum(t >= row.cap for t in totals) >= 0.01 * len(totals)


def test_sentiment_holdout_accuracy(spark, data_root):
    d = _dir(data_root, "sf0.01")
    pred = {r.review_seq: r.predicted for r in jobs.review_sentiment_model(spark, d).collect()}
    labels = defaultdict(set)
    for r in spark.read.parquet(os.path.join(d, "review_labels.parquet")).collect():
        s = (r.sentiment or "").strip().lower()
        if s in ("positive", "negative", "neutral") and r.review_seq % 5 == 0:
            labels[r.review_seq].add(s)
    scored = [seq for seq in labels if seq in pred]
    assert scored
    hits = sum(pred[seq] in labels[seq] for seq in scored)
    assert hits >= 0.7 * len(scored)


def _py_review(line):
    line = line.lstrip("﻿")
    try:
        v = json.loads(line)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None

    def typed(k, t):
        x = v.get(k)
        return x if isinstance(x, t) and not (t is int and isinstance(x, bool)) else None

    rating = v.get("rating")
    if isinstance(rating, bool):
        rating = None
    elif isinstance(rating, (int, float)):
        rating = float(rating)
    elif isinstance(rating, str):
        try:
            rating = float(rating.strip()) if rating.strip() and rating.strip().lstrip("+-").replace(".", "", 1).replace("e", "", 1).replace("E", "", 1).lstrip("+-").isdigit() else None
        except ValueError:
            rating = None
    else:
        rating = None
    images = v.get("images")
    return (typed("parent_asin", str), typed("user_id", str), rating, typed("text", str),
            images if isinstance(images, list) else None, typed("timestamp", int),
            v.get("verified_purchase") if isinstance(v.get("verified_purchase"), bool) else None,
            typed("helpful_vote", int))


def test_review_ingest_against_python_json(spark, data_root):
    d = _dir(data_root, "sf0.01")
    got = {r.line_id: (r.parent_asin, r.user_id, r.user_rating, r.review_text, r.images_link, r.date_reviewed,
                       r.verified_purchases, r.helpful_votes) for r in jobs.ingest_review_json(spark, d).collect()}
    lines = spark.read.parquet(os.path.join(d, "feed_lines.parquet")).where(
        F.col("file_name").startswith("reviews-")).collect()
    expected = {}
    for r in lines:
        p = _py_review(r.line)
        if p is not None:
            expected[r.line_id] = p
    assert set(got) == set(expected)
    for k in expected:
        e, g = expected[k], got[k]
        assert g[2] == pytest.approx(e[2]) if e[2] is not None else g[2] is None
        assert (g[:2], g[3:]) == (e[:2], e[3:]), k


def _brute_pairs(rows, t):
    users = defaultdict(set)
    for p, u in rows:
        if p is not None and u is not None:
            users[p].add(u)
    out = {}
    for a, b in combinations(sorted(users), 2):
        n = len(users[a] & users[b])
        if n >= t:
            out[(a, b)] = n
    return out


@pytest.mark.parametrize("t", [2, 3, 4])
def test_overlap_pairs_thresholds(spark, data_root, t):
    from trustlens.operators.graph import reviewer_overlap_pairs

    df = spark.read.parquet(os.path.join(data_root, "sf0.01", "reviews.parquet"))
    got = {(r.product_a, r.product_b): r.shared_users for r in reviewer_overlap_pairs(df, t).collect()}
    assert got == _brute_pairs([(r.parent_asin, r.user_id) for r in df.select("parent_asin", "user_id").collect()], t)


def test_overlap_pairs_with_one_prolific_reviewer(spark):
    from trustlens.operators.graph import reviewer_overlap_pairs

    # Made-up edges: one reviewer on every product, a few shared reviewers, repeats and nulls.
    rows = [(f"P{i:02d}", "hot") for i in range(30)]
    rows += [("P01", "x"), ("P02", "x"), ("P01", "y"), ("P02", "y"), ("P03", "y"), ("P03", "x"),
             ("P01", "x"), (None, "x"), ("P04", None), ("P05", "z"), ("P06", "z")]
    df = spark.createDataFrame(rows, "parent_asin string, user_id string")
    for t in (2, 3):
        got = {(r.product_a, r.product_b): r.shared_users for r in reviewer_overlap_pairs(df, t).collect()}
        assert got == _brute_pairs(rows, t)


def _py_meta(line):
    line = line.lstrip("﻿")
    try:
        v = json.loads(line)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None

    def typed(k, t):
        x = v.get(k)
        return x if isinstance(x, t) and not isinstance(x, bool) else None

    price = v.get("price")
    if isinstance(price, bool) or not isinstance(price, (str, int, float)):
        price = None
    elif not isinstance(price, str):
        price = str(price)
    avg = v.get("average_rating")
    avg = float(avg) if isinstance(avg, (int, float)) and not isinstance(avg, bool) else None
    lists = [v.get(k) if isinstance(v.get(k), list) else None for k in ("features", "images")]
    return (typed("parent_asin", str), typed("main_category", str), typed("title", str), avg,
            typed("rating_number", int), lists[0], lists[1], typed("store", str), price)


def test_meta_ingest_against_python_json(spark, data_root):
    d = _dir(data_root, "sf0.01")
    got = {r.line_id: (r.parent_asin, r.main_category, r.product_title, r.average_rating, r.total_ratings,
                       r.product_features, r.product_images, r.product_store, r.product_price)
           for r in jobs.ingest_meta_json(spark, d).collect()}
    lines = spark.read.parquet(os.path.join(d, "feed_lines.parquet")).where(
        F.col("file_name").startswith("meta-")).collect()
    expected = {r.line_id: _py_meta(r.line) for r in lines if _py_meta(r.line) is not None}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g[3] == pytest.approx(e[3]) if e[3] is not None else g[3] is None
        assert g[:3] + g[4:] == e[:3] + e[4:], k
