"""Text-based jobs against plain-Python recomputation over the whole table."""

import math
import os
from collections import Counter, defaultdict

import pytest

from tests.test_text import reference_clean
from trustlens import jobs


@pytest.fixture(scope="module")
def raw(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{d}/reviews.parquet").select("review_seq", "parent_asin", "user_id", "text").collect()
    return d, rows


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_content_quality(spark, raw):
    d, rows = raw
    cleaned = [(r.parent_asin, reference_clean(r.text)) for r in rows]
    total = Counter(c for _, c in cleaned)
    per = defaultdict(list)
    for p, c in cleaned:
        if p is not None:
            per[p].append(c)
    got = {r.parent_asin: r for r in jobs.content_quality(spark, d).collect()}
    assert set(got) == set(per)
    for p, cs in per.items():
        ws = [c.split() for c in cs]
        rich = [len(set(w)) / len(w) for w in ws if w]
        g = got[p]
        assert g.review_count == len(cs)
        assert _close(g.short_share, sum(len(w) < 5 for w in ws) / len(cs))
        assert _close(g.duplicate_share, sum(c != "" and total[c] > 1 for c in cs) / len(cs))
        assert _close(g.richness, sum(rich) / len(rich) if rich else None)


def test_repeated_review_texts(spark, raw):
    d, rows = raw
    groups = defaultdict(list)
    for r in rows:
        c = reference_clean(r.text)
        if c:
            groups[c].append(r)
    expected = {c: (len(g), len({r.user_id for r in g if r.user_id is not None}),
                    len({r.parent_asin for r in g if r.parent_asin is not None}))
                for c, g in groups.items() if len(g) >= 2}
    got = {r.clean_text: (r.rows, r.users, r.products) for r in jobs.repeated_review_texts(spark, d).collect()}
    assert got == expected


def test_normalize_list_column(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    src = {r.meta_seq: r.features for r in spark.read.parquet(f"{d}/product_meta.parquet").collect()}
    got = {r.meta_seq: r.features_clean for r in jobs.normalize_list_column(spark, d).collect()}
    assert got == {k: [reference_clean(x) for x in (v or [])] for k, v in src.items()}


def test_normalized_confidence_bounds_and_mean(spark, raw):
    d, _ = raw
    rows = jobs.normalized_confidence(spark, d).collect()
    assert rows
    for r in rows:
        parts = [x for x in (r.diversity, r.richness, r.consistency) if x is not None]
        if parts:
            assert 0 <= r.normalized_confidence <= 1
            assert _close(r.normalized_confidence, sum(parts) / len(parts))
        else:
            assert r.normalized_confidence is None


def test_reliability_breakdown(spark, raw):
    from tests.compare import duck
    from trustlens.reference_sql import _FEATURES

    d, _ = raw
    con = duck(d)
    pop = con.execute(_FEATURES + " SELECT p.parent_asin, p.text FROM pop p JOIN scored_brand USING (parent_asin)").fetchall()
    brands = con.execute(_FEATURES + " SELECT parent_asin, product_store, review_count, unique_users FROM scored_brand").fetchall()
    store = {p: (s, n, u) for p, s, n, u in brands}
    agg = defaultdict(lambda: [0, 0, 0, 0, 0, 0.0, 0])
    for p, (s, n, u) in store.items():
        a = agg[s]
        a[0] += 1
        a[1] += n
        a[2] += u
    for p, text in pop:
        a = agg[store[p][0]]
        w = reference_clean(text.strip() if text else "").split()
        a[3] += 1
        a[4] += len(w) < 5
        if w:
            a[5] += len(set(w)) / len(w)
            a[6] += 1
    got = {r.product_store: r for r in jobs.reliability_breakdown(spark, d).collect()}
    assert set(got) == set(agg)
    for s, a in agg.items():
        g = got[s]
        assert (g.products, g.reviews) == (a[0], a[1])
        assert _close(g.diversity, a[2] / a[1])
        assert _close(g.short_share, a[4] / a[3])
        assert _close(g.richness, a[5] / a[6] if a[6] else None)
