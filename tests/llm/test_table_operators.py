"""Near-duplicates, mixing, URL verdicts, licences and neighbours on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trustlens.llm import licences, mixing, neardup, neighbours, urls
from trustlens.llm.components import components

DOCS = "doc_id long, text string, kept string"


def brute_groups(docs):
    """Smallest reachable id per document, comparing all pairs."""
    sets = {}
    for i, text in docs:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group, {i: len(s) for i, s in sets.items()}


def varied_copies(n, words, edits, seed):
    """A base text and copies with random words replaced."""
    rng = random.Random(seed)
    base = [f"w{seed}x{k}" for k in range(words)]
    out = [" ".join(base)]
    for c in range(n - 1):
        copy = list(base)
        for k in range(rng.randrange(edits)):
            copy[rng.randrange(words)] = f"c{seed}e{c}k{k}"
        out.append(" ".join(copy))
    return out


def test_groups_equal_all_pairs(spark):
    texts = varied_copies(70, 120, 9, 1) + varied_copies(30, 60, 5, 2) + [f"only {i} has these words here" for i in range(20)]
    texts += [None, "", "one two", "one two", "ONE\ttwo ", "long " * 20_000]
    random.Random(3).shuffle(texts)
    docs = list(enumerate(texts, 10))
    want, sizes = brute_groups(docs)
    got = neardup.near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == sizes
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_groups_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f", ""), (1, "g h i j k l", ""), (2, "g h i j k l", ""), (None, "a b c d e f", ""), (None, None, "")]
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert neardup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(0)
    for similarity in (0.6, 0.75, 0.9):
        shared = round(2000 * similarity / (1 + similarity) * 2) // 2
        items = rng.integers(1, 1 << 63, 4000, dtype=np.uint64)
        a, b = items[:2000], np.concatenate([items[:shared], items[2000:4000 - shared]])
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        sketch = [np.frombuffer(neardup.odd_sketch(np.unique(x)), np.uint64) for x in (a, b)]
        assert abs(neardup.estimated_similarity(*sketch) - true) < 0.06


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
    assert components(links.limit(0)).count() == 0


def filled_targets(sizes, weights, share=1.5):
    """Targets by giving out the excess again and again."""
    left, free, out = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while free:
        total = sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / total > 2 * sizes[i]]
        for i in over or free:
            out[i] = 2.0 * sizes[i] if over else left * weights[i] / total
        left -= sum(out[i] for i in over)
        free = free - set(over) if over else set()
    return out


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    counts = {"a": 900, "b": 40, "c": 300, "d": 3, None: 200}
    rows = [(i, s, rng.choice([0, 3, 20, 90]), "x") for i, s in enumerate([s for s, n in counts.items() for _ in range(n)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")
    targets = mixing.source_targets(docs)
    sizes = [sum(r[2] for r in rows if r[1] == s) for s in counts]
    got = {r["source"]: r["target"] for r in targets.collect()}
    assert list(map(got.get, counts)) == pytest.approx(filled_targets(sizes, [5, 2, 1, 5, 2]))
    mixed = mixing.mix(docs, targets, mixing.ramp_schedule(targets)).collect()
    assert len(mixed) == len(rows)
    taken = defaultdict(int)
    for r in mixed:
        assert r["taken"] == r["size"] * len(r["positions"]) <= 2 * r["size"]
        assert all(0 <= p <= 1 for p in r["positions"])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - got[s]) <= 90 for s in counts)
    none = docs.limit(0)
    assert mixing.mix(none, mixing.source_targets(none), mixing.ramp_schedule(mixing.source_targets(none))).count() == 0


def test_large_documents_are_spread_over_training(spark):
    rows = [(i, "a", 3000 if i < 20 else 10) for i in range(9000)] + [(i, "b", 10) for i in range(9000, 12000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = mixing.source_targets(docs)
    even = targets.selectExpr("source", "explode(array(0.0D, 1.0D)) as at", "1.0D as weight")
    mixed = mixing.mix(docs, targets, even).collect()
    placed = sorted((p, r["size"]) for r in mixed if r["source"] == "a" for p in r["positions"])
    total, before = sum(size for _, size in placed), 0
    for p, size in placed:
        assert abs(p - before / total) < 0.05
        before += size
    large = [p for p, size in placed if size == 3000]
    assert min(large) < 0.25 and max(large) > 0.75


def test_position_inverts_the_schedule(spark):
    schedule = spark.createDataFrame([("a", 0.0, 0.0), ("a", 0.5, 2.0), ("a", 1.0, 2.0)], "source string, at double, weight double")
    segments = mixing._segments(schedule)
    share = F.explode(F.array(*[F.lit(x) for x in (0.0, 1 / 12, 1 / 3, 2 / 3, 1.0)])).alias("share")
    got = segments.select("segments", share).select(mixing.position(F.col("share"), F.col("segments")).alias("p")).collect()
    assert [r["p"] for r in got] == pytest.approx([0, 0.25, 0.5, 0.75, 1])


RULES = [urls.UrlRule("allow", "com"), urls.UrlRule("block", "example.com", "/en/"), urls.UrlRule("allow", "www.example.com", "/en/")]


def test_registered_domains(spark):
    # Made-up addresses.
    want = {"a.example.com.mx": ("example.com.mx", "com.mx"), "shop.example.com:8080": ("example.com", "com"), "10.0.0.1:80": ("10.0.0.1", "10.0.0.1"),
            "x.y.example.co.uk.": ("example.co.uk", "co.uk"), "me@a.b.test": ("b.test", "test"), "a.b.page.test": ("b.page.test", "page.test"), "": ("", ""), "com": ("com", "com")}
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    more = ("page.test",)
    got = hosts.select("host", urls.registered_domain(F.col("host"), more).alias("domain"), urls.suffix(F.col("host"), more).alias("suffix"))
    assert {r["host"]: (r["domain"], r["suffix"]) for r in got.collect()} == want


def test_url_rules_and_reputation(spark):
    # Made-up addresses; bad.test has only bad pages among its labelled ones.
    pages = [(1, "http://WWW.Example.com/en/1?q"), (2, "https://m.example.com/en/2"), (3, "http://example.com/de/"), (4, "http://x.com"),
             (5, "http://bad.test/a"), (6, "http://good.test/a"), (7, None), (8, "no address"), (9, "http://notexample.com/en/"),
             (9, "http://notexample.com/en/")]
    outcomes = [("bad.test", False)] * 200 + [("good.test", True)] * 200 + [("fine.test", True)] * 100 + [("good.test", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string").withColumns(
        {name: F.lit(1) for name in ("path", "by_host", "found", "page", "upper")})
    labels = spark.createDataFrame(outcomes, "host string, good boolean")
    rows = urls.judge_urls(frame, labels, RULES).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == len(pages)
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2] == ("m.example.com", "/en/2", "example.com/en/", "block")
    assert got[3][2:] == got[9][2:] == ("com/", "allow")
    assert got[4] == ("x.com", "", None, "allow")
    assert (got[5][3], got[6][3]) == ("block", "allow")
    assert got[7][:3] == got[8][:3] == ("", "", None)
    assert urls.judge_urls(frame.limit(0), labels.limit(0), []).count() == 0
    assert urls.judge_urls(frame, labels.limit(0), []).where("verdict = 'allow'").count() == len(pages)


@pytest.mark.parametrize("hot_good", [0, 0.5, 0.9, 1])
def test_a_very_large_host_leaves_other_verdicts_alone(spark, hot_good):
    # Made-up counts: a thousand hosts of 100 labelled pages, 50 of them all bad, and one host with a third of all pages.
    counts = [(f"h{k}.test", 100, 0 if k < 50 else 90) for k in range(1000)] + [("hot.test", 50_000, int(50_000 * hot_good))]
    groups = spark.createDataFrame(counts, "host string, n int, good int")
    outcomes = groups.select("host", F.explode(F.sequence(F.lit(1), "n")).alias("k"), "good").select("host", (F.col("k") <= F.col("good")).alias("good"))
    pages = groups.select(F.concat(F.lit("http://"), "host", F.lit("/")).alias("url"))
    blocked = {r["host"] for r in urls.judge_urls(pages, outcomes, []).where("verdict = 'block'").collect()}
    assert blocked - {"hot.test"} == {f"h{k}.test" for k in range(50)}
    assert ("hot.test" in blocked) == (hot_good == 0)


def test_licences_are_read_or_inherited(spark):
    files = [("p/LICENSE", "Released under the MIT License."), ("p/a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
             ("p/x.py", "code"), ("p/a/b/y.py", None), ("p/a/z.py", "# Licensed under CC BY-NC 4.0.\ncode"), ("q/w.py", "the license plate"),
             (None, "Released under the MIT License."), ("p/x.py", "code"), ("top.py", "")]
    got = {r["path"]: (r["licences"], r["origin"], r["inherited_from"]) for r in
           licences.licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert len(got) == 8
    assert got["p/x.py"] == (["MIT"], "inherited", "p") and got["p/a/b/y.py"] == (["Apache-2.0"], "inherited", "p/a")
    assert got["p/a/z.py"] == (["CC-BY-NC-4.0"], "own", None) and got[None] == (["MIT"], "own", None)
    assert got["q/w.py"] == got["top.py"] == ([], "none", None)
    assert licences.licences(spark.createDataFrame([], "path string, text string")).count() == 0


LIBRARY_HEADER = """/* This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version {} of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * Lesser General Public License for more details.
 */
int main;
"""
BSD_HEADER = """# Copyright 2020 The Example Authors
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are
# met:
import os
"""
APACHE_HEADER = """// Copyright 2020 The Example Authors. All rights reserved.
//
// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at
//
//     http://www.apache.org/licenses/LICENSE-2.0

package main
"""


def test_headers_and_close_licences_are_told_apart(spark):
    said = [
        ("// SPDX-License-Identifier: MIT\ncode", ["MIT"]), ("/* SPDX-License-Identifier: Apache-2.0 */", ["Apache-2.0"]),
        ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR Zlib", ["GPL-2.0", "Zlib"]),
        (BSD_HEADER, ["BSD-3-Clause"]), (APACHE_HEADER, ["Apache-2.0"]),
        (LIBRARY_HEADER.format("2.1"), ["LGPL-2.1"]), (LIBRARY_HEADER.format("3"), ["LGPL-3.0"]),
        (LIBRARY_HEADER.format("2").replace("Lesser ", "").replace("library", "program"), ["GPL-2.0"]),
        (LIBRARY_HEADER.format("3").replace("Lesser ", "").replace("library", "program"), ["GPL-3.0"]),
        (LIBRARY_HEADER.format("3").replace("Lesser ", "Affero ").replace("library", "program"), ["AGPL-3.0"]),
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]), ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]), ("GNU General Public License, version 2", ["GPL-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Licensed under the BSD 2-Clause License.", ["BSD-2-Clause"]), ("Licensed under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        ("Licensed under the Eclipse Public License, Version 2.0.", []),
    ]
    files = spark.createDataFrame([(f"{k:02}.txt", text) for k, (text, _) in enumerate(said)], "path string, text string")
    got = {r["path"]: r["licences"] for r in licences.licences(files).collect()}
    assert [got[f"{k:02}.txt"] for k in range(len(said))] == [names for _, names in said]


def test_whole_licence_files_cover_their_directories(spark):
    texts = dict(licences.full_texts())
    files = [row for name, text in texts.items() for row in [
        (f"{name}/LICENSE", "Copyright (c) 2020 The Example Authors\n\n" + text), (f"{name}/src/main.c", "int main;")]]
    got = {r["path"]: (r["licences"], r["origin"]) for r in
           licences.licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {n: got[f"{n}/LICENSE"] for n in texts} == {n: ([n], "own") for n in texts}
    assert {n: got[f"{n}/src/main.c"] for n in texts} == {n: ([n], "inherited") for n in texts}


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(3000, 16)).astype(np.float32)
    v[5] = v[0]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (9005, [1.0] * 3), (None, [1.0] * 16)]
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(frame.where("vec_id % 100 = 0"), frame, k=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    hits, exact = 0, v.astype(np.float64)
    for q in range(0, 3000, 100):
        score = exact @ exact[q]
        score[q] = -np.inf
        assert len(found[q]) == 10 and found[q] == sorted(found[q], key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(score[i]) for i, s in found[q])
        hits += len(set(np.argsort(-score)[:10].tolist()) & {i for i, _ in found[q]})
    assert hits / 300 >= 0.9
    few = frame.where("vec_id < 4")
    assert neighbours.nearest_neighbours(few, few).count() == 12
    assert neighbours.nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_many_rows_that_repeat_an_id_and_text(spark):
    base, copy = varied_copies(2, 300, 4, seed=11)
    rows = [(1, base, None)] * 3000 + [(2, copy, None)] * 3000
    found = neardup.near_duplicates(spark.createDataFrame(rows, DOCS)).groupBy("doc_id", "component_id").count().collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3000), (2, 1, 3000)]
