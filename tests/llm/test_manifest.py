"""Merkle manifests against trees built level by level in plain Python, on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trustlens.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top and, for each leaf, its siblings before and after it on every level."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for path, place in zip(paths, places):
            run, k = runs[place // 16], place % 16
            path.append(("".join(run[:k]), "".join(run[k + 1:])))
        places = [p // 16 for p in places]
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {None: 3, "": 5, "é": 257, "z": 1}, {"big": 4100, **{f"s{k}": 1 for k in range(20)}}])
def test_every_path_equals_the_plain_tree(spark, sizes):
    rows = [(group, n, digest(str(group), str(n))) for group, size in sizes.items() for n in range(size)]
    found = manifest.manifest(spark.createDataFrame(rows, "source string, doc_id long, digest string"))
    folded = found.withColumn("folded", manifest.fold(F.col("digest"), F.col("path")))
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: plain_tree([r[2] for r in rows if r[0] == g]) for g in groups}
    root, upper = plain_tree([tops[g][0] for g in groups])
    want = {(g, n): (tops[g][0], root, root, path + above)
            for g, above in zip(groups, upper) for n, path in enumerate(tops[g][1])}
    got = {(r["source"], r["doc_id"]): (r["subroot"], r["root"], r["folded"], [tuple(s) for s in r["path"]]) for r in folded.collect()}
    assert got == want


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.createDataFrame([(k, f"text {k}", None) for k in range(40)] + [(None, None, None)], "doc_id long, text string, source string")
    found = manifest.manifest(docs.withColumn("digest", manifest.row_digest("doc_id", "text")))
    changed = manifest.row_digest("doc_id", F.concat("text", F.lit(".")))
    checked = found.select("root", manifest.fold(F.col("digest"), F.col("path")).alias("same"), manifest.fold(changed, F.col("path")).alias("changed"), "text")
    assert all(r["same"] == r["root"] and (r["text"] is None or r["changed"] != r["root"]) for r in checked.collect())


def test_values_are_told_apart_and_repeated_rows_stay(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("é", None)], "x string, y string")
    assert [r[0] for r in rows.select(manifest.row_digest("x", "y")).collect()] == [
        digest("2:ab1:c"), digest("1:a2:bc"), digest("-1:-"), digest("2:é-")]
    same = spark.createDataFrame([(1, "s", digest("x"), "old")] * 3, "doc_id long, source string, digest string, root string")
    assert [r["root"] for r in manifest.manifest(same).collect()] == [digest(*[digest("x")] * 3)] * 3
    assert manifest.manifest(same.limit(0)).count() == 0
