"""Merkle manifest of a dataset: digests of rows, groups and the whole, with a proof for every row.

Every group's rows are the leaves of a tree in which each 16 consecutive nodes
have one parent; the groups' tops are the leaves of one more tree. The trees are
worked off by time-forward processing: nodes are visited in the order of their
labels, and a queue sorted by label brings each the digests of its children. A
reversed sweep brings every node the proof suffix that its parent passes on.

Up to three levels (4,096 leaves) make a block, whose queue lives in one task.
Between blocks the messages are rows that Spark's shuffle sorts to their
receiver, so neither a group's size nor the number of groups has to fit a task.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustlens.session import materialize

FAN, BLOCK_LEVELS = 16, 3
PATH = "array<struct<before: string, after: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as byte count, ``:`` and text, or ``-`` if null."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings in ``path``, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def climb(leaves: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """The children's digests of every inner node, by label (level, place), up to ``levels``."""
    queue = [((1, place // FAN), place, digest) for place, digest in enumerate(leaves)] if levels else []
    children = {}
    while queue:
        label, run = queue[0][0], []
        while queue and queue[0][0] == label:
            run.append(heappop(queue)[2])
        children[label] = run
        level, place = label
        if level < levels:
            heappush(queue, ((level + 1, place // FAN), place, sha256("".join(run).encode()).hexdigest()))
    return children


def descend(children: dict[tuple[int, int], list[str]], levels: int, suffix: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The path of every leaf: its siblings before and after it on each level, then ``suffix``."""
    queue, paths = [((-levels, 0), suffix)], {}
    while queue:
        (level, place), above = heappop(queue)
        if not level:
            paths[-place] = above
            continue
        run = children[-level, -place]
        for k in range(len(run)):
            step = ("".join(run[:k]), "".join(run[k + 1:]))
            heappush(queue, ((level + 1, place * FAN - k), [step, *above]))
    return [paths[k] for k in range(len(paths))]


def _levels(nodes: pa.Table) -> int:
    return min(nodes["height"][0].as_py(), BLOCK_LEVELS)


def _top(nodes: pa.Table) -> pa.Table:
    """The highest node of a block, as a leaf of the blocks above."""
    nodes = nodes.sort_by("place")
    levels, digests = _levels(nodes), nodes["digest"].to_pylist()
    top = sha256("".join(climb(digests, levels)[levels, 0]).encode()).hexdigest() if levels else digests[0]
    return pa.table({"tree": nodes["tree"][:1], "place": nodes["block"][:1], "height": [nodes["height"][0].as_py() - levels], "digest": [top]})


def _deliver(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a block with their paths, from the path of its highest node."""
    nodes = nodes.sort_by("place")
    levels = _levels(nodes)
    suffix = [(s["before"], s["after"]) for s in above["path"][0].as_py()]
    paths = descend(climb(nodes["digest"].to_pylist(), levels), levels, suffix)
    before, after = (pa.array([step[side] for path in paths for step in path], pa.string()) for side in (0, 1))
    offsets = pa.array(range(0, len(before) + 1, len(paths[0])) if paths[0] else [0] * (len(paths) + 1), pa.int32())
    nodes = nodes.append_column("path", pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([before, after], ["before", "after"])))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(paths), pa.string()))
    return nodes.drop_columns(["block"])


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", 4 * BLOCK_LEVELS))


def _floors(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """``leaves(tree, digest, ...)`` with their places in their trees, then the blocks' tops, up to one row for each tree."""
    by_place = ["tree", *order, "digest"]
    at = F.monotonically_increasing_id()
    leaves = materialize(leaves.repartitionByRange(*by_place).sortWithinPartitions(*by_place).withColumn("at", at))
    part = F.shiftright("at", 33)
    parts = leaves.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (F.col("first") - earlier).alias("origin"), F.sum("n").over(tree).alias("n"))
    height = F.when(F.col("n") > 1, F.length(F.hex(F.col("n") - 1))).otherwise(0).cast("long")
    floor = leaves.withColumn("part", part).join(parts, ["tree", "part"]).withColumns(
        {"place": F.col("at") - F.col("origin"), "height": height}).drop("part", "at", "origin", "n")
    floors = [floor]
    while len(floors) == 1 or not floors[-1].where("height > 0").isEmpty():
        tops = _blocks(floors[-1]).groupBy("tree", "block").applyInArrow(_top, "tree string, place long, height long, digest string")
        floors.append(materialize(tops))
    return floors


def _paths(floors: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their paths; ``above`` has ``subroot``, ``root`` and ``path`` of each tree."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    for floor in reversed(floors[:-1]):
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in floor.schema)
        above = _blocks(floor).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(
            _deliver, f"{kinds}, path {PATH}, subroot string, root string")
    return above


def manifest(rows: DataFrame, group_col: str = "source", id_col: str = "doc_id", digest_col: str = "digest") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of everything) and ``path``.

    ``path`` lists, from the row up, the siblings before and after each node;
    ``fold`` of a row's digest along it gives the root. Leaves of a group ascend
    by ``id_col``, nulls first, and by digest where an id repeats; groups ascend by
    name, the null one first. A single leaf is its group's root, and a single
    group's root that of everything. New columns replace any of the same names.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), F.struct(*kept).alias("row"))
    floors = _floors(materialize(leaves), ["id"])
    groups = floors[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _floors(groups, ["group"])
    total = upper[-1].select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    tops = _paths(upper, total).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _paths(floors, tops).select("row.*", "subroot", "root", "path")
