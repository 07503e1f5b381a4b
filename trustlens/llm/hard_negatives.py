"""Hard negatives by inner product, with candidates pruned by length and coordinates.

Rows are dealt into buckets of similar length. A score that has to be reached
gives, with the longest row of a bucket, the widest angle that still allows it.
From that follows, for every coordinate, the range in which a row's normalised
value must lie. Each bucket keeps its rows sorted by every coordinate; the ranges
of the anchor's largest coordinates are cut out and intersected, and only what
remains is scored.

The bucket of the longest rows is searched first. What it holds sets the score
that rows of the other buckets must reach. Anchors and buckets meet in blocks,
each pair in its own task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustlens.session import materialize

BUCKET_ROWS, ANCHOR_ROWS, FOCUS = 4096, 512, 5
HITS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("anchor", "band", "id", "score")]))


class Bucket:
    """Rows of similar length, sorted by each normalised coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max(initial=0)
        self.unit = self.vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def feasible(self, vector: np.ndarray, least: int) -> np.ndarray:
        """Rows whose inner product with ``vector`` may reach ``least``, by its largest coordinates."""
        reach = np.linalg.norm(vector) * self.longest
        if least <= 0:
            return np.arange(len(self.vectors))
        if least > reach * (1 + 1e-9):
            return np.zeros(0, np.int64)
        angle = np.arccos(min(1.0, least / reach))
        unit = vector / np.linalg.norm(vector)
        found = None
        for f in np.argsort(-np.abs(unit))[:FOCUS].tolist():
            own = np.arccos(np.clip(unit[f], -1, 1))
            low, high = np.cos(min(np.pi, own + angle)) - 1e-9, np.cos(max(0.0, own - angle)) + 1e-9
            if found is None:
                start, end = np.searchsorted(self.sorted[:, f], [low, high])
                found = self.order[start:end, f]
            else:
                found = found[(self.unit[found, f] >= low) & (self.unit[found, f] <= high)]
        return found

    def scores(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Inner products as whole numbers; doubles hold all sums below 2**53 exactly."""
        if np.linalg.norm(vector) * self.longest < 1 << 52:
            return (self.vectors[rows] @ vector).astype(np.int64)
        return np.array([sum(int(a) * int(b) for a, b in zip(row, vector)) for row in self.vectors[rows]], np.int64)


def _search(same_label: bool, k: int):
    """UDF: for every anchor and band of scores, the first ``k`` rows of a bucket."""
    def pair(anchors: pa.StructArray, rows: pa.StructArray) -> list[dict]:
        ids, labels = rows.field("id").to_numpy(), rows.field("label").to_numpy()
        bucket, out = Bucket(rows.field("v").flatten().to_numpy().reshape(len(ids), -1)), []
        asked = anchors.field("v").flatten().to_numpy().reshape(len(anchors), -1).astype(np.float64)
        bands = zip(anchors.field("floors").to_pylist(), anchors.field("ceilings").to_pylist())
        for anchor, label, vector, (floors, ceilings) in zip(anchors.field("id").to_pylist(), anchors.field("label").to_pylist(), asked, bands):
            near = bucket.feasible(vector, min(floors))
            near = near[((labels[near] == label) == same_label) & (ids[near] != anchor)]
            score = bucket.scores(near, vector)
            order = np.lexsort((ids[near], -score))
            near, score = ids[near[order]], score[order]
            for band, (floor, ceiling) in enumerate(zip(floors, ceilings)):
                first = int(np.searchsorted(-score, -ceiling))
                out += [{"anchor": anchor, "band": band, "id": i, "score": s}
                        for i, s in zip(near[first:first + k].tolist(), score[first:first + k].tolist()) if s >= floor]
        return out

    @F.arrow_udf(HITS)
    def search(anchors: pa.Array, rows: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("anchor", "band", "id", "score")]))
        return pa.array((pair(a.values, r.values) for a, r in zip(anchors, rows)), kind)

    return search.asNondeterministic()


def _hits(anchors: DataFrame, buckets: DataFrame, same_label: bool, k: int) -> DataFrame:
    blocks = -(-anchors.count() // ANCHOR_ROWS) or 1
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "label", "v", "floors", "ceilings")).alias("anchors"))
    numbers = buckets.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    tasks = numbers.join(packed, "block").join(buckets, "bucket").repartition("block", "bucket")
    return tasks.select(F.explode(_search(same_label, k)("anchors", "rows")).alias("h")).select("h.*")


def _first(anchors: DataFrame, buckets: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows by score for each anchor and band: ``anchor``, ``band``, ``rank``, ``id`` and ``score``."""
    hits = materialize(_hits(anchors, buckets.where("bucket = 0"), same_label, k))
    full = hits.groupBy("anchor", "band").agg(F.count("*").alias("n"), F.min("score").alias("reached")).where(F.col("n") == k)
    reached = full.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("band", "reached"))).alias("reached"))
    raised = F.transform("floors", lambda floor, band: F.greatest(floor, F.try_element_at("reached", band.cast("long"))))
    rest = _hits(anchors.join(reached, "id", "left").withColumn("floors", raised), buckets.where("bucket > 0"), same_label, k)
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id")
    return materialize(hits.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its nearest rows of the same label.

    Vectors hold whole numbers; a score is an inner product and must fit a long.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``: for each of an anchor's first
    ``positives``, the first ``negatives`` of at least ``least_percent`` of its
    score and at most that score. Higher scores come first, then smaller ids.
    Rows with a null id, label, vector or component take no part, nor do vectors
    of another size than most. Of rows that repeat an id, the smallest counts.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<long>").alias("v"), anchors.alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull()))
    rows = materialize(rows.groupBy("id").agg(F.min(F.struct("label", "v", "is_anchor")).alias("r")).select("id", "r.*"))
    size = rows.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dim").first()
    dim, count = (size["dim"], size["n"]) if size else (0, 0)
    rows = rows.where(F.size("v") == dim)
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    dealt = rows.withColumn("length", length).repartitionByRange(-(-count // BUCKET_ROWS) or 1, F.desc("length"), "id")
    buckets = materialize(dealt.withColumn("bucket", F.spark_partition_id()).groupBy("bucket").agg(
        F.collect_list(F.struct("id", "label", "v")).alias("rows")))

    any_score = {"floors": F.array(F.lit(-(1 << 62))), "ceilings": F.array(F.lit(1 << 62))}
    asking = rows.where("is_anchor").select("id", "label", "v")
    near = _first(asking.withColumns(any_score), buckets, True, positives)
    floor = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    bands = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", floor.alias("floor"), "score"))).alias("b"))
    asking = asking.join(bands, "id").select("id", "label", "v", F.col("b.floor").alias("floors"), F.col("b.score").alias("ceilings"))
    found = _first(asking, buckets, False, negatives)
    positive = near.select("anchor", (F.col("rank") - 1).cast("long").alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor", "band"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
