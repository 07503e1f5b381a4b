"""Nearest neighbours by multi-index hashing of learned binary codes.

Rotations learned on a bounded sample turn vectors into binary codes whose
Hamming distance follows their angle. A code is cut into 8-bit substrings, each
with an index from value to rows. If two codes differ in at most r bits, some
substring differs in at most r / substrings of them, so probing all values that
close in every index finds every code within r; the rest of the code then
confirms, and the original vectors rank what remains.

Rows are indexed and searched in blocks that fit a task's memory: every block
of queries meets every block of candidates, each pair of blocks in its own task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustlens.session import materialize

CODE_BITS, PART_BITS = 256, 8
BLOCK_ROWS, QUERY_ROWS = 8192, 1024
_VALUES = np.arange(1 << PART_BITS)
HIT = T.ArrayType(T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                                T.StructField("score", T.DoubleType())]))


class Codes(NamedTuple):
    """Rotations (one bit per column) around ``centre``, and the search ``radius`` in bits."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotations > 0, axis=1)


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes.view(np.uint64) ^ code.view(np.uint64)).sum(axis=1, dtype=np.int64)


def learn_codes(sample: np.ndarray, rows: int, k: int, recall: float = 0.98, rounds: int = 30) -> Codes:
    """Iterative quantisation of ``sample``, from as many random starts as the code needs.

    The radius covers ``recall`` of the sample's own nearest neighbours, at the
    same share of rows as the ``k`` nearest of all ``rows``.
    """
    rng, dim = np.random.default_rng(3), sample.shape[1]
    centre = sample.mean(axis=0)
    x, found = sample - centre, []
    for _ in range(-(-CODE_BITS // dim)):
        turn = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn))
            turn = u @ v
        found.append(turn)
    codes = Codes(centre, np.concatenate(found, axis=1)[:, :CODE_BITS], CODE_BITS)
    packed, far = codes.of(sample), []
    nearest = max(1, min(len(sample) - 1, round(k * len(sample) / max(rows, 1))))
    for i in range(min(len(sample), 512)):
        score = sample @ sample[i]
        score[i] = -np.inf
        far.append(distances(packed[np.argpartition(-score, nearest - 1)[:nearest]], packed[i]))
    return codes._replace(radius=int(np.quantile(np.concatenate(far), recall)))


class Index:
    """Multi-index over the codes of one block."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        close = np.bitwise_count(_VALUES) <= radius // codes.shape[1]
        self.flips = _VALUES[close].tolist()
        self.lists = []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            self.lists.append(np.split(order, np.searchsorted(part[order], _VALUES[1:])))

    def within(self, code: np.ndarray, least: int) -> np.ndarray:
        """Rows within the radius of ``code``; the nearest ``least`` if those are more."""
        hit = np.zeros(len(self.codes), bool)
        hit[np.concatenate([rows[value ^ flip] for rows, value in zip(self.lists, code.tolist()) for flip in self.flips])] = True
        found = np.flatnonzero(hit)
        found = found[distances(self.codes[found], code) <= self.radius]
        if len(found) < min(least, len(self.codes)):
            found = np.argsort(distances(self.codes, code), kind="stable")[:least]
        return found


def _search(codes: Codes, k: int):
    def block(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        ids = rows.field("id").to_numpy()
        return ids, rows.field("v").flatten().to_numpy().reshape(len(ids), -1)

    def pair(queries: pa.StructArray, candidates: pa.StructArray) -> list[dict]:
        (query_ids, asked), (ids, vectors) = block(queries), block(candidates)
        index, exact, out = Index(codes.of(vectors), codes.radius), vectors.astype(np.float64), []
        for query, vector, code in zip(query_ids.tolist(), asked.astype(np.float64), codes.of(asked)):
            near = index.within(code, k + 1)
            near = near[ids[near] != query]
            score = (exact[near] * vector).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            out += [{"query_id": query, "vec_id": i, "score": s} for i, s in zip(ids[near[best]].tolist(), score[best].tolist())]
        return out

    @F.arrow_udf(HIT)
    def search(queries: pa.Array, candidates: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
        return pa.array((pair(q.values, c.values) for q, c in zip(queries, candidates)), kind)

    return search.asNondeterministic()


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, sample_rows: int = 4096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double
    precision; ties go to the smaller id. A row is no neighbour of its own id.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those with a null id or another length than most. Codes are
    learned on ``sample_rows`` rows chosen by hash; every row is indexed.
    """
    def usable(rows: DataFrame) -> DataFrame:
        good = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"), good.alias("good")).where(
            "good and id is not null").drop("good")

    candidates = materialize(usable(vectors))
    size = candidates.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dim").first()
    if size is None:
        return candidates.selectExpr("id as query_id", "0 as rank", "id as vec_id", "0d as score")
    candidates = candidates.where(F.size("v") == size["dim"])
    asked = usable(queries).where(F.size("v") == size["dim"])
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").collect()
    codes = learn_codes(np.array([r["v"] for r in sample], np.float32), size["n"], k)

    def blocks(rows: DataFrame, count, name: str) -> DataFrame:
        return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)).agg(
            F.collect_list(F.struct("id", "v")).alias(f"{name}_rows"))

    count = -(-size["n"] // BLOCK_ROWS)
    packed = blocks(asked, -(-asked.count() // QUERY_ROWS) or 1, "q").withColumn(
        "c", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).join(blocks(candidates, count, "c"), "c")
    tasks = packed.repartition(F.col("c"), F.col("q"))
    hits = tasks.select(F.explode(_search(codes, k)("q_rows", "c_rows")).alias("h")).select("h.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
