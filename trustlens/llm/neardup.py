"""Near-duplicate documents by banded MinHash, odd sketches and exact verification.

A document is the set of its five-word shingles. ``BANDS * ROWS`` MinHash
samples are cut into bands; documents that agree in a band share a bucket.
More samples are folded into an odd sketch: a bitmap that holds the parity of
the samples hashed to each bit. The number of bits in which two sketches differ
gives a precise estimate of a high similarity, so most candidates that miss the
threshold are dropped before the full shingle sets of the rest are compared.

Large groups never form all pairs as rows. Documents with equal sets are one
node. Bucket members are first compared with the bucket's first member, which
joins most of a group. Then members outside a bucket's largest component are
compared with everybody there, block by block on their sketches, and only
likely pairs leave a block. After that, every two nodes that share a bucket are
in one component or have been compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustlens.llm.batches import in_parts
from trustlens.llm.components import components
from trustlens.llm.membership import maybe_listed
from trustlens.llm.shingles import mix, shingle_set
from trustlens.session import materialize

#: A pair at similarity 0.75 shares no bucket with probability (1 - 0.75**5)**48, about 2 in a million.
BANDS, ROWS = 48, 5
SKETCH_SAMPLES, SKETCH_BITS = 960, 4096
BLOCK = 512


class MinHash:
    """``samples`` hash functions over sets of 64-bit hashes."""

    def __init__(self, samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self.flip = rng.integers(0, 1 << 32, (samples, 1), dtype=np.uint32)
        self.scale = rng.integers(0, 1 << 32, (samples, 1), dtype=np.uint32) | np.uint32(1)
        self.seed = mix(np.arange(1, samples + 1, dtype=np.uint64))

    def __call__(self, items: np.ndarray, step: int = 1024) -> np.ndarray:
        """The smallest value of each function over the set, spread to 64 bits."""
        x = (items >> np.uint64(32)).astype(np.uint32)
        parts = [((x[a:a + step] ^ self.flip) * self.scale).min(axis=1) for a in range(0, len(x), step)]
        return mix(np.minimum.reduce(parts).astype(np.uint64) ^ self.seed)


_for_bands, _for_sketch = MinHash(BANDS * ROWS, 5), MinHash(SKETCH_SAMPLES, 6)


def identity(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return np.array([shingles.sum(), mix(shingles).sum()], np.uint64).tobytes()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    samples = _for_bands(shingles).reshape(BANDS, ROWS)
    return mix(np.bitwise_xor.reduce(samples, axis=1)).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> bytes:
    places = (_for_sketch(shingles) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS).astype(np.uint8) & 1).tobytes()


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of the sets behind sketches (as 64-bit words), from the share of differing bits."""
    differing = np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64) / SKETCH_BITS
    return 1 + SKETCH_BITS / (4 * SKETCH_SAMPLES) * np.log(np.maximum(1 - 2 * differing, 1e-9))


def likely(similarity: float) -> float:
    """The lowest estimate of a pair that may still reach ``similarity``: five standard errors below."""
    return similarity - 5 * (similarity * (1 - similarity) / SKETCH_SAMPLES) ** 0.5


PROFILE = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("content", T.BinaryType()),
                        T.StructField("bands", T.ArrayType(T.LongType()))])
CONTENT = T.StructType([T.StructField(c, T.BinaryType()) for c in ("content", "shingles", "sketch", "bands")])
PAIRS = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]))


def _profiles(texts: pa.Array) -> pa.Array:
    def of(shingles: np.ndarray) -> dict:
        if not len(shingles):
            return {"n_shingles": 0}
        return {"n_shingles": len(shingles), "content": identity(shingles), "bands": band_keys(shingles)}

    kind = pa.struct([("n_shingles", pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64()))])
    return pa.array((of(shingle_set(t.as_py())) for t in texts), kind)


def _contents(texts: pa.Array) -> pa.Array:
    def of(s: np.ndarray) -> dict:
        return {"content": identity(s), "shingles": s.tobytes(), "sketch": odd_sketch(s),
                "bands": band_keys(s).astype(np.uint32).tobytes()}

    sets = (shingle_set(t.as_py()) for t in texts)
    return pa.array((of(s) if len(s) else None for s in sets), pa.struct([(c, pa.binary()) for c in CONTENT.names]))


def _each_text(function: Callable[[pa.Array], pa.Array], kind: T.StructType) -> Column:
    return F.arrow_udf(in_parts(function), kind).asNondeterministic()("text")


def _words(column: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


@F.arrow_udf(T.DoubleType())
def _estimate(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(estimated_similarity(_words(a.to_pylist(), np.uint64), _words(b.to_pylist(), np.uint64)))


@F.arrow_udf(T.DoubleType())
def _jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
        shared = len(np.intersect1d(x, y, assume_unique=True))
        out.append(shared / (len(x) + len(y) - shared))
    return pa.array(out, pa.float64())


def _likely_pairs(similarity: float):
    """UDF: pairs of two blocks of one bucket, from different components, that may reach ``similarity``.

    A pair that shares several buckets comes only from its first band's.
    """
    bound = likely(similarity)

    def between(bucket: int, left: list[dict], right: list[dict]) -> list[dict]:
        key = np.array([bucket], np.int64).astype(np.uint32)[0]
        nodes, groups = (np.array([r[c] for r in right]) for c in ("node", "component"))
        sketches, bands = _words([r["sketch"] for r in right], np.uint64), _words([r["bands"] for r in right], np.uint32)
        out = []
        for one in left:
            own = np.frombuffer(one["bands"], np.uint32)
            first = own[(own == bands).argmax(axis=1)] == key
            near = estimated_similarity(np.frombuffer(one["sketch"], np.uint64), sketches) >= bound
            for other in nodes[first & near & (groups != one["component"])].tolist():
                out.append({"a": min(one["node"], other), "b": max(one["node"], other)})
        return out

    @F.arrow_udf(PAIRS)
    def pairs(buckets: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((between(k.as_py(), x.as_py(), y.as_py()) for k, x, y in zip(buckets, left, right)),
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return pairs.asNondeterministic()


def _with_both(pairs: DataFrame, sets: DataFrame, col: str) -> DataFrame:
    """``pairs(a, b)`` with ``col`` of both nodes, suffixed ``_a`` and ``_b``."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col(col).alias(f"{col}_{side}")), side)
    return pairs


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach ``similarity``."""
    exact = _with_both(pairs, sets, "shingles").select("a", "b", _jaccard("shingles_a", "shingles_b").alias("similarity"))
    return materialize(exact.where(F.col("similarity") >= similarity).select("a", "b"))


def _rest(shared: DataFrame, links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Likely pairs of one bucket that ``links`` leaves in different components."""
    members = shared.join(components(links), "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    main = (members.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"))
        .where("parts > 1").select("bucket", "main", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    members = materialize(members.join(main, "bucket"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    entry = F.struct("node", "component", "sketch", "bands")
    full = members.join(sets.select("node", "sketch", "bands"), "node")
    everyone = full.groupBy("bucket", block.alias("block")).agg(F.collect_list(entry).alias("everyone"))
    outside = full.where("component != main").groupBy("bucket", block.alias("of")).agg(F.collect_list(entry).alias("outside"))
    both = outside.join(everyone, "bucket").select(_likely_pairs(similarity)("bucket", "outside", "everyone").alias("p"))
    return both.select(F.explode("p").alias("p")).select("p.*").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.75) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links of at least ``similarity``
    reach; ``kept`` marks the document that bears it. A document without words
    or without id is linked with nothing and kept. Repeated ids are separate
    rows that share an id.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = materialize(docs.select("id", _each_text(_profiles, PROFILE).alias("p")).select("id", "p.*"))
    nodes = materialize(profiles.where("n_shingles > 0 and id is not null").groupBy("content").agg(
        F.min("id").alias("first_id"), F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()))
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    crowded = materialize(banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("lead")).where("n > 1").drop("n"))
    shared = materialize(maybe_listed(banded, crowded, "bucket").where("maybe").drop("maybe").join(crowded, "bucket"))
    wanted = materialize(shared.select("node").distinct().join(nodes.drop("bands"), "node"))
    ids = wanted.select(F.col("first_id").alias("id"))
    texts = maybe_listed(docs, ids, "id").where("maybe").join(ids, "id", "left_semi")
    sets = materialize(texts.select(_each_text(_contents, CONTENT).alias("c")).select("c.*")
                       .join(wanted.select("node", "content"), "content").dropDuplicates(["content"]).drop("content"))

    stars = shared.where("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    near = _with_both(stars, sets, "sketch").where(_estimate("sketch_a", "sketch_b") >= likely(similarity))
    links = _verified(near.select("a", "b"), sets, similarity)
    links = links.union(_verified(_rest(shared, links, sets, similarity), sets, similarity))

    named = wanted.join(components(links), "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_content = named.join(smallest, "component").select("content", "component_id")
    only = nodes.select("content", "first_id").join(by_content, "content", "left").select(
        "content", F.coalesce("component_id", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return profiles.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("content")).alias("content")).join(
        only, "content", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
