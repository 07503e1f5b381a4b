"""Taking deliveries of reviews into the published review table.

A line repeats an earlier one if reviewer and unstripped text are equal. Earlier
lines are recognised by their keys alone: each delivery adds its new keys, dealt
into buckets, with a Bloom filter for every bucket. A delivery reads the filters
and then only those buckets in which they report one of its own keys. When many
deliveries have left small pieces, keys and filters are merged.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.plans.cleaning import clean_review_rows
from trustlens.session import materialize
from trustlens.sources.sinks import write_table
from trustlens.sources.versions import pieces, publish

#: Bits for each key in a filter; with four probes, one unknown key in about 400 passes.
BITS_PER_KEY = 16
KEYS, FILTER = "key binary, first_seq long, bucket int", "bucket int, bits binary"


def line_key() -> F.Column:
    """SHA-256 of reviewer and text; a null text is empty, and a null reviewer one value."""
    user = F.coalesce(F.concat(F.octet_length("user_id").cast("string"), F.lit(":"), "user_id"), F.lit("-"))
    return F.unhex(F.sha2(F.concat(user, F.coalesce("text", F.lit(""))), 256))


def _probes(keys: pa.ChunkedArray, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 4) % np.uint64(bits)


def _filter(keys: pa.Table) -> pa.Table:
    """The Bloom filter of one bucket."""
    bits = np.zeros(-(-len(keys) * BITS_PER_KEY // 8) * 8, np.uint8)
    bits[_probes(keys["key"], len(bits)).ravel()] = 1
    return pa.table({"bucket": keys["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _reported(keys: pa.Table, filters: pa.Table) -> pa.Table:
    """The keys that any of the bucket's filters reports."""
    hit = np.zeros(len(keys), bool)
    if len(keys):
        for packed in filters["bits"].to_pylist():
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))
            hit |= bits[_probes(keys["key"], len(bits))].all(axis=1)
    return keys.select(["bucket", "key"]).filter(pa.array(hit))


def _all(spark: SparkSession, paths: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.schema(KEYS).parquet(path) for path in paths])


def _add(folder: str, name: str, table: DataFrame, partition_by: list[str] | None = None) -> str:
    """Write a new piece; it counts once a version lists it."""
    return write_table(table, f"{folder}/{name}/{uuid.uuid4().hex}", partition_by=partition_by)


def _add_keys(spark: SparkSession, folder: str, keys: DataFrame) -> dict[str, str]:
    """Write keys in buckets, and their filters."""
    path = _add(folder, "keys", keys.repartition("bucket"), ["bucket"])
    filters = spark.read.schema(KEYS).parquet(path).groupBy("bucket").applyInArrow(_filter, FILTER)
    return {"keys": path, "filters": _add(folder, "filters", filters)}


def known_keys(spark: SparkSession, keys: DataFrame, published: dict[str, list[str]]) -> DataFrame:
    """``key`` and ``known_seq`` of those of ``keys(bucket, key)`` that an earlier delivery holds."""
    filters = spark.read.parquet(*published["filters"])
    reported = materialize(keys.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(_reported, "bucket int, key binary"))
    buckets = [r["bucket"] for r in reported.select("bucket").distinct().collect()]
    stored = _all(spark, published["keys"]).where(F.col("bucket").isin(buckets))
    return stored.join(reported.select("key"), "key").select("key", F.col("first_seq").alias("known_seq"))


def take_delivery(spark: SparkSession, lines: DataFrame, folder: str, settings: Settings = DEFAULT,
                  buckets: int = 64, most_pieces: int = 8) -> DataFrame:
    """Publish the new reviews among ``lines`` in ``folder``; returns every line's status.

    ``review_seq``, ``status`` and ``first_seq``: 'accepted' lines are published,
    'known' ones repeat an earlier delivery and 'repeat' ones an earlier line of
    this one; ``first_seq`` is the line they repeat. Refused lines are published
    too, as table ``refused``. Earlier deliveries must have lower numbers. A
    delivery cut short publishes nothing; taken again, it adds nothing.
    """
    published = pieces(spark, folder)
    keyed = materialize(lines.select("review_seq", line_key().alias("key")))
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")
    firsts = materialize(keyed.groupBy("key").agg(F.min("review_seq").alias("first_seq")).withColumn("bucket", bucket))
    if published:
        known = materialize(known_keys(spark, firsts.select("bucket", "key"), published))
    else:
        known = firsts.limit(0).select("key", F.col("first_seq").alias("known_seq"))
    fresh = firsts.join(known, "key", "left_anti")
    status = F.when(F.col("known_seq").isNotNull(), "known").when(F.col("review_seq") == F.col("first_seq"), "accepted").otherwise("repeat")
    statuses = materialize(keyed.join(firsts.drop("bucket"), "key").join(known, "key", "left").select(
        "review_seq", status.alias("status"), F.coalesce("known_seq", "first_seq").alias("first_seq")))

    accepted = lines.join(statuses.where("status = 'accepted'").select("review_seq"), "review_seq", "left_semi")
    added = _add_keys(spark, folder, fresh) | {
        "reviews": _add(folder, "reviews", clean_review_rows(accepted, settings)),
        "refused": _add(folder, "refused", statuses.where("status != 'accepted'"))}
    tables = {name: [*published.get(name, []), path] for name, path in added.items()}
    if len(tables["keys"]) > most_pieces:
        tables |= {name: [path] for name, path in _add_keys(spark, folder, _all(spark, tables["keys"])).items()}
    publish(spark, folder, tables)
    return statuses
