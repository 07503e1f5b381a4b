"""Bitmaps of keys let every listed row through and few others (all rows made up)."""

from pyspark.sql import functions as F

from trustlens.llm import membership
from trustlens.llm.membership import maybe_listed


def test_listed_keys_are_never_missed(spark, monkeypatch):
    rows = spark.range(20000).select(F.struct(F.nullif("id", F.lit(7)).alias("id"), F.sha2(F.col("id").cast("string"), 256).alias("text")).alias("key"))
    keys = rows.where("pmod(xxhash64(key), 4) = 0 or key.id is null")
    found = maybe_listed(rows, keys, "key").join(keys.withColumn("listed", F.lit(True)), "key", "left")
    assert found.where("listed and not maybe").isEmpty() and found.where("maybe is null").isEmpty()
    assert found.where("listed is null and maybe").count() < 0.15 * 15000
    monkeypatch.setattr(membership, "MOST", 1)
    assert maybe_listed(rows, keys, "key").join(keys, "key").where("not maybe").isEmpty()
    assert maybe_listed(rows, keys.limit(0), "key").where("maybe").isEmpty()
