"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before it kept; its result is written as Parquet and read again as the next
stage's documents. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trustlens.llm import bpe, langid, mixing, neardup, secrets
from trustlens.llm.jobs import default_rank_file
from trustlens.llm.membership import maybe_listed
from trustlens.llm.words import words
from trustlens.session import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without an accepted one go."""
    found = langid.identify(docs, langid.fit(docs))
    return found.where("accepted").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies stays.

    Rows are told apart by id and text, as an id may stand on several texts; of
    rows that repeat both, one stays. Only rows that repeat or may go are
    shuffled, once; all others stay where they are.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    # All fields may be null, as in a table that was written: joins then need no cast, which would shuffle again.
    rows = docs.withColumn("_row", F.struct(F.when(F.col("doc_id").isNull(), True).alias("unnamed"), "doc_id", digest.alias("digest")))
    found = neardup.near_duplicates(rows, id_col="_row").groupBy("_row").agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept"))
    listed = materialize(found.where("n > 1 or not kept"))
    rows = maybe_listed(rows, listed, "_row", "_listed")
    first = F.row_number().over(Window.partitionBy("_row").orderBy("doc_id"))
    once = rows.where("_listed").withColumn("_copy", first).where("_copy = 1")
    left = once.join(listed.where("not kept"), "_row", "left_anti")
    return rows.where("not _listed").select(*docs.columns).union(left.select(*docs.columns))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by its kind."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet each source's target, in training order.

    Positions are planned from sizes alone; texts move once, in the final sort.
    """
    sized = docs.withColumn("_size", F.size(words(F.col("text"))).cast("long"))
    sizes = materialize(sized.select("doc_id", "source", "_size"))
    targets = materialize(mixing.source_targets(sizes, size_col="_size"))
    plan = mixing.plan_mix(sizes, targets, mixing.ramp_schedule(targets), size_col="_size")
    mixed = mixing.place(sized, plan, size_col="_size")
    return mixed.withColumn("_position", F.explode("positions")).orderBy("_position", "doc_id").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's packed token ids and their number; every file keeps its training order."""
    encoded = bpe.encode(docs, default_rank_file())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", remove_secrets),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
