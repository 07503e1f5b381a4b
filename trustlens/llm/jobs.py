"""Ready-to-run corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustlens.llm import bpe, chat, hard_negatives, langid, manifest, mixing, neardup, neighbours, quality, repeats, secrets, urls
from trustlens.llm.words import words
from trustlens.session import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_text(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


URL_RULES = [
    urls.UrlRule("allow", "com"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
]


def default_rank_file() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


#: Columns of a document's leaf, before its text.
_LEAF = ("doc_id", "source", "lang", "n_chars")


def _of_kinds(kinds: list[str]):
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [r.kind for r in secrets.BASE_RULES]
    return found.select(
        "doc_id", *[F.size(_of_kinds([k])).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_span_text(_of_kinds(base)), 256).alias("base_sha256"),
        _span_text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from fitting."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = langid.fit(docs.where(~F.col("held_out")))
    return langid.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    ranks = rank_file or default_rank_file()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of exact and near copies among the documents, one of each kept."""
    return neardup.near_duplicates(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    Labelled outcomes come from ``labels``: the number in a page's path is the
    document made from it. A page is good if that document is of high quality
    and not toxic; one without either label doesn't count.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    document = F.regexp_extract(urls.path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    labels = _table(spark, data_dir, "labels").select(
        F.col("doc_id").cast("string").alias("document"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    outcomes = pages.select(urls.host(F.col("url")).alias("host"), document.alias("document")).join(labels, "document")
    return urls.judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "share")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting rules and the trusted-text score of every document.

    Documents labelled as high quality and not toxic are the trusted ones.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    judged = quality.judge_quality(docs, quality.log_ratios(docs, trusted))
    return judged.select("doc_id", *quality.COUNTS, "ratio", "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix uses each document and at which positions; sorted by the first."""
    docs = materialize(_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")))
    targets = materialize(mixing.source_targets(docs))
    mixed = mixing.mix(docs, targets, mixing.ramp_schedule(targets))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken", "positions",
                        F.array_min("positions").alias("position")).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's perspective."""
    return chat.perspectives(_table(spark, data_dir, "conversations"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against a copy in which every fifth one has lost its capital letters."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", manifest.row_digest(*_LEAF, "text").alias("leaf"),
                         F.when(tampered, manifest.row_digest(*_LEAF, lowered)).alias("tampered"))
    proven = manifest.manifest(leaves, digest_col="leaf")
    folded = proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
                           manifest.fold(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256; every seventh row bears the next label, as if mislabelled."""
    rows = _table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = rows.where(finite).select("vec_id", label.alias("label"), whole.alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes or more that stand anywhere else, as counts and a digest."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
