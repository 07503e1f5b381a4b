"""Document quality: counting rules and a log-likelihood ratio against trusted text.

Two multinomial models over hashed n-grams are counted: one from trusted
documents, one from the whole corpus. A document's score is its mean
log-likelihood ratio between them, so text whose n-grams hardly occur in trusted
documents scores far below zero, whatever its length. Every document is scored
and judged by one fixed bound.

The n-grams are each word, each word's last two characters, and each pair of
adjacent words. The endings catch symbols stuck to words that themselves never
recur; the pairs tell text from the same words in any order.

Everything is column arithmetic: after the two counts, scoring is one scan
without shuffles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustlens.llm.words import let, words

BUCKETS = 1 << 16
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a three-word window found twice or more, given the words' hashes in order."""
    windows = let(hashes, lambda h: F.when(F.size(h) >= 3, F.transform(
        F.slice(h, F.lit(1), F.size(h) - 2), lambda w, i: F.xxhash64(w, F.get(h, i + 1), F.get(h, i + 2)))))

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        places = let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))), lambda x: x["i"])))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    return F.coalesce(let(windows, lambda t: F.when(F.size(F.array_distinct(t)) < F.size(t), covered(t))), F.lit(0))


def rule_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``COUNTS``, and ``_words`` and their ``_hashes``; columns so named are replaced.

    Characters are code points. A line repeats if it has a word and equals an
    earlier line. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    symbols = F.when(text.rlike(SYMBOLS), F.length(F.regexp_replace(text, SYMBOLS.replace("[", "[^") + "+", ""))).otherwise(0)
    rows = docs.withColumn("_words", words(text)).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    return rows.withColumns({name: value.cast("long") for name, value in {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": symbols,
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(F.col("_hashes")),
    }.items()})


def _word_bucket(word_hash: Column) -> Column:
    return F.pmod(word_hash, F.lit(BUCKETS)).cast("int")


def _ending_bucket(word: Column) -> Column:
    return F.pmod(F.hash(F.substring(word, -2, 2)), F.lit(BUCKETS))


def _pair_buckets(hashes: Column) -> Column:
    """Buckets of adjacent words, counted after those of single words."""
    return let(hashes, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - 1, F.lit(0))), lambda w, i: BUCKETS + _word_bucket(F.xxhash64(w, F.get(h, i + 1)))))


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               trusted_docs: int = 20_000) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket, trusted documents against all of ``docs``: single words, then pairs.

    ``trusted`` lists ids; at most ``trusted_docs`` of them, chosen by hash,
    stand for the rest, so the list is small enough to send to every task.
    The corpus counts cover every document. One is added to each count.
    """
    ids = (trusted.select(F.col(id_col).alias("_trusted")).where("_trusted is not null").distinct()
           .orderBy(F.xxhash64("_trusted"), "_trusted").limit(trusted_docs))
    rows = docs.select(F.col(id_col).alias("_id"), words(F.col(text_col)).alias("_words"))
    rows = rows.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    buckets = F.concat(F.transform("_hashes", _word_bucket), F.transform("_words", _ending_bucket), _pair_buckets(F.col("_hashes")))
    counts = (rows.join(F.broadcast(ids), F.col("_id") == F.col("_trusted"), "left")
              .select(F.col("_trusted").isNotNull().cast("long").alias("is_trusted"), F.explode(buckets).alias("bucket"))
              .groupBy("bucket").agg(F.sum("is_trusted").alias("target"), F.count("*").alias("corpus")).collect())
    ratios = []
    for model in (range(BUCKETS), range(BUCKETS, 2 * BUCKETS)):
        found = {r["bucket"]: r for r in counts if r["bucket"] in model}
        target_size = sum(r["target"] for r in found.values()) + BUCKETS
        corpus_size = sum(r["corpus"] for r in found.values()) + BUCKETS
        unseen = math.log(corpus_size / target_size)
        ratios += [unseen + math.log((found[b]["target"] + 1) / (found[b]["corpus"] + 1)) if b in found else unseen for b in model]
    return ratios


def judge_quality(docs: DataFrame, ratios: list[float], text_col: str = "text", least_words: int = 50,
                  most_repeated: int = 50, least_ratio: float = -0.5) -> DataFrame:
    """``docs`` with ``COUNTS``, ``ratio``, ``base_failed`` and ``kept``; columns so named are replaced.

    The counting rules fail a document with fewer than ``least_words`` words or
    more than ``most_repeated`` percent of them in repeated windows. The others
    are kept if ``ratio``, the mean log-likelihood ratio of their single words
    plus that of their pairs, is at least ``least_ratio``.
    """
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    rows = rule_counts(docs, text_col)
    total = (F.aggregate("_hashes", F.lit(0.0), lambda s, h: s + F.get(table, _word_bucket(h)))
             + F.aggregate("_words", F.lit(0.0), lambda s, w: s + F.get(table, _ending_bucket(w))))
    pairs = F.aggregate(_pair_buckets(F.col("_hashes")), F.lit(0.0), lambda s, b: s + F.get(table, b))
    ratio = (F.coalesce(total / F.nullif(2 * F.col("n_words"), F.lit(0)), F.lit(0.0))
             + F.coalesce(pairs / F.nullif(F.col("n_words") - 1, F.lit(0)), F.lit(0.0)))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (rows.withColumn("ratio", ratio)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)).drop("_words", "_hashes"))
