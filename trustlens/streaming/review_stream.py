"""Structured Streaming jobs over arriving review lines.

Review lines arrive in sequence order (``review_seq``), in batches of any size.
Every batch is worked on with ordinary DataFrame operations, so a product or
reviewer with a large share of it is pre-aggregated like in any other job.
Results are committed once per batch: a query that stops or loses executors
resumes from its checkpoint and never counts or emits a row twice.

Totals are kept by Spark's own streaming aggregation; each batch writes those that
it changed, and now and then all of them. Ingest takes every batch as a delivery
into the published review table, so a batch costs what it holds, however much came
before. Alerts keep what they must remember in the table that they write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trustlens.functions.numbers import nan_to_null
from trustlens.plans.intake import take_delivery
from trustlens.sources.commits import committed, write_once
from trustlens.sources.versions import read_published

# Raw review line schema, as delivered.
REVIEW_SCHEMA = (
    "review_seq bigint, parent_asin string, asin string, user_id string, rating double, title string, "
    "text string, images array<string>, timestamp bigint, verified_purchase boolean, helpful_vote bigint"
)

_DAY_MS = 86_400_000


def review_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Review lines arriving as Parquet files in ``path`` (oldest files first)."""
    r = spark.readStream.schema(REVIEW_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def _start(df: DataFrame, step: Callable[[DataFrame, str], object], checkpoint: str, available_now: bool,
           mode: str = "append") -> StreamingQuery:
    """Run ``step(batch, key)`` for every batch; keys sort in batch order."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: step(batch, f"{number:012d}") and None)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def _before(spark: SparkSession, folder: str, key: str) -> DataFrame | None:
    """Everything committed in ``folder`` by batches before ``key``."""
    paths = [path for k, path in committed(spark, folder).items() if k < key]
    return spark.read.parquet(*paths) if paths else None


# ---------------------------------------------------------------- keep-first ingest

def start_review_ingest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, buckets: int = 16) -> StreamingQuery:
    """Clean arriving lines and keep the first per reviewer and exact text, across all batches.

    Lines that repeat one of an earlier batch are found by the stored keys in
    ``out``; a batch that is taken again finds all of its own there. Keys are dealt
    into ``buckets``: more suit larger tables, but cost every batch more files.
    The number must stay the same for one ``out``.
    """
    return _start(stream, lambda batch, key: take_delivery(batch.sparkSession, batch, out, buckets=buckets), checkpoint, available_now)


def ingested_reviews(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned reviews that the ingest has published."""
    return read_published(spark, out, "reviews").select(
        "review_seq", "parent_asin", "user_id", "user_rating", "review_text", "images_link", "date_reviewed", "verified_purchases",
        "helpful_votes")


# ---------------------------------------------------------------- running totals

def product_totals(rows: DataFrame) -> DataFrame:
    """Per product: reviews, usable ratings and their sum, verified reviews, votes and the latest line."""
    rating = nan_to_null("rating")
    return rows.where(F.col("parent_asin").isNotNull()).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(rating).alias("rated"),
        F.coalesce(F.sum(rating), F.lit(0.0)).alias("rating_sum"),
        F.count_if(F.coalesce("verified_purchase", F.lit(False))).alias("verified"),
        F.sum(F.coalesce("helpful_vote", F.lit(0))).alias("helpful_total"), F.max("review_seq").alias("last_seq"))


def _with_day(rows: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(_DAY_MS)).cast("int"))
    return rows.where(F.col("parent_asin").isNotNull() & F.col("timestamp").isNotNull()).withColumn("day", day)


def daily_volume(rows: DataFrame) -> DataFrame:
    """Per product and UTC day: reviews and five-star ones; a late row counts in its own day."""
    return _with_day(rows).groupBy("parent_asin", "day").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.coalesce(F.col("rating") == 5, F.lit(False))).alias("five_star"))


def start_totals(totals: DataFrame, out: str, checkpoint: str, available_now: bool = True, merge_every: int = 100) -> StreamingQuery:
    """Keep the aggregation ``totals`` of a stream as a table of changes.

    A batch writes only the totals that it changed; after every ``merge_every``
    batches all current totals are written, and readers start from there.
    """
    def keep(batch: DataFrame, key: str) -> None:
        spark = batch.sparkSession
        write_once(spark, lambda: batch.withColumn("batch", F.lit(key)), f"{out}/changes", key)
        if (int(key) + 1) % merge_every == 0:
            write_once(spark, lambda: _newest(spark, out), f"{out}/merged", key)

    return _start(totals, keep, checkpoint, available_now, mode="update")


def _newest(spark: SparkSession, out: str) -> DataFrame:
    merged, changes = committed(spark, f"{out}/merged"), committed(spark, f"{out}/changes")
    last = max(merged, default="")
    rows = spark.read.parquet(*[path for k, path in changes.items() if k > last], *([merged[last]] if last else []))
    keys = [c for c in ("parent_asin", "day") if c in rows.columns]
    values = F.struct(*[c for c in rows.columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("v")).select(*keys, "v.*")


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals after the last committed batch."""
    return _newest(spark, out).drop("batch")


# ---------------------------------------------------------------- burst alerts

def start_burst_alerts(stream: DataFrame, out: str, checkpoint: str, min_reviews: int = 10,
                       available_now: bool = True) -> StreamingQuery:
    """Raise one alert per product day, in the batch where its count reaches ``min_reviews``.

    ``out`` remembers the first ``min_reviews`` lines of each product day and no more.
    """
    def watch(batch: DataFrame, key: str) -> DataFrame:
        spark, day = batch.sparkSession, ["parent_asin", "day"]
        place = F.row_number().over(Window.partitionBy(*day).orderBy("review_seq")).cast("long")
        rows = _with_day(batch).select(*day, "review_seq").withColumn("place", place).where(F.col("place") <= min_reviews)
        seen = _before(spark, out, key)
        if seen is not None:
            counts = seen.groupBy(*day).agg(F.count(F.lit(1)).alias("_seen"))
            rows = rows.join(counts, day, "left").withColumn("place", F.col("place") + F.coalesce("_seen", F.lit(0))).drop("_seen")
        return write_once(spark, lambda: rows.where(F.col("place") <= min_reviews), out, key)

    return _start(stream, watch, checkpoint, available_now)


def burst_alerts(spark: SparkSession, out: str, min_reviews: int = 10) -> DataFrame:
    """Alerts raised so far; ``alert_seq`` is the line that reached ``min_reviews``."""
    return spark.read.parquet(*committed(spark, out).values()).where(F.col("place") == min_reviews).select(
        "parent_asin", "day", F.col("review_seq").alias("alert_seq"))
