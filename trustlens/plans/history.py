"""Scores of all products at many past dates, from one pass over the reviews.

A review changes its product's totals at two dates: it enters at the first date
that has it in the past, and stops being recent at a later one. A reviewer's
first review of a product adds a reviewer, the second a repeat reviewer. Changes
are added up by product and date; a running sum gives the totals at every date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustlens.config import DEFAULT, Settings
from trustlens.operators.features import finish_features, reviewer_partials
from trustlens.plans.scoring import score_products
from trustlens.session import materialize

_DAY_MICROS = 86_400_000_000
_SUMS = ("n", "verified", "rated", "s1", "s2", "s3", "s4", "helpful_total")
_LEAST, _MOST = ("rmin", "first_date", "first"), ("rmax",)


def quarter_starts(first: tuple[int, int] = (2017, 1), last: tuple[int, int] = (2023, 4)) -> list[datetime]:
    """The first instant (UTC) of every quarter from ``first`` to ``last`` (year, quarter)."""
    quarters = range(first[0] * 4 + first[1] - 1, last[0] * 4 + last[1])
    return [datetime(q // 4, q % 4 * 3 + 1, 1, tzinfo=timezone.utc) for q in quarters]


def _passed(micros: Column, instants: Sequence[int]) -> Column:
    """How many ``instants`` lie before ``micros``: the index of the first that doesn't."""
    return reduce(add, [(micros > i).cast("int") for i in instants])


def totals_over_time(rows: DataFrame, dates: Sequence[datetime], settings: Settings = DEFAULT) -> DataFrame:
    """Merged partials of every product at every date (``as_of``, in microseconds) that has a review of it."""
    instants = [int(d.timestamp()) * 1_000_000 for d in dates]
    date = F.unix_micros("date_reviewed")
    dated = rows.where(F.col("date_reviewed").isNotNull() & F.col("parent_asin").isNotNull()).withColumns({
        "enters": _passed(date, instants), "fades": _passed(date + settings.recent_days * _DAY_MICROS + 1, instants)})
    partials = reviewer_partials(dated.where(F.col("enters") < len(instants)), settings, ("enters", "fades"))
    earlier = F.sum("n").over(Window.partitionBy("parent_asin", "user_id").orderBy("enters", "fades")) - F.col("n")
    second = F.col("user_id").isNotNull() & (F.col("earlier") < 2) & (F.col("earlier") + F.col("n") > 1)
    partials = partials.withColumn("earlier", earlier).withColumns({
        "first": F.struct("first_seq", "first_rating"), "recent": F.col("n"),
        "users": (F.col("earlier") == 0).cast("int"), "repeaters": second.cast("int")})

    summed = [*_SUMS, "recent", "users", "repeaters"]
    entered = partials.select("parent_asin", F.col("enters").alias("at"), *summed, *_LEAST, *_MOST)
    faded = partials.where(F.col("fades") < len(instants)).select("parent_asin", F.col("fades").alias("at"), (-F.col("recent")).alias("recent"))
    changes = entered.unionByName(faded, allowMissingColumns=True).groupBy("parent_asin", "at").agg(
        *[F.sum(c).alias(c) for c in summed], *[F.min(c).alias(c) for c in _LEAST], *[F.max(c).alias(c) for c in _MOST])

    order = Window.partitionBy("parent_asin").orderBy("at")
    running = {c: kind(c).over(order) for kind, columns in ((F.sum, summed), (F.min, _LEAST), (F.max, _MOST)) for c in columns}
    changes = changes.withColumns(running | {"next": F.coalesce(F.lead("at").over(order), F.lit(len(instants)))})
    instant = F.element_at(F.array(*[F.lit(i) for i in instants]), F.col("at") + 1)
    return changes.withColumn("at", F.explode(F.sequence("at", F.col("next") - 1))).select(
        "parent_asin", instant.alias("as_of"), F.col("n").alias("review_count"), F.col("verified").alias("verified_purchases"),
        "rated", "s1", "s2", "s3", "s4", "rmin", "rmax", F.col("first.first_rating").alias("first_rating"), "helpful_total",
        "first_date", "recent", F.col("users").alias("unique_users"), "repeaters")


def flag_within(products: DataFrame, group: str, settings: Settings = DEFAULT) -> DataFrame:
    """Vote cap and outlier flags as for one product table, for each ``group`` on its own. There must be few groups."""
    votes = F.coalesce(F.col("helpful_total"), F.lit(0.0))
    level = F.broadcast(products.groupBy(group).agg(
        F.percentile(votes, settings.helpful_cap_quantile).alias("cap"), F.avg("avg_rating").alias("mean"), F.stddev_pop("avg_rating").alias("spread")))
    products = products.join(level, group).withColumn("helpful_votes", F.least(votes, "cap"))
    fences = F.broadcast(products.groupBy(group).agg(F.percentile("helpful_votes", F.array(F.lit(0.25), F.lit(0.75))).alias("q")))
    products = products.join(fences, group)
    q1, q3, z = F.col("q")[0], F.col("q")[1], F.try_divide(F.abs(F.col("avg_rating") - F.col("mean")), F.col("spread"))
    margin = settings.iqr_multiplier * (q3 - q1)
    return products.withColumns({
        "helpful_outlier": (F.col("helpful_votes") < q1 - margin) | (F.col("helpful_votes") > q3 + margin),
        "rating_outlier": F.coalesce(z > settings.zscore_threshold, F.lit(False))}).drop("cap", "mean", "spread", "q")


def scores_over_time(rows: DataFrame, keys: DataFrame, dates: Sequence[datetime], settings: Settings = DEFAULT) -> DataFrame:
    """``as_of`` (microseconds), features and both scores of all products in ``keys`` at each of ``dates``.

    ``rows`` are cleaned reviews; those without a date are left out. A product
    appears from the first date that has a review of it in the past.
    """
    totals = totals_over_time(rows, dates, settings).join(keys, "parent_asin")
    products = materialize(finish_features(totals, settings, F.col("as_of")))
    return score_products(flag_within(products, "as_of", settings), settings)
