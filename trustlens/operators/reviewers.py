"""Trust in reviewers and rings of reviewers who act together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustlens.operators.graph import reviewer_product_components
from trustlens.session import materialize

DAY_MS = 86_400_000


def _rate(votes: DataFrame, trusted: DataFrame) -> DataFrame:
    weight = F.col("trust") * F.col("reviews") * F.col("alike")
    return votes.join(trusted.select("user_id", "trust"), "user_id").groupBy("parent_asin").agg(
        (F.sum(weight * F.col("user_rating")) / F.sum(weight)).alias("rating"))


def _trust(votes: DataFrame, rated: DataFrame) -> DataFrame:
    off, n = F.sum(F.abs(F.col("user_rating") - F.col("rating")) / 4 * F.col("reviews")), F.sum("reviews")
    return votes.join(rated, "parent_asin").groupBy("user_id").agg(n.alias("reviews"), (1 - (off + 1) / (n + 2)).alias("trust"))


def _numbered(rows: DataFrame, column: str) -> DataFrame:
    """Each value of ``column`` with a number of its own."""
    return materialize(rows.select(column).distinct().withColumn(f"{column}_number", F.monotonically_increasing_id()))


def reviewer_trust(rows: DataFrame, rounds: int = 20, rounds_per_table: int = 5) -> tuple[DataFrame, DataFrame]:
    """Every reviewer's number of reviews and trust, and every product's rating weighted by trust.

    ``rows`` has cleaned reviews; those without reviewer, product or a rating from
    1 to 5 don't count. In each of ``rounds``, products are rated by reviewers as
    far as these are trusted, and reviewers are trusted as far as they agree with
    those ratings. Reviewers with the same rating for the same single product are
    always trusted alike, so all rounds but the last step treat them as one: a very
    popular product then brings few rows. The rounds run on numbers instead of ids,
    which are shorter to move and faster to sort.
    """
    counted = rows.where(F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull() & F.col("user_rating").between(1, 5))
    lines = materialize(counted.groupBy("user_id", "parent_asin", "user_rating").agg(F.count("*").alias("reviews")))
    spread = lines.groupBy("user_id").agg(F.count("*").alias("lines"))
    alone = F.when(F.col("lines") > 1, F.col("user_id")).alias("own")
    votes = materialize(lines.join(spread, "user_id").groupBy(alone, "parent_asin", "user_rating", "reviews").agg(
        F.min("user_id").alias("user_id"), F.count("*").alias("alike")))
    people, products = _numbered(votes, "user_id"), _numbered(votes, "parent_asin")
    votes = materialize(votes.join(people, "user_id").join(products, "parent_asin").select(
        F.col("user_id_number").alias("user_id"), F.col("parent_asin_number").alias("parent_asin"), "user_rating", "reviews", "alike"))
    trusted = votes.select("user_id").distinct().withColumn("trust", F.lit(1.0))
    for done in range(1, rounds):
        trusted = _trust(votes, _rate(votes, trusted))
        if done % rounds_per_table == 0:
            trusted = materialize(trusted)
    rated = materialize(_rate(votes, trusted).withColumnRenamed("parent_asin", "parent_asin_number").join(
        products, "parent_asin_number").select("parent_asin", "rating"))
    return _trust(lines, rated), rated


def _near(a: str, b: str, within_ms: int) -> Column:
    return F.greatest(F.col(f"{a}.first") - F.col(f"{b}.last"), F.col(f"{b}.first") - F.col(f"{a}.last")) <= within_ms


def _met(a: DataFrame, b: DataFrame, on: list[str], within_ms: int) -> DataFrame:
    """``user_a < user_b`` and the products that both rated alike, for the rows of ``a`` and ``b`` that are equal in ``on``."""
    ends = F.col("a.user_id"), F.col("b.user_id")
    both = a.alias("a").join(b.alias("b"), on).where((ends[0] != ends[1]) & _near("a", "b", within_ms))
    return both.select(F.least(*ends).alias("user_a"), F.greatest(*ends).alias("user_b"), "parent_asin")


def _sharing_two(shared: DataFrame) -> DataFrame:
    """Pairs ``user_a < user_b`` with ratings of two products in the same spans."""
    rating = F.struct(F.xxhash64("parent_asin", "rating", "span").alias("key"), "parent_asin")
    lists = shared.groupBy("user_id").agg(F.sort_array(F.collect_set(rating)).alias("own")).where("size(own) > 1")
    each = lists.select("user_id", "own", F.posexplode("own").alias("place", "one"))
    later = F.filter(F.slice("own", F.col("place") + 2, F.size("own")), lambda o: o["parent_asin"] != F.col("one.parent_asin"))
    twos = each.select("user_id", F.explode(F.transform(later, lambda o: F.xxhash64("one.key", o["key"]))).alias("two"))
    same = Window.partitionBy("two")
    busy = materialize(twos.where("two is not null").withColumn("least", F.min("user_id").over(same)).withColumn(
        "most", F.max("user_id").over(same)).where("least != most").select("two", "user_id"))
    return busy.alias("a").join(busy.alias("b"), "two").where("a.user_id < b.user_id").select(
        F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b")).distinct()


def agreeing_reviewers(reviews: DataFrame, within_ms: int = DAY_MS, min_products: int = 2, listed: int = 1000) -> DataFrame:
    """Pairs ``user_a < user_b`` who agree on ``min_products`` or more, with the number of products.

    Two reviewers agree on a product if both gave it the same rating at most
    ``within_ms`` apart. Rows without reviewer, product, time or rating don't count.

    Times fall into slots just longer than ``within_ms``; of a reviewer's equal
    ratings in one slot only the first and last time matter. Four slots make a
    span, and the first slot of each belongs to the span before as well. Ratings
    that nobody shares in their span go first. Most reviewers who meet on a popular
    product meet nowhere else, so they form no pairs there: each reviewer lists
    every two of their ratings, and only those with two in common are compared.
    Lists grow with the square of a reviewer's ratings: those who would list more
    than they meet others, or have over ``listed`` ratings, are compared with
    everybody they meet.
    """
    known = reviews.where(F.col("user_id").isNotNull() & F.col("parent_asin").isNotNull() & F.col("timestamp").isNotNull()
                          & F.col("rating").isNotNull() & ~F.isnan("rating"))
    slot = F.floor(F.col("timestamp") / (within_ms + 1)).alias("slot")
    given = known.groupBy("user_id", "parent_asin", "rating", slot).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    span = F.floor(F.col("slot") / 4)
    spans = F.when(F.pmod("slot", F.lit(4)) == 0, F.array(span, span - 1)).otherwise(F.array(span))
    crowd = Window.partitionBy("parent_asin", "rating", "span")
    shared = given.withColumn("span", F.explode(spans)).drop("slot").withColumn("least", F.min("user_id").over(crowd)).withColumn(
        "most", F.max("user_id").over(crowd)).withColumn("crowd", F.count("*").over(crowd)).where("least != most").drop("least", "most")
    shared = materialize(shared)
    long = (F.col("n") > listed) | (F.col("n") * (F.col("n") - 1) > 2 * F.col("others")) | F.lit(min_products < 2)
    many = materialize(shared.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("crowd").alias("others")).where(long).select("user_id"))
    met = _met(shared.join(many, "user_id"), shared, ["parent_asin", "rating", "span"], within_ms)
    if min_products > 1:
        few = materialize(shared.join(many, "user_id", "left_anti"))
        pairs = materialize(_sharing_two(few))
        one = few.join(pairs.withColumnRenamed("user_a", "user_id"), "user_id").withColumnRenamed("user_b", "other")
        two = few.withColumn("other", F.col("user_id"))
        met = met.union(_met(one, two, ["other", "parent_asin", "rating", "span"], within_ms))
    # Dealt by pair, rows move once for both steps.
    return met.repartition("user_a", "user_b").distinct().groupBy("user_a", "user_b").agg(
        F.count("*").alias("products")).where(F.col("products") >= min_products)


def reviewer_rings(links: DataFrame) -> DataFrame:
    """Every linked reviewer's ring (its smallest member), the ring's size and the reviewer's own links."""
    ends = links.select(F.explode(F.array("user_a", "user_b")).alias("user_id"), F.struct("user_a", "user_b").alias("link"))
    # A link joins two reviewers as a shared reviewer joins two products.
    rings = reviewer_product_components(ends.select(F.col("user_id").alias("parent_asin"), F.col("link").alias("user_id")))
    partners = ends.groupBy("user_id").agg(F.count("*").alias("partners"))
    return rings.toDF("user_id", "ring", "members").join(partners, "user_id")
