"""Reviewer-product graph jobs: shared-reviewer product pairs and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustlens.session import materialize


def reviewer_edges(reviews: DataFrame) -> DataFrame:
    """Distinct (product, reviewer) edges; repeated reviews collapse to one edge."""
    return reviews.where(F.col("parent_asin").isNotNull() & F.col("user_id").isNotNull()).select(
        F.col("parent_asin").alias("p"), F.col("user_id").alias("u")).distinct()


def reviewer_degrees(edges: DataFrame) -> DataFrame:
    """Number of products (``deg``) of every reviewer."""
    return edges.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))


def reviewer_overlap_pairs(reviews: DataFrame, min_shared: int = 3) -> DataFrame:
    """Unordered product pairs (``product_a < product_b``) sharing at least
    ``min_shared`` distinct reviewers, found exactly by prefix filtering.

    Reviewers are ordered from the rarest to the most prolific. Two products
    that share ``min_shared`` reviewers must share one outside each product's
    ``min_shared - 1`` most prolific reviewers (its suffix), so only the
    remaining "prefix" edges generate candidate pairs. The most prolific
    reviewers sit in the suffixes and generate no pairs, so a reviewer with
    a huge share of all reviews does not multiply pairs. The exact count of a
    candidate is its prefix overlap plus suffix memberships, each a lookup
    bounded by the suffix size.
    """
    t = int(min_shared)
    e = reviewer_edges(reviews)
    if t <= 1:
        a = e.select("u", F.col("p").alias("product_a"))
        b = e.select("u", F.col("p").alias("product_b"))
        return a.join(b, "u").where(F.col("product_a") < F.col("product_b")).groupBy(
            "product_a", "product_b").agg(F.count(F.lit(1)).alias("shared_users"))
    # A reviewer of one product is shared by none.
    ranked = e.join(reviewer_degrees(e).where("deg > 1"), "u")
    w = Window.partitionBy("p").orderBy(F.col("deg").desc(), F.col("u").desc())
    suffix = materialize(ranked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= t - 1)
                         .select("p", "u"))
    prefix = ranked.select("p", "u").join(suffix, ["p", "u"], "left_anti")
    pa = prefix.select("u", F.col("p").alias("a"))
    pb = prefix.select("u", F.col("p").alias("b"))
    pp = materialize(pa.join(pb, "u").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("pp")))
    pairs = pp.select("a", "b")
    sa = suffix.select(F.col("p").alias("a"), F.col("u"))
    sb = suffix.select(F.col("p").alias("b"), F.col("u"))
    eb = e.select(F.col("p").alias("b"), "u")
    ea = e.select(F.col("p").alias("a"), "u")
    # Suffix reviewers of a that also reviewed b, and of b that also reviewed a.
    c1 = pairs.join(sa, "a").join(eb, ["b", "u"], "left_semi").groupBy("a", "b").agg(F.count(F.lit(1)).alias("c1"))
    c2 = pairs.join(sb, "b").join(ea, ["a", "u"], "left_semi").groupBy("a", "b").agg(F.count(F.lit(1)).alias("c2"))
    # Reviewers in both suffixes were counted twice above.
    c3 = pairs.join(sa, "a").join(sb, ["b", "u"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("c3"))
    total = (pp.join(c1, ["a", "b"], "left").join(c2, ["a", "b"], "left").join(c3, ["a", "b"], "left")
             .select("a", "b", (F.col("pp") + F.coalesce("c1", F.lit(0)) + F.coalesce("c2", F.lit(0))
                                - F.coalesce("c3", F.lit(0))).alias("shared_users")))
    return total.where(F.col("shared_users") >= t).select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "shared_users")


def reviewer_product_components(reviews: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Products grouped into connected components of the reviewer-product graph.

    Each product's label is the smallest product key reachable from it.
    Every round sends labels product -> reviewer -> product (minimum at each
    hop) and also jumps to the label of the current label, which halves
    long chains. Labels are written to the work folder each round to cut the lineage; the
    loop ends when no label changes (``max_rounds`` only guards tests and
    raises if reached before convergence).
    """
    edges = reviewer_edges(reviews)
    # Reviewers of one product link nothing; without them the rounds move far less.
    edges = materialize(edges.join(reviewer_degrees(edges).where("deg > 1"), "u", "left_semi"))
    labels = materialize(reviews.where(F.col("parent_asin").isNotNull()).select(
        F.col("parent_asin").alias("p")).distinct().withColumn("comp", F.col("p")))
    rounds = 0
    while True:
        rounds += 1
        user_min = edges.join(labels, "p").groupBy("u").agg(F.min("comp").alias("uc"))
        nb = edges.join(user_min, "u").groupBy("p").agg(F.min("uc").alias("nb"))
        jump = labels.select(F.col("p").alias("_lp"), F.col("comp").alias("_lc"))
        step = (labels.join(nb, "p", "left")
                .join(jump, F.col("comp") == F.col("_lp"), "left")
                .select("p", F.col("comp").alias("old"),
                        F.least("comp", F.coalesce("nb", "comp"), F.coalesce("_lc", "comp")).alias("comp")))
        step = materialize(step)
        changed = step.where(F.col("comp") != F.col("old")).count()
        labels = step.select("p", "comp")
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("component_products"))
    return labels.join(sizes, "comp").select(
        F.col("p").alias("parent_asin"), F.col("comp").alias("component"), "component_products")
