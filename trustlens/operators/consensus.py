"""True sentiment of reviews whose annotators disagree, by expectation-maximisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustlens.operators.quality import SENTIMENTS, clean_labels
from trustlens.session import materialize


def consensus_sentiment(labels: DataFrame, rounds: int = 50, accuracy: float = 0.8, weight: float = 10.0) -> tuple[DataFrame, DataFrame]:
    """The most likely sentiment of every labelled review, and every annotator's accuracy.

    In each round, a review's sentiments become as likely as its annotators'
    accuracies make them, and an annotator becomes as accurate as their labels are
    likely. Each starts with ``accuracy``, which goes on counting like ``weight``
    labels. Reviews with the same votes by the same annotators are worked out once.
    A sentiment less than a millionth ahead of the next is no consensus: null.
    """
    ballots = materialize(clean_labels(labels).select("review_seq", "annotator", "sentiment").distinct().groupBy("review_seq").agg(
        F.sort_array(F.collect_list(F.struct("annotator", "sentiment"))).alias("votes")))
    kinds = materialize(ballots.groupBy("votes").agg(F.count("*").alias("n")).withColumn("kind", F.monotonically_increasing_id()))
    votes = materialize(kinds.select("kind", "n", F.explode("votes").alias("v")).select("kind", "n", "v.*"))
    trusted = votes.select("annotator").distinct().withColumn("accuracy", F.lit(accuracy))
    a, of_kind = F.col("accuracy"), Window.partitionBy("kind")
    for _ in range(rounds):
        weighed = votes.join(trusted, "annotator").withColumns({
            s: F.exp(F.sum(F.log(F.when(F.col("sentiment") == s, a).otherwise((1 - a) / 2))).over(of_kind)) for s in SENTIMENTS})
        total = sum((F.col(s) for s in SENTIMENTS[1:]), F.col(SENTIMENTS[0]))
        likely = weighed.withColumns({s: F.col(s) / total for s in SENTIMENTS})
        named = F.coalesce(*[F.when(F.col("sentiment") == s, F.col(s)) for s in SENTIMENTS])
        trusted = materialize(likely.groupBy("annotator").agg(
            ((accuracy * weight + F.sum(named * F.col("n"))) / (weight + F.sum("n"))).alias("accuracy"), F.sum("n").alias("labels")))
    ranked = F.reverse(F.array_sort(F.array(*[F.struct(F.col(s).alias("p"), F.lit(s).alias("s")) for s in SENTIMENTS])))
    best = likely.groupBy("kind").agg(*[F.first(s).alias(s) for s in SENTIMENTS]).select("kind", ranked.alias("r"))
    clear = F.col("r")[0]["p"] - F.col("r")[1]["p"] >= 1e-6
    found = ballots.join(kinds.join(best, "kind").drop("kind", "n"), "votes").select(
        "review_seq", F.size("votes").cast("long").alias("labels"), F.when(clear, F.col("r")[0]["s"]).alias("sentiment"), F.col("r")[0]["p"].alias("probability"))
    return found, trusted
