"""Review sentiment learned from annotator labels with Spark ML.

A text-only model: cleaned words and word pairs, hashed term frequencies
weighted by IDF, and a multinomial logistic regression. Training and
scoring are ordinary distributed Spark ML stages; the fitted pipeline is
saved so later runs can score new reviews without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustlens.functions.text import clean_text, strip_whitespace
from trustlens.operators.quality import SENTIMENTS, clean_labels


def sentiment_pipeline(num_features: int = 1 << 18, reg: float = 0.02, max_iter: int = 60) -> Pipeline:
    """Unfitted pipeline from a ``clean`` text column to a class ``prediction``."""
    tok = RegexTokenizer(inputCol="clean", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+")
    bigrams = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    merge = SQLTransformer(statement="SELECT *, concat(tokens, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=max_iter)
    return Pipeline(stages=[tok, bigrams, merge, tf, idf, lr])


def _label_index() -> F.Column:
    """Class index of the ``sentiment`` column (position in SENTIMENTS)."""
    return (F.array_position(F.array(*[F.lit(s) for s in SENTIMENTS]), F.col("sentiment")) - 1).cast("double")


def _label_name(prediction: str = "prediction") -> F.Column:
    return F.element_at(F.array(*[F.lit(s) for s in SENTIMENTS]), F.col(prediction).cast("int") + 1)


def training_rows(reviews: DataFrame, labels: DataFrame, holdout=None) -> DataFrame:
    """Labelled reviews (one row per distinct label) with their cleaned text.

    ``holdout`` is an optional boolean column over ``review_seq`` marking
    reviews kept out of training.
    """
    lab = clean_labels(labels).select("review_seq", "sentiment").distinct()
    rv = reviews.select("review_seq", clean_text("text").alias("clean"))
    rows = lab.join(rv, "review_seq", "inner").withColumn("label", _label_index())
    return rows.where(~holdout) if holdout is not None else rows


def fit_sentiment(train: DataFrame, **params) -> PipelineModel:
    return sentiment_pipeline(**params).fit(train)


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """One prediction per review with non-NULL, non-blank text."""
    src = reviews.where(F.col("text").isNotNull() & (strip_whitespace("text") != "")).select(
        "review_seq", clean_text("text").alias("clean"))
    return model.transform(src).select("review_seq", _label_name().alias("predicted"))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
