"""Sentiment learned from rated texts: hashed words and a logistic regression.

Training aggregates gradients on the executors; the model is one weight per hashed word, so
its size does not grow with the texts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens_clean

HASHED_WORDS = 1 << 18


def _words(texts: DataFrame, text_col: str) -> DataFrame:
    return texts.withColumn("_words", F.coalesce(tokens_clean(text_col), F.array().cast("array<string>")))


def learn_sentiment(rated: DataFrame, text_col: str = "text", label_col: str = "label") -> PipelineModel | None:
    """A model of ``label`` (1 positive, 0 negative) from the words of a text, case ignored.

    None unless there are texts of both kinds.
    """
    if rated.select(label_col).distinct().count() < 2:
        return None
    hashing = HashingTF(inputCol="_words", outputCol="_hashed", numFeatures=HASHED_WORDS, binary=True)
    train = hashing.transform(_words(rated, text_col)).select("_hashed", label_col).persist()
    try:
        model = LogisticRegression(featuresCol="_hashed", labelCol=label_col, probabilityCol="_probability",
                                   rawPredictionCol="", predictionCol="", regParam=0.01, maxIter=50).fit(train)
    finally:
        train.unpersist()
    return PipelineModel([hashing, model])


def label_texts(texts: DataFrame, model: PipelineModel | None, text_col: str = "text") -> DataFrame:
    """``texts`` with ``probability`` (of being positive) and ``sentiment``.

    Null and blank texts have no probability and are neutral; without a model every other
    text is as likely positive as negative.
    """
    if model is None:
        scored = texts.withColumn("probability", F.lit(0.5))
    else:
        scored = (model.transform(_words(texts, text_col))
                  .withColumn("probability", vector_to_array("_probability")[1])
                  .drop("_words", "_hashed", "_probability"))
    return (scored.withColumn("probability", F.when(F.col(text_col).rlike(r"\S"), F.col("probability")))
            .withColumn("sentiment", F.when(F.col("probability") >= 0.5, "positive")
                        .when(F.col("probability") < 0.5, "negative").otherwise("neutral")))
