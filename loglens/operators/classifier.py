"""Predict the level of lines whose level is missing or non-standard, from the message text.

A Spark ML pipeline, all in the JVM: lower-cased letter tokens of the message body, hashed term
frequencies, and a multinomial naive Bayes model, which trains in a single aggregation pass.
Lines with a standard level are the training set; a seeded share of their messages is held out to
measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.structure import with_body

# The levels a well-formed line carries.
STANDARD_LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR")


def _level_model(num_features: int) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="body", outputCol="tokens", pattern="[^A-Za-z]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            StringIndexer(inputCol="level", outputCol="label", stringOrderType="alphabetAsc"),
            NaiveBayes(modelType="multinomial", smoothing=1.0),
        ]
    )


def train_level_classifier(
    logs: DataFrame, num_features: int = 1 << 18, holdout: float = 0.2, seed: int = 42
) -> tuple[PipelineModel, float]:
    """Fit on lines with a standard level; return the model and its held-out accuracy.

    Lines are held out by a hash of their message, so copies of one message are never on both sides.
    """
    labeled = with_body(logs).where(F.col("level").isin(*STANDARD_LEVELS) & F.col("body").isNotNull())
    labeled = labeled.select("level", "body")
    held_out = F.pmod(F.xxhash64("body", F.lit(seed)), F.lit(10_000)) < F.lit(holdout * 10_000)
    model = _level_model(num_features).fit(labeled.where(~held_out))
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    return model, evaluator.evaluate(model.transform(labeled.where(held_out)))


def predict_levels(model: PipelineModel, logs: DataFrame, keys: tuple[str, ...] = ("file_path", "byte_offset")) -> DataFrame:
    """Predicted level and its probability for lines with a missing or non-standard level, named by ``keys``."""
    targets = with_body(logs).where(
        (F.col("level").isNull() | ~F.col("level").isin(*STANDARD_LEVELS)) & F.col("body").isNotNull()
    )
    indexer = model.stages[2]
    scored = model.transform(targets)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=indexer.labels)
    return to_label.transform(scored).select(
        *keys,
        "level",
        "predicted_level",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
