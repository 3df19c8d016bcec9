"""Post polarity (``0`` negative, ``4`` positive) learned from the archive's labels.

A Spark ML pipeline: lower-cased word tokens, hashed term counts and a
multinomial naive Bayes model. Training is one distributed aggregation of
term counts per label, so it scales with the archive like any group-by.
Only text and polarity are used for training. Labelled records whose
``line_no`` is divisible by 10 are held out for testing.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = {"0": 0.0, "4": 1.0}
HOLDOUT_EVERY = 10
NUM_FEATURES = 1 << 18


def labelled(records: DataFrame) -> DataFrame:
    """Records whose polarity is exactly ``0`` or ``4``, with a numeric label."""
    known = records.where(F.col("polarity").isin(list(LABELS)))
    return known.withColumn("label", (F.col("polarity") == "4").cast("double"))


def split_holdout(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    data = labelled(records)
    held = (F.col("line_no") % HOLDOUT_EVERY) == 0
    return data.where(~held), data.where(held)


def pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}#@']+",
                            toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[tokens, tf, nb])


def train(records: DataFrame) -> PipelineModel:
    return pipeline().fit(records.select("text", "label"))


def predict(model: PipelineModel, records: DataFrame) -> DataFrame:
    """``file_name, line_no, predicted`` (``'0'`` or ``'4'``) for each record."""
    scored = model.transform(records.select("file_name", "line_no", "text"))
    predicted = F.when(F.col("prediction") == 1.0, F.lit("4")).otherwise(F.lit("0"))
    return scored.select("file_name", "line_no", predicted.alias("predicted"))


def accuracy(predictions: DataFrame, truth: DataFrame) -> float:
    joined = predictions.join(truth.select("file_name", "line_no", "polarity"),
                              ["file_name", "line_no"])
    row = joined.agg(F.avg((F.col("predicted") == F.col("polarity")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def train_and_evaluate(records: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training split, save the model and its test accuracy, predict the held-out rows.

    Returns the held-out predictions, read back from where they were saved.
    """
    training, test = split_holdout(records)
    model = train(training)
    model.write().save(f"{model_dir}/model")
    spark = records.sparkSession
    predict(model, test).write.parquet(f"{model_dir}/predictions")
    predictions = spark.read.parquet(f"{model_dir}/predictions")
    acc = accuracy(predictions, test)
    report = json.dumps({"test_accuracy": acc, "test_rows": predictions.count()})
    spark.createDataFrame([(report,)], "report string").coalesce(1).write.text(f"{model_dir}/metrics")
    return predictions
