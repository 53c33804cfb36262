"""Churn prediction from pre-cut-off pair features (MLlib logistic regression)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.reports import uniform_hash

CHURN_FEATURES = ["messages", "fan_messages", "sessions", "revenue", "purchases", "days_idle"]


def split_pairs(labels: DataFrame, train_fraction: float = 0.8, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Seeded train/test split by a hash of the pair, independent of the features."""
    u = uniform_hash(seed, "fan_id", "model_name")
    tagged = labels.withColumn("_train", u < F.lit(train_fraction))
    return tagged.filter("_train").drop("_train"), tagged.filter(~F.col("_train")).drop("_train")


def churn_prediction(labels: DataFrame, train_fraction: float = 0.8, seed: int = 7) -> DataFrame:
    """Fit on the training pairs and score the test pairs: probability and 0.5-threshold prediction."""
    typed = labels.select(
        "fan_id",
        "model_name",
        *[F.col(c).cast("double").alias(c) for c in CHURN_FEATURES],
        F.col("churned").cast("double").alias("_y"),
        "churned",
    )
    train, test = split_pairs(typed, train_fraction, seed)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="_y", regParam=0.01, maxIter=200),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn("churn_probability", vector_to_array("probability")[1])
    return scored.select(
        "fan_id",
        "model_name",
        "churn_probability",
        (F.col("churn_probability") >= 0.5).alias("predicted"),
        "churned",
    )
