"""Will a fan buy later?  A forecast from the first twenty messages with an account.

Pairs are split by time: models learn from earlier pairs, are compared on later ones that
they have not seen, and the best one scores the latest fifth.  A purchase counts for training
only if it was known by then, so nothing from after a forecast reaches it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import words
from chatlens.functions.timecols import US_PER_DAY, epoch_micros, hours_between
from chatlens.operators.clean import PAIR, clean_rows
from chatlens.operators.positions import with_pair_position
from chatlens.operators.sessions import exclusive_prefix_sum
from chatlens.operators.stages import is_sale
from chatlens.session import checkpoint_dir

FIRST_ROWS = 20
TEST_SHARE = 5
#: Share of the training pairs, the latest ones, on which models are compared.
VALIDATION_SHARE = 4


class Forecast(NamedTuple):
    """Scored test pairs, area under the ROC curve per model, and how much of it each feature carries."""

    predictions: DataFrame
    models: DataFrame
    importance: DataFrame


def early_features() -> dict[str, Column]:
    """Aggregates over a pair's first rows."""
    fan, reply, bought = F.col("fan_message"), F.col("chatter_message"), F.col("purchased") > 0
    hour = F.hour("datetime")
    return {
        "purchases": F.count_if(bought),
        "revenue": F.log1p(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double")),
        "offers": F.count_if(is_sale()),
        "unpaid_offers": F.count_if(is_sale() & ~F.coalesce(bought, F.lit(False))),
        "highest_price": F.log1p(F.coalesce(F.max("price"), F.lit(0)).cast("double")),
        "last_purchase_row": F.coalesce(F.max(F.when(bought, F.col("_pos"))), F.lit(0)),
        "fan_messages": F.count(fan),
        "fan_words": F.coalesce(F.avg(F.size(words("fan_message"))), F.lit(0)),
        "questions": F.count_if(fan.contains("?")),
        "replies": F.count(reply),
        "reply_words": F.coalesce(F.avg(F.size(words("chatter_message"))), F.lit(0)),
        # A pair that writes often, and one that began early, has more messages to come.
        "pace": F.log1p(hours_between(F.min("datetime"), F.max("datetime"))),
        "begun": epoch_micros(F.max("datetime")) / US_PER_DAY,
        "days": F.count_distinct(F.to_date("datetime")),
        "night_share": F.avg(((hour < 6) | (hour >= 22)).cast("int")),
    }


def pair_examples(log: DataFrame) -> DataFrame:
    """Pairs with more than ``FIRST_ROWS`` rows: features, ``decision_time`` and the first purchase after those rows."""
    rows = with_pair_position(clean_rows(log))
    early = rows.where(F.col("_pos") <= FIRST_ROWS).groupBy(*PAIR).agg(
        F.max("datetime").alias("decision_time"), *[value.cast("double").alias(name) for name, value in early_features().items()]
    )
    later = rows.where(F.col("_pos") > FIRST_ROWS).groupBy(*PAIR).agg(
        F.min(F.when(F.col("purchased") > 0, F.col("datetime"))).alias("next_purchase")
    )
    return early.join(later, PAIR)


def latest_part(examples: DataFrame, share: int) -> tuple[DataFrame, DataFrame]:
    """Split off the latest 1 / ``share`` of the pairs, rounded down: (earlier, latest)."""
    order = ["decision_time", *PAIR]
    ranked = exclusive_prefix_sum(examples.withColumn("_one", F.lit(1)), order, "_one", "_rank").drop("_one").checkpoint()
    total = ranked.count()
    border = total - total // share
    return ranked.where(F.col("_rank") < border).drop("_rank"), ranked.where(F.col("_rank") >= border).drop("_rank")


def known_by(examples: DataFrame, time: object) -> DataFrame:
    """Examples with ``label``: whether a later purchase was made by ``time``."""
    bought = F.coalesce(F.col("next_purchase") <= F.lit(time).cast("timestamp_ntz"), F.lit(False))
    return examples.withColumn("label", bought.cast("double"))


def candidates(seed: int = 42) -> dict[str, Pipeline]:
    assembled = VectorAssembler(inputCols=list(early_features()), outputCol="raw")
    scaled = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True)
    return {
        "logistic regression": Pipeline(stages=[assembled, scaled, LogisticRegression(featuresCol="scaled", regParam=0.02, elasticNetParam=1.0)]),
        "random forest": Pipeline(stages=[assembled, RandomForestClassifier(featuresCol="raw", numTrees=60, maxDepth=5, minInstancesPerNode=5, seed=seed)]),
        "boosted trees": Pipeline(stages=[assembled, GBTClassifier(featuresCol="raw", maxIter=20, maxDepth=3, stepSize=0.1, seed=seed)]),
    }


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``score``, the probability of a later purchase."""
    return model.transform(examples).withColumn("score", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", metricName="areaUnderROC").evaluate(scored)


def permuted(examples: DataFrame, feature: str, seed: int = 42) -> DataFrame:
    """Examples whose ``feature`` comes from another pair, drawn within random groups."""
    place = F.xxhash64(*PAIR, F.lit(seed))
    group = Window.partitionBy(F.pmod(place, F.lit(64))).orderBy(place)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return examples.withColumn(feature, F.coalesce(F.lead(feature).over(group), F.first(feature).over(whole)))


def purchase_forecast(log: DataFrame) -> Forecast:
    """Score the latest fifth of the pairs by the model that did best on earlier ones.

    With too few pairs to compare models, or with one kind of outcome only, every test pair gets
    the share of buyers among the training pairs.
    """
    spark = log.sparkSession
    checkpoint_dir(spark)
    earlier, test = latest_part(pair_examples(log), TEST_SHARE)
    now = test.agg(F.min("decision_time")).first()[0]
    older, validation = latest_part(earlier, VALIDATION_SHARE)
    then = validation.agg(F.min("decision_time")).first()[0]
    train, older, validation = known_by(earlier, now), known_by(older, then).checkpoint(), known_by(validation, now).checkpoint()

    areas: dict[str, float] = {}
    importance: list[tuple[str, float]] = []
    if older.select("label").distinct().count() == 2 and validation.select("label").distinct().count() == 2:
        fitted = {name: pipeline.fit(older) for name, pipeline in candidates().items()}
        areas = {name: area_under_roc(score(model, validation)) for name, model in fitted.items()}
        best = max(areas, key=areas.get)
        importance = [(f, areas[best] - area_under_roc(score(fitted[best], permuted(validation, f)))) for f in early_features()]
        scored = score(candidates()[best].fit(train), test)
    else:
        share = train.agg(F.coalesce(F.avg("label"), F.lit(0.0)).alias("score"))
        scored = test.crossJoin(F.broadcast(share))
    predictions = scored.select(
        *PAIR, "decision_time", F.col("score").alias("purchase_probability"), F.col("next_purchase").isNotNull().alias("purchased_later")
    )
    return Forecast(
        predictions,
        spark.createDataFrame(list(areas.items()), "model string, area_under_roc double"),
        spark.createDataFrame(importance, "feature string, area_lost double"),
    )
