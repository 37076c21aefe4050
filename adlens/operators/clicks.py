"""How likely an impression is to be clicked, learned from earlier days."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.events import event_time
from adlens.functions.funnel import is_impression
from adlens.operators.audience import click_attribution
from adlens.session import saved

# What is known of an impression when it is shown. Every value counts as a category.
KNOWN = ["advertisersid", "adplatformproviderid", "appid", "adspacetype", "client", "devicetype",
         "networkmannername", "ispname", "provincename"]
FEATURES = [*KNOWN, "hour"]
# Values share this many weights, which bounds the model whatever the number of apps.
WEIGHTS = 1 << 14
# How far one value is expected to shift the log-odds of a click (standard deviation).
SHIFT = 0.2
# Probabilities stay this far from 0 and 1.
MARGIN = 1e-6


def impressions(df: DataFrame) -> DataFrame:
    """Each impression once: ``sessionid``, its UTC ``day`` and its features as text."""
    return (df.where(is_impression() & event_time().isNotNull())
            .select("sessionid", F.substring("requestdate", 1, 10).alias("day"),
                    *[F.col(c).cast("string").alias(c) for c in KNOWN], F.substring("requestdate", 12, 2).alias("hour"))
            .dropDuplicates(["sessionid"]))


def with_clicked(shown: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``clicked``: whether a click among the events ``df`` is credited to the impression."""
    credited = (click_attribution(df).where("impression_sessionid is not null")
                .select(F.col("impression_sessionid").alias("sessionid"), F.lit(True).alias("clicked")).distinct())
    return shown.join(credited, "sessionid", "left").withColumn("clicked", F.coalesce("clicked", F.lit(False)))


def fit_click_model(df: DataFrame) -> PipelineModel:
    """Learn from all impressions among the events ``df`` and the clicks credited to them."""
    seen = with_clicked(impressions(df), df).select(*FEATURES, F.col("clicked").cast("double").alias("label"),
                                                    F.lit(1.0).alias("share"))
    # Half a click and half a miss without features: the fit is defined without impressions or clicks too.
    assumed = df.sparkSession.range(2).select(*[F.lit(None).cast("string").alias(c) for c in FEATURES],
                                              F.col("id").cast("double").alias("label"), F.lit(0.5).alias("share"))
    rows = saved(seen.unionByName(assumed), "click-training")
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=WEIGHTS)
    model = LogisticRegression(weightCol="share", standardization=False, maxIter=50,
                               regParam=1 / (SHIFT ** 2 * rows.count())).fit(hasher.transform(rows))
    return PipelineModel([hasher, model])


def click_chance(model: PipelineModel, shown: DataFrame) -> DataFrame:
    """Add ``probability`` to impressions with their features."""
    chance = vector_to_array("probability")[1]
    return (model.transform(shown)
            .withColumn("probability", F.least(F.greatest(chance, F.lit(MARGIN)), F.lit(1 - MARGIN)))
            .select(*shown.columns, "probability"))


def click_probability(df: DataFrame, model_path: str) -> DataFrame:
    """Score the newest day's impressions: ``(sessionid, clicked, probability)``.

    The model knows no event of that day. It is stored at ``model_path``;
    ``PipelineModel.load`` and :func:`click_chance` score later impressions with it.
    """
    shown = impressions(df)
    newest = shown.agg(F.max("day")).first()[0]
    before = df.where(event_time().isNotNull() & (F.substring("requestdate", 1, 10) < F.lit(newest)))
    fit_click_model(before).write().save(model_path)
    scored = click_chance(PipelineModel.load(model_path), shown.where(F.col("day") == newest))
    return with_clicked(scored, df).select("sessionid", "clicked", "probability")
