"""How likely an ad impression is to be clicked, learned from earlier days."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.dates import request_second
from adpulse.operators.joins import join_unique
from adpulse.operators.measures import click, impression
from adpulse.session import new_work_dir

# Where an ad was shown, and whose it was; each has few different values.
FEATURES = ("advertisersid", "adplatformproviderid", "adspacetype", "client", "networkmannername", "hour")
HASHED_FEATURES = 1 << 12
# Keeps rare values near the common click rate.
PENALTY = 0.05


def impressions(log: DataFrame, day: str) -> DataFrame:
    """Impressions with a time: whether a click of their session followed, at all and before ``day``.

    Only the latest click of each session joins, so repeated rows stay as they are.
    """
    timed = log.withColumn("second", request_second()).where("second is not null")
    clicks = (timed.where(click()).groupBy("sessionid")
              .agg(F.max("second").alias("last"),
                   F.max(F.when(F.col("second") < day, F.col("second"))).alias("last_before")))
    shown = (timed.where(impression()).withColumn("hour", F.substring("second", 12, 2))
             .select("sessionid", "second", *FEATURES))
    joined = join_unique(shown, clicks, ["sessionid"], ["second", *FEATURES])

    def follows(name):
        return F.coalesce(F.col(name) >= F.col("second"), F.lit(False))

    return joined.select("sessionid", "second", *FEATURES, follows("last").alias("clicked"),
                         follows("last_before").alias("clicked_before"))


def learn_clicks(shown: DataFrame, day: str, path: str | None = None) -> PipelineModel:
    """A logistic regression over the impressions and clicks before ``day``.

    Equal impressions are counted first, so learning does not go over the log
    again and again.  One invented impression, half clicked and half not, keeps
    the answer between 0 and 1 when the earlier days are empty or all alike.

    The model is written to the new folder ``path``, by default one in the work
    folder, and read back: a model just fitted keeps its session, which cannot be
    sent to tasks once a query has been observed.
    """
    label = F.col("clicked_before").cast("double")
    counted = (shown.where(F.col("second") < day).groupBy(*FEATURES, label.alias("label"))
               .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    halves = counted.sparkSession.createDataFrame([(0.0, 0.5), (1.0, 0.5)], "label double, weight double")
    hasher = FeatureHasher(inputCols=list(FEATURES), categoricalCols=list(FEATURES),
                           numFeatures=HASHED_FEATURES, outputCol="features")
    learner = LogisticRegression(regParam=PENALTY, weightCol="weight", standardization=False)
    path = path or new_work_dir(shown.sparkSession, "click-model")
    Pipeline(stages=[hasher, learner]).fit(counted.unionByName(halves, allowMissingColumns=True)).save(path)
    return PipelineModel.load(path)


def predict_clicks(shown: DataFrame, model: PipelineModel, day: str) -> DataFrame:
    """``[sessionid, advertisersid, clicked, click_probability]`` of the impressions since ``day``."""
    scored = model.transform(shown.where(F.col("second") >= day))
    return scored.select("sessionid", "advertisersid", "clicked",
                         F.get(vector_to_array("probability"), F.lit(1)).alias("click_probability"))
