"""Topic affinity: learn from visit behaviour which topics a user subscribes to.

Each (user, topic) candidate, for users with a profile, gets features from the
visit log (how often, how long and on how many days the user read the topic,
and how much of the user's reading it is), plus the topic's share of all
subscriptions.  A logistic regression trained with MLlib (distributed
gradient aggregation, no data on the driver) learns from current
subscriptions; its probability then scores topics a user reads but has not
subscribed to.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.activity import subscription_sets
from cairn.session import scratch_path

FEATURES = ["log_visits", "visit_share", "log_dwell", "days", "log_user_visits", "topic_popularity"]


def affinity_features(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id, topic, label, visits, <features>`` for every topic that a user with a profile visited.

    Subscribed topics the user never read are left out: the model scores read
    topics only, so it learns from such pairs only.
    """
    distinct = visits.filter(F.col("user_id").isNotNull() & F.col("topic").isNotNull()).dropDuplicates(["visit_id"])
    per_pair = distinct.groupBy("user_id", "topic").agg(
        F.count("*").alias("visits"),
        F.sum(F.coalesce(F.col("dwell_ms").cast("bigint"), F.lit(0))).alias("dwell"),
        F.count_distinct(F.to_date("ts")).alias("days"))
    per_user = per_pair.groupBy("user_id").agg(F.sum("visits").alias("user_visits"))
    subs = subscription_sets(profiles)
    subscribed = subs.select("user_id", F.explode(F.array_distinct("_topics")).alias("topic")).withColumn("label", F.lit(1.0))
    users = subs.select("user_id")
    popularity = (subscribed.groupBy("topic").agg(F.count("*").alias("subs"))
                  .join(subscribed.agg(F.count("*").alias("all_subs")))
                  .select("topic", (F.col("subs") / F.col("all_subs")).alias("topic_popularity")))
    candidates = (per_pair.join(users, "user_id")
                  .join(subscribed, ["user_id", "topic"], "left")
                  .join(per_user, "user_id", "left")
                  .join(popularity, "topic", "left"))
    visits_n = F.coalesce(F.col("visits"), F.lit(0))
    return candidates.select(
        "user_id", "topic",
        F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
        visits_n.cast("bigint").alias("visits"),
        F.log1p(visits_n).alias("log_visits"),
        F.coalesce(visits_n / F.col("user_visits"), F.lit(0.0)).alias("visit_share"),
        F.log1p(F.coalesce(F.col("dwell"), F.lit(0))).alias("log_dwell"),
        F.coalesce(F.col("days"), F.lit(0)).cast("double").alias("days"),
        F.log1p(F.coalesce(F.col("user_visits"), F.lit(0))).alias("log_user_visits"),
        F.coalesce(F.col("topic_popularity"), F.lit(0.0)).alias("topic_popularity"))


def train_affinity(features: DataFrame, max_iter: int = 50, model_dir: str | None = None) -> PipelineModel:
    """Fit the logistic-regression pipeline on labelled candidates.

    The fitted pipeline is saved to ``model_dir`` (a new scratch folder by
    default) and loaded back: the stored model is the artifact to reuse, and
    the loaded copy carries no training summary into later tasks.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01)
    fitted = Pipeline(stages=[assembler, model]).fit(features)
    path = model_dir or scratch_path(features.sparkSession, "affinity-model")
    fitted.write().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``score``: the modelled probability that the user subscribes to the topic."""
    scored = model.transform(features)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                               "probability", "prediction")


def held_out_auc(features: DataFrame, holdout_share: float = 0.2) -> float:
    """Area under the ROC curve on users held out of training (split by a hash of the user id)."""
    held = F.pmod(F.xxhash64("user_id"), F.lit(1000)) < int(holdout_share * 1000)
    model = train_affinity(features.filter(~held))
    scored = model.transform(features.filter(held))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
