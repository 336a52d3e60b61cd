"""How long players stay after they were first scored, learned from what they really did.

Some players are still active, so how long they stay is only known to be longer
than so far. For each horizon, lines whose outcome is known stand in for those
that left the view earlier: each is weighted by the inverse of the chance of
being still in view (from the Kaplan-Meier curve of the open ends), which makes
the weighted share of stayers the Kaplan-Meier estimate of survival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions.validation import record_errors
from playerpulse.operators import features as feat
from playerpulse.operators import prepare as prep
from playerpulse.operators.model import ChurnModels, probability
from playerpulse.plans.retention import CHURN_DAYS
from playerpulse.schema import MEASURES, RECORD_SCHEMA
from playerpulse.session import materialise, work_folder
from playerpulse.sources.tables import players_in, score_requests_in

SNAPSHOT_DATE = dt.date(2026, 12, 31)
#: Days after the first request that are forecast, by horizon.
FORECASTS = {"7day": 7, "30day": 30}


def first_records(requests: DataFrame) -> DataFrame:
    """The record of each player's earliest valid request, with ``first_scored_at``; ties go to the least request_id."""
    fields = [c for c in RECORD_SCHEMA.names if c != "player_id"]
    valid = requests.where(F.col("player_id").isNotNull() & (F.size(record_errors()) == 0))
    first = valid.groupBy("player_id").agg(F.min(F.struct(F.col("received_at").alias("first_scored_at"), "request_id", *fields)).alias("r"))
    return first.select("player_id", "r.*").drop("request_id")


def stays(records: DataFrame, players: DataFrame, snapshot: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """``records`` of players with a known idle count, with stay_days and ``ended``.

    ``stay_days`` runs from the day of the first request to the last login, 0 if
    that came earlier. It has ``ended`` when the player was idle for 30 days or more.
    """
    idle = players.groupBy("player_id").agg(F.max("days_since_last_login").alias("__idle")).where(F.col("__idle") >= 0)
    days = F.datediff(F.lit(snapshot), F.to_date("first_scored_at")).cast("bigint") - F.col("__idle")
    return records.join(idle, "player_id").withColumns(
        {"stay_days": F.greatest(days, F.lit(0)), "ended": F.col("__idle") >= CHURN_DAYS}).drop("__idle")


def still_in_view(lines: DataFrame) -> DataFrame:
    """Per day of stay, the Kaplan-Meier chance of being in view up to and after it: one row per day."""
    per_day = lines.groupBy("stay_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("ends"))
    later, so_far = Window.orderBy(F.desc("stay_days")), Window.orderBy("stay_days")
    at_risk = per_day.withColumn("at_risk", F.sum("n").over(later) - F.col("ends"))
    kept = F.when(F.col("at_risk") > 0, 1 - (F.col("n") - F.col("ends")) / F.col("at_risk")).otherwise(1.0)
    return at_risk.select("stay_days", F.product(kept).over(so_far).alias("after"), kept.alias("kept"))


def known_outcomes(lines: DataFrame, days: int) -> DataFrame:
    """Lines known to stay more than ``days`` (label 1) or not (0), weighted for those that left the view earlier."""
    view = materialise(still_in_view(lines))  # one row per day
    # A line that ends on a day was in view until the day before.
    before = view.select("stay_days", F.when(F.col("kept") > 0, F.col("after") / F.col("kept")).alias("before"))
    beyond = view.where(F.col("stay_days") <= days).agg(F.min("after")).first()[0]
    stayed = F.col("stay_days") > days
    known = lines.where(stayed | F.col("ended")).join(F.broadcast(before), "stay_days", "left")
    chance = F.when(stayed, F.lit(1.0 if beyond is None else beyond)).otherwise(F.col("before"))
    return known.withColumns({"label": stayed.cast("int"), "weight": 1 / F.coalesce(chance, F.lit(1.0))})


def train_forecast(train: DataFrame) -> ChurnModels:
    """One logistic model per horizon on the records of ``train`` (with stay_days and ended), and its feature statistics."""
    stats = feat.fit_feature_stats(train)
    inputs = prep.impute_zero(_inputs(train, stats, ["stay_days", "ended"]))
    models = {}
    for horizon, days in FORECASTS.items():
        assembler = VectorAssembler(inputCols=list(prep.FEATURE_NAMES), outputCol=f"features_{horizon}")
        regression = LogisticRegression(featuresCol=f"features_{horizon}", weightCol="weight", regParam=0.01, maxIter=50,
                                        predictionCol=f"prediction_{horizon}", probabilityCol=f"probability_{horizon}",
                                        rawPredictionCol=f"raw_{horizon}")
        models[horizon] = Pipeline(stages=[assembler, regression]).fit(known_outcomes(inputs, days))
    return ChurnModels(models, stats, prep.FEATURE_NAMES)


def _inputs(records: DataFrame, stats: feat.FeatureStats, keep: list[str]) -> DataFrame:
    engineered = feat.engineer_features(records, stats, keep=[*keep, *MEASURES])
    return engineered.select(*keep, *[F.col(c).cast("double").alias(c) for c in prep.FEATURE_NAMES])


def forecast(records: DataFrame, models: ChurnModels, keep: list[str]) -> DataFrame:
    """``keep`` columns with retained_7day and retained_30day, the chance of staying more than so many days."""
    out = prep.impute_zero(_inputs(records, models.stats, keep))
    for horizon, model in models.models.items():
        out = probability(model, out, horizon)
    return out.select(*keep, F.col("prob_7day").alias("retained_7day"), F.least("prob_30day", "prob_7day").alias("retained_30day"))


def days_to_churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each player was to stay more than 7 and 30 days after the first request, by that request alone.

    A fifth of the players is held out of the training. The models are saved with
    their feature statistics and loaded again before they are used.
    """
    folder = work_folder(spark, "stay-forecast")
    lines = stays(first_records(score_requests_in(spark, data_dir)), players_in(spark, data_dir))
    prep.stratified_split(lines, "segment", 0.2, 42).write.parquet(f"{folder}/players")
    split = spark.read.parquet(f"{folder}/players")
    train_forecast(split.where("split = 'train'")).save(f"{folder}/models")
    models = ChurnModels.load(spark, f"{folder}/models")
    return forecast(split, models, ["player_id", "split", "first_scored_at", "stay_days", "ended"])
