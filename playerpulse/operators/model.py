"""Boosted-tree churn models, one per horizon.

A model reads the zero-filled inputs; positive lines carry the weight
negatives / positives. :class:`ChurnModels` keeps the models of both horizons
together with the feature statistics fitted on the training split, and saves
and loads them as one folder. Its models may also be MLlib pipelines.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.operators.boosting import BoostedTrees, Fit, SingleClassError, boost
from playerpulse.operators.features import FeatureStats
from playerpulse.operators.prepare import FEATURE_NAMES
from playerpulse.operators.trees import Trees, tree_probability

__all__ = ["GBT_PARAMS", "BoostedTrees", "ChurnModels", "SingleClassError", "importances", "probability", "train_model", "train_models"]

# Boosting parameters: 200 trees of depth 6, learning rate 0.1, 80 % row and
# feature sampling, at least 3 rows per leaf, 256 histogram bins, seed 42.
GBT_PARAMS = {
    "maxIter": 200,
    "maxDepth": 6,
    "stepSize": 0.1,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "minInstancesPerNode": 3,
    "maxBins": 256,
    "seed": 42,
}

_TREES_SCHEMA = ("features array<string>, importance array<double>, roots array<bigint>, feature array<bigint>, threshold array<double>, "
                 "left array<bigint>, right array<bigint>, value array<double>")


def train_models(lines: DataFrame, fits: Sequence[Fit], features=FEATURE_NAMES) -> list[BoostedTrees]:
    """Fit all models side by side on zero-filled inputs and 0/1 labels; lines without a label are left out."""
    p = GBT_PARAMS
    return boost(lines, features, fits, rate=p["stepSize"], row_share=p["subsamplingRate"], input_share=float(p["featureSubsetStrategy"]),
                 min_lines=p["minInstancesPerNode"], bins=p["maxBins"], seed=p["seed"])


def train_model(train: DataFrame, horizon: str, features=FEATURE_NAMES, maxIter: int | None = None, maxDepth: int | None = None) -> BoostedTrees:
    """Fit one horizon's model on zero-filled inputs and a 0/1 ``label`` column."""
    fit = Fit(horizon, "label", maxIter or GBT_PARAMS["maxIter"], maxDepth or GBT_PARAMS["maxDepth"])
    return train_models(train, [fit], features)[0]


def probability(model: BoostedTrees | PipelineModel, df: DataFrame, horizon: str) -> DataFrame:
    """Append ``prob_<horizon>``, the positive-class probability, unrounded."""
    if isinstance(model, BoostedTrees):
        return df.withColumn(f"prob_{horizon}", tree_probability(model.trees, model.features))
    out = model.transform(df)
    prob = vector_to_array(F.col(f"probability_{horizon}"))[1]
    return out.withColumn(f"prob_{horizon}", prob).drop(
        f"features_{horizon}", f"probability_{horizon}", f"raw_{horizon}", f"prediction_{horizon}"
    )


def importances(model: BoostedTrees, features, name: str) -> list[tuple[str, str, float]]:
    """(model, feature, importance) of a fitted model, importances summing to 1."""
    return [(name, f, float(v)) for f, v in zip(features, model.importance)]


def save_trees(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    t = model.trees
    row = (list(model.features), *[x.tolist() for x in (model.importance, t.roots, t.feature, t.threshold, t.left, t.right, t.value)])
    spark.createDataFrame([row], _TREES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_trees(spark: SparkSession, path: str) -> BoostedTrees:
    features, importance, *trees = spark.read.schema(_TREES_SCHEMA).parquet(path).first()
    return BoostedTrees(tuple(features), Trees(*map(np.array, trees)), np.array(importance))


class ChurnModels:
    """The models of every horizon with the feature statistics fitted at training."""

    def __init__(self, models: dict[str, BoostedTrees | PipelineModel], stats: FeatureStats, features):
        self.models = models
        self.stats = stats
        self.features = list(features)

    def save(self, path: str) -> None:
        spark = self.stats.segments.sparkSession
        for horizon, model in self.models.items():
            if isinstance(model, BoostedTrees):
                save_trees(spark, model, f"{path}/model_{horizon}")
            else:
                model.write().overwrite().save(f"{path}/model_{horizon}")
        self.stats.save(f"{path}/feature_stats")
        boosted = [h for h, model in self.models.items() if isinstance(model, BoostedTrees)]
        meta = json.dumps({"horizons": list(self.models), "boosted": boosted, "features": self.features})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ChurnModels":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        models = {h: load_trees(spark, f"{path}/model_{h}") if h in meta["boosted"] else PipelineModel.load(f"{path}/model_{h}")
                  for h in meta["horizons"]}
        return ChurnModels(models, FeatureStats.load(spark, f"{path}/feature_stats"), meta["features"])

    def importance_rows(self) -> list[tuple[str, str, float]]:
        rows = []
        for horizon, model in self.models.items():
            rows += importances(model, self.features, horizon)
        return rows
