"""Feature operators: append engineered churn features to a player table.

The eight groups (engagement, spending, social, progression, time, behavioural
change, risk flags and segment-relative) are row-wise projections except for
three table-wide statistics: the 75th percentile of ``leveling_speed`` and the
per-segment code, mean engagement and mean spend. :func:`fit_feature_stats`
computes those once; :func:`engineer_features` then applies every group as one
projection plus a join against the small per-segment table, so the same
definition serves training, batch scoring and stream scoring.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions import features as fx
from playerpulse.operators.keyed import join_large_table, number_rows
from playerpulse.operators.quantiles import approx_quantiles, exact_quantiles
from playerpulse.schema import PLAYER_COLUMNS
from playerpulse.session import materialise

# Segment tables up to this many rows are collected and broadcast; of larger ones
# only the frequent segments are.
BROADCAST_SEGMENT_LIMIT = 10000

SEGMENT_STATS_SCHEMA = (
    "segment string, segment_code int, segment_mean_engagement double, segment_mean_spend double"
)


@dataclass
class FeatureStats:
    """Fitted table-wide statistics of the engineered features."""

    leveling_p75: float | None
    segments: DataFrame
    broadcastable: bool

    def to_json(self) -> str:
        return json.dumps({"leveling_p75": self.leveling_p75})

    def save(self, path: str) -> None:
        """Write the statistics under ``path``: the scalar as JSON, the segment table as Parquet."""
        spark = self.segments.sparkSession
        spark.createDataFrame([(self.to_json(),)], "stats string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/scalars")
        self.segments.write.mode("overwrite").parquet(f"{path}/segments")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureStats":
        scalars = json.loads(spark.read.text(f"{path}/scalars").first()[0])
        segments = spark.read.schema(SEGMENT_STATS_SCHEMA).parquet(f"{path}/segments")
        return _materialise(spark, scalars["leveling_p75"], segments)


def _materialise(spark: SparkSession, p75, segments: DataFrame) -> FeatureStats:
    rows = segments.limit(BROADCAST_SEGMENT_LIMIT + 1).collect()
    if len(rows) <= BROADCAST_SEGMENT_LIMIT:
        small = spark.createDataFrame(rows, SEGMENT_STATS_SCHEMA)
        return FeatureStats(p75, small, True)
    return FeatureStats(p75, materialise(segments), False)


def fit_feature_stats(df: DataFrame, approx: bool = False) -> FeatureStats:
    """Fit the leveling-speed 75th percentile and the per-segment statistics on ``df``.

    With ``approx`` the percentile comes from ``percentile_approx`` in one pass.
    """
    spark = df.sparkSession
    speeds = df.select(fx.leveling_speed().alias("leveling_speed"))
    quant = approx_quantiles if approx else exact_quantiles
    p75 = quant(speeds, ["leveling_speed"], [0.75])[("leveling_speed", 0.75)]
    per_segment = (
        df.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.avg(fx.engagement_score()).alias("segment_mean_engagement"),
            F.avg(fx.m("spend")).alias("segment_mean_spend"),
        )
    )
    # The code is the 0-based rank in code-point order, which is also how Python sorts text.
    columns = ["segment", "segment_code", "segment_mean_engagement", "segment_mean_spend"]
    rows = per_segment.limit(BROADCAST_SEGMENT_LIMIT + 1).collect()
    if len(rows) <= BROADCAST_SEGMENT_LIMIT:
        coded = [(r.segment, i, r.segment_mean_engagement, r.segment_mean_spend)
                 for i, r in enumerate(sorted(rows, key=lambda r: r.segment))]
        return FeatureStats(p75, spark.createDataFrame(coded, SEGMENT_STATS_SCHEMA), True)
    numbered = number_rows(per_segment, [F.asc("segment")], "place")
    coded = numbered.withColumn("segment_code", (F.col("place") - 1).cast("int")).select(*columns)
    return FeatureStats(p75, materialise(coded), False)


def _with(df: DataFrame, cols: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumns(dict(cols))


def add_engagement_features(df: DataFrame) -> DataFrame:
    return _with(df, fx.engagement_columns())


def add_spending_features(df: DataFrame) -> DataFrame:
    return _with(df, fx.spending_columns())


def add_social_features(df: DataFrame) -> DataFrame:
    return _with(df, fx.social_columns())


def add_progression_features(df: DataFrame, stats: FeatureStats | None = None,
                             approx: bool = False) -> DataFrame:
    if stats is None:
        speeds = df.select(fx.leveling_speed().alias("leveling_speed"))
        quant = approx_quantiles if approx else exact_quantiles
        p75 = quant(speeds, ["leveling_speed"], [0.75])[("leveling_speed", 0.75)]
    else:
        p75 = stats.leveling_p75
    return _with(df, fx.progression_columns(F.lit(p75).cast("double")))


def add_time_features(df: DataFrame) -> DataFrame:
    return _with(df, fx.time_columns())


def add_behaviour_change_features(df: DataFrame) -> DataFrame:
    return _with(df, fx.behaviour_change_columns())


def add_risk_indicators(df: DataFrame) -> DataFrame:
    return _with(df, fx.risk_columns())


def join_segment_stats(df: DataFrame, stats: FeatureStats) -> DataFrame:
    """Attach the fitted per-segment columns beside each line (left join on exact segment)."""
    seg = stats.segments.select(
        F.col("segment").alias("__seg"),
        F.col("segment_code").alias("__seg_code"),
        F.col("segment_mean_engagement").alias("__seg_eng"),
        F.col("segment_mean_spend").alias("__seg_spend"),
    )
    if stats.broadcastable:
        return df.join(F.broadcast(seg), df["segment"] == seg["__seg"], "left").drop("__seg")
    if df.isStreaming:
        return df.join(seg, df["segment"] == seg["__seg"], "left").drop("__seg")
    return join_large_table(df, seg, "segment", "__seg").drop("__seg")


def add_segment_features(df: DataFrame, stats: FeatureStats | None = None) -> DataFrame:
    stats = fit_feature_stats(df) if stats is None else stats
    joined = join_segment_stats(df, stats)
    out = _with(
        joined,
        fx.segment_relative_columns(F.col("__seg_code"), F.col("__seg_eng"), F.col("__seg_spend")),
    )
    return out.drop("__seg_code", "__seg_eng", "__seg_spend")


def feature_projection(stats: FeatureStats) -> list[Column]:
    """The 39 feature columns, in engineered-table order, over a line joined to its segment stats."""
    cols = (
        fx.engagement_columns()
        + fx.spending_columns()
        + fx.social_columns()
        + fx.progression_columns(F.lit(stats.leveling_p75).cast("double"))
        + fx.time_columns()
        + fx.behaviour_change_columns()
        + fx.risk_columns()
        + fx.segment_relative_columns(F.col("__seg_code"), F.col("__seg_eng"), F.col("__seg_spend"))
    )
    return [c.alias(name) for name, c in cols]


def engineer_features(df: DataFrame, stats: FeatureStats | None = None,
                      keep: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """The input columns (or ``keep``) followed by all 39 engineered features.

    ``stats`` defaults to statistics fitted on ``df`` itself. The input is not
    modified; the result is one projection over the input and the broadcast
    segment table.
    """
    stats = fit_feature_stats(df) if stats is None else stats
    keep = list(df.columns) if keep is None else list(keep)
    joined = join_segment_stats(df, stats)
    return joined.select(*[F.col(c) for c in keep], *feature_projection(stats))


def engineer_player_table(df: DataFrame, stats: FeatureStats | None = None) -> DataFrame:
    """The 17 player columns followed by the 39 features (56 columns)."""
    return engineer_features(df, stats, keep=PLAYER_COLUMNS)
