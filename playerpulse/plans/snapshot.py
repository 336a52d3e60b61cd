"""Jobs over the labelled player snapshot that need no model.

Each job takes a session and the folder holding the tables and returns a
DataFrame; all of them read the whole ``players`` table, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions import features as fx
from playerpulse.functions import rules
from playerpulse.functions.validation import record_errors
from playerpulse.operators import features as feat
from playerpulse.sources.tables import players_in


def segment_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players, 7-day churners and high-risk players per segment (exact text, null its own group)."""
    players = players_in(spark, data_dir)
    return players.groupBy("segment").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("days_since_last_login") >= 7).alias("churners_7day"),
        F.count_if(fx.high_risk() == 1).alias("high_risk"),
    )


def label_churn(spark: SparkSession, data_dir: str, horizons=(7, 30)) -> DataFrame:
    """Churn labels recomputed from days since last login, inclusive thresholds."""
    players = players_in(spark, data_dir)
    return players.select(
        "player_id",
        "days_since_last_login",
        *[rules.churn_label(h).alias(f"churned_{h}day") for h in horizons],
    )


def derive_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Achievements, level and purchase count implied by segment, playtime and spend."""
    players = players_in(spark, data_dir)
    return players.select(
        "player_id",
        rules.derived_achievement_count().alias("derived_achievement_count"),
        rules.derived_level_reached().alias("derived_level_reached"),
        rules.derived_purchases_count().alias("derived_purchases_count"),
    )


def rule_based_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-free churn score of every line."""
    players = players_in(spark, data_dir)
    return players.select("player_id", rules.rule_churn_score().alias("churn_score"))


def _group(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    players = players_in(spark, data_dir)
    return players.select("player_id", *[c.alias(n) for n, c in columns])


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five engagement features of every line."""
    return _group(spark, data_dir, fx.engagement_columns())


def spending_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six spending features of every line, spending tier included."""
    return _group(spark, data_dir, fx.spending_columns())


def social_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four social features of every line."""
    return _group(spark, data_dir, fx.social_columns())


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six lifecycle and login-timing features of every line."""
    return _group(spark, data_dir, fx.time_columns())


def behaviour_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three behavioural-balance ratios of every line."""
    return _group(spark, data_dir, fx.behaviour_change_columns())


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six risk flags of every line, their total and the high-risk flag."""
    return _group(spark, data_dir, fx.risk_columns())


def progression_features(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Progression features; the fast-progressor cut is the table-wide 75th percentile."""
    players = players_in(spark, data_dir)
    out = feat.add_progression_features(players, approx=approx)
    return out.select("player_id", *fx.GROUP_COLUMNS["progression"])


def fast_progressor_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progression features with a one-pass approximate percentile for the flag."""
    return progression_features(spark, data_dir, approx=True)


def segment_relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment code and each line's engagement and spend against its segment's means."""
    players = players_in(spark, data_dir)
    out = feat.add_segment_features(players)
    return out.select("player_id", *fx.GROUP_COLUMNS["segment"])


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 player columns and the 39 features, statistics fitted on the whole table."""
    players = players_in(spark, data_dir)
    return feat.engineer_player_table(players)


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tier of every line from its stored churn probability."""
    players = players_in(spark, data_dir)
    return players.select(
        "player_id", "churn_probability", rules.risk_level(F.col("churn_probability")).alias("risk_level")
    )


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered retention actions each line qualifies for."""
    players = players_in(spark, data_dir)
    return players.select(
        "player_id", rules.recommended_actions(F.col("churn_probability")).alias("recommended_actions")
    )


def validate_player_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring record rules applied to every players line."""
    players = players_in(spark, data_dir)
    errors = record_errors()
    return players.select(
        "player_id", (F.size(errors) == 0).alias("is_valid"), errors.alias("errors")
    )


def action_targeting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (segment, action) that qualify for each retention action."""
    players = players_in(spark, data_dir)
    actions = players.select(
        "segment",
        F.explode(rules.recommended_actions(F.col("churn_probability"))).alias("action"),
    )
    return actions.groupBy("segment", "action").agg(F.count(F.lit(1)).alias("players"))


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (segment, risk tier) and each tier's share of its segment."""
    players = players_in(spark, data_dir)
    cells = players.groupBy(
        "segment", rules.risk_level(F.col("churn_probability")).alias("risk_level")
    ).agg(F.count(F.lit(1)).alias("players"))
    # The segment total is a window over the few aggregated cells, not a second scan.
    seg_total = F.sum("players").over(Window.partitionBy("segment"))
    return cells.select(
        "segment", "risk_level", "players", (F.col("players") / seg_total).alias("share_of_segment")
    )


