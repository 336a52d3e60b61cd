"""Exploration jobs: shape, summary statistics, churn by segment, correlations,
histograms and feature profiles of the player snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerpulse.functions import features as fx
from playerpulse.functions.cleaning import present
from playerpulse.operators import explore as ex
from playerpulse.sources.tables import players_in


def preview_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and the five smallest player ids."""
    return ex.preview(players_in(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max of the 14 numeric columns."""
    return ex.describe(players_in(spark, data_dir))


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_measures, with one-pass approximate quartiles."""
    return ex.describe(players_in(spark, data_dir), approx=True)


def churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned and active shares of labelled lines for both horizons."""
    return ex.churn_rates(players_in(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per segment with share and rank, largest first."""
    return ex.segment_distribution(players_in(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str, label: str = "churned_7day") -> DataFrame:
    """Labelled lines and churn rate in percent per segment."""
    return ex.churn_by_segment(players_in(spark, data_dir), label)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the 14 numeric columns, every ordered pair."""
    return ex.correlation_matrix(players_in(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str, target: str = "churned_7day",
                     k: int = 10) -> DataFrame:
    """The k numeric columns most correlated (signed) with the target label."""
    return ex.top_correlations(players_in(spark, data_dir), target, k)


def measure_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Line counts in equal-width bins between each key measure's min and max."""
    return ex.histograms(players_in(spark, data_dir), bins=bins)


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row: size, churn rates, extreme segments, averages and the top churn correlate."""
    return ex.key_insights(players_in(spark, data_dir))


def segment_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement, social, progression and risk features and churn rate per segment."""
    players = players_in(spark, data_dir)
    social = dict(fx.social_columns())["social_score"]
    progression = dict(fx.progression_columns(F.lit(None)))["progression_score"]
    return (
        players.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.avg(fx.engagement_score()).alias("avg_engagement_score"),
            F.avg(social).alias("avg_social_score"),
            F.avg(progression).alias("avg_progression_score"),
            F.avg(fx.total_risk_flags()).alias("avg_total_risk_flags"),
            F.avg(fx.high_risk()).alias("high_risk_share"),
            F.avg("churned_7day").alias("churn_rate_7day"),
        )
    )


def lifecycle_spending_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and 7-day churn per (lifecycle stage, spending tier) cell."""
    players = players_in(spark, data_dir)
    stage = dict(fx.time_columns())["lifecycle_stage"]
    tier = dict(fx.spending_columns())["spending_tier"]
    return players.groupBy(stage.alias("lifecycle_stage"), tier.alias("spending_tier")).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("churned_7day") == 1).alias("churned"),
        F.try_divide(
            F.count_if(F.col("churned_7day") == 1).cast("double"), F.count("churned_7day").cast("double")
        ).alias("churn_rate"),
    )


def login_bucket_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, churn rates and inactive flags per last-login bucket."""
    players = players_in(spark, data_dir)
    bucket = dict(fx.time_columns())["last_login_bucket"]
    inactive = dict(fx.risk_columns())["risk_inactive"]
    return players.groupBy(bucket.alias("last_login_bucket")).agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("churned_7day").alias("churn_rate_7day"),
        F.avg("churned_30day").alias("churn_rate_30day"),
        F.count_if(inactive == 1).alias("inactive_flagged"),
    )


def risk_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, share and 7-day churn for each number of raised risk flags, 0 to 6."""
    players = players_in(spark, data_dir)
    counts = players.groupBy(fx.total_risk_flags().alias("total_risk_flags")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("churned_7day").alias("churn_rate_7day")
    )
    grid = spark.range(0, 7).select(F.col("id").cast("int").alias("total_risk_flags"))
    filled = grid.join(counts, "total_risk_flags", "left").select(
        "total_risk_flags", F.coalesce("n", F.lit(0)).cast("bigint").alias("players"), "churn_rate_7day"
    )
    # The line total is a window over the seven aggregated rows.
    lines = F.sum("players").over(Window.partitionBy())
    return filled.select(
        "total_risk_flags", "players",
        F.try_divide(F.col("players").cast("double"), lines.cast("double")).alias("share"),
        "churn_rate_7day",
    )


def high_value_at_risk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k highest-spending high-risk lines, for personal outreach."""
    players = players_in(spark, data_dir)
    spend = present(F.col("total_spending_usd"))
    candidates = players.where((fx.high_risk() == 1) & spend.isNotNull()).select(
        "player_id", "segment", spend.alias("total_spending_usd"), "days_since_last_login",
        fx.total_risk_flags().alias("total_risk_flags"),
    )
    order = [F.desc("total_spending_usd"), F.asc("player_id"), F.asc_nulls_last("days_since_last_login")]
    top = candidates.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "player_id", "segment", "total_spending_usd", "days_since_last_login", "total_risk_flags",
    )
